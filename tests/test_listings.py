"""Listing jobs against their SQL statements at sf0.01, plus the trim report and edge cases."""

from __future__ import annotations

import numpy as np
import pytest

from metricloom.operators.profiling import pearson_matrix


def test_pearson_zero_variance_and_missing(spark):
    # Made-up measures: b is constant, c is missing where a is largest.
    rows = [(1.0, 5.0, 2.0), (2.0, 5.0, None), (3.0, 5.0, 5.0), (4.0, 5.0, 9.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r.column_a, r.column_b): (r.rows, r.r) for r in pearson_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == (4, None)
    want = float(np.corrcoef([1.0, 3.0, 4.0], [2.0, 5.0, 9.0])[0, 1])
    assert got[("a", "c")][0] == 3 and got[("a", "c")][1] == pytest.approx(want)
    assert got[("c", "a")] == got[("a", "c")]
    assert got[("a", "a")][1] == pytest.approx(1.0)
