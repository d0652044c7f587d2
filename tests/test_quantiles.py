"""Exact quantiles from range-partitioned value counts against numpy and Spark's own percentiles."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricloom.operators.quantiles import percentile_disc, ranged_quantiles

PS = [0.0, 0.01, 0.05, 0.07, 0.5, 0.95, 0.99, 1.0]


@pytest.fixture(scope="module")
def sample(spark):
    # Made-up skewed values with many ties, a NULL and a one-row group.
    rng = np.random.default_rng(3)
    vals = np.round(rng.lognormal(0, 1, 5000), 2)
    grp = rng.integers(0, 3, 5000)
    rows = [(int(g), float(v)) for g, v in zip(grp, vals)] + [(1, None), (5, 7.0)]
    return rows, spark.createDataFrame(rows, "g int, v double")


def test_linear_by_group(sample):
    rows, df = sample
    got = {(r.g, r.p): r.q for r in ranged_quantiles(df, "v", PS, ["g"], ranges=8).collect()}
    for g in [0, 1, 2, 5]:
        x = np.sort(np.array([v for gg, v in rows if gg == g and v is not None]))
        for p in PS:
            assert got[(g, p)] == pytest.approx(float(np.quantile(x, p)), abs=1e-12)


def test_discrete_whole_table_matches_spark(spark, sample):
    _, df = sample
    got = {r.p: r.q for r in ranged_quantiles(df, "v", PS, kind="disc", ranges=16).collect()}
    want = df.agg(*[percentile_disc("v", p).alias(f"q{i}") for i, p in enumerate(PS)]).first()
    for i, p in enumerate(PS):
        assert got[p] == want[f"q{i}"]


def test_discrete_share_boundary(spark):
    df = spark.range(1, 101).select(F.col("id").cast("double").alias("v"))
    got = {r.p: r.q for r in ranged_quantiles(df, "v", [0.07, 0.5], kind="disc").collect()}
    assert got == {0.07: 7.0, 0.5: 50.0}
    assert math.isclose(0.07 * 100, 7.000000000000001)
