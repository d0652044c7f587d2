"""Kendall's tau-b against a brute-force pair count, and phi-K against its defining properties."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from metricloom.operators.association import kendall_tau_b, phik_against, phik_from_totals
from metricloom.plans import association as a
from tests.oracle import assert_same, duckdb_result


def _brute_tau(xs, ys):
    s = n1 = n2 = n0 = 0
    for (x1, y1), (x2, y2) in itertools.combinations(zip(xs, ys), 2):
        n0 += 1
        s += np.sign(x1 - x2) * np.sign(y1 - y2)
        n1 += x1 == x2
        n2 += y1 == y2
    den = (n0 - n1) * (n0 - n2)
    return s / math.sqrt(den) if den > 0 else None


def test_kendall_matches_brute_force(spark, sf001):
    got = a.corr_kendall(spark, sf001).first()
    pairs = duckdb_result(sf001, "SELECT r.rating AS x, p.price::DOUBLE AS y FROM reviews r JOIN products p "
                                 "USING (product_id) WHERE r.rating IS NOT NULL AND p.price IS NOT NULL")
    assert got.pairs == len(pairs)
    assert got.tau_b == pytest.approx(_brute_tau(pairs.x.tolist(), pairs.y.tolist()), rel=1e-9)


def test_kendall_matches_sql(spark, sf001):
    assert_same(a.corr_kendall(spark, sf001), sf001, a.CORR_KENDALL_SQL)


def test_kendall_small_ranges_and_ties(spark):
    # Made-up ordinal x with heavy ties and y with repeated values, NULLs and few ranges.
    rng = np.random.default_rng(7)
    xs = rng.integers(1, 5, 300).astype(float)
    ys = np.round(xs * 3 + rng.normal(0, 4, 300), 0)
    rows = [(float(x), float(y)) for x, y in zip(xs, ys)] + [(None, 1.0), (2.0, None)]
    df = spark.createDataFrame(rows, "x double, y double")
    got = kendall_tau_b(df, "x", "y", ranges=4).first()
    assert got.pairs == 300
    assert got.tau_b == pytest.approx(_brute_tau(xs.tolist(), ys.tolist()), rel=1e-9)
    const = kendall_tau_b(spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double"), "x", "y").first()
    assert const.tau_b is None


def _chi2(counts):
    expected = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / counts.sum()
    return float(((counts - expected) ** 2 / expected).sum())


def _phik(counts):
    return phik_from_totals(_chi2(counts), counts.sum(axis=1), counts.sum(axis=0))


def test_phik_chi_squared_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    x = rng.integers(0, 10, 500)
    rows = [(float(v), f"c{(v + rng.integers(0, 3)) % 7}", "one") for v in x] + [(None, "c1", "one"), (3.0, None, "one")]
    found = {r.column_name: r for r in phik_against(spark.createDataFrame(rows, "x double, c string, same string"), "x", [], ["c", "same"]).collect()}
    table = np.zeros((10, 7))
    for v, c, _ in rows[:500]:
        table[int(v), int(c[1:])] += 1
    assert (found["c"].rows, found["c"].dof) == (500, 54)
    assert found["c"].chi2 == pytest.approx(_chi2(table)) and found["c"].phik == pytest.approx(_phik(table), abs=1e-6)
    assert found["same"].phik is None and found["same"].dof == 0


def test_phik_properties():
    independent = np.outer([30, 50, 20], [10, 60, 30]).astype(float)
    assert _phik(independent) == 0.0
    diagonal = np.diag([100.0, 100.0, 100.0])
    assert _phik(diagonal) > 0.95
    weak = independent + np.diag([150.0, 150.0, 150.0])
    strong = independent + np.diag([1500.0, 1500.0, 1500.0])
    assert 0.0 < _phik(weak) < _phik(strong) <= 1.0


def test_phik_job_ranks_columns(spark, sf001):
    out = a.corr_phik(spark, sf001).toPandas()
    assert sorted(out.column_name) == sorted(a.PHIK_INTERVAL + a.PHIK_CATEGORICAL)
    assert list(out.sort_values("rank").phik.fillna(-1)) == sorted(out.phik.fillna(-1), reverse=True)
    assert ((out.phik.dropna() >= 0) & (out.phik.dropna() <= 1)).all()


def test_kendall_with_many_levels(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 200, 600)
    y = x // 3 + rng.integers(0, 60, 600)
    got = kendall_tau_b(spark.createDataFrame([(int(a), int(b)) for a, b in zip(x, y)], "x int, y int"), "x", "y", ranges=16).first()
    sx, sy = np.sign(x[:, None] - x), np.sign(y[:, None] - y)
    assert got.pairs == 600
    assert got.tau_b == pytest.approx((sx * sy).sum() / np.sqrt((sx != 0).sum() * (sy != 0).sum()))
