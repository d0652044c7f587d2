"""Experiment jobs against their SQL statements at sf0.01, plus known answers."""

from __future__ import annotations


import math

import pytest
from pyspark.sql import functions as F

from metricloom.operators.hypothesis import two_proportion_ztest
from metricloom.plans import experiments as x
from tests.oracle import assert_same

CASES = [
    (x.multi_experiment_units, x.MULTI_EXPERIMENT_UNITS_SQL),
    (x.cross_arm_units, x.CROSS_ARM_UNITS_SQL),
    (x.arm_balance, x.ARM_BALANCE_SQL),
    (x.covariate_balance, x.COVARIATE_BALANCE_SQL),
    (x.device_region_crosstab, x.DEVICE_REGION_CROSSTAB_SQL),
    (x.horizon_events, x.HORIZON_EVENTS_SQL),
    (x.arm_conversion, x.ARM_CONVERSION_SQL),
    (x.ztest_proportions, x.ZTEST_PROPORTIONS_SQL),
    (x.ttest_pooled_sessions, x.TTEST_POOLED_SESSIONS_SQL),
    (x.cumulative_arm_metrics, x.CUMULATIVE_ARM_METRICS_SQL),
    (x.sample_size_plan, x.SAMPLE_SIZE_PLAN_SQL),
    (x.experiment_duration, x.EXPERIMENT_DURATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql, rel=1e-9, abs_=1e-12)


def test_readout_matches_sql_and_lists_removed(spark, sf001, out_dir):
    from metricloom.sources.files import read_latest_run
    assert_same(x.experiment_readout(spark, sf001, out_dir=out_dir), sf001, x.EXPERIMENT_READOUT_SQL)
    removed = read_latest_run(spark, out_dir, "experiment_removed_units")
    assert removed.filter(F.col("reason").isNull()).count() == 0
    assert removed.count() > 0


def test_ztest_known_answer(spark):
    # Published counts of a shop-interface test: 1480 of 5011 against 1377 of 4952, one-sided.
    row = spark.range(1).select(*[c.alias(k) for k, c in two_proportion_ztest(
        F.lit(5011), F.lit(1480), F.lit(4952), F.lit(1377), "larger").items()]).first()
    assert row.z == pytest.approx(1.906965, abs=1e-6)
    assert row.p_value == pytest.approx(0.028263, abs=1e-6)


def test_ztest_swapping_arms_negates(spark):
    t = two_proportion_ztest(F.lit(900), F.lit(100), F.lit(1000), F.lit(130))
    s = two_proportion_ztest(F.lit(1000), F.lit(130), F.lit(900), F.lit(100))
    r = spark.range(1).select(t["z"].alias("a"), s["z"].alias("b"), t["p_value"].alias("pa"),
                              s["p_value"].alias("pb")).first()
    assert r.a == pytest.approx(-r.b) and r.pa == pytest.approx(r.pb)


def _required(p1: float, p2: float, alpha: float = 0.05, power: float = 0.8) -> int:
    from statistics import NormalDist
    za, zb = NormalDist().inv_cdf(1 - alpha / 2), NormalDist().inv_cdf(power)
    pbar = (p1 + p2) / 2
    num = za * (2 * pbar * (1 - pbar)) ** 0.5 + zb * (p1 * (1 - p1) + p2 * (1 - p2)) ** 0.5
    return math.ceil(num * num / (p2 - p1) ** 2)


def test_sample_size_against_formula(spark):
    # 0.30 -> 0.35 and 0.30 -> 0.309, the two planning cases of the analyses this library covers.
    absolute = x.required_per_arm(F.lit(0.30), 0.35 / 0.30 - 1, 0.05, 0.8)
    relative = x.required_per_arm(F.lit(0.30), 0.03, 0.05, 0.8)
    r = spark.range(1).select(absolute.alias("a"), relative.alias("b")).first()
    assert r.a == _required(0.30, 0.35) and r.b == _required(0.30, 0.309)
    assert 1370 <= r.a <= 1380 and 41000 <= r.b <= 41100


def test_contaminated_units_on_odd_rows(spark):
    # Made-up assignments: user 1 in both arms, user 2 in two experiments, user 3 clean but repeated.
    rows = [(1, "e1", "A", "2024-01-01 00:00:00"), (1, "e1", "b ", "2024-01-02 00:00:00"),
            (2, "e1", "A", "2024-01-01 00:00:00"), (2, "e2", "B", "2024-01-01 00:00:00"),
            (3, "e1", "B", "2024-01-03 00:00:00"), (3, "e1", "B", "2024-01-03 00:00:00")]
    df = (spark.createDataFrame(rows, "user_id long, experiment string, arm string, t string")
          .select("user_id", "experiment", F.upper(F.trim("arm")).alias("arm"),
                  F.to_timestamp_ntz("t").alias("assigned_at"), F.lit(None).cast("string").alias("device")))
    got = {(r.experiment, r.user_id): r.reason for r in x.contaminated_units(df).collect()}
    assert got == {("e1", 1): "both_arms", ("e1", 2): "several_experiments", ("e2", 2): "several_experiments"}
    kept = [(r.experiment, r.user_id, r.arm) for r in x.clean_units(df).collect()]
    assert kept == [("e1", 3, "B")]
