"""Data-quality jobs against their SQL statements at sf0.01, plus small edge cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from metricloom.operators import profiling
from metricloom.plans import quality as q
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (q.column_profile, q.COLUMN_PROFILE_SQL),
    (q.key_uniqueness, q.KEY_UNIQUENESS_SQL),
    (q.null_patterns, q.NULL_PATTERNS_SQL),
    (q.nullity_correlation, q.NULLITY_CORRELATION_SQL),
    (q.join_coverage, q.JOIN_COVERAGE_SQL),
    (q.rule_violations, q.RULE_VIOLATIONS_SQL),
    (q.describe_numeric, q.DESCRIBE_NUMERIC_SQL),
    (q.narrow_types, q.NARROW_TYPES_SQL),
    (q.null_drilldown, q.NULL_DRILLDOWN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_profile_counts_nan_as_missing(spark):
    # Made-up column values with a NaN, a NULL and a repeat.
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "a"), (None, " a"), (1.0, None)], "x double, s string")
    got = {r.column_name: (r.missing, r.distinct_values, r.data_type) for r in profiling.column_profile(df).collect()}
    assert got == {"x": (2, 1, "double"), "s": (1, 2, "string")}


def test_key_uniqueness_counts_null_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "k long")
    r = profiling.key_uniqueness(df, ["k"]).first()
    assert (r.rows, r.distinct_keys, r.repeated_keys, r.surplus, r.is_unique) == (5, 3, 2, 2, False)


def test_narrow_types_whole_floats(spark):
    df = spark.createDataFrame([(1.0, 300.5, 40000), (-5.0, 2.0, 7)], "a double, b double, c long")
    got = {r.column_name: r.recommended_type for r in profiling.narrow_types(df).collect()}
    assert got == {"a": "tinyint", "b": "double", "c": "int"}


def test_null_drilldown_groups_and_shares(spark):
    # Made-up rows: NaN and NULL both count as missing; a NULL group is a group of its own.
    df = spark.createDataFrame([(None, "a"), (float("nan"), "a"), (2.5, "a"), (None, None), (1.0, "b")],
                               "h double, city string")
    got = {r.city: tuple(r)[1:] for r in profiling.null_drilldown(df, "h", "city").collect()}
    assert got == {"a": (3, 2, 2 / 3, 2 / 3), None: (1, 1, 1.0, 1 / 3), "b": (1, 0, 0.0, 0.0)}
    none_missing = spark.createDataFrame([(1.0, "a")], "h double, city string")
    assert profiling.null_drilldown(none_missing, "h", "city").first().share_of_missing is None


def test_null_drilldown_on_odd_rows(spark):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables")
    assert_same(q.null_drilldown(spark, odd), odd, q.NULL_DRILLDOWN_SQL)


def test_clamp_floor_keeps_null_and_type(spark):
    from decimal import Decimal

    from metricloom.functions.stats import clamp_floor
    # Made-up prices with a negative, a zero and a NULL.
    df = spark.createDataFrame([(Decimal("-5.50"),), (Decimal("0.00"),), (Decimal("3.25"),), (None,)], "p decimal(18,2)")
    out = df.select(clamp_floor(F.col("p")).alias("c"), (F.col("p") < 0).alias("repaired"))
    assert out.schema["c"].dataType.typeName() == "decimal"
    assert [(r.c, r.repaired) for r in out.collect()] == [
        (Decimal("0.00"), True), (Decimal("0.00"), False), (Decimal("3.25"), False), (None, None)]
    assert df.agg(F.count_if(F.col("p") < 0)).first()[0] == 1
