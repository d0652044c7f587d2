"""Start-up jobs against their SQL statements at sf0.01, plus the row-loss report and parsing edge cases."""

from __future__ import annotations

import os

import pytest

from metricloom.functions.dates import impute_midpoint, midpoint_time
from metricloom.functions.text import normalize_delimited, ordinal_code, parse_amount
from metricloom.plans import startups as st
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (st.duplicate_report, st.DUPLICATE_REPORT_SQL),
    (st.collapse_rare_markets, st.COLLAPSE_RARE_MARKETS_SQL),
    (st.keep_best_startup_row, st.KEEP_BEST_STARTUP_ROW_SQL),
    (st.funding_lifespan_groups, st.FUNDING_LIFESPAN_GROUPS_SQL),
    (st.deal_size_trend, st.DEAL_SIZE_TREND_SQL),
    (st.growing_markets, st.GROWING_MARKETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_clean_startups_and_row_loss(spark, sf001, out_dir):
    from metricloom.sources.files import read_latest_run
    got = st.clean_startups(spark, sf001, out_dir=out_dir)
    assert_same(got, sf001, st.CLEAN_STARTUPS_SQL)
    report = {r.step: r for r in read_latest_run(spark, out_dir, "startups_row_loss").collect()}
    assert report["missing_funding"].rows_after == got.count()
    assert report["exact_repeats"].rows_after == report["missing_funding"].rows_before
    assert report["exact_repeats"].rows_removed > 0 and report["missing_funding"].rows_removed > 0


def test_amount_and_list_parsing(spark):
    # Made-up export cells.
    rows = [(" 1,750,000 ", "| Games | Education|"), (" - ", "|"), ("nan", None), ("1d", "a|b"), ("12.5", " x ")]
    df = spark.createDataFrame(rows, "amount string, cats string")
    got = [(r.a, r.c) for r in df.select(parse_amount("amount").alias("a"),
                                         normalize_delimited("cats", "|").alias("c")).collect()]
    assert got == [(1750000.0, "Games|Education"), (None, None), (None, None), (None, "a|b"), (12.5, "x")]


def test_funding_type_totals(spark):
    sf01 = os.path.join(data_root(), "sf0.1")
    got = st.funding_type_totals(spark, sf01)
    assert_same(got, sf01, st.FUNDING_TYPE_TOTALS_SQL)
    assert got.filter("company_count > 0").count() > 0


def test_funding_type_totals_low_minimum(spark, sf001):
    sql = st.FUNDING_TYPE_TOTALS_SQL.replace("HAVING count(*) >= 50", "HAVING count(*) >= 3")
    assert_same(st.funding_type_totals(spark, sf001, minimum=3), sf001, sql)


def test_midpoint_and_imputation(spark):
    import datetime as dt
    rows = [
        (None, dt.date(2010, 1, 1), dt.date(2010, 1, 4)),     # odd span: lands at noon
        (None, dt.date(2010, 1, 1), dt.date(2010, 1, 3)),     # even span: midnight
        (None, dt.date(2012, 5, 9), dt.date(2012, 5, 1)),     # ends reversed
        (None, None, dt.date(2012, 5, 1)),                    # one end missing
        (dt.datetime(2011, 2, 3, 4, 5), dt.date(2000, 1, 1), dt.date(2020, 1, 1)),  # present value kept
        (None, dt.date(2010, 1, 1), dt.date(2010, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "mid timestamp, first date, last date")
    got = [r[0] for r in df.select(impute_midpoint("mid", "first", "last")).collect()]
    assert got == [dt.datetime(2010, 1, 2, 12), dt.datetime(2010, 1, 2), dt.datetime(2012, 5, 5), None,
                   dt.datetime(2011, 2, 3, 4, 5), dt.datetime(2010, 1, 1)]
    ts = spark.createDataFrame([(dt.datetime(2020, 1, 1, 0, 0, 0), dt.datetime(2020, 1, 1, 0, 0, 0, 3))], "a timestamp, b timestamp")
    assert ts.select(midpoint_time("a", "b")).first()[0] == dt.datetime(2020, 1, 1, 0, 0, 0, 1)


def test_ordinal_code(spark):
    levels = ["Low", "medium", "above average", "high"]
    df = spark.createDataFrame([(" LOW ",), ("High",), ("above Average",), ("unknown",), (None,), ("",)], "v string")
    assert [r[0] for r in df.select(ordinal_code("v", levels)).collect()] == [0, 3, 2, None, None, None]


def test_funding_type_totals_on_odd_rows(spark):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables")
    sql = st.FUNDING_TYPE_TOTALS_SQL.replace("HAVING count(*) >= 50", "HAVING count(*) >= 1")
    assert_same(st.funding_type_totals(spark, odd, minimum=1), odd, sql)
