"""App-event jobs against their SQL statements at sf0.01, plus ingest and approximation checks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from metricloom.plans import delivery as d
from tests.conftest import data_root
from tests.oracle import assert_same, duckdb_result

CASES = [
    (d.daily_active_users, d.DAILY_ACTIVE_USERS_SQL),
    (d.chain_share_by_kind, d.CHAIN_SHARE_BY_KIND_SQL),
    (d.top_chains, d.TOP_CHAINS_SQL),
    (d.order_value_spread, d.ORDER_VALUE_SPREAD_SQL),
    (d.monthly_active_users, d.MONTHLY_ACTIVE_USERS_SQL),
    (d.daily_goal_conversion, d.DAILY_GOAL_CONVERSION_SQL),
    (d.event_value_counts, d.EVENT_VALUE_COUNTS_SQL),
    (d.daily_funnel, d.DAILY_FUNNEL_SQL),
    (d.retention_n_day, d.RETENTION_N_DAY_SQL),
    (d.retention_by_cohort_month, d.RETENTION_BY_COHORT_MONTH_SQL),
    (d.retention_fixed_day, d.RETENTION_FIXED_DAY_SQL),
    (d.partner_revenue_top, d.PARTNER_REVENUE_TOP_SQL),
    (d.top_dishes_of_top_partners, d.TOP_DISHES_OF_TOP_PARTNERS_SQL),
    (d.monthly_delivery_aov, d.MONTHLY_DELIVERY_AOV_SQL),
    (d.period_compare, d.PERIOD_COMPARE_SQL),
    (d.session_metrics, d.SESSION_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_ingest_is_rerunnable(spark, sf001, out_dir):
    first = d.ingest_app_events(spark, sf001, out_dir=out_dir)
    assert_same(first, sf001, d.INGEST_APP_EVENTS_SQL)
    second = d.ingest_app_events(spark, sf001, out_dir=out_dir)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    from metricloom.sources.files import read_latest_run
    rejected = read_latest_run(spark, out_dir, "app_events_rejected")
    assert rejected.filter(F.col("reject_reason").isNull()).count() == 0
    assert rejected.select("event_id").distinct().count() == rejected.count()


def test_approx_daily_users_within_error(spark, sf001):
    got = {(r.day, r.platform): r.users for r in d.approx_daily_users(spark, sf001).collect()}
    exact = duckdb_result(sf001, """SELECT event_time::DATE AS day, platform, count(DISTINCT user_id) AS users
                                     FROM app_events WHERE user_id IS NOT NULL GROUP BY 1, 2""")
    assert len(got) == len(exact)
    for r in exact.itertuples():
        key = (r.day.date(), None if r.platform is None or r.platform != r.platform else r.platform)
        assert abs(got[key] - r.users) <= 0.05 * r.users


def test_one_sample_ttest_p_values(spark, sf001):
    out = d.ttest_one_sample(spark, sf001).collect()
    assert out
    for r in out:
        if r.n >= 2 and r.t is not None:
            assert 0.0 <= r.p_value <= 1.0


def test_sessionize_splits_on_gap(spark):
    from metricloom.operators.sessions import sessionize
    # Made-up events: user 1 splits after 45 minutes, keeps one session across an hour
    # bucket (25-minute gap), then splits after 31 minutes; user 2 crosses midnight.
    rows = [(1, 1, "2024-01-01 10:00:00"), (2, 1, "2024-01-01 10:45:00"), (3, 1, "2024-01-01 11:10:00"),
            (4, 1, "2024-01-01 11:41:01"), (5, 2, "2024-01-01 23:50:00"), (6, 2, "2024-01-02 00:10:00")]
    df = spark.createDataFrame(rows, "event_id long, user_id long, t string").withColumn(
        "t", F.to_timestamp_ntz("t"))
    got = {r.event_id: r.session_no for r in sessionize(df, "user_id", "t", 1800, tie_break="event_id").collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 3, 5: 1, 6: 1}


def test_sessionize_matches_brute_force_with_small_buckets(spark):
    import datetime as dt
    import random

    from metricloom.operators.sessions import sessionize
    # Made-up events: one heavy user and a few light ones, equal times and gaps on
    # both sides of the limit, over buckets far smaller than a session.
    rng = random.Random(7)
    base = dt.datetime(2024, 3, 1)
    rows, eid = [], 0
    for user, n in [(1, 400), (2, 30), (3, 5), (4, 1)]:
        t = base
        for _ in range(n):
            t += dt.timedelta(seconds=rng.choice([0, 5, 59, 60, 61, 120, 300, 301, 900]))
            eid += 1
            rows.append((eid, user, t))
    df = spark.createDataFrame(rows, "event_id long, user_id long, t timestamp_ntz")
    got = {r.event_id: (r.session_no, r.is_session_start)
           for r in sessionize(df, "user_id", "t", 300, bucket_seconds=60, tie_break="event_id").collect()}
    want, last = {}, {}
    for e, u, t in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        prev = last.get(u)
        start = prev is None or (t - prev[0]).total_seconds() > 300
        no = (prev[1] if prev else 0) + (1 if start else 0)
        want[e] = (no, start)
        last[u] = (t, no)
    assert got == want


def test_chain_share_by_kind_on_odd_rows(spark):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables")
    got = d.chain_share_by_kind(spark, odd)
    assert_same(got, odd, d.CHAIN_SHARE_BY_KIND_SQL)
    assert got.agg(F.sum("venues")).first()[0] == spark.read.parquet(os.path.join(odd, "partners.parquet")).count()


def test_top_chains_on_odd_rows(spark):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables")
    got = d.top_chains(spark, odd)
    assert_same(got, odd, d.TOP_CHAINS_SQL)
    assert [r.rank for r in got.orderBy("rank").collect()] == list(range(1, got.count() + 1))


def test_order_value_spread_on_odd_rows(spark):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables")
    assert_same(d.order_value_spread(spark, odd), odd, d.ORDER_VALUE_SPREAD_SQL)


def test_sessions_gathered_by_bucket(spark):
    import datetime as dt
    import random

    from metricloom.operators.sessions import sessionize
    # Made-up events, some of them without a user or a time.
    rng = random.Random(3)
    base = dt.datetime(2024, 3, 1)
    rows = [(n, rng.choice([None, 1, 1, 1, 2, 3]), rng.choice([None, *[base + dt.timedelta(minutes=rng.randrange(6000))] * 20])) for n in range(800)]
    df = spark.createDataFrame(rows, "event_id long, user_id long, t timestamp_ntz")
    for gap in (0, 60, 1800, 7200):
        events = sessionize(df, "user_id", "t", gap, tie_break="event_id")
        buckets = sessionize(df, "user_id", "t", gap, gather=[F.count("event_id").alias("n")])
        assert events.count() == sum(u is not None and t is not None for _, u, t in rows)
        assert events.filter("is_session_start").count() == events.select("user_id", "session_no").distinct().count()
        of_events = events.groupBy("user_id", "session_no").agg(F.min("t"), F.max("t"), F.count("t"))
        of_buckets = buckets.groupBy("user_id", "session_no").agg(F.min("first_time"), F.max("last_time"), F.sum("n"))
        assert sorted(of_events.collect()) == sorted(of_buckets.collect())


def test_session_metrics_reads_the_log_once(spark, sf0001):
    plan = d.session_metrics(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan
    # The copies of an event, the buckets, the users, the platforms and the share of all sessions.
    assert plan.count("Exchange") == 5
