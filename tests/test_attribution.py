"""Order attribution, conversion drops and persons: against SQL, and small made-up tables counted by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from metricloom.plans import attribution, persons
from metricloom.sources.files import read_latest_run
from tests.oracle import assert_same

EVENTS = "event_id long, user_id long, event_time timestamp_ntz, event string, revenue double"


@pytest.mark.parametrize("job, sql", [
    (attribution.order_attribution, attribution.ORDER_ATTRIBUTION_SQL), (attribution.conversion_drops, attribution.CONVERSION_DROPS_SQL),
    (persons.person_accounts, persons.PERSON_ACCOUNTS_SQL)], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_orders_go_to_the_latest_visit(spark, tmp_path, out_dir):
    at = lambda day, hour=0, second=0: dt.datetime(2024, 1, day, hour, 0, second)
    orders = [(1, 7, at(5, 10), "order", 1.0), (1, 7, at(5, 10), "order", 1.0), (2, 7, at(9), " Order", None), (3, 7, at(1), "order", 2.0),
              (4, None, at(9), "order", 3.0), (5, 8, at(9), "order", 4.0), (6, 7, at(5, 9, 59), "order", 1.0), (7, 7, at(9), "menu", None)]
    visits = [(10, 7, at(5, 9), " ADS", "pc"), (11, 7, at(5, 10), None, "phone"), (12, 7, at(5, 10), "", "pad"), (13, 7, at(10), "ads", "pc"), (14, None, at(1), "ads", "pc")]
    spark.createDataFrame(orders, EVENTS).write.parquet(str(tmp_path / "app_events.parquet"))
    spark.createDataFrame(visits, "visit_id long, user_id long, started_at timestamp_ntz, channel string, device string").write.parquet(str(tmp_path / "visits.parquet"))
    got = {r.event_id: tuple(r)[4:] for r in attribution.order_attribution(spark, str(tmp_path), out_dir).collect()}
    assert got == {1: (12, None, "pad", 0, 1), 2: (12, None, "pad", 5160, 2), 3: (None,) * 5, 4: (None,) * 5, 5: (None,) * 5, 6: (10, "ads", "pc", 0, 1)}
    report = {(r.channel, r.device): tuple(r)[2:] for r in read_latest_run(spark, out_dir, "visit_conversion").collect()}
    assert report == {("ads", "pc"): (3, 1, 1), (None, "phone"): (1, 0, 0), (None, "pad"): (1, 1, 2)}


def test_a_fall_in_conversion_is_found_where_it_lies(spark, tmp_path):
    rows = []
    for day in range(1, 11):
        for user in range(200):
            bought = user % 4 == 0 and not (day == 10 and user % 2 == 0 and user % 8 == 0)
            rows.append((user, dt.datetime(2024, 1, day), "order" if bought else "menu", "ios" if user % 8 == 0 else "web", "1", None))
    df = spark.createDataFrame(rows, "user_id long, event_time timestamp_ntz, event string, platform string, app_version string, city_id int")
    df.withColumn("event_id", F.monotonically_increasing_id()).write.parquet(str(tmp_path / "app_events.parquet"))
    got = {(r.level, r.value, r.day.day): r for r in attribution.conversion_drops(spark, str(tmp_path)).collect()}
    assert {k for k, r in got.items() if r.is_drop} == {(level, value, 10) for level, value in [("all", "all"), ("app_version", "1"), ("city", None)]}
    assert got["platform", "ios", 10].expected == 1.0 and got["platform", "ios", 10].z is None
    last = got["all", "all", 10]
    assert (last.users, last.buyers, last.expected) == (200, 25, 0.25) and last.z == pytest.approx(-0.125 / (0.25 * 0.75 / 200) ** 0.5)
    assert got["all", "all", 1].expected is None


def test_more_events_make_more_tasks(spark, tmp_path, monkeypatch, capsys):
    rows = [(i, i % 50, dt.datetime(2024, 1, 1 + i % 9), "order" if i % 7 == 0 else "menu", "web", "1", None) for i in range(2000)]
    spark.createDataFrame(rows, "event_id long, user_id long, event_time timestamp_ntz, event string, platform string, app_version string, city_id int").write.parquet(
        str(tmp_path / "app_events.parquet"))
    whole = attribution.conversion_drops(spark, str(tmp_path)).collect()
    monkeypatch.setattr(attribution, "TASK_ROWS", 100)
    many = attribution.conversion_drops(spark, str(tmp_path))
    many.explain()
    assert ", 20), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert {tuple(r) for r in many.collect()} == {tuple(r) for r in whole}


def test_persons_are_chains_of_accounts(spark, tmp_path):
    # Made-up accounts.
    rows = [(5, " A@x.example", "+1 (23)"), (3, "b@x.example", "123"), (9, "B@X.example ", None), (4, " ", "ext."), (6, None, "---"), (7, "123", None)]
    spark.createDataFrame(rows, "user_id long, email string, phone string").write.parquet(str(tmp_path / "accounts.parquet"))
    got = {r.user_id: tuple(r)[1:] for r in persons.person_accounts(spark, str(tmp_path)).collect()}
    assert got == {5: (3, 3), 3: (3, 3), 9: (3, 3), 4: (4, 1), 6: (6, 1), 7: (7, 1)}
