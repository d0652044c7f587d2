"""Jobs over outside figures, games and cities: against SQL, and small made-up tables counted by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from metricloom.plans import cities, games, outside_figures as of
from tests.oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (of.campaign_roi, of.CAMPAIGN_ROI_SQL), (of.per_capita_rate, of.PER_CAPITA_RATE_SQL), (of.return_ratio, of.RETURN_RATIO_SQL),
    (of.panel_means, of.PANEL_MEANS_SQL), (games.rarity_profile, games.RARITY_PROFILE_SQL), (games.outcome_profile, games.OUTCOME_PROFILE_SQL),
    (cities.order_value_by_weekday, cities.ORDER_VALUE_BY_WEEKDAY_SQL), (cities.kind_mix_by_city, cities.KIND_MIX_BY_CITY_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.fixture()
def tables(spark, tmp_path):
    def write(**frames):
        for name, (rows, schema) in frames.items():
            spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


FIGURES = "figure_id long, kind string, name string, day date, amount decimal(18,2)"


def test_campaign_roi_by_hand(spark, tables):
    at = lambda day, hour=0: dt.datetime(2024, 1, day, hour)
    data = tables(
        visits=([(1, 7, at(2), " Ads "), (2, 7, at(1), "search"), (3, 8, at(3), ""), (4, 8, at(4), "ads")],
                "visit_id long, user_id long, started_at timestamp_ntz, channel string"),
        app_events=([(1, 7, at(9), "order", 100.0), (1, 7, at(9), "order", 100.0), (2, 7, at(10), " ORDER", None), (3, 8, at(9), "order", 5.0),
                     (4, None, at(9), "order", 1.0), (5, 7, at(9), "menu", 9.0)],
                    "event_id long, user_id long, event_time timestamp_ntz, event string, revenue double"),
        figures=([(1, "ad cost", "SEARCH ", dt.date(2024, 1, 31), Decimal(50)), (2, "ad cost", "search", dt.date(2024, 1, 1), Decimal(-10)),
                  (3, "ad cost", "tv", dt.date(2024, 2, 1), None), (4, "residents", "search", dt.date(2024, 1, 1), Decimal(9))], FIGURES))
    got = {(str(r.month), r.channel): tuple(r)[2:] for r in of.campaign_roi(spark, data).collect()}
    assert got == {("2024-01-01", "search"): (100.0, Decimal(40), 60.0, 1.5, 2.5), ("2024-01-01", None): (6.0, Decimal(0), 6.0, None, None),
                   ("2024-02-01", "tv"): (0.0, Decimal(0), 0.0, None, None)}


def test_campaign_totals(spark, sf001):
    rows = of.campaign_roi(spark, sf001).agg({"revenue": "sum", "cost": "sum"}).first()
    events = spark.read.parquet(f"{sf001}/app_events.parquet").filter("lower(trim(event)) = 'order'").dropDuplicates(["event_id"])
    assert rows["sum(revenue)"] == pytest.approx(events.agg({"revenue": "sum"}).first()[0])
    assert rows["sum(cost)"] == spark.read.parquet(f"{sf001}/figures.parquet").filter("kind = 'ad cost'").agg({"amount": "sum"}).first()[0]


def test_latest_residents_count(spark, tables):
    at = dt.datetime(2023, 5, 1)
    data = tables(
        shop_orders=([(i, b, at, s, Decimal(1), at) for i, b, s in [(1, 1, "paid"), (2, 1, "paid"), (3, 2, " Canceled"), (4, None, "paid")]],
                     "order_id long, buyer_id long, order_date timestamp_ntz, status string, total_amount decimal(18,2), updated_at timestamp_ntz"),
        accounts=([(1, "north"), (2, "south")], "user_id long, region string"),
        figures=([(1, "residents", "north", dt.date(2023, 1, 1), Decimal(1000)), (2, "residents", "north", dt.date(2023, 7, 1), Decimal(2000)),
                  (3, "residents", "north", dt.date(2023, 9, 1), None), (4, "residents", "west", dt.date(2022, 1, 1), None)], FIGURES))
    got = {(r.region, r.year): tuple(r)[2:] for r in of.per_capita_rate(spark, data).collect()}
    assert got == {("north", 2023): (2, Decimal(2000), 100.0), (None, 2023): (1, None, None), ("west", 2022): (0, None, None)}


def test_panel_finds_new_years(spark, tables):
    data = tables(agency_panel=([(1, " 10 ", "…", "x", "7"), (2, "20", "5", None, "9")],
                                "agency_id long, packages_2023 string, packages_2024 string, domestic_2024 string, other_2025 string"))
    got = {r.year: tuple(r)[1:] for r in of.panel_means(spark, data).collect()}
    assert got == {2023: (15.0, None, None, None), 2024: (2.5, None, None, None)}


def test_return_ratio_by_hand(spark, tables):
    start = lambda total, first, last, seed: (f"c{seed}", total, first, last, seed, *[0.0] * 6)
    data = tables(
        startups=([start("1,000", "2012-01-01", "2014-12-31", 4e6), start("1,000", "2012-01-01", "2014-12-31", 4e6), start(" - ", "2013-01-01", "2013-01-01", 9e6),
                   start("5", "2015-02-01", "2015-02-01", 1e6), start("5", None, "2015-02-01", 1e6)],
                  "name string, funding_total_usd string, first_funding_at string, last_funding_at string, " + ", ".join(f"`{c}` double" for c in of.AMOUNT_COLUMNS)),
        figures=([(1, "returned funding", "seed", dt.date(2013, 3, 1), Decimal(1)), (2, "returned funding", "seed", dt.date(2013, 4, 1), Decimal(1)),
                  (3, "returned funding", "seed", dt.date(2016, 4, 1), Decimal(3)), (4, "returned funding", "other", dt.date(2019, 4, 1), Decimal(3))], FIGURES))
    rows = of.return_ratio(spark, data).collect()
    assert len(rows) == 3 * 7
    assert {r.year: tuple(r)[2:] for r in rows if r.funding_type == "seed"} == {
        2013: (4e6, 2e6, 0.5), 2015: (1e6, None, None), 2016: (None, 3e6, None)}
    assert {r.year: tuple(r)[2:] for r in rows if r.funding_type == "grant"} == {2013: (0.0, 0.0, None), 2015: (0.0, None, None), 2016: (None, 0.0, None)}


def test_rare_achievements_by_hand(spark, tables):
    play = lambda user, game, names, platform="pc": (user, None, game, platform, names)
    rows = [play(u, "chess", ["win"] if u > 1 else ["win", "win", "queen", None]) for u in range(1, 22)]
    rows += [play(1, "chess", ["queen"]), play(1, "chess", ["win"], "phone"), play(None, "chess", ["king"]), play(30, "go", None)]
    data = tables(plays=(rows, "user_id long, genre string, game string, platform string, achievements array<string>"))
    got = {(r.level, r.value): tuple(r)[2:] for r in games.rarity_profile(spark, data).collect()}
    assert got == {("genre", None): (3, 1, 1 / 3, 23), ("game", "chess"): (3, 1, 1 / 3, 23), ("platform", "pc"): (2, 1, 0.5, 22), ("platform", "phone"): (1, 0, 0.0, 1)}


def test_outcomes_by_hand(spark, tables):
    play = lambda match, side, role, won, kills: (match, side, role, won, kills, 1.0, 1.0, 300, None)
    rows = [play(1, "dawn", "tank", True, 2), play(1, "dawn", "tank", True, 4), play(1, "dusk", None, False, 1), play(2, "dawn", "tank", False, 9), play(3, "dawn", "tank", None, 50)]
    data = tables(plays=(rows, "match_id long, side string, role string, won boolean, kills int, xp_per_min double, attack double, move_speed int, health_regen double"))
    got = {(r.level, r.value, r.outcome): (r.n, r.share, r.kills, r.health_regen) for r in games.outcome_profile(spark, data).collect()}
    assert got == {("side", "dawn", "won"): (1, 0.5, 3.0, None), ("side", "dawn", "lost"): (1, 0.5, 9.0, None), ("side", "dusk", "lost"): (1, 1.0, 1.0, None),
                   ("role", "tank", "won"): (2, 2 / 3, 3.0, None), ("role", "tank", "lost"): (1, 1 / 3, 9.0, None), ("role", None, "lost"): (1, 1.0, 1.0, None)}


def test_city_tables_by_hand(spark, tables):
    monday, tuesday = dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2)
    data = tables(
        partners=([("p1", "Aby", "cafe"), ("p2", "Aby", "bar"), ("p3", "Bo", "cafe")], "partner_id string, city_name string, kind string"),
        app_events=([(1, "order", monday, "p1", 10.0), (1, "order", monday, "p1", 10.0), (2, "Order ", tuesday, "p2", 1.0), (3, "order", tuesday, "p2", 1.0),
                     (4, "order", tuesday, "p2", None), (5, "order", tuesday, "gone", 90.0)],
                    "event_id long, event string, event_time timestamp_ntz, partner_id string, revenue double"))
    rows = {r.city_name: (r.monday, r.tuesday, r.sunday, r.all_days) for r in cities.order_value_by_weekday(spark, data).collect()}
    assert rows == {"Aby": (10.0, 1.0, None, 4.0), "Bo": (None, None, None, None)}
    mix = {(r.city_name, r.kind): tuple(r)[2:] for r in cities.kind_mix_by_city(spark, data).collect()}
    assert mix == {("Aby", "cafe"): (1, 0.5, 2 / 3, 1, 0.25, 0.25), ("Aby", "bar"): (1, 0.5, 1 / 3, 3, 0.75, 0.75),
                   ("Bo", "cafe"): (1, 1.0, 2 / 3, 0, None, 0.25), ("Bo", "bar"): (0, 0.0, 1 / 3, 0, None, 0.75)}
