"""Marts, tables kept current by deliveries, and imports of text files."""

from __future__ import annotations

import datetime as dt
import os
import zipfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader

from metricloom.plans import feeds, kpi_table, review_mart, startups
from metricloom.sources.files import read_latest_run
from tests.conftest import data_root
from tests.oracle import assert_same


def test_order_review_mart(spark, sf001, out_dir):
    mart = review_mart.order_review_mart(spark, sf001, out_dir)
    assert_same(mart, sf001, review_mart.ORDER_REVIEW_MART_SQL)
    total = mart.filter("order_row = 1").agg(F.sum("total_amount")).first()[0]
    assert total == review_mart.current_orders(spark, sf001).agg(F.sum("total_amount")).first()[0]
    shown = mart.filter("review_id IS NOT NULL")
    assert shown.filter("review_row = 1").count() == shown.select("review_id").distinct().count() > 0


def test_order_review_mart_by_hand(spark, tmp_path):
    at = lambda d: dt.datetime(2024, 1, d)
    frames = {
        "shop_orders": ([(1, 5, at(1), "paid", Decimal(9), at(1)), (1, 5, at(1), " Shipped", Decimal(9), at(2)), (2, 5, at(3), "paid", Decimal(4), at(3)), (3, 6, at(3), "paid", Decimal(1), at(3))],
                        "order_id long, buyer_id long, order_date timestamp_ntz, status string, total_amount decimal(18,2), updated_at timestamp_ntz"),
        "order_lines": ([(10, 1, 7, 2, Decimal(1)), (11, 1, 7, None, Decimal(1)), (12, 2, 7, 3, Decimal(1)), (13, 1, 8, 1, Decimal(1))],
                        "order_item_id long, order_id long, product_id long, quantity int, price_at_order_time decimal(18,2)"),
        "products": ([(7, "mug", 1, 3)], "product_id long, title string, seller_id long, category_id long"),
        "categories": ([(3, "home")], "category_id long, name string"),
        "reviews": ([(1, 5, 7, 1.0, at(4)), (2, 5, 7, 4.0, at(5)), (3, 6, 7, 2.0, at(5))], "review_id long, user_id long, product_id long, rating double, review_date timestamp_ntz"),
    }
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {(r.order_id, r.order_item_id): (r.status, r.review_id, r.order_row, r.review_row, r.items_per_order, r.product_rating)
           for r in review_mart.order_review_frame(spark, str(tmp_path)).collect()}
    assert got == {(1, 10): ("shipped", 2, 1, 1, 3, 4.0), (1, 11): ("shipped", 2, 2, 2, 3, 4.0), (1, 13): ("shipped", None, 3, None, 3, None),
                   (2, 12): ("paid", 2, 1, 3, 3, 4.0), (3, None): ("paid", None, 1, None, None, None)}


def test_order_review_mart_on_odd_rows(spark, tmp_path):
    # Made-up rows: a review id that two buyers share, lines that come twice, and missing buyers, products, quantities and ratings.
    at = lambda d: dt.datetime(2024, 1, d)
    orders = [(n, [5, 6, 7, None][n % 4], at(1 + n), [" Paid", None][n % 2], Decimal(n), at(2 + n)) for n in range(12)]
    lines = [(n // 2, n // 2 % 10, [7, 8, None][n // 2 % 3], [2, None][n // 2 % 2], Decimal(1)) for n in range(48)] + [(99, None, 7, 1, Decimal(1))]
    frames = {
        "shop_orders": (orders + orders[:5], "order_id long, buyer_id long, order_date timestamp_ntz, status string, total_amount decimal(18,2), updated_at timestamp_ntz"),
        "order_lines": (lines, "order_item_id long, order_id long, product_id long, quantity int, price_at_order_time decimal(18,2)"),
        "products": ([(7, "mug", 1, 3), (9, "cup", 1, None)], "product_id long, title string, seller_id long, category_id long"),
        "categories": ([(3, "home")], "category_id long, name string"),
        "reviews": ([(1, 5, 7, 1.0, at(4)), (1, 6, 7, 4.0, at(5)), (2, 6, 8, None, at(5)), (3, None, 7, 2.0, at(5)), (4, 7, None, 2.0, at(5))],
                    "review_id long, user_id long, product_id long, rating double, review_date timestamp_ntz"),
    }
    for name, (rows, schema) in frames.items():
        pq.write_table(spark.createDataFrame(rows, schema).toArrow(), tmp_path / f"{name}.parquet")
    assert_same(review_mart.order_review_frame(spark, str(tmp_path)), str(tmp_path), review_mart.ORDER_REVIEW_MART_SQL)


def test_lines_are_numbered_on_their_way_to_the_order(spark, sf001):
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(broadcast, "-1")  # as with tables too large to copy to each task
    try:
        plan = review_mart.order_review_frame(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(broadcast)
    # Orders and lines move by order for the mart and for the mean ratings, and not once more to number them.
    assert plan.count("Exchange hashpartitioning(order_id") == 4


def test_daily_kpis_match_the_whole_log(spark, sf0001, out_dir):
    assert_same(kpi_table.daily_kpi_refresh(spark, sf0001, out_dir), sf0001, kpi_table.DAILY_KPI_REFRESH_SQL)


def test_late_and_repeated_deliveries(spark, out_dir):
    at = lambda d, h=0: dt.datetime(2024, 1, d, h)
    schema = "event_id long, user_id long, event_time timestamp_ntz, event string, revenue double"
    first = spark.createDataFrame([(1, 1, at(1), "order", 5.0), (2, 1, at(1), "menu", None), (3, 2, at(2), "menu", None), (4, None, at(5), "menu", None)], schema)
    late = spark.createDataFrame([(1, 1, at(1), " Order", 5.0), (5, 3, at(1), "order", None), (6, 3, at(1, 5), "order", 2.5), (7, 3, at(3), "menu", None)], schema)
    rows = lambda: {r.day.day: tuple(r)[1:] for r in kpi_table.read_daily_kpis(spark, out_dir).collect()}
    files = lambda: {f: os.stat(f).st_mtime_ns for top, _, names in os.walk(out_dir) for f in [os.path.join(top, n) for n in names]}
    assert [d.day for d in kpi_table.take_delivery(spark, first, out_dir)] == [1, 2]
    assert rows() == {1: (1, 1, 1, 5.0), 2: (1, 0, 0, 0.0)}
    before = files()
    assert [d.day for d in kpi_table.take_delivery(spark, late, out_dir)] == [1, 3]
    want = {1: (2, 3, 2, 7.5), 2: (1, 0, 0, 0.0), 3: (1, 0, 0, 0.0)}
    assert rows() == want and before.items() <= files().items()
    kpi_table.take_delivery(spark, first, out_dir)
    kpi_table.take_delivery(spark, late, out_dir)
    assert rows() == want
    assert kpi_table.take_delivery(spark, late.limit(0), out_dir) == []


def test_a_delivery_reads_parts_once(spark, out_dir, monkeypatch):
    read, paths = DataFrameReader.parquet, []
    monkeypatch.setattr(DataFrameReader, "parquet", lambda self, *a, **b: paths.extend(a) or read(self, *a, **b))
    events = spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 1), "order", 5.0), (2, 1, None, "menu", None)],
                                   "event_id long, user_id long, event_time timestamp_ntz, event string, revenue double")
    assert kpi_table.take_delivery(spark, events, out_dir) == [dt.date(2024, 1, 1)]
    assert len(paths) == 1


def test_daily_figures_count_each_user_once_without_copying_rows(spark, monkeypatch):
    monkeypatch.setattr(kpi_table, "add_delivery", lambda spark, parts, figures, table: figures(parts))
    at = dt.datetime(2024, 1, 1)
    events = spark.createDataFrame([(1, 1, at, "order", 5.0), (2, 1, at, " ORDER", 0.5), (3, 1, at, "menu", 9.0), (4, 2, at, "order", None), (5, 3, at, "menu", None),
                                    (None, 4, at, "order", 1.0), (6, None, at, "order", 1.0), (7, 5, at, " ", 1.0), (8, 5, at + dt.timedelta(1), "menu", 1.0)],
                                   "event_id long, user_id long, event_time timestamp_ntz, event string, revenue double")
    figures = kpi_table.take_delivery(spark, events, "")
    assert {r.event_day.day: tuple(r)[1:] for r in figures.collect()} == {1: (4, 3, 2, 6.5), 2: (1, 0, 0, 0.0)}
    assert "Expand" not in figures._jdf.queryExecution().executedPlan().toString()


def test_startup_analysis_table(spark, out_dir):
    data = os.path.join(data_root(), "sf0.1")
    got = startups.startup_analysis_table(spark, data, out_dir)
    assert_same(got, data, startups.STARTUP_ANALYSIS_TABLE_SQL)
    report = read_latest_run(spark, out_dir, "startup_analysis_row_loss").collect()
    by_step = {r.step: r for r in report}
    assert by_step["exact_repeats"].rows_before - sum(r.rows_removed for r in report) == got.count() > 0
    assert all(r.rows_before - r.rows_removed == r.rows_after for r in report) and by_step["market_outlier"].rows_removed > 0


def test_text_feed(spark, tmp_path, out_dir):
    # Made-up deliveries with deliberately damaged records.
    good = ['1;"a ""quoted""; text\nover lines";2.5;2024-01-02 03:04:05.000006', '2;"";;', '3;;-1e3;2024-01-01 00:00:00', '4;"  blank  ";NaN;2024-01-01 00:00:00']
    bad = ['5x;"t";1;2024-01-01 00:00:00', '6;"t";1', '7;"t";1.5d;2024-01-01 00:00:00', '8;"t";1;yesterday', '9;"t";1;2024-01-01 00:00:00;more']
    (tmp_path / "a.csv").write_text("\n".join([" The ID ;Some  Text;VALUE;at", *good[:2], *bad[:2]]) + "\n")
    (tmp_path / "b.csv").write_text("\n".join([" The ID ;Some  Text;VALUE;at", *bad[2:], *good[2:]]) + "\n")
    schema = "the_id bigint, some_text string, value double, at timestamp_ntz"
    rows, quarantine = feeds.import_text_feed(spark, str(tmp_path), schema, "feed", out_dir)
    got = {r.the_id: tuple(r)[1:] for r in rows.collect()}
    assert str(got.pop(4)) == str(("  blank  ", float("nan"), dt.datetime(2024, 1, 1)))
    assert got == {1: ('a "quoted"; text\nover lines', 2.5, dt.datetime(2024, 1, 2, 3, 4, 5, 6)), 2: ("", None, None), 3: (None, -1000.0, dt.datetime(2024, 1, 1))}
    found = quarantine.collect()
    assert sorted(r.file for r in found) == ["a.csv"] * 2 + ["b.csv"] * 3
    assert sorted(r.damage for r in found) == ["at is not a timestamp_ntz", "the_id is not a bigint", "value is not a double"] + ["wrong number of fields"] * 2
    assert all(r.record for r in found)
    with pytest.raises(ValueError, match="no column absent"):
        feeds.read_text_feed(spark, str(tmp_path), "absent int")


def test_archives(spark, tmp_path, out_dir):
    # Made-up exports: one archive comes twice, one is cut short, one record has a field too few.
    def pack(name, lines, cut=None):
        with zipfile.ZipFile(tmp_path / name, "w") as archive:
            archive.writestr("products.csv", "\n".join(["Product ID;Title;Seller ID;Category ID;Description;Price;Stock Quantity", *lines]) + "\n")
        if cut:
            (tmp_path / name).write_bytes((tmp_path / name).read_bytes()[:cut])
    pack("a.zip", ['1;"";5;;" two\nlines; ""x"" ";-3.50;4', "2;b;5;6;;;0"])
    pack("b.zip", ['1;"";5;;" two\nlines; ""x"" ";-3.50;4', "3;b;5"])
    pack("c.zip", ["9;b;5;6;;1.00;0"], cut=100)
    got = {r.product_id: tuple(r)[1:] for r in feeds.import_catalogue(spark, str(tmp_path), out_dir).collect()}
    assert got == {1: (5, None, "", ' two\nlines; "x" ', Decimal(0), 4), 2: (5, 6, "b", None, None, 0)}
    aside = read_latest_run(spark, out_dir, "catalogue_import").filter("damaged = 'true'").collect()
    assert {(r.file, r.damage) for r in aside} == {("b.zip", "wrong number of fields"), ("c.zip", "archive can't be read to its end")}
    assert tuple(read_latest_run(spark, out_dir, "catalogue_import_report").first()) == (2, 1, 2)
