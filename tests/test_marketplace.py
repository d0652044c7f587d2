"""Marketplace jobs against their SQL statements at sf0.01, plus edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from metricloom.plans import marketplace as m
from tests.oracle import assert_same

CASES = [
    (m.buyer_conversion, m.BUYER_CONVERSION_SQL),
    (m.average_order_value, m.AVERAGE_ORDER_VALUE_SQL),
    (m.items_per_order, m.ITEMS_PER_ORDER_SQL),
    (m.arpu_monthly, m.ARPU_MONTHLY_SQL),
    (m.arppu_monthly, m.ARPPU_MONTHLY_SQL),
    (m.monthly_payer_retention, m.MONTHLY_PAYER_RETENTION_SQL),
    (m.cohort_activation, m.COHORT_ACTIVATION_SQL),
    (m.cohort_ltv, m.COHORT_LTV_SQL),
    (m.time_to_first_order, m.TIME_TO_FIRST_ORDER_SQL),
    (m.cumulative_base, m.CUMULATIVE_BASE_SQL),
    (m.top_buyers_by_email, m.TOP_BUYERS_BY_EMAIL_SQL),
    (m.cancellations_by_category, m.CANCELLATIONS_BY_CATEGORY_SQL),
    (m.first_item_ranking, m.FIRST_ITEM_RANKING_SQL),
    (m.kpi_cards, m.KPI_CARDS_SQL),
    (m.mom_yoy, m.MOM_YOY_SQL),
    (m.repeat_buyers, m.REPEAT_BUYERS_SQL),
    (m.monthly_spend_running_total, m.MONTHLY_SPEND_RUNNING_TOTAL_SQL),
    (m.period_coverage, m.PERIOD_COVERAGE_SQL),
    (m.item_popularity, m.ITEM_POPULARITY_SQL),
    (m.bought_together, m.BOUGHT_TOGETHER_SQL),
    (m.price_dynamics, m.PRICE_DYNAMICS_SQL),
    (m.rating_bands, m.RATING_BANDS_SQL),
    (m.price_bins_by_edges, m.PRICE_BINS_BY_EDGES_SQL),
    (m.category_share_of_parent, m.CATEGORY_SHARE_OF_PARENT_SQL),
    (m.buyers_also_listeners, m.BUYERS_ALSO_LISTENERS_SQL),
    (m.user_order_mart, m.USER_ORDER_MART_SQL),
    (m.order_mart_frame, m.ORDER_MART_SQL),
    (m.load_catalog_report, m.LOAD_CATALOG_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_export_extract_written(spark, sf001, out_dir):
    rows = m.export_orders_extract(spark, sf001, out_dir=out_dir)
    assert_same(rows, sf001, m.EXPORT_ORDERS_EXTRACT_SQL)
    names = ["order_id", "buyer_id", "order_date", "status", "total_amount"]
    text = spark.read.option("sep", ";").csv(f"{out_dir}/orders_extract/*").toDF(*names)
    header = text.filter("order_id = 'order_id'").collect()
    assert [list(r) for r in header] == [names]
    text = text.filter("order_id <> 'order_id'")
    assert text.count() == rows.count()
    amounts = [r.total_amount for r in text.select("total_amount").limit(20).collect()]
    assert all(a is None or a.split(".")[1].__len__() == 2 for a in amounts)


def test_order_mart_written_once_per_line(spark, sf001, out_dir):
    mart = m.order_mart(spark, sf001, out_dir=out_dir)
    assert mart.count() == mart.select("order_id", "order_item_id").distinct().count()


def test_current_orders_one_row_per_order(spark, sf001):
    from metricloom.plans.common import current_orders
    cur = current_orders(spark, sf001)
    assert cur.count() == cur.select("order_id").distinct().count()
    statuses = {r.status for r in cur.select("status").distinct().collect()}
    assert statuses <= {"paid", "shipped", "canceled"}


def test_latest_version_picks_greatest(spark):
    from metricloom.operators.relational import latest_version
    df = spark.createDataFrame(
        [(1, "a", 1), (1, "b", 3), (1, "b", 3), (2, None, 5), (2, "x", 4)],
        "k int, v string, ts int")
    out = {r.k: (r.v, r.ts) for r in latest_version(df, "k", "ts", ["v"]).collect()}
    assert out == {1: ("b", 3), 2: (None, 5)}


def test_price_bins_edges_are_right_closed(spark, tmp_path):
    # Made-up products priced on and around the bin edges.
    df = spark.createDataFrame([(0.0,), (500.0,), (500.01,), (100000.0,), (100001.0,), (None,)],
                               "price double").withColumn("price", F.col("price").cast("decimal(18,2)"))
    d = str(tmp_path)
    df.write.parquet(f"{d}/products.parquet")
    got = {(r.lower, r.upper): r.products for r in m.price_bins_by_edges(spark, d).collect()}
    assert got[(0.0, 500.0)] == 1
    assert got[(500.0, 1000.0)] == 1
    assert got[(20000.0, 100000.0)] == 1
    assert got[(None, None)] == 3


def test_current_orders_hash_and_prune(spark, sf001):
    """Jobs that don't return the status text read only what they use and never sort the order versions."""
    from metricloom.plans import marketplace
    plan = marketplace.average_order_value(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
    assert "buyer_id" not in plan.split("ReadSchema")[1]


def test_bought_together_by_hand(spark, tmp_path):
    # Made-up order lines: 1 and 2 meet twice, once with a repeated line; 4 is always alone.
    lines = [(10, 1), (10, 2), (10, 2), (11, 1), (11, 2), (11, 3), (12, 1), (13, 4)]
    spark.createDataFrame(lines, "order_id long, product_id long").write.parquet(str(tmp_path / "order_lines.parquet"))
    found = {(r.product_id, r.place): tuple(r)[2:] for r in m.bought_together(spark, str(tmp_path)).collect()}
    assert found == {(1, 1): (2, 2, pytest.approx(2 / 3), pytest.approx(4 / 3)), (1, 2): (3, 1, pytest.approx(1 / 3), pytest.approx(4 / 3)),
                     (2, 1): (1, 2, 1.0, pytest.approx(4 / 3)), (2, 2): (3, 1, 0.5, 2.0),
                     (3, 1): (1, 1, 1.0, pytest.approx(4 / 3)), (3, 2): (2, 1, 1.0, 2.0)}
