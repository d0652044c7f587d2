"""Current-orders upsert: SQL result, batch-split independence and harmless reruns."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from metricloom.plans import order_state as os_
from metricloom.sources.tables import read_table
from tests.oracle import assert_same


def test_matches_sql(spark, sf001, out_dir):
    assert_same(os_.current_orders_upsert(spark, sf001, out_dir=out_dir), sf001, os_.CURRENT_ORDERS_UPSERT_SQL)


def test_batches_in_any_order_and_reruns(spark, sf001):
    raw = read_table(spark, sf001, "shop_orders")
    whole_root = tempfile.mkdtemp(prefix="orders-whole-")
    whole = os_.current_view(os_.upsert_batch(spark, raw, whole_root))
    split_root = tempfile.mkdtemp(prefix="orders-split-")
    parts = [raw.filter(F.pmod(F.xxhash64("order_id", "updated_at"), F.lit(3)) == i) for i in (2, 0, 1)]
    state = None
    for i, part in enumerate(parts):
        state = os_.upsert_batch(spark, part, split_root)
        if i == 1:
            state = os_.upsert_batch(spark, part, split_root)
    split = os_.current_view(state)
    assert whole.exceptAll(split).count() == 0 and split.exceptAll(whole).count() == 0
    again = os_.current_view(os_.upsert_batch(spark, parts[0], split_root))
    assert again.exceptAll(split).count() == 0 and split.exceptAll(again).count() == 0


def test_each_export_folder_keeps_its_own_table(spark, sf001, sf0001, out_dir):
    import os

    from tests.conftest import data_root
    odd = os.path.join(data_root(), "odd")
    folders = [sf001, odd, sf0001] if os.path.isdir(odd) else [sf001, sf0001]
    for folder in folders + folders[:1]:
        got = os_.current_orders_upsert(spark, folder, out_dir=out_dir)
        assert_same(got, folder, os_.CURRENT_ORDERS_UPSERT_SQL)
    assert os_.table_name_for(sf001) == os_.table_name_for(sf001 + "/")
    assert os_.table_name_for(sf001) != os_.table_name_for(sf0001)


def test_table_name_of_uri_and_relative_folder():
    import os
    # Made-up storage locations.
    uri = os_.table_name_for("s3a://warehouse/exports/shop")
    assert uri == os_.table_name_for("s3a://warehouse/exports/shop/") and uri.startswith("current_orders/source=")
    assert os_.table_name_for("exports") == os_.table_name_for(os.path.abspath("exports"))


def test_small_batches_leave_other_buckets_alone(spark, sf0001, out_dir):
    from metricloom.sources.files import newest_partitions
    raw = read_table(spark, sf0001, "shop_orders")
    os_.upsert_batch(spark, raw, out_dir)
    before = newest_partitions(spark, out_dir, os_.TABLE_NAME, "bucket")
    one = raw.filter(F.col("order_id") == raw.agg(F.min("order_id")).first()[0])
    os_.upsert_batch(spark, one, out_dir)
    after = newest_partitions(spark, out_dir, os_.TABLE_NAME, "bucket")
    assert len(before) == len(after) > 10 and sum(before[b] != after[b] for b in before) == 1


def test_history_with_late_versions(spark, out_dir):
    import datetime as dt
    from decimal import Decimal
    at = lambda d: dt.datetime(2024, 1, d)
    frame = lambda rows: spark.createDataFrame([(1, at(d), s, Decimal(a)) for d, s, a in rows], "order_id long, updated_at timestamp_ntz, status string, total_amount decimal(18,2)")
    periods = lambda t: [(r.valid_from.day, r.valid_to and r.valid_to.day, r.status, int(r.total_amount), len(r.version_times)) for r in t.orderBy("valid_from").collect()]
    assert periods(os_.add_to_history(spark, frame([(2, " Paid", 5), (6, "paid", 5), (8, "shipped", 5)]), out_dir)) == [(2, 8, "paid", 5, 2), (8, None, "shipped", 5, 1)]
    late = frame([(4, "paid", 7), (1, "paid", 5), (8, "shipped", 5)])
    want = [(1, 4, "paid", 5, 2), (4, 6, "paid", 7, 1), (6, 8, "paid", 5, 1), (8, None, "shipped", 5, 1)]
    assert periods(os_.add_to_history(spark, late, out_dir)) == want
    assert periods(os_.add_to_history(spark, late, out_dir)) == want


def test_history_matches_sql(spark, sf001, out_dir):
    assert_same(os_.order_history(spark, sf001, out_dir), sf001, os_.ORDER_HISTORY_SQL)
