"""Reports at the edges of the data, and where intermediate files may go."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from metricloom.plans import delivery, marketplace
from metricloom.session import ensure_checkpoint_dir


def test_orders_before_the_first_registration_have_no_arpu(spark, out_dir):
    spark.sql("SELECT 1L AS user_id, TIMESTAMP_NTZ'2024-02-10 00:00:00' AS registration_date").write.parquet(f"{out_dir}/accounts.parquet")
    spark.sql("""SELECT id AS order_id, 1L AS buyer_id, order_date, 'paid' AS status, CAST(50 AS DECIMAL(18,2)) AS total_amount, order_date AS updated_at
                 FROM VALUES (1L, TIMESTAMP_NTZ'2024-01-05 00:00:00'), (2L, TIMESTAMP_NTZ'2024-02-20 00:00:00') AS t(id, order_date)
              """).write.parquet(f"{out_dir}/shop_orders.parquet")
    assert [r.arpu for r in marketplace.arpu_monthly(spark, out_dir).orderBy("month").collect()] == [None, 50.0]


def test_no_later_days_when_the_data_ends_before_day0(spark, sf0001):
    assert delivery.retention_fixed_day(spark, sf0001, day0="2031-01-01").count() == 0


def test_cluster_needs_a_shared_checkpoint_folder():
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda *_: None),
                              sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None))
    with pytest.raises(RuntimeError):
        ensure_checkpoint_dir(session)
