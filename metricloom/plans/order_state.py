"""Keyed current-orders table maintained by merging batches of order versions.

The export ``shop_orders`` holds one row per status change of an order (a
version, identified by ``order_id`` and ``updated_at``), delivered unordered
and sometimes twice. The current-orders table keeps one row per order.

Every column of the table is a mergeable summary of the versions seen so far:
the latest version (``max_by`` on ``updated_at``), the latest version that
names a buyer, the first ``updated_at`` and the set of distinct version times.
Merging a batch is one union of the table with the summarised batch and one
grouped re-summary by ``order_id``, so:

* the result does not depend on how the export is split into batches or in
  which order they arrive;
* merging the same batch twice changes nothing (a rerun is harmless);
* each merge writes new files for the buckets of orders that the batch touches and
  leaves all others alone, so a small batch stays cheap and a merge stopped
  part-way leaves the previous table intact.

The job over a whole export keeps one table per source folder (its name
carries a digest of the folder's absolute path), so merging one export never
mixes in the orders of another export written under the same output root.

The set of version times per order is bounded by the order's status changes
(a handful), so carrying it in the state stays small.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.functions.text import lower_trim
from metricloom.operators.buckets import merge_into_buckets
from metricloom.session import output_root
from metricloom.sources.tables import read_table

TABLE_NAME = "current_orders"
OUTPUT_COLUMNS = ["order_id", "buyer_id", "order_date", "status", "total_amount", "updated_at", "first_seen",
                  "versions"]

STATE_SCHEMA = ("order_id bigint, cur struct<buyer_id:bigint,order_date:timestamp_ntz,status:string,"
                "total_amount:decimal(18,2),updated_at:timestamp_ntz>, "
                "buyer struct<updated_at:timestamp_ntz,buyer_id:bigint>, first_seen timestamp_ntz, "
                "version_times array<timestamp_ntz>")


def summarise_versions(versions: DataFrame) -> DataFrame:
    """Order versions (raw export rows) reduced to one state row per order."""
    v = versions.select("order_id", "buyer_id", "order_date", lower_trim("status").alias("status"),
                        F.col("total_amount").cast("decimal(18,2)").alias("total_amount"), "updated_at")
    cur = F.struct("buyer_id", "order_date", "status", "total_amount", "updated_at")
    buyer = F.when(F.col("buyer_id").isNotNull(), F.struct("updated_at", "buyer_id"))
    return v.groupBy("order_id").agg(
        F.max_by(cur, F.col("updated_at")).alias("cur"), F.max(buyer).alias("buyer"),
        F.min("updated_at").alias("first_seen"), F.array_sort(F.collect_set("updated_at")).alias("version_times"))


def merge_states(state: DataFrame, batch_state: DataFrame) -> DataFrame:
    """Merge two state tables keyed by ``order_id`` (associative, commutative and idempotent)."""
    both = state.unionByName(batch_state)
    return both.groupBy("order_id").agg(
        F.max_by("cur", F.col("cur.updated_at")).alias("cur"), F.max("buyer").alias("buyer"),
        F.min("first_seen").alias("first_seen"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("version_times")))).alias("version_times"))


def current_view(state: DataFrame) -> DataFrame:
    """The current-orders table as users read it."""
    return state.select(
        "order_id", F.coalesce(F.col("cur.buyer_id"), F.col("buyer.buyer_id")).alias("buyer_id"),
        F.col("cur.order_date").alias("order_date"), F.col("cur.status").alias("status"),
        F.col("cur.total_amount").alias("total_amount"), F.col("cur.updated_at").alias("updated_at"),
        "first_seen", F.size("version_times").cast("int").alias("versions"))


def table_name_for(source: str) -> str:
    """Name of the current-orders table fed from the export folder ``source`` (a path or a URI)."""
    where = source if "://" in source else os.path.abspath(source)
    digest = hashlib.sha1(where.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{TABLE_NAME}/source={digest}"


def upsert_batch(spark: SparkSession, batch: DataFrame, root: str, name: str = TABLE_NAME) -> DataFrame:
    """Merge one batch of order versions into the table ``name`` under ``root``; return the new state."""
    return merge_into_buckets(spark, batch, "order_id", root, name, STATE_SCHEMA,
                              lambda state, versions: merge_states(state, summarise_versions(versions)))


def current_orders_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the whole order-version export into its current-orders table and return the table.

    Running it again on the same folder merges into the same table and changes
    nothing; another export folder gets a table of its own.
    """
    root = output_root(spark, out_dir)
    state = upsert_batch(spark, read_table(spark, data_dir, "shop_orders"), root, table_name_for(data_dir))
    return current_view(state)


CURRENT_ORDERS_UPSERT_SQL = """
WITH v AS (SELECT DISTINCT order_id, buyer_id, order_date, nullif(lower(trim(status)), '') AS status,
                  total_amount::DECIMAL(18,2) AS total_amount, updated_at FROM shop_orders),
cur AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
b AS (SELECT order_id, buyer_id AS fb FROM v WHERE buyer_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
agg AS (SELECT order_id, min(updated_at) AS first_seen, count(DISTINCT updated_at)::INTEGER AS versions FROM v GROUP BY 1)
SELECT cur.order_id, coalesce(cur.buyer_id, b.fb) AS buyer_id, cur.order_date, cur.status, cur.total_amount,
       cur.updated_at, agg.first_seen, agg.versions
FROM cur JOIN agg USING (order_id) LEFT JOIN b USING (order_id)
"""


HISTORY_NAME = "order_history"
HISTORY_SCHEMA = ("order_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, status string, total_amount decimal(18,2), "
                  "version_times array<timestamp_ntz>")


def history_periods(versions: DataFrame) -> DataFrame:
    """Periods of unchanged status and amount from distinct versions ``order_id, updated_at, status, total_amount``."""
    in_time = Window.partitionBy("order_id").orderBy("updated_at")
    state = F.struct("status", "total_amount")
    starts = F.coalesce(~F.lag(state).over(in_time).eqNullSafe(state), F.lit(True)).cast("int")
    numbered = versions.withColumn("_starts", starts).withColumn("_period", F.sum("_starts").over(in_time))
    periods = numbered.groupBy("order_id", "_period", "status", "total_amount").agg(
        F.min("updated_at").alias("valid_from"), F.array_sort(F.collect_list("updated_at")).alias("version_times"))
    following = F.lead("valid_from").over(Window.partitionBy("order_id").orderBy("valid_from"))
    return periods.select("order_id", "valid_from", following.alias("valid_to"), "status", "total_amount", "version_times")


def add_to_history(spark: SparkSession, delivery: DataFrame, root: str, name: str = HISTORY_NAME) -> DataFrame:
    """Merge raw order versions into the history table and return it.

    A period keeps the times of its versions, so a late version finds its place among them: the periods of the
    touched orders are taken apart and formed anew. Repeated versions change nothing.
    """
    columns = ["order_id", "updated_at", "status", "total_amount"]

    def merge(periods: DataFrame, rows: DataFrame) -> DataFrame:
        known = periods.select("order_id", F.explode("version_times").alias("updated_at"), "status", "total_amount")
        new = rows.select("order_id", "updated_at", lower_trim("status").alias("status"), F.col("total_amount").cast("decimal(18,2)").alias("total_amount"))
        return history_periods(known.unionByName(new).select(*columns).dropDuplicates(["order_id", "updated_at"]))
    return merge_into_buckets(spark, delivery, "order_id", root, name, HISTORY_SCHEMA, merge)


def order_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the version export into its history table: the state of each order in every period of time."""
    table = add_to_history(spark, read_table(spark, data_dir, "shop_orders"), output_root(spark, out_dir),
                           table_name_for(data_dir).replace(TABLE_NAME, HISTORY_NAME))
    return table.select("order_id", "valid_from", "valid_to", "status", "total_amount", F.size("version_times").cast("long").alias("versions"))


ORDER_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT order_id, updated_at, nullif(lower(trim(status)), '') AS status, total_amount::DECIMAL(18,2) AS total_amount FROM shop_orders),
s AS (SELECT *, coalesce((lag(status) OVER w IS DISTINCT FROM status OR lag(total_amount) OVER w IS DISTINCT FROM total_amount
                          OR lag(updated_at) OVER w IS NULL)::INTEGER, 1) AS starts FROM v WINDOW w AS (PARTITION BY order_id ORDER BY updated_at)),
p AS (SELECT *, sum(starts) OVER (PARTITION BY order_id ORDER BY updated_at) AS period FROM s),
g AS (SELECT order_id, period, status, total_amount, min(updated_at) AS valid_from, count(*)::BIGINT AS versions FROM p GROUP BY 1, 2, 3, 4)
SELECT order_id, valid_from, lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) AS valid_to, status, total_amount, versions FROM g
"""
