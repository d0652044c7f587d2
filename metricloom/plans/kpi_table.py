"""A table of daily app figures, kept exact while deliveries of the event log arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.text import lower_trim
from metricloom.operators.day_parts import add_delivery, read_figures
from metricloom.session import new_run_id, output_root
from metricloom.sources.tables import read_table


def take_delivery(spark: SparkSession, events: DataFrame, table: str) -> list:
    """Bring the table up to date with a delivery of raw app events; return the days that were renewed.

    The figures are counted from the users seen on each day and that day's order events.
    """
    rows = events.select("event_id", "user_id", "event_time", "revenue", lower_trim("event").alias("event")).filter(
        "user_id IS NOT NULL AND event IS NOT NULL AND event_time IS NOT NULL")
    is_order = F.col("event") == "order"
    parts = rows.select(F.to_date("event_time").alias("event_day"), "user_id", F.when(is_order, F.col("event_id")).alias("order_event"),
                        F.when(is_order, F.col("revenue").cast("decimal(18,2)")).alias("revenue"))

    def figures(known: DataFrame) -> DataFrame:
        users = known.groupBy("event_day", "user_id").agg(F.count("order_event").alias("orders"), F.sum("revenue").alias("revenue"))
        return users.groupBy("event_day").agg(
            F.count("user_id").alias("active_users"), F.sum("orders").alias("orders"), F.count_if(F.col("orders") > 0).alias("buyers"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"))
    return add_delivery(spark, parts, figures, table)


def read_daily_kpis(spark: SparkSession, table: str) -> DataFrame:
    """The newest figures of each day."""
    return read_figures(spark, table, "active_users bigint, orders bigint, buyers bigint, revenue double").withColumnRenamed("event_day", "day")


def daily_kpi_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take the event log as monthly deliveries, in the order of their arrival, into a new table of daily figures.

    Per day: active users, order events, their buyers and revenue. Events without a user or name are passed
    over, repeated ones count once.
    """
    log = read_table(spark, data_dir, "app_events", ["event_id", "user_id", "event_time", "received_at", "event", "revenue"])
    table = f"{output_root(spark, out_dir)}/daily_kpis/run={new_run_id()}"
    months = [r[0] for r in log.select(F.trunc("received_at", "month").alias("m")).distinct().orderBy("m").collect()]
    for month in months:
        start = F.lit(month).cast("timestamp_ntz")
        take_delivery(spark, log.filter((F.col("received_at") >= start) & (F.col("received_at") < start + F.expr("INTERVAL 1 MONTH"))), table)
    return read_daily_kpis(spark, table)


DAILY_KPI_REFRESH_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, event_time, nullif(lower(trim(event)), '') AS event, revenue FROM app_events)
SELECT event_time::DATE AS day, count(DISTINCT user_id)::BIGINT AS active_users, count(*) FILTER (WHERE event = 'order')::BIGINT AS orders,
       count(DISTINCT user_id) FILTER (WHERE event = 'order')::BIGINT AS buyers, coalesce(sum(revenue) FILTER (WHERE event = 'order'), 0)::DOUBLE AS revenue
FROM e WHERE user_id IS NOT NULL AND event IS NOT NULL GROUP BY 1
"""
