"""Streaming jobs over the app event log: events and users per time window, income per restaurant.

Files that arrive in a landing folder are read as a stream. Each micro-batch upserts the days that its events
fall on: it adds the events to what is known of those days and counts them anew, once per event id.
So repeated and late deliveries are right whatever their delay, and no event is ever dropped for being
late, as a watermark would do. The stream's checkpoint remembers which files were taken; a batch
that is replayed after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.operators.day_parts import add_delivery, read_figures

APP_EVENTS_SCHEMA = ("event_id bigint, user_id bigint, event_time timestamp_ntz, received_at timestamp_ntz, "
                     "event string, platform string, app_version string, city_id int, partner_id string, "
                     "object_id string, order_id bigint, revenue double, commission double")


def read_event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder (a path or glob of Parquet files) as a stream with a normalised ``event``."""
    reader = spark.readStream.schema(APP_EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    df = reader.parquet(source)
    return df.withColumn("event", F.nullif(F.lower(F.trim("event")), F.lit("")))


def run_to_completion(events: DataFrame, take: Callable[[DataFrame], object], checkpoint: str) -> None:
    """Take everything that is in the source now, in as many micro-batches as its limits ask for, then stop."""
    query = (events.writeStream.foreachBatch(lambda batch, _: take(batch)).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_event_counts(spark: SparkSession, source: str, out_root: str, checkpoint_root: str,
                        max_files_per_trigger: int | None = None, minutes: int = 10) -> DataFrame:
    """Distinct events and users per time window and event name; return the table.

    Rerunning with the same ``checkpoint_root`` resumes after the last committed batch, so files added to
    the source since are the only new work.
    """
    table = f"{out_root}/event_windows"
    start = F.window(F.col("event_time").cast("timestamp"), f"{int(minutes)} minutes")["start"].cast("timestamp_ntz")

    def take(batch: DataFrame) -> None:
        named = batch.filter("event IS NOT NULL AND event_time IS NOT NULL")
        parts = named.select(F.to_date("event_time").alias("event_day"), start.alias("window_start"), "event", "event_id", "user_id")
        add_delivery(batch.sparkSession, parts, lambda known: known.groupBy("event_day", "window_start", "event").agg(
            F.count_distinct("event_id").alias("events"), F.count_distinct("user_id").alias("users")), table)
    run_to_completion(read_event_stream(spark, source, max_files_per_trigger), take, f"{checkpoint_root}/event_windows")
    return read_figures(spark, table, "window_start timestamp_ntz, event string, events bigint, users bigint").drop("event_day")


def stream_partner_income(spark: SparkSession, source: str, out_root: str, checkpoint_root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily income (revenue x commission) and distinct orders per restaurant; return the table."""
    table = f"{out_root}/partner_income"
    income = F.col("revenue").cast("decimal(18,2)") * F.col("commission").cast("decimal(9,4)")

    def take(batch: DataFrame) -> None:
        orders = batch.filter((F.col("event") == "order") & F.col("event_time").isNotNull() & F.col("partner_id").isNotNull()
                              & F.col("revenue").isNotNull() & F.col("commission").isNotNull())
        parts = orders.select(F.to_date("event_time").alias("event_day"), "partner_id", "event_id", "order_id", income.alias("income"))
        add_delivery(batch.sparkSession, parts, lambda known: known.groupBy("event_day", "partner_id").agg(
            F.count_distinct("order_id").alias("orders"), F.sum("income").cast("double").alias("income")), table)
    run_to_completion(read_event_stream(spark, source, max_files_per_trigger), take, f"{checkpoint_root}/partner_income")
    return read_figures(spark, table, "partner_id string, orders bigint, income double").withColumnRenamed("event_day", "day")
