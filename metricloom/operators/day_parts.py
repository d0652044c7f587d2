"""Daily figures that stay exact while deliveries arrive, however late their events are.

Distinct counts can't be added up from delivery to delivery. So a table keeps, beside its figures, the
parts they are counted from. A delivery adds its own parts and then renews the figures of only the days that
its parts fall on.

Nothing is overwritten. Both folders only gain files, and readers take the newest figures of each day, so
days that a delivery doesn't touch keep theirs. Parts count once however often they were added: a
delivery that failed half-way or comes again is simply taken again.

Renewing a day reads the day's parts, so many tiny deliveries cost more than a few large ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricloom.session import new_run_id
from metricloom.sources.files import complete_runs, write_run


def add_delivery(spark: SparkSession, parts: DataFrame, figures: Callable[[DataFrame], DataFrame], table: str) -> list:
    """Add parts, which have an ``event_day``, and renew the figures of their days; return these days.

    ``figures`` makes rows with ``event_day`` from all distinct parts of some days.
    """
    schema = T.StructType(parts.schema.fields).add("event_month", "string")
    parts = parts.distinct().withColumn("event_month", F.date_format("event_day", "yyyy-MM")).hint("rebalance", "event_month")
    written = Observation()  # notes the days while the parts are written, so that they needn't be read again for them
    parts = parts.sortWithinPartitions("event_month", "event_day").observe(written, F.collect_set("event_day").alias("days"))
    write_run(parts, table, "parts", partition_by=["event_month"])
    days = sorted(written.get["days"])
    if days:
        months = sorted({f"{day:%Y-%m}" for day in days})
        known = spark.read.schema(schema.add("run", "string")).parquet(f"{table}/parts")
        known = known.filter(F.col("event_month").isin(months) & F.col("event_day").isin(days)).drop("run", "event_month").distinct()
        write_run(figures(known).withColumn("refreshed", F.lit(new_run_id())), table, "days")
    return days


def read_figures(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The newest figures of each day; ``schema`` names their columns besides ``event_day``."""
    columns = f"event_day date, {schema}"
    runs = complete_runs(spark, table, "days")
    if not runs:
        return spark.createDataFrame([], columns)
    rows = spark.read.schema(f"{columns}, refreshed string").parquet(*runs)
    newest = rows.groupBy("event_day").agg(F.max("refreshed").alias("refreshed"))
    return rows.join(F.broadcast(newest), ["event_day", "refreshed"], "left_semi").drop("refreshed")  # a row per calendar day
