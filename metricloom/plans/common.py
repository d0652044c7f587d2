"""Table preparations shared by the jobs.

Each returns a lazy, column-pruned DataFrame; the Parquet scan below it only
reads the columns that the calling job ends up using.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.dates import parse_iso_date
from metricloom.functions.text import lower_trim, upper_trim
from metricloom.operators.relational import latest_version
from metricloom.sources.tables import read_table

ORDER_COLUMNS = ["buyer_id", "order_date", "status", "total_amount"]


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order_id: the version with the greatest ``updated_at``.

    Status is trimmed and lower-cased; ``cancelled`` says whether it is 'canceled' (NULL without
    a status). Jobs that only need that flag avoid the sort that a text column brings.
    """
    raw = read_table(spark, data_dir, "shop_orders").withColumn("status", lower_trim("status"))
    raw = raw.withColumn("cancelled", F.col("status") == F.lit("canceled"))
    return latest_version(raw, "order_id", "updated_at", [*ORDER_COLUMNS, "cancelled"])


def is_cancelled():
    return F.col("cancelled")


def paid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders that are not cancelled."""
    return current_orders(spark, data_dir).filter(~F.coalesce(is_cancelled(), F.lit(False)))


def app_events(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """App events, one row per ``event_id``, with ``event`` trimmed and lower-cased.

    Repeated deliveries of an event are identical rows, so a hash ``distinct``
    over the needed columns removes them with a map-side partial aggregate
    (a ``dropDuplicates`` would fall back to a sort-based aggregate).
    """
    cols = list(dict.fromkeys(["event_id", *columns]))
    df = read_table(spark, data_dir, "app_events", cols)
    if "event" in cols:
        df = df.withColumn("event", lower_trim("event"))
    return df.distinct()


def app_event_rows(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """App events without de-duplication, for measures that repeats cannot change

    (distinct counts, minima, maxima): skipping the de-duplication saves a shuffle.
    """
    df = read_table(spark, data_dir, "app_events", list(columns))
    if "event" in columns:
        df = df.withColumn("event", lower_trim("event"))
    return df


def listen_sessions(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """Listening sessions with ``day`` parsed from ``business_dt``.

    Rows whose date does not parse are dropped here (see the daily usage job
    for the quarantine of those rows); ``platform`` is trimmed and lower-cased.
    """
    cols = list(dict.fromkeys(["business_dt", *columns]))
    df = read_table(spark, data_dir, "listen_sessions", cols)
    df = df.withColumn("day", parse_iso_date("business_dt")).filter(F.col("day").isNotNull())
    if "platform" in cols:
        df = df.withColumn("platform", lower_trim("platform"))
    return df


def assignments(spark: SparkSession, data_dir: str, columns: Sequence[str] = ()) -> DataFrame:
    """Experiment assignments with the arm trimmed and upper-cased ('b ' is B)."""
    cols = list(dict.fromkeys(["user_id", "experiment", "arm", *columns]))
    df = read_table(spark, data_dir, "assignments", cols)
    return df.withColumn("arm", upper_trim("arm"))
