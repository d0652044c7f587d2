"""The latest earlier row of another table, without sorting all rows of one key in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(left: DataFrame, right: DataFrame, key: str, time: str, right_time: str, tie_break: str, name: str) -> DataFrame:
    """Add to each row of ``left`` a struct ``name``: the last row of ``right`` with its ``key`` at or before ``time``.

    Of rows at the same ``right_time`` the one with the greatest ``tie_break`` counts. Rows of ``left`` without
    a key or an earlier row get NULL.

    Both tables are cut by key and day. A day's rows are ordered together; what came before the day is
    known from a compact table with the last row of each key and day. So the busiest key is
    spread over as many tasks as it has days.
    """
    seen = F.struct(F.col(right_time).alias("_time"), F.col(tie_break).alias("_tie"), F.struct(*right.columns).alias("_row"))
    rights = right.filter(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(right_time).alias("_at"), seen.alias("_seen"), F.lit(None).cast(left.schema).alias("_left"))
    lefts = left.select(F.col(key).alias("_key"), F.col(time).alias("_at"), F.lit(None).cast(rights.schema["_seen"].dataType).alias("_seen"),
                        F.struct(*left.columns).alias("_left"))
    rows = rights.unionAll(lefts).withColumn("_day", F.to_date("_at"))
    # Rows of the other table come first at equal times.
    within = Window.partitionBy("_key", "_day").orderBy("_at", F.col("_left").isNotNull(), "_seen._tie").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("_today", F.last("_seen", ignorenulls=True).over(within)).filter("_left IS NOT NULL")
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.filter("_key IS NOT NULL").groupBy("_key", "_day").agg(F.max("_seen").alias("_last"))
            .withColumn("_before", F.last("_last", ignorenulls=True).over(earlier)).filter("_before IS NOT NULL").select("_key", "_day", "_before"))
    latest: Column = F.when(F.col("_key").isNotNull(), F.coalesce("_today._row", "_before._row"))
    return found.join(days, ["_key", "_day"], "left").select("_left.*", latest.alias(name))
