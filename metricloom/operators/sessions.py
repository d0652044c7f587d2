"""Sessionisation by inactivity gap that stays parallel when one user is huge.

A plain ``lag`` over ``Window.partitionBy(user)`` sends all of a user's events
to one task; a single heavy account (a third of the log) would then sort on one
core. Here the events are first gathered by time bucket:

1. A bucket is never longer than the gap, so the events that a user has in one
   bucket always belong to one session. One row per ``(user, bucket)`` with its
   first and last event time says all about them that session limits depend on.
2. These rows are windowed by user. A user has one for each bucket of the covered
   time at most, however many events there are, so even the heaviest user is
   cheap here. Each row gets the number of its session.
3. The events take the number from their bucket's row. Jobs that sum up sessions
   add up the buckets instead and spare this join.

The result equals the single-window version exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, user: str, time: str, gap_seconds: int, bucket_seconds: int = 3600,
               tie_break: str | None = None, gather: Sequence[Column] = ()) -> DataFrame:
    """Add ``session_no`` (1-based per user) and ``is_session_start`` to each event.

    ``tie_break`` orders events with equal times (e.g. an event id). A new
    session starts when the gap to the previous event of the user exceeds
    ``gap_seconds``. Events without a user or time are left out.

    ``gather`` takes aggregates over events. The result then has a row per user
    and bucket instead of the events: its ``first_time``, ``last_time`` and these
    aggregates, with the same two columns added.
    """
    limit = gap_seconds * 1_000_000
    bucket = max(1, min(bucket_seconds * 1_000_000, limit))
    events = events.withColumn("_bucket", F.floor(F.unix_micros(F.col(time).cast("timestamp")) / F.lit(bucket)))
    buckets = events.groupBy(user, "_bucket").agg(F.min(time).alias("first_time"), F.max(time).alias("last_time"), *gather)
    of_user = Window.partitionBy(user).orderBy("first_time")
    pause = F.timestamp_diff("MICROSECOND", F.lag("last_time").over(of_user), F.col("first_time"))
    buckets = buckets.withColumn("is_session_start", F.coalesce(pause > limit, F.lit(True)))
    buckets = buckets.withColumn("session_no", F.sum(F.col("is_session_start").cast("long")).over(
        of_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    if gather:
        return buckets.filter(F.col(user).isNotNull() & F.col("first_time").isNotNull()).drop("_bucket")

    in_bucket = Window.partitionBy(user, "_bucket").orderBy(time, *([tie_break] if tie_break else []))
    numbers = buckets.select(user, "_bucket", "is_session_start", "session_no")
    return (events.join(numbers, [user, "_bucket"])
            .withColumn("is_session_start", F.col("is_session_start") & (F.row_number().over(in_bucket) == 1))
            .drop("_bucket"))
