"""Conversion of the delivery app: which visit led to an order, and on which days conversion fell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.functions.text import lower_trim
from metricloom.operators.asof import latest_before
from metricloom.plans.common import app_event_rows, app_events
from metricloom.session import output_root
from metricloom.sources.files import write_run
from metricloom.sources.tables import read_table

TASK_ROWS = 500_000


def order_attribution(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each app order with the user's latest visit before it, and a report per channel and device; return the orders.

    ``order_no`` numbers the orders of a visit, so rows with 1 count the visits that converted. Orders
    without an earlier visit keep NULLs.
    """
    root = output_root(spark, out_dir)
    orders = app_events(spark, data_dir, ["event", "event_time", "user_id", "revenue"]).filter(F.col("event") == "order").drop("event")
    visits = read_table(spark, data_dir, "visits", ["visit_id", "user_id", "started_at", "channel", "device"]).withColumn("channel", lower_trim("channel"))
    rows = latest_before(orders, visits, "user_id", "event_time", "started_at", "visit_id", "visit")
    minutes = F.floor(F.timestamp_diff("MICROSECOND", F.col("visit.started_at"), F.col("event_time")) / F.lit(60_000_000))
    rows = rows.select("event_id", "user_id", "event_time", "revenue", "visit.visit_id", "visit.channel", "visit.device", minutes.alias("minutes_since_visit"))
    # Orders without a visit are spread by their own id.
    of_visit = Window.partitionBy("visit_id", F.when(F.col("visit_id").isNull(), F.col("event_id"))).orderBy("event_time", "event_id")
    rows = rows.withColumn("order_no", F.when(F.col("visit_id").isNotNull(), F.row_number().over(of_visit)).cast("long"))
    written = spark.read.parquet(write_run(rows, root, "order_attribution"))
    none = F.lit(0)
    counts = written.filter("visit_id IS NOT NULL").select("channel", "device", none.alias("visits"), (F.col("order_no") == 1).cast("int").alias("converted"), F.lit(1).alias("orders"))
    report = visits.select("channel", "device", F.lit(1).alias("visits"), none.alias("converted"), none.alias("orders")).unionAll(counts)
    write_run(report.groupBy("channel", "device").agg(*[F.sum(c).alias(c) for c in ("visits", "converted", "orders")]), root, "visit_conversion")
    return written


ORDER_ATTRIBUTION_SQL = """
WITH o AS (SELECT DISTINCT event_id, user_id, event_time, revenue FROM app_events WHERE lower(trim(event)) = 'order'),
j AS (SELECT o.*, v.visit_id, nullif(lower(trim(v.channel)), '') AS channel, v.device,
             (date_diff('microsecond', v.started_at, event_time) // 60000000)::BIGINT AS minutes_since_visit
      FROM o LEFT JOIN visits v ON v.user_id = o.user_id AND v.started_at <= o.event_time
      QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY v.started_at DESC NULLS LAST, v.visit_id DESC) = 1)
SELECT *, CASE WHEN visit_id IS NOT NULL THEN row_number() OVER (PARTITION BY visit_id ORDER BY event_time, event_id) END::BIGINT AS order_no FROM j
"""


def conversion_drops(spark: SparkSession, data_dir: str, history_days: int = 28, limit: float = 1.96) -> DataFrame:
    """Per day, conversion into orders overall and by platform, app version and city, against the days before.

    A day is a drop when its conversion lies more than ``limit`` standard errors under that of the
    ``history_days`` calendar days before it.
    """
    rows = app_event_rows(spark, data_dir, ["event_time", "user_id", "event", "platform", "app_version", "city_id"]).filter(
        "user_id IS NOT NULL AND event IS NOT NULL AND event_time IS NOT NULL")
    # All events of a user's day meet in one task, and tasks grow in number, not in size.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), app_event_rows(spark, data_dir, ["event_time"]).count() // TASK_ROWS)
    rows = rows.withColumn("day", F.to_date("event_time")).drop("event_time").repartition(tasks, "day", "user_id")
    users = rows.groupBy("day", "user_id", "platform", "app_version", "city_id").agg(F.max(F.col("event") == "order").alias("bought"))
    levels = {"all": F.lit("all"), "platform": F.col("platform"), "app_version": F.col("app_version"), "city": F.col("city_id").cast("string")}
    level = F.inline(F.array(*[F.struct(F.lit(name).alias("level"), value.alias("value")) for name, value in levels.items()]))
    once = users.select("day", "user_id", "bought", level).groupBy("level", "value", "day", "user_id").agg(F.max("bought").alias("bought"))
    days = once.groupBy("level", "value", "day").agg(F.count("*").alias("users"), F.count_if("bought").alias("buyers"))
    before = Window.partitionBy("level", "value").orderBy(F.unix_date("day")).rangeBetween(-history_days, -1)
    expected = F.sum("buyers").over(before) / F.sum("users").over(before)
    days = days.withColumn("conversion", F.col("buyers") / F.col("users")).withColumn("expected", expected)
    e = F.col("expected")
    z = F.when((e > 0) & (e < 1), (F.col("conversion") - e) / F.sqrt(e * (1 - e) / F.col("users")))
    return days.withColumn("z", z).withColumn("is_drop", F.coalesce(F.col("z") < -limit, F.lit(False))).select(
        "level", "value", "day", "users", "buyers", "conversion", "expected", "z", "is_drop")


CONVERSION_DROPS_SQL = """
WITH e AS (SELECT event_time::DATE AS day, user_id, lower(trim(event)) = 'order' AS bought, platform, app_version, city_id FROM app_events
           WHERE user_id IS NOT NULL AND trim(event) <> ''),
l AS (SELECT 'all' AS level, 'all' AS value, * FROM e UNION ALL SELECT 'platform', platform, * FROM e
      UNION ALL SELECT 'app_version', app_version, * FROM e UNION ALL SELECT 'city', city_id::VARCHAR, * FROM e),
d AS (SELECT level, value, day, count(DISTINCT user_id) AS users, count(DISTINCT user_id) FILTER (WHERE bought) AS buyers FROM l GROUP BY 1, 2, 3),
x AS (SELECT *, buyers / users AS conversion, sum(buyers) OVER w / sum(users) OVER w AS expected FROM d
      WINDOW w AS (PARTITION BY level, value ORDER BY day RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)),
z AS (SELECT *, CASE WHEN expected > 0 AND expected < 1 THEN (conversion - expected) / sqrt(expected * (1 - expected) / users) END AS z FROM x)
SELECT *, coalesce(z < -1.96, false) AS is_drop FROM z
"""
