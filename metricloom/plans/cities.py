"""Delivery orders and restaurants compared between cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.operators.relational import complete_grid
from metricloom.plans.common import app_event_rows, app_events
from metricloom.sources.tables import read_table

WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def order_value_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way table of mean delivery order value: cities by days of the week, and over all days.

    Orders are reduced to sums and counts per restaurant and weekday before they meet the cities, so
    the mean over all days weighs each order alike. A city without orders keeps its row.
    """
    orders = (app_events(spark, data_dir, ["event", "event_time", "partner_id", "revenue"])
              .filter((F.col("event") == "order") & F.col("revenue").isNotNull() & F.col("partner_id").isNotNull()))
    value = F.col("revenue").cast("decimal(18,2)")
    cells = orders.groupBy("partner_id", F.weekday("event_time").alias("weekday")).agg(F.sum(value).alias("value"), F.count(F.lit(1)).alias("n"))
    cities = read_table(spark, data_dir, "partners", ["partner_id", "city_name"]).join(cells, "partner_id", "left")

    def mean(condition):
        total = F.sum(F.when(condition, F.col("value"))).cast("double")
        return total / F.nullif(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return cities.groupBy("city_name").agg(*[mean(F.col("weekday") == i).alias(day) for i, day in enumerate(WEEKDAYS)],
                                           mean(F.lit(True)).alias("all_days"))


ORDER_VALUE_BY_WEEKDAY_SQL = f"""
WITH e AS (SELECT DISTINCT event_id, event_time, partner_id, revenue FROM app_events WHERE lower(trim(event)) = 'order' AND revenue IS NOT NULL)
SELECT city_name, {", ".join(f"avg(revenue) FILTER (WHERE isodow(event_time) = {i + 1}) AS {d}" for i, d in enumerate(WEEKDAYS))},
       avg(revenue) AS all_days FROM partners LEFT JOIN e USING (partner_id) GROUP BY 1
"""


def kind_mix_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix of restaurant kinds in each city beside the mix overall, by venues and by delivery orders.

    Every kind is listed in every city, with zeros where the city has no such venue.
    """
    orders = (app_event_rows(spark, data_dir, ["event_id", "event", "partner_id"]).filter((F.col("event") == "order") & F.col("partner_id").isNotNull())
              .groupBy("partner_id").agg(F.count_distinct("event_id").alias("orders")))
    pairs = (read_table(spark, data_dir, "partners", ["partner_id", "city_name", "kind"]).join(orders, "partner_id", "left")
             .groupBy("city_name", "kind").agg(F.count(F.lit(1)).alias("venues"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders")))
    grid = complete_grid(pairs, ["city_name", "kind"], {"venues": 0, "orders": 0})
    city, kind, all_pairs = [Window.partitionBy(c) for c in ("city_name", "kind", F.lit(0))]

    def shares(c: str, prefix: str) -> list:
        total = lambda w: F.sum(c).over(w)
        return [F.try_divide(F.col(c).cast("double"), total(city)).alias(f"{prefix}_share"),
                F.try_divide(total(kind).cast("double"), total(all_pairs)).alias(f"overall_{prefix}_share")]
    return grid.select("city_name", "kind", "venues", *shares("venues", "venue"), "orders", *shares("orders", "order"))


KIND_MIX_BY_CITY_SQL = """
WITH o AS (SELECT partner_id, count(DISTINCT event_id) AS n FROM app_events WHERE lower(trim(event)) = 'order' GROUP BY 1),
p AS (SELECT city_name, kind, coalesce(n, 0) AS n FROM partners LEFT JOIN o USING (partner_id)),
g AS (SELECT c.city_name, k.kind, count(p.n) AS venues, coalesce(sum(p.n), 0) AS orders
      FROM (SELECT DISTINCT city_name FROM partners) c CROSS JOIN (SELECT DISTINCT kind FROM partners) k
      LEFT JOIN p ON p.city_name = c.city_name AND p.kind = k.kind GROUP BY 1, 2)
SELECT city_name, kind, venues::BIGINT AS venues, venues / nullif(sum(venues) OVER (PARTITION BY city_name), 0) AS venue_share,
       sum(venues) OVER (PARTITION BY kind) / nullif(sum(venues) OVER (), 0) AS overall_venue_share, orders::BIGINT AS orders,
       orders / nullif(sum(orders) OVER (PARTITION BY city_name), 0) AS order_share,
       sum(orders) OVER (PARTITION BY kind) / nullif(sum(orders) OVER (), 0) AS overall_order_share FROM g
"""
