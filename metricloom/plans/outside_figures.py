"""Jobs that set own data against figures from outside: advertising costs, residents, returned funding, agencies.

The table ``figures`` holds one figure per row: its kind, what it is about, its day and amount.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.dates import midpoint_time, month_start, parse_iso_date
from metricloom.functions.text import lower_trim, parse_amount
from metricloom.plans.common import app_events, paid_orders
from metricloom.plans.marketplace import CURRENT_ORDERS_CTE
from metricloom.plans.startups import AMOUNT_COLUMNS
from metricloom.sources.tables import read_table


def _figures(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "figures", ["figure_id", "kind", "name", "day", "amount"]).filter(F.col("kind") == kind)


def campaign_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order revenue, advertising cost, balance, ROI and ROAS per month and ad channel.

    A user's earliest visit decides the channel that all of the user's revenue belongs to; it is
    none for users whose first visit no ad brought, without visits or unknown. Revenue is summed per
    user and month before it meets the channels, and costs join as rows of the same shape, so
    a month of a channel with only one side keeps its row and every amount counts once.
    """
    visits = read_table(spark, data_dir, "visits", ["visit_id", "user_id", "started_at", "channel"]).filter("user_id IS NOT NULL")
    first = visits.groupBy("user_id").agg(F.min_by(lower_trim("channel"), F.struct("started_at", "visit_id")).alias("channel"))
    orders = app_events(spark, data_dir, ["event", "event_time", "user_id", "revenue"]).filter(F.col("event") == "order")
    per_user = orders.groupBy("user_id", month_start("event_time").alias("month")).agg(
        F.sum(F.coalesce(F.col("revenue").cast("decimal(18,2)"), F.lit(0))).alias("revenue"))
    none = F.lit(0).cast("decimal(18,2)")
    revenue = per_user.join(first, "user_id", "left").select("month", "channel", "revenue", none.alias("cost"))
    costs = _figures(spark, data_dir, "ad cost").select(
        month_start("day").alias("month"), lower_trim("name").alias("channel"), none.alias("revenue"), F.coalesce("amount", none).alias("cost"))
    out = revenue.unionAll(costs).groupBy("month", "channel").agg(
        F.sum("revenue").cast("double").alias("revenue"), F.sum("cost").cast("decimal(18,2)").alias("cost"))
    cost = F.col("cost").cast("double")
    out = out.withColumn("balance", F.col("revenue") - cost)
    return out.select("month", "channel", "revenue", "cost", "balance", F.when(cost > 0, F.col("balance") / cost).alias("roi"),
                      F.when(cost > 0, F.col("revenue") / cost).alias("roas"))


CAMPAIGN_ROI_SQL = """
WITH f AS (SELECT user_id, nullif(lower(trim(channel)), '') AS channel FROM visits WHERE user_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY started_at, visit_id) = 1),
e AS (SELECT DISTINCT event_id, user_id, event_time, revenue FROM app_events WHERE lower(trim(event)) = 'order'),
r AS (SELECT date_trunc('month', event_time)::DATE AS month, channel, sum(coalesce(revenue, 0)) AS revenue
      FROM e LEFT JOIN f USING (user_id) GROUP BY 1, 2),
c AS (SELECT date_trunc('month', day)::DATE AS month, nullif(lower(trim(name)), '') AS channel, sum(coalesce(amount, 0)) AS cost
      FROM figures WHERE kind = 'ad cost' GROUP BY 1, 2),
j AS (SELECT coalesce(r.month, c.month) AS month, coalesce(r.channel, c.channel) AS channel, coalesce(revenue, 0) AS revenue,
             coalesce(cost, 0)::DECIMAL(18,2) AS cost
      FROM r FULL JOIN c ON r.month = c.month AND r.channel IS NOT DISTINCT FROM c.channel)
SELECT *, revenue - cost::DOUBLE AS balance, CASE WHEN cost > 0 THEN (revenue - cost::DOUBLE) / cost::DOUBLE END AS roi,
       CASE WHEN cost > 0 THEN revenue / cost::DOUBLE END AS roas FROM j
"""


def per_capita_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that stand per 100,000 residents, by the buyer's region and year.

    Of several figures for a region and year the latest known one holds. Regions and years that
    only one side has keep a row.
    """
    accounts = read_table(spark, data_dir, "accounts", ["user_id", "region"])
    per_buyer = paid_orders(spark, data_dir).groupBy("buyer_id", F.year("order_date").alias("year")).agg(F.count(F.lit(1)).alias("orders"))
    orders = per_buyer.join(accounts, F.col("buyer_id") == F.col("user_id"), "left").select(
        "region", "year", "orders", F.lit(None).cast("struct<day:date,figure_id:bigint,amount:decimal(18,2)>").alias("latest"))
    known = F.when(F.col("amount").isNotNull(), F.struct("day", "figure_id", F.col("amount").cast("decimal(18,2)").alias("amount")))
    residents = _figures(spark, data_dir, "residents").select(
        F.col("name").alias("region"), F.year("day").alias("year"), F.lit(0).cast("long").alias("orders"), known.alias("latest"))
    out = orders.unionAll(residents).groupBy("region", "year").agg(F.sum("orders").alias("orders"), F.max("latest").alias("latest"))
    people = F.col("latest.amount")
    return out.select("region", "year", "orders", people.alias("residents"),
                      F.when(people > 0, F.col("orders") * 100_000 / people.cast("double")).alias("rate"))


PER_CAPITA_RATE_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
o AS (SELECT a.region, year(order_date)::INTEGER AS year, count(*) AS orders FROM paid LEFT JOIN accounts a ON a.user_id = buyer_id GROUP BY 1, 2),
f AS (SELECT name AS region, year(day)::INTEGER AS year,
             arg_max(amount, (day, figure_id)) FILTER (WHERE amount IS NOT NULL) AS residents FROM figures WHERE kind = 'residents' GROUP BY 1, 2)
SELECT coalesce(o.region, f.region) AS region, coalesce(o.year, f.year) AS year, coalesce(orders, 0)::BIGINT AS orders,
       residents::DECIMAL(18,2) AS residents, CASE WHEN residents > 0 THEN coalesce(orders, 0) * 100000 / residents::DOUBLE END AS rate
FROM o FULL JOIN f ON o.region = f.region AND o.year = f.year
"""


def return_ratio(spark: SparkSession, data_dir: str, highest: float = 2.0) -> DataFrame:
    """Returned over funded dollars per year and funding type; a ratio above ``highest`` is blanked.

    Both sides become one wide row per year, with a column per funding type, and meet on the
    year. So a year that a side knows nothing of stays NULL there, while a type without money in
    a known year is 0.
    """
    raw = read_table(spark, data_dir, "startups").distinct()
    day = midpoint_time(parse_iso_date("first_funding_at"), parse_iso_date("last_funding_at"))
    amount = lambda c: F.coalesce(F.sum(F.when(~F.isnan(c), F.col(c))), F.lit(0.0))
    funded = (raw.filter(parse_amount("funding_total_usd").isNotNull()).withColumn("year", F.year(day)).filter("year IS NOT NULL")
              .groupBy("year").agg(*[amount(c).alias(f"f_{c}") for c in AMOUNT_COLUMNS]))
    returned = (_figures(spark, data_dir, "returned funding").filter(F.col("name").isin(AMOUNT_COLUMNS)).groupBy(F.year("day").alias("year"))
                .agg(*[(F.coalesce(F.sum(F.when(F.col("name") == c, F.col("amount"))), F.lit(0)).cast("double") * 1e6).alias(f"r_{c}")
                       for c in AMOUNT_COLUMNS]))
    rows = F.array(*[F.struct(F.lit(c).alias("funding_type"), F.col(f"f_{c}").alias("funded"), F.col(f"r_{c}").alias("returned"))
                     for c in AMOUNT_COLUMNS])
    out = funded.join(returned, "year", "full").select("year", F.inline(rows))
    ratio = F.when(F.col("funded") != 0, F.col("returned") / F.col("funded"))
    return out.withColumn("ratio", F.when(ratio <= highest, ratio))


RETURN_RATIO_SQL = """
WITH s AS (SELECT DISTINCT * FROM startups),
m AS (SELECT *, try_strptime(trim(first_funding_at), '%Y-%m-%d') AS a, try_strptime(trim(last_funding_at), '%Y-%m-%d') AS b FROM s
      WHERE try_cast(regexp_replace(funding_total_usd, '[,\\s]', '', 'g') AS DOUBLE) IS NOT NULL),
y AS (SELECT *, year(a + to_hours(12 * date_diff('day', a, b)))::INTEGER AS year FROM m WHERE a IS NOT NULL AND b IS NOT NULL),
t AS (SELECT unnest(['seed', 'venture', 'angel', 'grant', 'debt_financing', 'private_equity', 'equity_crowdfunding']) AS funding_type),
u AS (UNPIVOT (SELECT year, seed, venture, angel, "grant", debt_financing, private_equity, equity_crowdfunding FROM y)
      ON seed, venture, angel, "grant", debt_financing, private_equity, equity_crowdfunding INTO NAME funding_type VALUE amount),
f AS (SELECT year, funding_type, coalesce((SELECT sum(amount) FROM u WHERE u.year = d.year AND u.funding_type = t.funding_type), 0) AS funded
      FROM (SELECT DISTINCT year FROM y) d, t),
g AS (SELECT year(day)::INTEGER AS year, name, amount FROM figures WHERE kind = 'returned funding' AND name IN (SELECT funding_type FROM t)),
r AS (SELECT year, funding_type, coalesce((SELECT sum(amount) FROM g WHERE g.year = d.year AND name = t.funding_type), 0)::DOUBLE * 1e6 AS returned
      FROM (SELECT DISTINCT year FROM g) d, t)
SELECT year, funding_type, funded, returned,
       CASE WHEN funded <> 0 AND returned / funded <= 2 THEN returned / funded END AS ratio
FROM f FULL JOIN r USING (year, funding_type)
"""

PANEL_MEASURES = ("packages", "domestic", "outbound", "inbound")
WITHHELD = "…"


def panel_columns(columns: Sequence[str], measures: Sequence[str]) -> dict[int, dict[str, str]]:
    """Columns named ``measure_YYYY``: the column of each measure by year."""
    found: dict[int, dict[str, str]] = {}
    for column in columns:
        match = re.fullmatch(rf"({'|'.join(map(re.escape, measures))})_(\d{{4}})", column)
        if match:
            found.setdefault(int(match[2]), {})[match[1]] = column
    return found


def _panel_value(c: str) -> Column:
    text = F.trim(F.col(c).cast("string"))
    number = F.when(text.rlike(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))
    return F.when(text == WITHHELD, F.lit(0.0)).otherwise(number)


def panel_means(spark: SparkSession, data_dir: str, measures: Sequence[str] = PANEL_MEASURES) -> DataFrame:
    """Mean of each measure per year of a wide panel whose column names carry the year.

    Every row turns into one row per year found in the names, so a new year needs no change here.
    Withheld values count as 0, missing and unreadable ones don't count.
    """
    panel = read_table(spark, data_dir, "agency_panel")
    years = panel_columns(panel.columns, measures)
    if not years:
        return spark.createDataFrame([], ", ".join(["year int", *[f"{m} double" for m in measures]]))
    rows = F.array(*[F.struct(F.lit(year).alias("year"), *[
        (_panel_value(found[m]) if m in found else F.lit(None).cast("double")).alias(m) for m in measures]) for year, found in sorted(years.items())])
    return panel.select(F.inline(rows)).groupBy("year").agg(*[F.avg(m).alias(m) for m in measures])


PANEL_MEANS_SQL = """
WITH u AS (UNPIVOT agency_panel ON COLUMNS('^(packages|domestic|outbound|inbound)_[0-9]{4}$') INTO NAME k VALUE v),
n AS (SELECT split_part(k, '_', 1) AS measure, split_part(k, '_', 2)::INTEGER AS year,
             CASE WHEN trim(v) = '…' THEN 0 ELSE try_cast(trim(v) AS DOUBLE) END AS v FROM u)
SELECT year, avg(v) FILTER (WHERE measure = 'packages') AS packages, avg(v) FILTER (WHERE measure = 'domestic') AS domestic,
       avg(v) FILTER (WHERE measure = 'outbound') AS outbound, avg(v) FILTER (WHERE measure = 'inbound') AS inbound
FROM n GROUP BY 1
"""
