"""Segment reports: activity by account attribute, payer profiles, category overviews, traffic checks.

These complete the marketplace and experiment reporting with the breakdowns
that dashboards show beside the headline metrics. Orders are current versions;
"paid" means not cancelled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.functions.stats import t_p_value_sql
from metricloom.operators.hypothesis import welch_ttest
from metricloom.operators.quantiles import ranged_quantiles
from metricloom.plans.common import app_event_rows, assignments, paid_orders
from metricloom.plans.marketplace import CURRENT_ORDERS_CTE
from metricloom.sources.tables import read_table

# Account attributes that activity is broken down by.
ACCOUNT_ATTRIBUTES = ["signup_channel", "region"]


def activity_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signup channel and per region: accounts, buyers, paid orders, orders per account and per buyer.

    Accounts without orders count with zero orders. Orders are first counted
    per buyer, so the join to accounts sees one row per account.
    """
    accounts = read_table(spark, data_dir, "accounts", ["user_id", *ACCOUNT_ATTRIBUTES])
    per_buyer = (paid_orders(spark, data_dir).filter(F.col("buyer_id").isNotNull())
                 .groupBy("buyer_id").agg(F.count(F.lit(1)).alias("orders")))
    per_account = accounts.join(per_buyer, accounts.user_id == per_buyer.buyer_id, "left").select(
        *ACCOUNT_ATTRIBUTES, F.coalesce(F.col("orders"), F.lit(0)).alias("orders"))
    long = per_account.select("orders", F.inline(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in ACCOUNT_ATTRIBUTES])))
    out = long.groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("orders") > 0).alias("buyers"),
        F.sum("orders").alias("orders"))
    return out.select("attribute", "value", "accounts", "buyers", F.col("orders").cast("long"),
                      (F.col("orders") / F.col("accounts")).alias("orders_per_account"),
                      F.try_divide(F.col("orders").cast("double"), F.col("buyers")).alias("orders_per_buyer"))


ACTIVITY_BY_ATTRIBUTE_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
pb AS (SELECT buyer_id, count(*) AS orders FROM paid WHERE buyer_id IS NOT NULL GROUP BY 1),
pa AS (SELECT a.signup_channel, a.region, coalesce(pb.orders, 0) AS orders FROM accounts a LEFT JOIN pb ON pb.buyer_id = a.user_id),
l AS (SELECT 'signup_channel' AS attribute, signup_channel AS value, orders FROM pa
      UNION ALL SELECT 'region', region, orders FROM pa)
SELECT attribute, value, count(*)::BIGINT AS accounts, count(*) FILTER (WHERE orders > 0)::BIGINT AS buyers,
       sum(orders)::BIGINT AS orders, sum(orders)::DOUBLE / count(*) AS orders_per_account,
       sum(orders)::DOUBLE / nullif(count(*) FILTER (WHERE orders > 0), 0) AS orders_per_buyer
FROM l GROUP BY 1, 2
"""


def segment_ltv(spark: SparkSession, data_dir: str, segment: str = "signup_channel") -> DataFrame:
    """Per account segment: paid revenue, distinct payers and revenue per payer (lifetime value of a payer).

    Orders are reduced to one revenue row per buyer before the join with the
    accounts, so a buyer with very many orders adds one row to the join.
    Orders of zero value are not purchases and are left out.
    """
    accounts = read_table(spark, data_dir, "accounts", ["user_id", segment])
    per_buyer = (paid_orders(spark, data_dir).filter(F.col("buyer_id").isNotNull() & (F.col("total_amount") > 0))
                 .groupBy("buyer_id").agg(F.sum("total_amount").alias("_revenue")))
    joined = per_buyer.join(accounts, per_buyer.buyer_id == accounts.user_id, "inner")
    out = joined.groupBy(segment).agg(F.sum("_revenue").cast("decimal(18,2)").alias("revenue"),
                                      F.count(F.lit(1)).alias("payers"))
    return out.select(F.col(segment).alias("segment"), "revenue", "payers",
                      F.round(F.col("revenue").cast("double") / F.col("payers"), 2).alias("ltv"))


SEGMENT_LTV_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT a.signup_channel AS segment, sum(p.total_amount)::DECIMAL(18,2) AS revenue,
       count(DISTINCT p.buyer_id)::BIGINT AS payers,
       round(sum(p.total_amount)::DOUBLE / count(DISTINCT p.buyer_id), 2) AS ltv
FROM paid p JOIN accounts a ON a.user_id = p.buyer_id
WHERE p.total_amount > 0
GROUP BY 1
"""


def payer_profile(spark: SparkSession, data_dir: str, segment: str = "region") -> DataFrame:
    """Per account segment: accounts, payers, payer share, purchases per payer, mean and median paid order value.

    Orders of zero value are not purchases and are left out.
    """
    accounts = read_table(spark, data_dir, "accounts", ["user_id", segment])
    paid = (paid_orders(spark, data_dir).filter(F.col("buyer_id").isNotNull() & (F.col("total_amount") > 0))
            .select("buyer_id", "total_amount"))
    orders = paid.join(accounts, paid.buyer_id == accounts.user_id, "inner")
    bought = orders.groupBy(segment).agg(
        F.count_distinct("buyer_id").alias("payers"), F.count(F.lit(1)).alias("purchases"),
        F.avg(F.col("total_amount").cast("double")).alias("mean_order_value"))
    medians = ranged_quantiles(orders.select(segment, "total_amount"), "total_amount", [0.5], by=[segment]).select(
        F.col(segment).alias("_of"), F.col("q").alias("median_order_value"))
    sizes = accounts.groupBy(segment).agg(F.count(F.lit(1)).alias("accounts"))
    out = sizes.join(bought, sizes[segment].eqNullSafe(bought[segment]), "left").drop(bought[segment])
    out = out.join(medians, F.col(segment).eqNullSafe(F.col("_of")), "left")
    return out.select(F.col(segment).alias("segment"), "accounts",
                      F.coalesce(F.col("payers"), F.lit(0)).alias("payers"),
                      (F.coalesce(F.col("payers"), F.lit(0)) / F.col("accounts")).alias("payer_share"),
                      F.try_divide(F.col("purchases").cast("double"), F.col("payers")).alias("purchases_per_payer"),
                      "mean_order_value", "median_order_value")


PAYER_PROFILE_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
o AS (SELECT a.region, p.buyer_id, p.total_amount FROM paid p JOIN accounts a ON a.user_id = p.buyer_id
      WHERE p.total_amount > 0),
b AS (SELECT region, count(DISTINCT buyer_id) AS payers, count(*) AS purchases, avg(total_amount::DOUBLE) AS mov,
             quantile_cont(total_amount::DOUBLE, 0.5) AS med FROM o GROUP BY 1),
s AS (SELECT region, count(*) AS accounts FROM accounts GROUP BY 1)
SELECT s.region AS segment, s.accounts::BIGINT AS accounts, coalesce(b.payers, 0)::BIGINT AS payers,
       coalesce(b.payers, 0)::DOUBLE / s.accounts AS payer_share, b.purchases::DOUBLE / b.payers AS purchases_per_payer,
       b.mov AS mean_order_value, b.med AS median_order_value
FROM s LEFT JOIN b ON b.region IS NOT DISTINCT FROM s.region
"""


def parent_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top-level category: child categories, products, sellers, order lines and mean review rating.

    Products are attributed to the top-level ancestor of their category
    (categories form a two-level tree here; deeper trees resolve the same way
    one level at a time). Parents without children or sales are kept.
    """
    cats = read_table(spark, data_dir, "categories", ["category_id", "name", "parent_category_id"])
    top = F.coalesce(F.col("parent_category_id"), F.col("category_id"))
    cat_top = cats.select("category_id", top.alias("parent_id"))
    parents = cats.filter(F.col("parent_category_id").isNull()).select(
        F.col("category_id").alias("parent_id"), F.col("name").alias("parent_name"))
    children = cats.filter(F.col("parent_category_id").isNotNull()).groupBy(
        F.col("parent_category_id").alias("parent_id")).agg(F.count(F.lit(1)).alias("child_categories"))
    products = read_table(spark, data_dir, "products", ["product_id", "seller_id", "category_id"]).join(
        cat_top, "category_id", "inner")
    prod = products.groupBy("parent_id").agg(F.count(F.lit(1)).alias("products"),
                                            F.count_distinct("seller_id").alias("sellers"))
    lines = (read_table(spark, data_dir, "order_lines", ["product_id"]).groupBy("product_id")
             .agg(F.count(F.lit(1)).alias("n")).join(products.select("product_id", "parent_id"), "product_id")
             .groupBy("parent_id").agg(F.sum("n").alias("order_lines")))
    ratings = (read_table(spark, data_dir, "reviews", ["product_id", "rating"]).groupBy("product_id")
               .agg(F.sum("rating").alias("s"), F.count("rating").alias("c"))
               .join(products.select("product_id", "parent_id"), "product_id")
               .groupBy("parent_id").agg((F.sum("s") / F.sum("c")).alias("mean_rating")))
    out = (parents.join(children, "parent_id", "left").join(prod, "parent_id", "left")
           .join(lines, "parent_id", "left").join(ratings, "parent_id", "left"))
    return out.select("parent_id", "parent_name",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ["child_categories", "products", "sellers", "order_lines"]], "mean_rating")


PARENT_OVERVIEW_SQL = """
WITH ct AS (SELECT category_id, coalesce(parent_category_id, category_id) AS parent_id FROM categories),
p AS (SELECT pr.product_id, pr.seller_id, ct.parent_id FROM products pr JOIN ct USING (category_id)),
ch AS (SELECT parent_category_id AS parent_id, count(*) AS child_categories FROM categories
       WHERE parent_category_id IS NOT NULL GROUP BY 1),
pp AS (SELECT parent_id, count(*) AS products, count(DISTINCT seller_id) AS sellers FROM p GROUP BY 1),
ol AS (SELECT p.parent_id, count(*) AS order_lines FROM order_lines l JOIN p USING (product_id) GROUP BY 1),
rt AS (SELECT p.parent_id, avg(r.rating) AS mean_rating FROM reviews r JOIN p USING (product_id) GROUP BY 1)
SELECT c.category_id AS parent_id, c.name AS parent_name, coalesce(ch.child_categories, 0)::BIGINT AS child_categories,
       coalesce(pp.products, 0)::BIGINT AS products, coalesce(pp.sellers, 0)::BIGINT AS sellers,
       coalesce(ol.order_lines, 0)::BIGINT AS order_lines, rt.mean_rating
FROM categories c LEFT JOIN ch ON ch.parent_id = c.category_id LEFT JOIN pp ON pp.parent_id = c.category_id
LEFT JOIN ol ON ol.parent_id = c.category_id LEFT JOIN rt ON rt.parent_id = c.category_id
WHERE c.parent_category_id IS NULL
"""


def traffic_parity(spark: SparkSession, data_dir: str, alternative: str = "two-sided") -> DataFrame:
    """Per experiment: Welch test (B - A) of the daily number of distinct active assigned users per arm.

    Days run over the days on which the arm's users were active after their
    assignment; the test checks that both arms bring comparable traffic.
    """
    a = assignments(spark, data_dir, ["assigned_at"])
    units = a.groupBy("experiment", "user_id", "arm").agg(F.min("assigned_at").alias("t0"))
    ev = app_event_rows(spark, data_dir, ["user_id", "event_time"]).filter(F.col("user_id").isNotNull())
    daily = (ev.join(units, "user_id", "inner").filter(F.col("event_time") >= F.col("t0"))
             .select("experiment", "arm", "user_id", F.to_date("event_time").alias("day")).distinct()
             .groupBy("experiment", "arm", "day").agg(F.count(F.lit(1)).alias("users")))
    is_a, is_b = F.col("arm") == "A", F.col("arm") == "B"
    u = F.col("users").cast("double")
    mom = daily.groupBy("experiment").agg(
        F.count_if(is_a).alias("days_a"), F.count_if(is_b).alias("days_b"),
        F.avg(F.when(is_a, u)).alias("mean_a"), F.avg(F.when(is_b, u)).alias("mean_b"),
        F.var_samp(F.when(is_a, u)).alias("_va"), F.var_samp(F.when(is_b, u)).alias("_vb"))
    test = welch_ttest(F.col("days_b"), F.col("mean_b"), F.col("_vb"), F.col("days_a"), F.col("mean_a"),
                       F.col("_va"), alternative)
    return mom.select("experiment", "days_a", "days_b", "mean_a", "mean_b", test["t"].alias("t"),
                      test["df"].cast("double").alias("df"), test["p_value"].alias("p_value"))


def registered_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: distinct app users, how many of them are registered accounts, and that share."""
    ev = app_event_rows(spark, data_dir, ["user_id", "event_time"]).filter(F.col("user_id").isNotNull())
    users = ev.select(F.to_date("event_time").alias("day"), "user_id").distinct()
    accounts = read_table(spark, data_dir, "accounts", ["user_id"]).distinct().withColumn("_reg", F.lit(True))
    j = users.join(accounts, "user_id", "left")
    out = j.groupBy("day").agg(F.count(F.lit(1)).alias("users"), F.count("_reg").alias("registered"))
    return out.withColumn("registered_share", F.col("registered") / F.col("users"))


REGISTERED_SHARE_SQL = """
WITH u AS (SELECT DISTINCT event_time::DATE AS day, user_id FROM app_events WHERE user_id IS NOT NULL),
a AS (SELECT DISTINCT user_id FROM accounts)
SELECT u.day, count(*)::BIGINT AS users, count(a.user_id)::BIGINT AS registered,
       count(a.user_id)::DOUBLE / count(*) AS registered_share
FROM u LEFT JOIN a USING (user_id) GROUP BY 1
"""


TRAFFIC_PARITY_SQL = f"""
WITH u AS (SELECT experiment, user_id, nullif(upper(trim(arm)), '') AS arm, min(assigned_at) AS t0
           FROM assignments GROUP BY 1, 2, 3),
d AS (SELECT DISTINCT u.experiment, u.arm, e.user_id, e.event_time::DATE AS day
      FROM app_events e JOIN u ON e.user_id = u.user_id AND e.event_time >= u.t0),
c AS (SELECT experiment, arm, day, count(*)::DOUBLE AS users FROM d GROUP BY 1, 2, 3),
g AS (SELECT experiment, count(*) FILTER (WHERE arm = 'A') AS days_a, count(*) FILTER (WHERE arm = 'B') AS days_b,
             avg(users) FILTER (WHERE arm = 'A') AS mean_a, avg(users) FILTER (WHERE arm = 'B') AS mean_b,
             var_samp(users) FILTER (WHERE arm = 'A') / count(*) FILTER (WHERE arm = 'A') AS qa,
             var_samp(users) FILTER (WHERE arm = 'B') / count(*) FILTER (WHERE arm = 'B') AS qb
      FROM c GROUP BY 1),
s AS (SELECT *, CASE WHEN days_a >= 2 AND days_b >= 2 AND qa + qb > 0 THEN (mean_b - mean_a) / sqrt(qa + qb) END AS tt,
             CASE WHEN days_a >= 2 AND days_b >= 2 AND qa + qb > 0
                  THEN (qa + qb) * (qa + qb) / (qb * qb / (days_b - 1) + qa * qa / (days_a - 1)) END AS dof FROM g)
SELECT experiment, days_a::BIGINT AS days_a, days_b::BIGINT AS days_b, mean_a, mean_b, tt AS t, dof AS df,
       {t_p_value_sql("tt", "dof")} AS p_value FROM s
"""


def metric_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid revenue, orders, buyers and AOV by month, by buyer region, by both and in total, with shares and ranks.

    One grouping-sets aggregate computes every level; ``level`` names it, and
    share and rank compare rows of the same level (within the month for the
    month-and-region level).
    """
    accounts = read_table(spark, data_dir, "accounts", ["user_id", "region"])
    paid = paid_orders(spark, data_dir).withColumn("month", F.trunc(F.to_date("order_date"), "month"))
    j = paid.join(accounts, paid.buyer_id == accounts.user_id, "left")
    agg = j.groupingSets([["month", "region"], ["month"], ["region"], []], "month", "region").agg(
        F.grouping_id().alias("_g"), F.sum("total_amount").cast("decimal(18,2)").alias("revenue"),
        F.count(F.lit(1)).alias("orders"), F.count_distinct("buyer_id").alias("buyers"))
    level = (F.when(F.col("_g") == 0, "month_region").when(F.col("_g") == 1, "month")
             .when(F.col("_g") == 2, "region").otherwise("total"))
    out = agg.withColumn("level", level)
    within = F.when(F.col("level") == "month_region", F.col("month"))
    w = Window.partitionBy("level", "_within")
    out = out.withColumn("_within", within)
    return out.select(
        "level", "month", "region", "revenue", "orders", "buyers",
        F.round(F.col("revenue") / F.col("orders"), 2).cast("double").alias("aov"),
        (F.col("revenue").cast("double") / F.sum(F.col("revenue").cast("double")).over(w)).alias("revenue_share"),
        F.rank().over(w.orderBy(F.col("revenue").desc())).cast("int").alias("revenue_rank"))


METRIC_BREAKDOWN_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
j AS (SELECT date_trunc('month', p.order_date)::DATE AS month, a.region, p.total_amount, p.buyer_id
      FROM paid p LEFT JOIN accounts a ON a.user_id = p.buyer_id),
g AS (SELECT CASE grouping(month, region) WHEN 0 THEN 'month_region' WHEN 1 THEN 'month' WHEN 2 THEN 'region'
                  ELSE 'total' END AS level, month, region, sum(total_amount)::DECIMAL(18,2) AS revenue,
             count(*)::BIGINT AS orders, count(DISTINCT buyer_id)::BIGINT AS buyers
      FROM j GROUP BY GROUPING SETS ((month, region), (month), (region), ())),
w AS (SELECT *, CASE WHEN level = 'month_region' THEN month END AS within FROM g)
SELECT level, month, region, revenue, orders, buyers,
       ((revenue * 100)::BIGINT * 2 + orders) // (2 * orders) / 100.0 AS aov,
       revenue::DOUBLE / sum(revenue::DOUBLE) OVER (PARTITION BY level, within) AS revenue_share,
       (rank() OVER (PARTITION BY level, within ORDER BY revenue DESC))::INTEGER AS revenue_rank
FROM w
"""


def calendar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings put on the market by weekday name, by month number and by year, from one grouping-sets pass."""
    d = read_table(spark, data_dir, "listings", ["first_day_exposition"]).select(
        F.date_format("first_day_exposition", "EEEE").alias("weekday"),
        F.month("first_day_exposition").alias("month"), F.year("first_day_exposition").alias("year"))
    agg = d.groupingSets([["weekday"], ["month"], ["year"]], "weekday", "month", "year").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("listings"))
    dimension = F.when(F.col("_g") == 3, "weekday").when(F.col("_g") == 5, "month").otherwise("year")
    value = F.coalesce(F.col("weekday"), F.col("month").cast("string"), F.col("year").cast("string"))
    return agg.select(dimension.alias("dimension"), value.alias("value"), "listings")


CALENDAR_PROFILE_SQL = """
SELECT 'weekday' AS dimension, dayname(first_day_exposition) AS value, count(*)::BIGINT AS listings FROM listings GROUP BY 2
UNION ALL SELECT 'month', month(first_day_exposition)::VARCHAR, count(*) FROM listings GROUP BY 2
UNION ALL SELECT 'year', year(first_day_exposition)::VARCHAR, count(*) FROM listings GROUP BY 2
"""
