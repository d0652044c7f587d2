"""Marketplace jobs: conversion, order value, revenue per user, cohorts, top lists.

Inputs: ``accounts``, ``shop_orders`` (an export of order versions),
``order_lines``, ``products``, ``categories`` and ``reviews``. Unless stated
otherwise an order means its current version (the one with the latest
``updated_at``) and "paid" means any status other than 'canceled'.

Each job is a function of ``(spark, data_dir)`` returning a lazy DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over the raw
tables (DuckDB dialect); the test-suite compares both.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.functions.dates import calendar_days, month_start
from metricloom.functions.text import lower_trim
from metricloom.operators.quantiles import percentile_cont, ranged_quantiles
from metricloom.operators.relational import top_k
from metricloom.plans.common import current_orders, is_cancelled, paid_orders
from metricloom.sources.tables import read_table

# Latest version per order in SQL, shared by the statements below.
CURRENT_ORDERS_CTE = """
cur AS (
  SELECT order_id, buyer_id, order_date, nullif(lower(trim(status)), '') AS status,
         total_amount, updated_at
  FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
paid AS (SELECT * FROM cur WHERE status IS DISTINCT FROM 'canceled')"""


def _d(value: str | date) -> date:
    return value if isinstance(value, date) else date.fromisoformat(value)


# ---------------------------------------------------------------- conversion

def buyer_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of registered accounts that appear as the buyer of any order row."""
    accounts = read_table(spark, data_dir, "accounts", ["user_id"]).distinct()
    buyers = read_table(spark, data_dir, "shop_orders", ["buyer_id"]).distinct()
    converted = accounts.join(buyers, accounts.user_id == buyers.buyer_id, "left_semi")
    registered = accounts.select(F.count(F.lit(1)).alias("registered"))
    return (registered
            .withColumn("buyers", converted.select(F.count(F.lit(1))).scalar())
            .withColumn("conversion_rate",
                        F.try_divide(F.col("buyers").cast("double"), F.col("registered"))))


BUYER_CONVERSION_SQL = """
WITH reg AS (SELECT DISTINCT user_id FROM accounts),
     b AS (SELECT DISTINCT buyer_id FROM shop_orders WHERE buyer_id IS NOT NULL)
SELECT (SELECT count(*) FROM reg)::BIGINT AS registered,
       (SELECT count(*) FROM reg WHERE user_id IN (SELECT buyer_id FROM b))::BIGINT AS buyers,
       (SELECT count(*) FROM reg WHERE user_id IN (SELECT buyer_id FROM b))::DOUBLE
         / (SELECT count(*) FROM reg) AS conversion_rate
"""


# ------------------------------------------------------------- order values

def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and AOV of paid current orders per month, plus an all-time row (month NULL)."""
    paid = paid_orders(spark, data_dir).withColumn("month", month_start("order_date"))
    out = paid.rollup("month").agg(
        F.count("order_id").alias("orders"),
        F.sum("total_amount").cast("decimal(18,2)").alias("revenue"))
    return out.withColumn("aov", F.round(F.col("revenue").cast("double") / F.col("orders"), 2))


AVERAGE_ORDER_VALUE_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT date_trunc('month', order_date)::DATE AS month, count(DISTINCT order_id)::BIGINT AS orders,
       sum(total_amount)::DECIMAL(18,2) AS revenue,
       round(sum(total_amount)::DOUBLE / count(DISTINCT order_id), 2) AS aov
FROM paid GROUP BY ROLLUP (date_trunc('month', order_date)::DATE)
"""


def items_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean summed quantity per order over the orders that have lines."""
    lines = read_table(spark, data_dir, "order_lines", ["order_id", "quantity"])
    per_order = lines.groupBy("order_id").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("items"))
    return per_order.agg(F.count(F.lit(1)).alias("orders"),
                         F.round(F.avg("items"), 2).alias("items_per_order"))


ITEMS_PER_ORDER_SQL = """
WITH per AS (SELECT order_id, coalesce(sum(quantity), 0) AS items FROM order_lines GROUP BY order_id)
SELECT count(*)::BIGINT AS orders, round(avg(items), 2)::DOUBLE AS items_per_order FROM per
"""


def arpu_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid revenue per month divided by every account registered by the month's end.

    A month with orders before any registration has no ARPU (NULL).
    Registrations are reduced to counts per month first; the running total
    over months is then a window over a calendar-sized table.
    """
    revenue = (paid_orders(spark, data_dir).withColumn("month", month_start("order_date"))
               .groupBy("month").agg(F.sum("total_amount").cast("decimal(18,2)").alias("revenue")))
    regs = (read_table(spark, data_dir, "accounts", ["registration_date"])
            .groupBy(month_start("registration_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_users")))
    timeline = (revenue.select("month", "revenue", F.lit(0).cast("long").alias("new_users"))
                .unionByName(regs.select("month", F.lit(None).cast("decimal(18,2)").alias("revenue"),
                                         "new_users")))
    w = Window.orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    timeline = timeline.withColumn("users", F.sum("new_users").over(w))
    out = timeline.filter(F.col("revenue").isNotNull())
    return out.select("month", "revenue", F.col("users").cast("long").alias("users"),
                      F.round(F.try_divide(F.col("revenue").cast("double"), F.col("users")), 0).alias("arpu"))


ARPU_MONTHLY_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
m AS (SELECT date_trunc('month', order_date)::DATE AS month, sum(total_amount) AS revenue
      FROM paid GROUP BY 1)
SELECT month, revenue::DECIMAL(18,2) AS revenue,
       (SELECT count(*) FROM accounts a WHERE a.registration_date < m.month + INTERVAL 1 MONTH)::BIGINT AS users,
       round(revenue::DOUBLE / nullif((SELECT count(*) FROM accounts a
                                       WHERE a.registration_date < m.month + INTERVAL 1 MONTH), 0), 0) AS arpu
FROM m
"""


def arppu_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid revenue per month divided by the distinct paying buyers of the month."""
    paid = (paid_orders(spark, data_dir).filter(F.col("buyer_id").isNotNull())
            .withColumn("month", month_start("order_date")))
    out = paid.groupBy("month").agg(F.count_distinct("buyer_id").alias("payers"),
                                    F.sum("total_amount").cast("decimal(18,2)").alias("revenue"))
    return out.withColumn("arppu", F.round(F.col("revenue").cast("double") / F.col("payers"), 2))


ARPPU_MONTHLY_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT date_trunc('month', order_date)::DATE AS month, count(DISTINCT buyer_id)::BIGINT AS payers,
       sum(total_amount)::DECIMAL(18,2) AS revenue,
       round(sum(total_amount)::DOUBLE / count(DISTINCT buyer_id), 2) AS arppu
FROM paid WHERE buyer_id IS NOT NULL GROUP BY 1
"""


# ------------------------------------------------------------------ cohorts

def monthly_payer_retention(spark: SparkSession, data_dir: str, cohort_month: str = "2024-01-01") -> DataFrame:
    """Of the buyers who paid in ``cohort_month``, the share paying in each later month, per signup channel."""
    cohort_start = _d(cohort_month)
    accounts = read_table(spark, data_dir, "accounts", ["user_id", "signup_channel"])
    buyer_months = (paid_orders(spark, data_dir)
                    .select("buyer_id", month_start("order_date").alias("month"))
                    .join(accounts, F.col("buyer_id") == F.col("user_id"), "inner")
                    .select("buyer_id", "month", F.col("signup_channel").alias("segment"))
                    .distinct())
    cohort = buyer_months.filter(F.col("month") == F.lit(cohort_start)).select("buyer_id", "segment")
    sizes = cohort.groupBy("segment").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_month = buyer_months.select(F.max("month")).scalar()
    grid = sizes.withColumn(
        "month", F.explode(F.sequence(F.lit(cohort_start), last_month, F.expr("INTERVAL 1 MONTH"))))
    paying = (buyer_months.filter(F.col("month") >= F.lit(cohort_start))
              .join(cohort, ["buyer_id", "segment"], "left_semi")
              .groupBy("segment", "month").agg(F.count(F.lit(1)).alias("paying")))
    out = grid.join(paying, ["segment", "month"], "left").fillna({"paying": 0})
    age = ((F.year("month") - cohort_start.year) * 12 + F.month("month") - cohort_start.month)
    return out.select("segment", "month", age.cast("int").alias("age_months"),
                      F.col("cohort_size").cast("long"), F.col("paying").cast("long"),
                      F.round(F.col("paying") / F.col("cohort_size"), 2).alias("retention"))


MONTHLY_PAYER_RETENTION_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
bm AS (SELECT DISTINCT p.buyer_id, date_trunc('month', p.order_date)::DATE AS month, a.signup_channel AS segment
       FROM paid p JOIN accounts a ON a.user_id = p.buyer_id),
cohort AS (SELECT buyer_id, segment FROM bm WHERE month = DATE '2024-01-01'),
sizes AS (SELECT segment, count(*) AS cohort_size FROM cohort GROUP BY 1),
months AS (SELECT unnest(generate_series(DATE '2024-01-01', (SELECT max(month) FROM bm), INTERVAL 1 MONTH))::DATE AS month),
paying AS (SELECT bm.segment, bm.month, count(*) AS paying FROM bm JOIN cohort c USING (buyer_id, segment)
           WHERE bm.month >= DATE '2024-01-01' GROUP BY 1, 2)
SELECT s.segment, m.month,
       ((year(m.month) - 2024) * 12 + month(m.month) - 1)::INTEGER AS age_months,
       s.cohort_size::BIGINT AS cohort_size, coalesce(p.paying, 0)::BIGINT AS paying,
       round(coalesce(p.paying, 0)::DOUBLE / s.cohort_size, 2) AS retention
FROM sizes s, months m LEFT JOIN paying p ON p.segment = s.segment AND p.month = m.month
"""


def cohort_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registration month, the share of accounts ordering within one month of registering.

    The equi-join on the buyer carries the time window as a residual
    condition; adaptive execution splits a heavy buyer's partition.
    """
    accounts = read_table(spark, data_dir, "accounts", ["user_id", "registration_date"])
    orders = read_table(spark, data_dir, "shop_orders", ["buyer_id", "order_date"]).distinct()
    window_end = F.col("registration_date") + F.expr("INTERVAL 1 MONTH")
    activated = (accounts.join(orders, (F.col("buyer_id") == F.col("user_id"))
                               & (F.col("order_date") >= F.col("registration_date"))
                               & (F.col("order_date") < window_end), "left_semi")
                 .select("user_id"))
    cohorts = accounts.groupBy(month_start("registration_date").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("accounts"))
    act = (accounts.join(activated, "user_id", "left_semi")
           .groupBy(month_start("registration_date").alias("cohort_month"))
           .agg(F.count(F.lit(1)).alias("activated")))
    out = cohorts.join(act, "cohort_month", "left").fillna({"activated": 0})
    return out.select("cohort_month", "accounts", F.col("activated").cast("long"),
                      F.round(F.col("activated") / F.col("accounts"), 4).alias("activation"))


COHORT_ACTIVATION_SQL = """
WITH act AS (
  SELECT DISTINCT a.user_id FROM accounts a JOIN shop_orders o ON o.buyer_id = a.user_id
  WHERE o.order_date >= a.registration_date AND o.order_date < a.registration_date + INTERVAL 1 MONTH)
SELECT date_trunc('month', registration_date)::DATE AS cohort_month, count(*)::BIGINT AS accounts,
       count(act.user_id)::BIGINT AS activated,
       round(count(act.user_id)::DOUBLE / count(*), 4) AS activation
FROM accounts a LEFT JOIN act USING (user_id) GROUP BY 1
"""


def cohort_ltv(spark: SparkSession, data_dir: str, months: int = 3) -> DataFrame:
    """Revenue of each account's first ``months`` months (any status) over its cohort size."""
    accounts = read_table(spark, data_dir, "accounts", ["user_id", "registration_date"])
    orders = current_orders(spark, data_dir).select("order_id", "buyer_id", "order_date", "total_amount")
    window_end = F.col("registration_date") + F.expr(f"INTERVAL {int(months)} MONTH")
    counted = (orders.join(accounts, (F.col("buyer_id") == F.col("user_id"))
                           & (F.col("order_date") >= F.col("registration_date"))
                           & (F.col("order_date") < window_end), "inner")
               .groupBy(month_start("registration_date").alias("cohort_month"))
               .agg(F.sum("total_amount").alias("revenue")))
    cohorts = accounts.groupBy(month_start("registration_date").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("accounts"))
    out = cohorts.join(counted, "cohort_month", "left")
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(18,2)")
    return out.select("cohort_month", "accounts", revenue.alias("revenue"),
                      F.round(revenue.cast("double") / F.col("accounts"), 2).alias("ltv"))


COHORT_LTV_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
rev AS (SELECT date_trunc('month', a.registration_date)::DATE AS cohort_month, sum(c.total_amount) AS revenue
        FROM cur c JOIN accounts a ON c.buyer_id = a.user_id
        WHERE c.order_date >= a.registration_date AND c.order_date < a.registration_date + INTERVAL 3 MONTH
        GROUP BY 1),
co AS (SELECT date_trunc('month', registration_date)::DATE AS cohort_month, count(*) AS accounts
       FROM accounts GROUP BY 1)
SELECT co.cohort_month, co.accounts::BIGINT AS accounts,
       coalesce(rev.revenue, 0)::DECIMAL(18,2) AS revenue,
       round(coalesce(rev.revenue, 0)::DOUBLE / co.accounts, 2) AS ltv
FROM co LEFT JOIN rev USING (cohort_month)
"""


def time_to_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registration month: accounts, those that ever ordered, and median days to the first order."""
    accounts = read_table(spark, data_dir, "accounts", ["user_id", "registration_date"])
    orders = read_table(spark, data_dir, "shop_orders", ["buyer_id", "order_date"])
    first = (orders.join(accounts, (F.col("buyer_id") == F.col("user_id"))
                         & (F.col("order_date") >= F.col("registration_date")), "inner")
             .groupBy("user_id").agg(F.min("order_date").alias("first_order")))
    per_user = (accounts.join(first, "user_id", "left")
                .withColumn("days", calendar_days("first_order", "registration_date")))
    return (per_user.groupBy(month_start("registration_date").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.count("first_order").alias("converted"),
                 (F.count("first_order") / F.count(F.lit(1))).alias("conversion"),
                 percentile_cont("days", 0.5).alias("median_days")))


TIME_TO_FIRST_ORDER_SQL = """
WITH f AS (SELECT a.user_id, min(o.order_date) AS first_order
           FROM accounts a JOIN shop_orders o ON o.buyer_id = a.user_id AND o.order_date >= a.registration_date
           GROUP BY 1)
SELECT date_trunc('month', a.registration_date)::DATE AS cohort_month, count(*)::BIGINT AS accounts,
       count(f.first_order)::BIGINT AS converted, count(f.first_order)::DOUBLE / count(*) AS conversion,
       quantile_cont(date_diff('day', a.registration_date::DATE, f.first_order::DATE), 0.5)::DOUBLE AS median_days
FROM accounts a LEFT JOIN f USING (user_id) GROUP BY 1
"""


def cumulative_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly new and cumulative accounts beside the month's active buyers."""
    regs = (read_table(spark, data_dir, "accounts", ["registration_date"])
            .groupBy(month_start("registration_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_accounts")))
    active = (read_table(spark, data_dir, "shop_orders", ["buyer_id", "order_date"])
              .groupBy(month_start("order_date").alias("month"))
              .agg(F.count_distinct("buyer_id").alias("active_buyers")))
    last = active.select(F.max("month")).scalar()
    months = regs.agg(F.min("month").alias("lo")).select(
        F.explode(F.sequence("lo", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    out = months.join(regs, "month", "left").join(active, "month", "left").fillna(
        {"new_accounts": 0, "active_buyers": 0})
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = out.withColumn("total_accounts", F.sum("new_accounts").over(w))
    return out.select("month", F.col("new_accounts").cast("long"), F.col("total_accounts").cast("long"),
                      F.col("active_buyers").cast("long"),
                      F.try_divide(F.col("active_buyers").cast("double"), F.col("total_accounts"))
                      .alias("active_share"))


CUMULATIVE_BASE_SQL = """
WITH r AS (SELECT date_trunc('month', registration_date)::DATE AS month, count(*) AS new_accounts FROM accounts GROUP BY 1),
act AS (SELECT date_trunc('month', order_date)::DATE AS month, count(DISTINCT buyer_id) AS active_buyers
        FROM shop_orders GROUP BY 1),
months AS (SELECT unnest(generate_series((SELECT min(month) FROM r), (SELECT max(month) FROM act), INTERVAL 1 MONTH))::DATE AS month)
SELECT m.month, coalesce(r.new_accounts, 0)::BIGINT AS new_accounts,
       (sum(coalesce(r.new_accounts, 0)) OVER (ORDER BY m.month))::BIGINT AS total_accounts,
       coalesce(act.active_buyers, 0)::BIGINT AS active_buyers,
       coalesce(act.active_buyers, 0)::DOUBLE / nullif(sum(coalesce(r.new_accounts, 0)) OVER (ORDER BY m.month), 0) AS active_share
FROM months m LEFT JOIN r USING (month) LEFT JOIN act USING (month)
"""


# ---------------------------------------------------------------- top lists

def top_buyers_by_email(spark: SparkSession, data_dir: str, start: str = "2024-01-01",
                        end: str = "2025-01-01", k: int = 10) -> DataFrame:
    """The ``k`` biggest spenders of a period, grouped by normalised e-mail address."""
    accounts = (read_table(spark, data_dir, "accounts", ["user_id", "email"])
                .withColumn("email", lower_trim("email")).filter(F.col("email").isNotNull()))
    orders = paid_orders(spark, data_dir).filter(
        (F.col("order_date") >= F.lit(_d(start))) & (F.col("order_date") < F.lit(_d(end))))
    joined = orders.join(accounts, F.col("buyer_id") == F.col("user_id"), "inner")
    per_email = joined.groupBy("email").agg(
        F.count_distinct("user_id").alias("accounts"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_amount").cast("decimal(18,2)").alias("spend"))
    ranked = top_k(per_email, [F.col("spend").desc(), F.col("email").asc()], k)
    return ranked.select("rank", "email", "accounts", "orders", "spend")


TOP_BUYERS_BY_EMAIL_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
acc AS (SELECT user_id, nullif(lower(trim(email)), '') AS email FROM accounts),
per AS (SELECT acc.email, count(DISTINCT acc.user_id) AS accounts, count(DISTINCT p.order_id) AS orders,
               sum(p.total_amount) AS spend
        FROM paid p JOIN acc ON acc.user_id = p.buyer_id
        WHERE acc.email IS NOT NULL AND p.order_date >= TIMESTAMP '2024-01-01' AND p.order_date < TIMESTAMP '2025-01-01'
        GROUP BY 1)
SELECT (row_number() OVER (ORDER BY spend DESC, email ASC))::INTEGER AS rank, email,
       accounts::BIGINT AS accounts, orders::BIGINT AS orders, spend::DECIMAL(18,2) AS spend
FROM per ORDER BY spend DESC, email ASC LIMIT 10
"""


def cancellations_by_category(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top categories by distinct cancelled orders; orders without lines count under NULL."""
    cancelled = current_orders(spark, data_dir).filter(is_cancelled()).select("order_id")
    lines = read_table(spark, data_dir, "order_lines", ["order_id", "product_id"])
    products = read_table(spark, data_dir, "products", ["product_id", "category_id"])
    cats = read_table(spark, data_dir, "categories", ["category_id", "name"])
    touched = (cancelled.join(lines, "order_id", "left").join(products, "product_id", "left")
               .groupBy("category_id").agg(F.count_distinct("order_id").alias("cancelled_orders")))
    named = touched.join(cats, "category_id", "left").withColumnRenamed("name", "category_name")
    ranked = top_k(named, [F.col("cancelled_orders").desc(), F.col("category_id").asc_nulls_last()], k)
    return ranked.select("rank", "category_id", "category_name", "cancelled_orders")


CANCELLATIONS_BY_CATEGORY_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
t AS (SELECT p.category_id, count(DISTINCT c.order_id) AS cancelled_orders
      FROM cur c LEFT JOIN order_lines l ON l.order_id = c.order_id
      LEFT JOIN products p ON p.product_id = l.product_id
      WHERE c.status = 'canceled' GROUP BY 1)
SELECT (row_number() OVER (ORDER BY cancelled_orders DESC, t.category_id ASC NULLS LAST))::INTEGER AS rank,
       t.category_id, cat.name AS category_name, cancelled_orders::BIGINT AS cancelled_orders
FROM t LEFT JOIN categories cat ON cat.category_id = t.category_id
ORDER BY cancelled_orders DESC, t.category_id ASC NULLS LAST LIMIT 10
"""


def first_item_ranking(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Products most often found in buyers' first orders (earliest date, then lowest id)."""
    cur = current_orders(spark, data_dir).filter(F.col("buyer_id").isNotNull())
    first = (cur.groupBy("buyer_id")
             .agg(F.min_by("order_id", F.struct("order_date", "order_id")).alias("order_id")))
    lines = read_table(spark, data_dir, "order_lines", ["order_id", "product_id"])
    counts = (first.join(lines, "order_id", "inner").groupBy("product_id")
              .agg(F.count_distinct("buyer_id").alias("buyers")))
    ranked = top_k(counts, [F.col("buyers").desc(), F.col("product_id").asc()], k)
    return ranked.select("rank", "product_id", "buyers")


FIRST_ITEM_RANKING_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
f AS (SELECT buyer_id, order_id FROM cur WHERE buyer_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY buyer_id ORDER BY order_date, order_id) = 1),
c AS (SELECT l.product_id, count(DISTINCT f.buyer_id) AS buyers FROM f JOIN order_lines l USING (order_id) GROUP BY 1)
SELECT (row_number() OVER (ORDER BY buyers DESC, product_id))::INTEGER AS rank, product_id, buyers::BIGINT AS buyers
FROM c ORDER BY buyers DESC, product_id LIMIT 10
"""


# ------------------------------------------------------------------ reports

def kpi_cards(spark: SparkSession, data_dir: str, start: str = "2024-01-01", end: str = "2025-01-01") -> DataFrame:
    """Headline totals of current orders placed in ``[start, end)``."""
    cur = current_orders(spark, data_dir).filter(
        (F.col("order_date") >= F.lit(_d(start))) & (F.col("order_date") < F.lit(_d(end))))
    paid = ~F.coalesce(is_cancelled(), F.lit(False))
    out = cur.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(is_cancelled()).alias("cancelled"),
        F.sum(F.when(paid, F.col("total_amount"))).cast("decimal(18,2)").alias("revenue"),
        F.count_distinct(F.when(paid, F.col("buyer_id"))).alias("buyers"),
        F.count_if(paid).alias("_paid"))
    return out.select("orders", "cancelled", "revenue", "buyers",
                      F.try_divide(F.col("revenue").cast("double"), F.col("_paid")).alias("aov"),
                      F.try_divide(F.col("cancelled").cast("double"), F.col("orders")).alias("cancel_share"))


KPI_CARDS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
w AS (SELECT * FROM cur WHERE order_date >= TIMESTAMP '2024-01-01' AND order_date < TIMESTAMP '2025-01-01')
SELECT count(*)::BIGINT AS orders, count(*) FILTER (WHERE status = 'canceled')::BIGINT AS cancelled,
       sum(total_amount) FILTER (WHERE status IS DISTINCT FROM 'canceled')::DECIMAL(18,2) AS revenue,
       count(DISTINCT buyer_id) FILTER (WHERE status IS DISTINCT FROM 'canceled')::BIGINT AS buyers,
       (sum(total_amount) FILTER (WHERE status IS DISTINCT FROM 'canceled'))::DOUBLE
         / nullif(count(*) FILTER (WHERE status IS DISTINCT FROM 'canceled'), 0) AS aov,
       (count(*) FILTER (WHERE status = 'canceled'))::DOUBLE / nullif(count(*), 0) AS cancel_share
FROM w
"""


def mom_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly paid revenue with month-on-month and year-on-year change and direction.

    Missing months are filled with 0 first, so the lags below always refer to
    the calendar month one and twelve months back.
    """
    monthly = (paid_orders(spark, data_dir).groupBy(month_start("order_date").alias("month"))
               .agg(F.sum("total_amount").alias("revenue")))
    bounds = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    series = months.join(monthly, "month", "left").withColumn(
        "revenue", F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(18,2)"))
    w = Window.orderBy("month")
    prev, prev_year = F.lag("revenue", 1).over(w), F.lag("revenue", 12).over(w)
    rev = F.col("revenue").cast("double")
    series = (series.withColumn("mom", F.when(prev != 0, rev / prev.cast("double") - 1))
              .withColumn("yoy", F.when(prev_year != 0, rev / prev_year.cast("double") - 1)))
    direction = (F.when(F.col("mom") > 0, "up").when(F.col("mom") < 0, "down")
                 .when(F.col("mom") == 0, "flat"))
    return series.select("month", "revenue", "mom", "yoy", direction.alias("direction"))


MOM_YOY_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
m AS (SELECT date_trunc('month', order_date)::DATE AS month, sum(total_amount) AS revenue FROM paid GROUP BY 1),
months AS (SELECT unnest(generate_series((SELECT min(month) FROM m), (SELECT max(month) FROM m), INTERVAL 1 MONTH))::DATE AS month),
s AS (SELECT months.month, coalesce(m.revenue, 0) AS revenue FROM months LEFT JOIN m USING (month)),
l AS (SELECT month, revenue, lag(revenue, 1) OVER (ORDER BY month) AS p1, lag(revenue, 12) OVER (ORDER BY month) AS p12 FROM s)
SELECT month, revenue::DECIMAL(18,2) AS revenue,
       CASE WHEN p1 <> 0 THEN revenue::DOUBLE / p1::DOUBLE - 1 END AS mom,
       CASE WHEN p12 <> 0 THEN revenue::DOUBLE / p12::DOUBLE - 1 END AS yoy,
       CASE WHEN p1 <> 0 AND revenue > p1 THEN 'up' WHEN p1 <> 0 AND revenue < p1 THEN 'down'
            WHEN p1 <> 0 THEN 'flat' END AS direction
FROM l
"""


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-time versus repeat buyers: counts, share, orders and revenue per buyer."""
    per = (paid_orders(spark, data_dir).filter(F.col("buyer_id").isNotNull())
           .groupBy("buyer_id").agg(F.count("order_id").alias("orders"),
                                    F.sum("total_amount").alias("revenue")))
    seg = per.withColumn("segment", F.when(F.col("orders") == 1, "one_time").otherwise("repeat"))
    out = seg.groupBy("segment").agg(F.count(F.lit(1)).alias("buyers"),
                                     F.sum("orders").alias("_orders"), F.sum("revenue").alias("_rev"))
    return out.select("segment", "buyers",
                      (F.col("buyers") / F.sum("buyers").over(Window.partitionBy())).alias("share"),
                      (F.col("_orders") / F.col("buyers")).alias("orders_per_buyer"),
                      (F.col("_rev").cast("double") / F.col("buyers")).alias("revenue_per_buyer"))


REPEAT_BUYERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
per AS (SELECT buyer_id, count(DISTINCT order_id) AS orders, sum(total_amount) AS revenue
        FROM paid WHERE buyer_id IS NOT NULL GROUP BY 1),
s AS (SELECT CASE WHEN orders = 1 THEN 'one_time' ELSE 'repeat' END AS segment, count(*) AS buyers,
             sum(orders) AS o, sum(revenue) AS r FROM per GROUP BY 1)
SELECT segment, buyers::BIGINT AS buyers, buyers::DOUBLE / sum(buyers) OVER () AS share,
       o::DOUBLE / buyers AS orders_per_buyer, r::DOUBLE / buyers AS revenue_per_buyer FROM s
"""


def monthly_spend_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer and month, paid spend and its running total.

    The running window is per buyer over that buyer's months only (after the
    monthly aggregate), so even the heaviest buyer has a calendar-sized partition.
    """
    monthly = (paid_orders(spark, data_dir).filter(F.col("buyer_id").isNotNull())
               .groupBy("buyer_id", month_start("order_date").alias("month"))
               .agg(F.sum("total_amount").cast("decimal(18,2)").alias("spend")))
    w = Window.partitionBy("buyer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_spend", F.sum("spend").over(w).cast("decimal(18,2)"))


MONTHLY_SPEND_RUNNING_TOTAL_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
m AS (SELECT buyer_id, date_trunc('month', order_date)::DATE AS month, sum(total_amount) AS spend
      FROM paid WHERE buyer_id IS NOT NULL GROUP BY 1, 2)
SELECT buyer_id, month, spend::DECIMAL(18,2) AS spend,
       (sum(spend) OVER (PARTITION BY buyer_id ORDER BY month))::DECIMAL(18,2) AS cumulative_spend FROM m
"""


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar year of ``order_date``: rows, months present, first and last time."""
    rows = read_table(spark, data_dir, "shop_orders", ["order_date"])
    return (rows.groupBy(F.year("order_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.month("order_date")).cast("int").alias("months"),
                 F.min("order_date").alias("first_time"), F.max("order_date").alias("last_time")))


PERIOD_COVERAGE_SQL = """
SELECT year(order_date)::INTEGER AS year, count(*)::BIGINT AS rows,
       count(DISTINCT month(order_date))::INTEGER AS months,
       min(order_date) AS first_time, max(order_date) AS last_time
FROM shop_orders GROUP BY 1
"""


# ------------------------------------------------------------ product views

def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, orders and buyer share per catalogue product, never-bought products included."""
    paid = paid_orders(spark, data_dir).select("order_id", "buyer_id")
    lines = read_table(spark, data_dir, "order_lines", ["order_id", "product_id", "quantity"])
    sold = (lines.join(paid, "order_id", "inner").groupBy("product_id")
            .agg(F.sum("quantity").alias("units"), F.count_distinct("order_id").alias("orders"),
                 F.count_distinct("buyer_id").alias("buyers")))
    all_buyers = paid.select(F.count_distinct("buyer_id")).scalar()
    products = read_table(spark, data_dir, "products", ["product_id"])
    out = products.join(sold, "product_id", "left").fillna({"units": 0, "orders": 0, "buyers": 0})
    return out.select("product_id", F.col("units").cast("long"), F.col("orders").cast("long"),
                      F.col("buyers").cast("long"),
                      F.try_divide(F.col("buyers").cast("double"), all_buyers).alias("buyer_share"))


ITEM_POPULARITY_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
s AS (SELECT l.product_id, sum(l.quantity) AS units, count(DISTINCT l.order_id) AS orders,
             count(DISTINCT p.buyer_id) AS buyers
      FROM order_lines l JOIN paid p USING (order_id) GROUP BY 1)
SELECT pr.product_id, coalesce(s.units, 0)::BIGINT AS units, coalesce(s.orders, 0)::BIGINT AS orders,
       coalesce(s.buyers, 0)::BIGINT AS buyers,
       coalesce(s.buyers, 0)::DOUBLE / nullif((SELECT count(DISTINCT buyer_id) FROM paid), 0) AS buyer_share
FROM products pr LEFT JOIN s USING (product_id)
"""


def bought_together(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` products most often in the same order as each product, with share and lift.

    Each order counts a pair once, whatever the quantities. A pair is counted in one direction and then
    listed in both. Orders stay small next to the table; a very large one is split by the skew join.
    """
    lines = read_table(spark, data_dir, "order_lines", ["order_id", "product_id"])
    baskets = lines.dropna().distinct()
    orders = lines.select(F.count_distinct("order_id")).scalar()
    held = baskets.groupBy("product_id").agg(F.count("*").alias("orders_of"))
    pairs = (baskets.join(baskets.withColumnRenamed("product_id", "other_product_id"), "order_id")
             .filter("product_id < other_product_id")
             .groupBy("product_id", "other_product_id").agg(F.count("*").alias("orders_together")))
    both = F.array(F.struct("product_id", "other_product_id"),
                   F.struct(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id")))
    place = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "other_product_id"))
    best = pairs.select(F.inline(both), "orders_together").withColumn("place", place).filter(F.col("place") <= k)
    best = best.join(held, "product_id").join(
        held.select(F.col("product_id").alias("other_product_id"), F.col("orders_of").alias("orders_of_other")), "other_product_id")
    return best.select("product_id", F.col("place").cast("int"), "other_product_id", "orders_together",
                       (F.col("orders_together") / F.col("orders_of")).alias("share"),
                       (F.col("orders_together").cast("double") * orders
                        / (F.col("orders_of").cast("double") * F.col("orders_of_other"))).alias("lift"))


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id, y.product_id AS other_product_id, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, other_product_id) AS place FROM p)
SELECT r.product_id, r.place::INT AS place, r.other_product_id, r.orders_together, r.orders_together / a.n AS share,
       r.orders_together / a.n / (o.n / (SELECT count(DISTINCT order_id) FROM order_lines)) AS lift
FROM r JOIN n a ON a.product_id = r.product_id JOIN n o ON o.product_id = r.other_product_id WHERE r.place <= 5
"""


def price_dynamics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean and median paid unit price per category and the change of the mean.

    The previous month is joined by calendar month (not by row order), so a
    category missing a month gets NULL change rather than a stale comparison.
    """
    cur = current_orders(spark, data_dir).select("order_id", month_start("order_date").alias("month"))
    lines = read_table(spark, data_dir, "order_lines", ["order_id", "product_id", "price_at_order_time"])
    products = read_table(spark, data_dir, "products", ["product_id", "category_id"])
    sold = (lines.join(cur, "order_id", "inner").join(products, "product_id", "left")
            .select("category_id", "month", "price_at_order_time"))
    monthly = sold.groupBy("category_id", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.avg(F.col("price_at_order_time").cast("double")).alias("mean_price"))
    medians = ranged_quantiles(sold, "price_at_order_time", [0.5], by=["category_id", "month"]).select(
        F.col("category_id").alias("_of"), F.col("month").alias("_in"), F.col("q").alias("median_price"))
    prev = monthly.select(F.col("category_id").alias("_cat"),
                          F.add_months("month", 1).alias("_month"), F.col("mean_price").alias("_prev"))
    out = monthly.join(prev, monthly.category_id.eqNullSafe(prev._cat) & (monthly.month == prev._month), "left")
    out = out.join(medians, F.col("category_id").eqNullSafe(F.col("_of")) & F.col("month").eqNullSafe(F.col("_in")), "left")
    return out.select("category_id", "month", "lines", "mean_price", "median_price",
                      F.try_divide(F.col("mean_price"), F.col("_prev")).alias("_ratio")) \
        .withColumn("change", F.col("_ratio") - 1).drop("_ratio")


PRICE_DYNAMICS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
m AS (SELECT p.category_id, date_trunc('month', c.order_date)::DATE AS month, count(*) AS lines,
             avg(l.price_at_order_time::DOUBLE) AS mean_price,
             quantile_cont(l.price_at_order_time::DOUBLE, 0.5) AS median_price
      FROM order_lines l JOIN cur c USING (order_id) LEFT JOIN products p USING (product_id) GROUP BY 1, 2)
SELECT a.category_id, a.month, a.lines::BIGINT AS lines, a.mean_price, a.median_price::DOUBLE AS median_price,
       a.mean_price / nullif(b.mean_price, 0) - 1 AS change
FROM m a LEFT JOIN m b ON a.category_id IS NOT DISTINCT FROM b.category_id AND b.month = a.month - INTERVAL 1 MONTH
"""


def rating_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review rating per product banded High (>= 4.5), Medium (>= 4) or Low; unrated get NULL."""
    reviews = read_table(spark, data_dir, "reviews", ["product_id", "rating"])
    stats = reviews.groupBy("product_id").agg(F.count("rating").alias("reviews"),
                                              F.avg("rating").alias("mean_rating"))
    products = read_table(spark, data_dir, "products", ["product_id"])
    out = products.join(stats, "product_id", "left").fillna({"reviews": 0})
    band = (F.when(F.col("mean_rating").isNull(), F.lit(None))
            .when(F.col("mean_rating") >= 4.5, "High").when(F.col("mean_rating") >= 4, "Medium")
            .otherwise("Low"))
    return out.select("product_id", F.col("reviews").cast("long"), "mean_rating", band.alias("band"))


RATING_BANDS_SQL = """
WITH s AS (SELECT product_id, count(rating) AS reviews, avg(rating) AS mean_rating FROM reviews GROUP BY 1)
SELECT p.product_id, coalesce(s.reviews, 0)::BIGINT AS reviews, s.mean_rating,
       CASE WHEN s.mean_rating IS NULL THEN NULL WHEN s.mean_rating >= 4.5 THEN 'High'
            WHEN s.mean_rating >= 4 THEN 'Medium' ELSE 'Low' END AS band
FROM products p LEFT JOIN s USING (product_id)
"""

# Upper-closed price bins (lower, upper]; the fixed edges of the report.
PRICE_EDGES = [0.0, 500.0, 1000.0, 5000.0, 20000.0, 100000.0]


def price_bins_by_edges(spark: SparkSession, data_dir: str, edges: list[float] | None = None) -> DataFrame:
    """Products per right-closed price bin; out-of-range and NULL prices form the NULL bin."""
    edges = edges or PRICE_EDGES
    price = F.col("price").cast("double")
    idx = F.lit(None).cast("int")
    for i in range(len(edges) - 2, -1, -1):
        idx = F.when((price > edges[i]) & (price <= edges[i + 1]), F.lit(i)).otherwise(idx)
    counts = (read_table(spark, data_dir, "products", ["price"])
              .groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("products")))
    bins = spark.createDataFrame(
        [(i, edges[i], edges[i + 1]) for i in range(len(edges) - 1)] + [(None, None, None)],
        "bin int, lower double, upper double")
    out = bins.join(counts, bins.bin.eqNullSafe(counts.bin), "left")
    return out.select("lower", "upper", F.coalesce("products", F.lit(0)).cast("long").alias("products"))


PRICE_BINS_BY_EDGES_SQL = """
WITH b AS (SELECT * FROM (VALUES (0, 0.0, 500.0), (1, 500.0, 1000.0), (2, 1000.0, 5000.0), (3, 5000.0, 20000.0),
                                 (4, 20000.0, 100000.0), (NULL, NULL, NULL)) t(bin, lower, upper)),
c AS (SELECT b.bin, count(*) AS products FROM products p
      LEFT JOIN b ON p.price::DOUBLE > b.lower AND p.price::DOUBLE <= b.upper GROUP BY 1)
SELECT b.lower::DOUBLE AS lower, b.upper::DOUBLE AS upper, coalesce(c.products, 0)::BIGINT AS products
FROM b LEFT JOIN c ON b.bin IS NOT DISTINCT FROM c.bin
"""


def category_share_of_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's order lines as a share of its parent's lines, ranked inside the parent."""
    lines = read_table(spark, data_dir, "order_lines", ["product_id"])
    products = read_table(spark, data_dir, "products", ["product_id", "category_id"])
    cats = read_table(spark, data_dir, "categories", ["category_id", "parent_category_id"])
    per = (lines.join(products, "product_id", "inner").join(cats, "category_id", "inner")
           .groupBy("category_id", F.coalesce("parent_category_id", "category_id").alias("parent_id"))
           .agg(F.count(F.lit(1)).alias("lines")))
    w = Window.partitionBy("parent_id")
    return per.select("category_id", "parent_id", "lines",
                      (F.col("lines") / F.sum("lines").over(w)).alias("share"),
                      F.rank().over(w.orderBy(F.col("lines").desc())).cast("int").alias("rank"))


CATEGORY_SHARE_OF_PARENT_SQL = """
WITH per AS (SELECT c.category_id, coalesce(c.parent_category_id, c.category_id) AS parent_id, count(*) AS lines
             FROM order_lines l JOIN products p USING (product_id) JOIN categories c ON c.category_id = p.category_id
             GROUP BY 1, 2)
SELECT category_id, parent_id, lines::BIGINT AS lines, lines::DOUBLE / sum(lines) OVER (PARTITION BY parent_id) AS share,
       (rank() OVER (PARTITION BY parent_id ORDER BY lines DESC))::INTEGER AS rank FROM per
"""


def buyers_also_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids that are both marketplace buyers and audiobook listeners."""
    buyers = (read_table(spark, data_dir, "shop_orders", ["buyer_id"])
              .filter(F.col("buyer_id").isNotNull()).select(F.col("buyer_id").alias("user_id")))
    listeners = read_table(spark, data_dir, "listen_sessions", ["user_id"])
    return buyers.intersect(listeners)


BUYERS_ALSO_LISTENERS_SQL = """
SELECT buyer_id AS user_id FROM shop_orders WHERE buyer_id IS NOT NULL
INTERSECT SELECT user_id FROM listen_sessions
"""


# -------------------------------------------------------------------- marts

def user_order_mart(spark: SparkSession, data_dir: str, start: str = "2024-01-01",
                    end: str = "2025-01-01") -> DataFrame:
    """Every account registered before ``end`` with each of its current orders in ``[start, end)``.

    Both sides are filtered before the left join, so accounts without orders
    in the period keep one row with NULL order columns.
    """
    accounts = (read_table(spark, data_dir, "accounts", ["user_id", "registration_date", "user_type"])
                .filter(F.col("registration_date") < F.lit(_d(end)))
                .withColumn("user_type", lower_trim("user_type")))
    orders = current_orders(spark, data_dir).filter(
        (F.col("order_date") >= F.lit(_d(start))) & (F.col("order_date") < F.lit(_d(end)))
        & F.col("buyer_id").isNotNull())
    out = accounts.join(orders, accounts.user_id == orders.buyer_id, "left")
    return out.select("user_id", "registration_date", "user_type", "order_id", "order_date", "status",
                      "total_amount")


USER_ORDER_MART_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT a.user_id, a.registration_date, nullif(lower(trim(a.user_type)), '') AS user_type,
       c.order_id, c.order_date, c.status, c.total_amount
FROM accounts a LEFT JOIN cur c ON c.buyer_id = a.user_id
     AND c.order_date >= TIMESTAMP '2024-01-01' AND c.order_date < TIMESTAMP '2025-01-01'
WHERE a.registration_date < TIMESTAMP '2025-01-01'
"""


def order_mart_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-line mart as a lazy frame (see ``order_mart`` for the written table).

    Quantities are not multiplied by reviews: the review side is first reduced
    to the latest review per (user, product), so each line joins at most one.
    """
    cur = current_orders(spark, data_dir).select("order_id", "order_date", "status", "buyer_id")
    lines = read_table(spark, data_dir, "order_lines",
                       ["order_item_id", "order_id", "product_id", "quantity", "price_at_order_time"])
    products = read_table(spark, data_dir, "products", ["product_id", "title", "seller_id", "category_id"])
    cats = read_table(spark, data_dir, "categories", ["category_id", "name"])
    buyers = read_table(spark, data_dir, "accounts", ["user_id", "email"])
    reviews = read_table(spark, data_dir, "reviews", ["review_id", "user_id", "product_id", "rating", "review_date"])
    latest_review = (reviews.groupBy("user_id", "product_id")
                     .agg(F.max_by(F.struct("rating", "review_date"),
                                   F.struct("review_date", "review_id")).alias("r"))
                     .select(F.col("user_id").alias("_ruser"), F.col("product_id").alias("_rprod"),
                             F.col("r.rating").alias("rating"), F.col("r.review_date").alias("review_date")))
    out = (cur.join(lines, "order_id", "left")
           .join(products, "product_id", "left")
           .join(cats, "category_id", "left")
           .join(buyers, F.col("buyer_id") == F.col("user_id"), "left")
           .join(latest_review, (F.col("_ruser") == F.col("buyer_id")) & (F.col("_rprod") == F.col("product_id")),
                 "left"))
    amount = (F.col("quantity") * F.col("price_at_order_time")).cast("decimal(18,2)")
    return out.select("order_id", "order_item_id", "order_date", "status", "buyer_id",
                      F.col("email").alias("buyer_email"), "product_id", "title", "seller_id", "category_id",
                      F.col("name").alias("category_name"), "quantity", amount.alias("line_amount"),
                      "rating", "review_date")


def order_mart(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the order-line mart partitioned by order month and return the written rows."""
    from metricloom.sources.files import resolve_root, write_run
    root = resolve_root(spark, out_dir)
    mart = order_mart_frame(spark, data_dir).withColumn("order_month", month_start("order_date"))
    mart = mart.hint("rebalance", "order_month")  # few files per month
    path = write_run(mart, root, "order_mart", partition_by=["order_month"])
    return spark.read.parquet(path).drop("order_month")


ORDER_MART_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
rv AS (SELECT user_id, product_id, rating, review_date FROM reviews
       QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY review_date DESC, review_id DESC) = 1)
SELECT c.order_id, l.order_item_id, c.order_date, c.status, c.buyer_id, a.email AS buyer_email, l.product_id,
       p.title, p.seller_id, p.category_id, cat.name AS category_name, l.quantity,
       (l.quantity * l.price_at_order_time)::DECIMAL(18,2) AS line_amount, rv.rating, rv.review_date
FROM cur c LEFT JOIN order_lines l ON l.order_id = c.order_id
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN categories cat ON cat.category_id = p.category_id
LEFT JOIN accounts a ON a.user_id = c.buyer_id
LEFT JOIN rv ON rv.user_id = c.buyer_id AND rv.product_id = l.product_id
"""


def export_orders_extract(spark: SparkSession, data_dir: str, start: str = "2024-01-01",
                          end: str = "2024-07-01", out_dir: str | None = None) -> DataFrame:
    """Write the current orders of ``[start, end)`` as a ';'-separated extract; return those rows."""
    from metricloom.sources.files import resolve_root, sink_csv
    rows = current_orders(spark, data_dir).filter(
        (F.col("order_date") >= F.lit(_d(start))) & (F.col("order_date") < F.lit(_d(end)))
    ).select("order_id", "buyer_id", "order_date", "status", "total_amount")
    sink_csv(rows, resolve_root(spark, out_dir), "orders_extract", sep=";")
    return rows


EXPORT_ORDERS_EXTRACT_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT order_id, buyer_id, order_date, status, total_amount FROM cur
WHERE order_date >= TIMESTAMP '2024-01-01' AND order_date < TIMESTAMP '2024-07-01'
"""

MARKETPLACE_TABLES = ["accounts", "products", "categories", "shop_orders", "order_lines", "reviews"]


def load_catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the marketplace tables by name and report rows and columns of each."""
    from metricloom.sources.files import load_catalog
    return load_catalog(spark, data_dir, MARKETPLACE_TABLES)


LOAD_CATALOG_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count, "
    f"(SELECT count(*) FROM (DESCRIBE {t}))::INTEGER AS column_count FROM {t}"
    for t in MARKETPLACE_TABLES)
