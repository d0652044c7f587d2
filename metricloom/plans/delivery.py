"""Food-delivery app jobs over the event log: ingest, activity, retention, partners, sessions.

Input ``app_events`` is an append-only log where an event may be delivered
more than once (copies share ``event_id`` and all values) and may arrive days
late. Event names are trimmed and lower-cased before use. Measures that copies
cannot change (distinct users, first/last times) read the raw rows; sums and
counts first reduce the log to one row per ``event_id``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.functions.dates import month_start
from metricloom.functions.text import lower_trim, trim_or_null
from metricloom.operators.hypothesis import one_sample_ttest
from metricloom.operators.quantiles import ranged_quantiles
from metricloom.operators.relational import top_k
from metricloom.operators.sessions import sessionize
from metricloom.plans.common import app_event_rows, app_events
from metricloom.sources.tables import read_table

# One row per event id with a normalised event name, shared by the statements below.
EVENTS_CTE = """
ev AS (SELECT DISTINCT event_id, user_id, event_time, received_at, nullif(lower(trim(event)), '') AS event,
              platform, app_version, city_id, partner_id, object_id, order_id, revenue, commission
       FROM app_events)"""


def _d(value: str | date) -> date:
    return value if isinstance(value, date) else date.fromisoformat(value)


def _revenue():
    """Order revenue as exact money (cents), so sums do not depend on partitioning."""
    return F.col("revenue").cast("decimal(18,2)")


def _income():
    """Platform income of an order, revenue x commission share, exact to 1e-6."""
    return _revenue() * F.col("commission").cast("decimal(9,4)")


# ------------------------------------------------------------------- ingest

CLEAN_EVENT_COLUMNS = ["event_id", "user_id", "event_time", "event_day", "event", "platform", "app_version",
                       "city_id", "partner_id", "object_id", "order_id", "revenue", "commission", "lateness_s"]


def clean_app_events(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Split the raw log into (clean events, rejected events with a reason), one row per event id."""
    raw = read_table(spark, data_dir, "app_events").withColumn("event", lower_trim("event")).distinct()
    reason = (F.when(F.col("event").isNull(), "missing_event")
              .when(F.col("user_id").isNull(), "missing_user")
              .when(F.col("event_time").isNull(), "missing_event_time"))
    tagged = raw.withColumn("reject_reason", reason)
    lateness = F.floor(F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("received_at"))
                       / F.lit(1_000_000)).cast("long")
    clean = (tagged.filter(F.col("reject_reason").isNull())
             .withColumn("event_day", F.to_date("event_time"))
             .withColumn("lateness_s", lateness)
             .select(*CLEAN_EVENT_COLUMNS))
    rejected = tagged.filter(F.col("reject_reason").isNotNull())
    return clean, rejected


def ingest_app_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean event table (partitioned by event day) and the rejected rows; return the clean rows.

    Every run writes a new immutable run folder; a run stopped part-way is never
    visible, and a rerun over the same input produces an identical table, so the
    newest complete run is always the table to read.
    """
    from metricloom.sources.files import resolve_root, write_run
    root = resolve_root(spark, out_dir)
    clean, rejected = clean_app_events(spark, data_dir)
    # Rebalance by day: adaptive execution splits a heavy day into several files
    # and merges light ones, instead of one task per day.
    path = write_run(clean.hint("rebalance", "event_day"), root, "app_events_clean", partition_by=["event_day"])
    write_run(rejected, root, "app_events_rejected")
    return spark.read.parquet(path).select(*CLEAN_EVENT_COLUMNS)


INGEST_APP_EVENTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT event_id, user_id, event_time, event_time::DATE AS event_day, event, platform, app_version, city_id,
       partner_id, object_id, order_id, revenue, commission,
       floor(date_diff('microsecond', event_time, received_at) / 1e6)::BIGINT AS lateness_s
FROM ev WHERE event IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL
"""


# ----------------------------------------------------------------- activity

def daily_active_users(spark: SparkSession, data_dir: str, events: list[str] | None = None) -> DataFrame:
    """Distinct users per calendar day with a qualifying event (all events by default)."""
    ev = app_event_rows(spark, data_dir, ["user_id", "event_time", "event"])
    ev = ev.filter(F.col("user_id").isNotNull() & F.col("event").isNotNull())
    if events:
        ev = ev.filter(F.col("event").isin(*events))
    return ev.groupBy(F.to_date("event_time").alias("day")).agg(F.count_distinct("user_id").alias("dau"))


DAILY_ACTIVE_USERS_SQL = f"""
WITH {EVENTS_CTE}
SELECT event_time::DATE AS day, count(DISTINCT user_id)::BIGINT AS dau FROM ev
WHERE user_id IS NOT NULL AND event IS NOT NULL GROUP BY 1
"""


def monthly_active_users(spark: SparkSession, data_dir: str, events: list[str] | None = None) -> DataFrame:
    """Monthly distinct users with a qualifying event ('order' by default), mean daily actives, stickiness."""
    events = events or ["order"]
    ev = app_event_rows(spark, data_dir, ["user_id", "event_time", "event"])
    ev = ev.filter(F.col("user_id").isNotNull() & F.col("event").isin(*events))
    daily = (ev.groupBy(F.to_date("event_time").alias("day")).agg(F.count_distinct("user_id").alias("dau"))
             .groupBy(month_start("day").alias("month")).agg(F.avg("dau").alias("mean_dau")))
    monthly = ev.groupBy(month_start("event_time").alias("month")).agg(F.count_distinct("user_id").alias("mau"))
    out = monthly.join(daily, "month", "inner")
    return out.select("month", "mau", "mean_dau", (F.col("mean_dau") / F.col("mau")).alias("stickiness"))


MONTHLY_ACTIVE_USERS_SQL = f"""
WITH {EVENTS_CTE},
q AS (SELECT * FROM ev WHERE user_id IS NOT NULL AND event = 'order'),
d AS (SELECT event_time::DATE AS day, count(DISTINCT user_id) AS dau FROM q GROUP BY 1),
md AS (SELECT date_trunc('month', day)::DATE AS month, avg(dau) AS mean_dau FROM d GROUP BY 1),
mm AS (SELECT date_trunc('month', event_time)::DATE AS month, count(DISTINCT user_id) AS mau FROM q GROUP BY 1)
SELECT month, mau::BIGINT AS mau, mean_dau::DOUBLE AS mean_dau, mean_dau / mau AS stickiness FROM mm JOIN md USING (month)
"""


def daily_goal_conversion(spark: SparkSession, data_dir: str, goal: str = "order") -> DataFrame:
    """Per day: active users, users firing ``goal`` and their ratio (2 dp)."""
    ev = app_event_rows(spark, data_dir, ["user_id", "event_time", "event"])
    ev = ev.filter(F.col("user_id").isNotNull() & F.col("event").isNotNull())
    out = ev.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count_distinct("user_id").alias("active"),
        F.count_distinct(F.when(F.col("event") == goal, F.col("user_id"))).alias("converted"))
    return out.withColumn("conversion", F.round(F.col("converted") / F.col("active"), 2))


DAILY_GOAL_CONVERSION_SQL = f"""
WITH {EVENTS_CTE}
SELECT event_time::DATE AS day, count(DISTINCT user_id)::BIGINT AS active,
       count(DISTINCT CASE WHEN event = 'order' THEN user_id END)::BIGINT AS converted,
       round(count(DISTINCT CASE WHEN event = 'order' THEN user_id END)::DOUBLE / count(DISTINCT user_id), 2) AS conversion
FROM ev WHERE user_id IS NOT NULL AND event IS NOT NULL GROUP BY 1
"""


def event_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per normalised event name and their share of all named events."""
    ev = app_events(spark, data_dir, ["event"]).filter(F.col("event").isNotNull())
    counts = ev.groupBy("event").agg(F.count(F.lit(1)).alias("events"))
    return counts.withColumn("share", F.col("events") / F.sum("events").over(Window.partitionBy()))


EVENT_VALUE_COUNTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT event, count(*)::BIGINT AS events, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM ev WHERE event IS NOT NULL GROUP BY 1
"""

# Funnel steps in the order a user passes them.
FUNNEL_STEPS = ["main_page", "menu", "cart", "checkout", "order"]


def daily_funnel(spark: SparkSession, data_dir: str, steps: list[str] | None = None) -> DataFrame:
    """Per day and funnel step: distinct users and conversion from the previous step."""
    steps = steps or FUNNEL_STEPS
    ev = app_event_rows(spark, data_dir, ["user_id", "event_time", "event"]).filter(
        F.col("user_id").isNotNull())
    ev = ev.withColumn("day", F.to_date("event_time"))
    step_no = F.array_position(F.array(*[F.lit(s) for s in steps]), F.col("event")).cast("int")
    users = (ev.filter(F.col("event").isin(*steps)).groupBy("day", step_no.alias("step_no"))
             .agg(F.count_distinct("user_id").alias("users")))
    days = ev.select("day").distinct()
    grid = days.withColumn("step_no", F.explode(F.sequence(F.lit(1), F.lit(len(steps)))))
    out = grid.join(users, ["day", "step_no"], "left").fillna({"users": 0})
    prev = F.lag("users").over(Window.partitionBy("day").orderBy("step_no"))
    names = F.array(*[F.lit(s) for s in steps])
    return out.select("day", F.element_at(names, F.col("step_no")).alias("step"), "step_no",
                      F.col("users").cast("long"),
                      F.when(prev > 0, F.col("users") / prev).alias("step_conversion"))


DAILY_FUNNEL_SQL = f"""
WITH {EVENTS_CTE},
s AS (SELECT * FROM (VALUES ('main_page', 1), ('menu', 2), ('cart', 3), ('checkout', 4), ('order', 5)) t(step, step_no)),
days AS (SELECT DISTINCT event_time::DATE AS day FROM ev WHERE user_id IS NOT NULL),
u AS (SELECT event_time::DATE AS day, event AS step, count(DISTINCT user_id) AS users FROM ev
      WHERE user_id IS NOT NULL GROUP BY 1, 2),
g AS (SELECT days.day, s.step, s.step_no, coalesce(u.users, 0) AS users FROM days CROSS JOIN s
      LEFT JOIN u ON u.day = days.day AND u.step = s.step)
SELECT day, step, step_no::INTEGER AS step_no, users::BIGINT AS users,
       CASE WHEN lag(users) OVER (PARTITION BY day ORDER BY step_no) > 0
            THEN users::DOUBLE / lag(users) OVER (PARTITION BY day ORDER BY step_no) END AS step_conversion
FROM g
"""


def approx_daily_users(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct users per day and platform from mergeable HLL sketches.

    ``hll_sketch_agg`` (Apache DataSketches) keeps small groups in an exact
    coupon list and switches to a 2^lg_config_k-bucket sketch when they grow
    (relative standard error about 1.04 / sqrt(2^lg_config_k), 0.8 % at 14).
    The per-group sketches are merged map-side, so a group never gathers its
    users in one task, and the same sketches can be unioned into weekly or
    monthly figures with ``hll_union_agg``.
    """
    ev = app_event_rows(spark, data_dir, ["user_id", "event_time", "platform"]).filter(
        F.col("user_id").isNotNull())
    sketches = daily_user_sketches(ev, lg_config_k)
    return sketches.select("day", "platform", F.hll_sketch_estimate("sketch").alias("users"))


def daily_user_sketches(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One HLL sketch of ``user_id`` per calendar day and platform."""
    return events.groupBy(F.to_date("event_time").alias("day"), "platform").agg(
        F.hll_sketch_agg("user_id", lg_config_k).alias("sketch"))


# ---------------------------------------------------------------- retention

def _user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user, day) pairs: every later retention step works on this compact table."""
    ev = app_event_rows(spark, data_dir, ["user_id", "event_time"]).filter(F.col("user_id").isNotNull())
    return ev.select("user_id", F.to_date("event_time").alias("day")).distinct()


def _first_days(user_days: DataFrame) -> DataFrame:
    return user_days.groupBy("user_id").agg(F.min("day").alias("first_day"))


def retention_n_day(spark: SparkSession, data_dir: str, start: str = "2024-06-01", end: str = "2024-06-08",
                    horizon: int = 7) -> DataFrame:
    """Users of each first-day cohort active exactly N days later, N = 0..horizon.

    The rate divides by the largest retained count over N of the cohort (which
    equals the cohort size because every user is active on their first day).
    Cohort users whose day N lies beyond the data stay in the denominator.
    """
    ud = _user_days(spark, data_dir)
    first = _first_days(ud).filter((F.col("first_day") >= F.lit(_d(start))) & (F.col("first_day") < F.lit(_d(end))))
    aged = (ud.join(first, "user_id", "inner")
            .withColumn("day_n", F.datediff("day", "first_day"))
            .filter((F.col("day_n") >= 0) & (F.col("day_n") <= horizon)))
    counts = aged.groupBy("first_day", "day_n").agg(F.count(F.lit(1)).alias("retained"))
    best = F.max("retained").over(Window.partitionBy("first_day"))
    return counts.select("first_day", F.col("day_n").cast("int"), "retained",
                         F.round(F.col("retained") / best, 2).alias("retention"))


RETENTION_N_DAY_SQL = f"""
WITH {EVENTS_CTE},
ud AS (SELECT DISTINCT user_id, event_time::DATE AS day FROM ev WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(day) AS first_day FROM ud GROUP BY 1),
c AS (SELECT f.first_day, date_diff('day', f.first_day, ud.day) AS day_n, count(*) AS retained
      FROM ud JOIN f USING (user_id)
      WHERE f.first_day >= DATE '2024-06-01' AND f.first_day < DATE '2024-06-08'
        AND date_diff('day', f.first_day, ud.day) BETWEEN 0 AND 7 GROUP BY 1, 2)
SELECT first_day, day_n::INTEGER AS day_n, retained::BIGINT AS retained,
       round(retained::DOUBLE / max(retained) OVER (PARTITION BY first_day), 2) AS retention FROM c
"""


def retention_by_cohort_month(spark: SparkSession, data_dir: str, horizon: int = 7) -> DataFrame:
    """N-day retention (N = 0..horizon) of new users grouped by the month of their first day."""
    ud = _user_days(spark, data_dir)
    first = _first_days(ud).withColumn("cohort_month", month_start("first_day"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    aged = (ud.join(first, "user_id", "inner").withColumn("day_n", F.datediff("day", "first_day"))
            .filter((F.col("day_n") >= 0) & (F.col("day_n") <= horizon)))
    counts = aged.groupBy("cohort_month", "day_n").agg(F.count(F.lit(1)).alias("retained"))
    grid = sizes.withColumn("day_n", F.explode(F.sequence(F.lit(0), F.lit(horizon))))
    out = grid.join(counts, ["cohort_month", "day_n"], "left").fillna({"retained": 0})
    return out.select("cohort_month", F.col("day_n").cast("int"), "cohort_size",
                      F.col("retained").cast("long"), (F.col("retained") / F.col("cohort_size")).alias("retention"))


RETENTION_BY_COHORT_MONTH_SQL = f"""
WITH {EVENTS_CTE},
ud AS (SELECT DISTINCT user_id, event_time::DATE AS day FROM ev WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(day) AS first_day, date_trunc('month', min(day))::DATE AS cohort_month FROM ud GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1),
c AS (SELECT f.cohort_month, date_diff('day', f.first_day, ud.day) AS day_n, count(*) AS retained
      FROM ud JOIN f USING (user_id) WHERE date_diff('day', f.first_day, ud.day) BETWEEN 0 AND 7 GROUP BY 1, 2),
n AS (SELECT unnest(range(0, 8)) AS day_n)
SELECT sz.cohort_month, n.day_n::INTEGER AS day_n, sz.cohort_size::BIGINT AS cohort_size,
       coalesce(c.retained, 0)::BIGINT AS retained, coalesce(c.retained, 0)::DOUBLE / sz.cohort_size AS retention
FROM sz CROSS JOIN n LEFT JOIN c ON c.cohort_month = sz.cohort_month AND c.day_n = n.day_n
"""


def retention_fixed_day(spark: SparkSession, data_dir: str, day0: str = "2024-06-01") -> DataFrame:
    """Of the users active on ``day0``, the share active on each later day up to the end of the data."""
    start = _d(day0)
    ud = _user_days(spark, data_dir)
    base = ud.filter(F.col("day") == F.lit(start)).select("user_id")
    base_size = base.select(F.count(F.lit(1))).scalar()
    retained = (ud.filter(F.col("day") >= F.lit(start)).join(base, "user_id", "left_semi")
                .groupBy("day").agg(F.count(F.lit(1)).alias("retained")))
    # Data that ends before day0 has no later days; a sequence would run backwards.
    days = ud.agg(F.max("day").alias("_last")).filter(F.col("_last") >= F.lit(start)).select(
        F.explode(F.sequence(F.lit(start), F.col("_last"))).alias("day"))
    out = days.join(retained, "day", "left").fillna({"retained": 0})
    return out.select("day", F.col("retained").cast("long"),
                      F.round(F.try_divide(F.col("retained").cast("double"), base_size), 2).alias("retention"))


RETENTION_FIXED_DAY_SQL = f"""
WITH {EVENTS_CTE},
ud AS (SELECT DISTINCT user_id, event_time::DATE AS day FROM ev WHERE user_id IS NOT NULL),
b AS (SELECT user_id FROM ud WHERE day = DATE '2024-06-01'),
days AS (SELECT unnest(generate_series(DATE '2024-06-01', (SELECT max(day) FROM ud), INTERVAL 1 DAY))::DATE AS day),
r AS (SELECT day, count(*) AS retained FROM ud WHERE user_id IN (SELECT user_id FROM b) AND day >= DATE '2024-06-01' GROUP BY 1)
SELECT days.day, coalesce(r.retained, 0)::BIGINT AS retained,
       round(coalesce(r.retained, 0)::DOUBLE / nullif((SELECT count(*) FROM b), 0), 2) AS retention
FROM days LEFT JOIN r USING (day)
"""


# ----------------------------------------------------------------- partners

def _order_events(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return app_events(spark, data_dir, ["event", *columns]).filter(F.col("event") == "order")


def partner_revenue_top(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` restaurants by platform income (sum of revenue x commission)."""
    ev = _order_events(spark, data_dir, ["partner_id", "revenue", "commission", "order_id"]).filter(
        F.col("partner_id").isNotNull() & F.col("revenue").isNotNull() & F.col("commission").isNotNull())
    per = ev.groupBy("partner_id").agg(F.sum(_income()).cast("double").alias("income"),
                                       F.count_distinct("order_id").alias("orders"))
    ranked = top_k(per, [F.col("income").desc(), F.col("partner_id").asc()], k)
    partners = read_table(spark, data_dir, "partners", ["partner_id", "chain", "city_name"])
    return (ranked.join(partners, "partner_id", "left")
            .select("rank", "partner_id", "chain", "city_name", "orders", "income"))


PARTNER_REVENUE_TOP_SQL = f"""
WITH {EVENTS_CTE},
p AS (SELECT partner_id, sum(revenue::DECIMAL(18,2) * commission::DECIMAL(9,4))::DOUBLE AS income, count(DISTINCT order_id) AS orders FROM ev
      WHERE event = 'order' AND partner_id IS NOT NULL AND revenue IS NOT NULL AND commission IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY income DESC, partner_id) AS rank FROM p)
SELECT rank::INTEGER AS rank, r.partner_id, pa.chain, pa.city_name, orders::BIGINT AS orders, income
FROM r LEFT JOIN partners pa USING (partner_id) WHERE rank <= 10
"""


def chain_share_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per restaurant kind: venues, chain venues and their share, with delivery orders and the chain share of them.

    A venue is a chain venue when its chain name is not blank. Orders are the
    distinct order ids of each restaurant's order events (repeated deliveries
    cannot change a distinct count, so the log is not de-duplicated first);
    they are reduced to one row per restaurant before meeting the restaurant
    list, whose restaurants without orders count zero. Orders of restaurants
    missing from the list are left out.
    """
    ev = app_event_rows(spark, data_dir, ["event", "partner_id", "order_id"]).filter(
        (F.col("event") == "order") & F.col("partner_id").isNotNull() & F.col("order_id").isNotNull())
    per = ev.groupBy("partner_id").agg(F.count_distinct("order_id").alias("_orders"))
    partners = read_table(spark, data_dir, "partners", ["partner_id", "kind", "chain"])
    j = (partners.join(per, "partner_id", "left")
         .select(lower_trim("kind").alias("kind"), trim_or_null("chain").isNotNull().alias("_chain"),
                 F.coalesce(F.col("_orders"), F.lit(0)).alias("_orders")))
    out = j.groupBy("kind").agg(
        F.count(F.lit(1)).alias("venues"), F.count_if("_chain").alias("chain_venues"),
        F.sum("_orders").alias("orders"), F.sum(F.when(F.col("_chain"), F.col("_orders")).otherwise(0)).alias("chain_orders"))
    return out.select("kind", "venues", "chain_venues",
                      (F.col("chain_venues") / F.col("venues")).alias("chain_share"),
                      F.col("orders").cast("long"), F.col("chain_orders").cast("long"),
                      F.try_divide(F.col("chain_orders").cast("double"), F.col("orders")).alias("chain_order_share"))


CHAIN_SHARE_BY_KIND_SQL = f"""
WITH {EVENTS_CTE},
o AS (SELECT partner_id, count(DISTINCT order_id) AS n FROM ev
      WHERE event = 'order' AND partner_id IS NOT NULL AND order_id IS NOT NULL GROUP BY 1),
j AS (SELECT nullif(lower(trim(p.kind)), '') AS kind, nullif(trim(p.chain), '') IS NOT NULL AS is_chain,
             coalesce(o.n, 0) AS n FROM partners p LEFT JOIN o USING (partner_id))
SELECT kind, count(*)::BIGINT AS venues, count(*) FILTER (WHERE is_chain)::BIGINT AS chain_venues,
       (count(*) FILTER (WHERE is_chain))::DOUBLE / count(*) AS chain_share, sum(n)::BIGINT AS orders,
       coalesce(sum(n) FILTER (WHERE is_chain), 0)::BIGINT AS chain_orders,
       CASE WHEN sum(n) > 0 THEN coalesce(sum(n) FILTER (WHERE is_chain), 0)::DOUBLE / sum(n) END AS chain_order_share
FROM j GROUP BY 1
"""


def top_chains(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` largest restaurant chains by venues, per chain and kind, with their delivery orders and income.

    Ties in venues go to more orders, then chain and kind names. Order events
    are reduced to one row per restaurant (distinct orders, income of the
    de-duplicated events) before meeting the restaurant list; the chain
    table is then one row per (chain, kind), and only ``k`` rows per
    partition travel to the final ranking.
    """
    ev = _order_events(spark, data_dir, ["partner_id", "order_id", "revenue", "commission"]).filter(
        F.col("partner_id").isNotNull())
    per = ev.groupBy("partner_id").agg(F.count_distinct("order_id").alias("_orders"), F.sum(_income()).alias("_income"))
    partners = (read_table(spark, data_dir, "partners", ["partner_id", "kind", "chain"])
                .select("partner_id", trim_or_null("chain").alias("chain"), lower_trim("kind").alias("kind"))
                .filter(F.col("chain").isNotNull()))
    chains = (partners.join(per, "partner_id", "left").groupBy("chain", "kind")
              .agg(F.count(F.lit(1)).alias("venues"), F.coalesce(F.sum("_orders"), F.lit(0)).alias("orders"),
                   F.coalesce(F.sum("_income"), F.lit(0)).cast("double").alias("income")))
    ranked = top_k(chains, [F.col("venues").desc(), F.col("orders").desc(), F.col("chain").asc(),
                            F.col("kind").asc_nulls_last()], k)
    return ranked.select("rank", "chain", "kind", "venues", F.col("orders").cast("long"), "income")


TOP_CHAINS_SQL = f"""
WITH {EVENTS_CTE},
o AS (SELECT partner_id, count(DISTINCT order_id) AS n, sum(revenue::DECIMAL(18,2) * commission::DECIMAL(9,4)) AS inc
      FROM ev WHERE event = 'order' AND partner_id IS NOT NULL GROUP BY 1),
c AS (SELECT nullif(trim(p.chain), '') AS chain, nullif(lower(trim(p.kind)), '') AS kind, count(*) AS venues,
             coalesce(sum(o.n), 0) AS orders, coalesce(sum(o.inc), 0)::DOUBLE AS income
      FROM partners p LEFT JOIN o USING (partner_id) WHERE nullif(trim(p.chain), '') IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (ORDER BY venues DESC, orders DESC, chain, kind NULLS LAST) AS rank FROM c)
SELECT rank::INTEGER AS rank, chain, kind, venues::BIGINT AS venues, orders::BIGINT AS orders, income
FROM r WHERE rank <= 15
"""


def top_dishes_of_top_partners(spark: SparkSession, data_dir: str, partners_k: int = 2,
                               dishes_k: int = 5) -> DataFrame:
    """The ``dishes_k`` most ordered dishes overall among the ``partners_k`` highest-income restaurants.

    The partner list holds ``partners_k`` rows by construction, so broadcasting
    it to filter the order events is safe at any data size.
    """
    ev = _order_events(spark, data_dir, ["partner_id", "revenue", "commission", "order_id", "object_id"])
    income = (ev.filter(F.col("partner_id").isNotNull()).groupBy("partner_id")
              .agg(F.sum(_income()).alias("income")))
    best = top_k(income, [F.col("income").desc_nulls_last(), F.col("partner_id").asc()], partners_k)
    dishes = (ev.filter(F.col("object_id").isNotNull())
              .join(F.broadcast(best.select("partner_id")), "partner_id", "left_semi")
              .groupBy("object_id", "partner_id").agg(F.count_distinct("order_id").alias("orders")))
    ranked = top_k(dishes, [F.col("orders").desc(), F.col("object_id").asc(), F.col("partner_id").asc()], dishes_k)
    return ranked.select("rank", "object_id", "partner_id", "orders")


TOP_DISHES_OF_TOP_PARTNERS_SQL = f"""
WITH {EVENTS_CTE},
o AS (SELECT * FROM ev WHERE event = 'order'),
tp AS (SELECT partner_id FROM o WHERE partner_id IS NOT NULL GROUP BY 1
       ORDER BY sum(revenue::DECIMAL(18,2) * commission::DECIMAL(9,4)) DESC NULLS LAST, partner_id LIMIT 2),
d AS (SELECT object_id, partner_id, count(DISTINCT order_id) AS orders FROM o
      WHERE object_id IS NOT NULL AND partner_id IN (SELECT partner_id FROM tp) GROUP BY 1, 2)
SELECT (row_number() OVER (ORDER BY orders DESC, object_id, partner_id))::INTEGER AS rank, object_id, partner_id,
       orders::BIGINT AS orders FROM d ORDER BY orders DESC, object_id, partner_id LIMIT 5
"""


def monthly_delivery_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and city: delivery orders, revenue, platform income and average order value."""
    ev = _order_events(spark, data_dir, ["event_time", "city_id", "order_id", "revenue", "commission"]).filter(
        F.col("revenue").isNotNull())
    out = ev.groupBy(month_start("event_time").alias("month"), "city_id").agg(
        F.count_distinct("order_id").alias("orders"), F.sum(_revenue()).alias("revenue"),
        F.sum(_income()).cast("double").alias("income"))
    return out.select("month", "city_id", "orders", F.col("revenue").cast("double").alias("revenue"), "income",
                      F.round(F.try_divide(F.col("revenue"), F.col("orders")).cast("double"), 2).alias("aov"))


MONTHLY_DELIVERY_AOV_SQL = f"""
WITH {EVENTS_CTE}
SELECT date_trunc('month', event_time)::DATE AS month, city_id, count(DISTINCT order_id)::BIGINT AS orders,
       sum(revenue::DECIMAL(18,2))::DOUBLE AS revenue,
       sum(revenue::DECIMAL(18,2) * commission::DECIMAL(9,4))::DOUBLE AS income,
       round((sum(revenue::DECIMAL(18,2)) / nullif(count(DISTINCT order_id), 0))::DOUBLE, 2) AS aov
FROM ev WHERE event = 'order' AND revenue IS NOT NULL GROUP BY 1, 2
"""


def order_value_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: delivery orders, mean and exact median order value, and their ratio as a skew signal.

    A mean well above the median shows that a few large orders pull the
    average. The median comes from ranged value counts, so a city of any
    size is never gathered into one task.
    """
    ev = (_order_events(spark, data_dir, ["city_id", "revenue"]).filter(F.col("revenue").isNotNull())
          .select("city_id", F.col("revenue").cast("double").alias("revenue")))
    stats = ev.groupBy("city_id").agg(F.count(F.lit(1)).alias("orders"), F.avg("revenue").alias("mean_value"))
    med = ranged_quantiles(ev, "revenue", [0.5], ["city_id"]).select(
        F.col("city_id").alias("_city"), F.col("q").alias("median_value"))
    out = stats.join(med, stats["city_id"].eqNullSafe(med["_city"]), "left")
    return out.select("city_id", "orders", "mean_value", "median_value",
                      F.try_divide(F.col("mean_value"), F.col("median_value")).alias("mean_to_median"))


ORDER_VALUE_SPREAD_SQL = f"""
WITH {EVENTS_CTE},
o AS (SELECT city_id, revenue::DOUBLE AS revenue FROM ev WHERE event = 'order' AND revenue IS NOT NULL)
SELECT city_id, count(*)::BIGINT AS orders, avg(revenue) AS mean_value, quantile_cont(revenue, 0.5) AS median_value,
       CASE WHEN quantile_cont(revenue, 0.5) <> 0 THEN avg(revenue) / quantile_cont(revenue, 0.5) END AS mean_to_median
FROM o GROUP BY 1
"""


def period_compare(spark: SparkSession, data_dir: str, previous: tuple[str, str] = ("2024-07-01", "2024-10-01"),
                   current: tuple[str, str] = ("2024-10-01", "2025-01-01"), threshold: float = -0.2) -> DataFrame:
    """Delivery revenue per city in two periods, its change, and a flag for drops below ``threshold``."""
    ev = _order_events(spark, data_dir, ["event_time", "city_id", "revenue"]).filter(F.col("revenue").isNotNull())
    t = F.col("event_time")
    in_prev = (t >= F.lit(_d(previous[0]))) & (t < F.lit(_d(previous[1])))
    in_cur = (t >= F.lit(_d(current[0]))) & (t < F.lit(_d(current[1])))
    out = (ev.filter(in_prev | in_cur).groupBy("city_id")
           .agg(F.coalesce(F.sum(F.when(in_prev, _revenue())), F.lit(0)).cast("double").alias("previous"),
                F.coalesce(F.sum(F.when(in_cur, _revenue())), F.lit(0)).cast("double").alias("current")))
    change = F.when(F.col("previous") != 0, F.col("current") / F.col("previous") - 1)
    return out.withColumn("change", change).withColumn("critical", F.col("change") < threshold)


PERIOD_COMPARE_SQL = f"""
WITH {EVENTS_CTE},
o AS (SELECT * FROM ev WHERE event = 'order' AND revenue IS NOT NULL
      AND event_time >= TIMESTAMP '2024-07-01' AND event_time < TIMESTAMP '2025-01-01'),
c AS (SELECT city_id,
             coalesce(sum(revenue::DECIMAL(18,2)) FILTER (WHERE event_time < TIMESTAMP '2024-10-01'), 0)::DOUBLE AS previous,
             coalesce(sum(revenue::DECIMAL(18,2)) FILTER (WHERE event_time >= TIMESTAMP '2024-10-01'), 0)::DOUBLE AS current
      FROM o GROUP BY 1)
SELECT city_id, previous::DOUBLE AS previous, current::DOUBLE AS current,
       CASE WHEN previous <> 0 THEN current / previous - 1 END AS change,
       CASE WHEN previous <> 0 THEN current / previous - 1 < -0.2 END AS critical FROM c
"""


# ----------------------------------------------------------------- sessions

def session_metrics(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessionise events by inactivity and report sessions, duration and orders per session by platform.

    Events are summed up per user and time bucket before they are put into sessions (see
    ``operators.sessions``), so one very active user never lands in one task.
    """
    ev = app_events(spark, data_dir, ["user_id", "event_time", "event", "platform"]).filter(
        F.col("user_id").isNotNull())
    sess = sessionize(ev, "user_id", "event_time", gap_minutes * 60, gather=[
        F.min_by("platform", F.struct("event_time", "event_id")).alias("platform"),
        F.count_if(F.col("event") == "order").alias("orders")])
    per = sess.groupBy("user_id", "session_no").agg(
        F.min_by("platform", "first_time").alias("platform"), F.min("first_time").alias("start"),
        F.max("last_time").alias("end"), F.sum("orders").alias("orders"))
    minutes = F.timestamp_diff("MICROSECOND", F.col("start"), F.col("end")) / F.lit(60_000_000.0)
    out = per.groupBy("platform").agg(F.count(F.lit(1)).alias("sessions"), F.avg(minutes).alias("mean_minutes"),
                                      F.sum("orders").alias("_orders"))
    return out.select("platform", "sessions", "mean_minutes",
                      (F.col("_orders") / F.col("sessions")).alias("orders_per_session"),
                      (F.col("sessions") / F.sum("sessions").over(Window.partitionBy())).alias("share"))


SESSION_METRICS_SQL = f"""
WITH {EVENTS_CTE},
e AS (SELECT * FROM ev WHERE user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                       OR date_diff('microsecond', lag(event_time) OVER w, event_time) > 30 * 60 * 1000000
                     THEN 1 ELSE 0 END AS st
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id)),
s AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS sn FROM g),
ps AS (SELECT user_id, sn, arg_min_null(platform, (event_time, event_id)) AS platform,
              date_diff('microsecond', min(event_time), max(event_time)) / 60000000.0 AS minutes,
              count(*) FILTER (WHERE event = 'order') AS orders FROM s GROUP BY 1, 2)
SELECT platform, count(*)::BIGINT AS sessions, avg(minutes)::DOUBLE AS mean_minutes,
       sum(orders)::DOUBLE / count(*) AS orders_per_session, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM ps GROUP BY 1
"""


def ttest_one_sample(spark: SparkSession, data_dir: str, mu: float = 600.0) -> DataFrame:
    """Per city, a two-sided one-sample t-test of mean order revenue against ``mu``."""
    ev = _order_events(spark, data_dir, ["city_id", "revenue"]).filter(F.col("revenue").isNotNull())
    mom = ev.groupBy("city_id").agg(F.count(F.lit(1)).alias("n"), F.avg("revenue").alias("mean"),
                                    F.var_samp("revenue").alias("_var"))
    test = one_sample_ttest(F.col("n"), F.col("mean"), F.col("_var"), mu)
    return mom.select("city_id", "n", "mean", test["t"].alias("t"), test["p_value"].alias("p_value"))
