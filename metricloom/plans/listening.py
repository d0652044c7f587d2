"""Audiobook-service jobs over listening sessions: usage, audience, value and distributions.

Input ``listen_sessions`` has one row per session with the business day as
ISO text (``n/a`` or other junk in a few rows), a mixed-case platform and
listening ``hours`` (NULL in a few rows, with some extreme outliers).

Hours are summed as exact decimals (``decimal(24,8)``), so totals do not
depend on how rows are partitioned; where a job rounds each session's hours
first, the rounding is half-up on that exact value.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.functions.dates import is_weekend, month_start, parse_iso_date
from metricloom.functions.text import lower_trim
from metricloom.operators.hypothesis import welch_ttest
from metricloom.operators.quantiles import approx_quantiles, ranged_quantiles
from metricloom.plans.common import listen_sessions
from metricloom.sources.tables import read_table

# Subscription price per active user and month.
MONTHLY_PRICE = 399

# Sessions with a parseable day and a normalised platform, shared by the statements below.
SESSIONS_CTE = """
ls AS (SELECT *, try_strptime(trim(business_dt), '%Y-%m-%d')::DATE AS day,
              nullif(lower(trim(platform)), '') AS plat
       FROM listen_sessions),
ok AS (SELECT * FROM ls WHERE day IS NOT NULL)"""


def exact_hours(c: Column | str = "hours") -> Column:
    """Hours as an exact decimal, for order-independent sums."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("decimal(24,8)")


def rounded_hours(c: Column | str = "hours") -> Column:
    """A session's hours rounded half-up to 2 decimals."""
    return F.round(exact_hours(c), 2)


def _sum_hours(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("double")


# ------------------------------------------------------------------- usage

def daily_usage_frame(sessions: DataFrame) -> DataFrame:
    """Per day and platform: sessions, distinct users, hours (2-dp rounded per row) and hours per user."""
    out = sessions.groupBy("day", "platform").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        _sum_hours(rounded_hours()).alias("hours"))
    return out.withColumn("hours_per_user", F.try_divide(F.col("hours"), F.col("users")))


def listen_daily_usage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily usage table and quarantine rows whose day does not parse; return the daily rows.

    Each run writes new immutable run folders (see ``sources.files``), so a
    rerun replaces the table rather than adding to it.
    """
    from metricloom.sources.files import resolve_root, write_run
    root = resolve_root(spark, out_dir)
    raw = read_table(spark, data_dir, "listen_sessions").withColumn("day", parse_iso_date("business_dt"))
    write_run(raw.filter(F.col("day").isNull()).drop("day"), root, "listen_sessions_quarantine")
    good = raw.filter(F.col("day").isNotNull()).withColumn("platform", lower_trim("platform"))
    path = write_run(daily_usage_frame(good), root, "listen_daily_usage")
    return spark.read.parquet(path).select("day", "platform", "sessions", "users", "hours", "hours_per_user")


LISTEN_DAILY_USAGE_SQL = f"""
WITH {SESSIONS_CTE}
SELECT day, plat AS platform, count(*)::BIGINT AS sessions, count(DISTINCT user_id)::BIGINT AS users,
       coalesce(sum(round(hours::DECIMAL(24,8), 2)), 0)::DOUBLE AS hours,
       coalesce(sum(round(hours::DECIMAL(24,8), 2)), 0)::DOUBLE / count(DISTINCT user_id) AS hours_per_user
FROM ok GROUP BY 1, 2
"""


def weekend_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes on weekdays and weekends per adult-content flag, with each side's share of the flag's minutes.

    A session's minutes are its hours times 60, truncated.
    """
    s = listen_sessions(spark, data_dir, ["hours", "adult_content"]).filter(F.col("hours").isNotNull())
    s = s.withColumn("day_type", F.when(is_weekend("day"), "weekend").otherwise("weekday"))
    out = s.groupBy("day_type", "adult_content").agg(
        F.sum((F.col("hours") * 60).cast("long")).alias("minutes"),
        F.count(F.lit(1)).alias("sessions"))
    w = Window.partitionBy("adult_content")
    return out.withColumn("share", F.try_divide(F.col("minutes").cast("double"), F.sum("minutes").over(w)))


WEEKEND_LISTENING_SQL = f"""
WITH {SESSIONS_CTE},
g AS (SELECT CASE WHEN dayofweek(day) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type, adult_content,
             sum(trunc(hours * 60))::BIGINT AS minutes, count(*)::BIGINT AS sessions
      FROM ok WHERE hours IS NOT NULL GROUP BY 1, 2)
SELECT day_type, adult_content, minutes, sessions,
       minutes::DOUBLE / sum(minutes) OVER (PARTITION BY adult_content) AS share FROM g
"""


# ---------------------------------------------------------------- audience

def top_authors_by_audience(spark: SparkSession, data_dir: str, k: int = 10,
                            content_type: str | None = None) -> DataFrame:
    """Per month, the ``k`` authors with the most distinct listeners (ties by author id).

    Distinct listeners are counted at the (month, author) level, because they
    do not add up across levels; the ranking then runs on that aggregate.
    """
    s = listen_sessions(spark, data_dir, ["user_id", "author_id", "hours", "content_type"])
    if content_type is not None:
        s = s.filter(F.col("content_type") == content_type)
    per = s.groupBy(month_start("day").alias("month"), "author_id").agg(
        F.count_distinct("user_id").alias("listeners"), _sum_hours(exact_hours()).alias("hours"))
    w = Window.partitionBy("month").orderBy(F.col("listeners").desc(), F.col("author_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("month", "rank", "author_id", "listeners", "hours")


TOP_AUTHORS_BY_AUDIENCE_SQL = f"""
WITH {SESSIONS_CTE},
per AS (SELECT date_trunc('month', day)::DATE AS month, author_id, count(DISTINCT user_id)::BIGINT AS listeners,
               coalesce(sum(hours::DECIMAL(24,8)), 0)::DOUBLE AS hours
        FROM ok GROUP BY 1, 2),
r AS (SELECT *, (row_number() OVER (PARTITION BY month ORDER BY listeners DESC, author_id ASC))::INTEGER AS rank FROM per)
SELECT month, rank, author_id, listeners, hours FROM r WHERE rank <= 10
"""


def top_titles_by_audience(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per month, the ``k`` titles with the most distinct listeners (ties by title id), with their author."""
    s = listen_sessions(spark, data_dir, ["user_id", "content_id", "author_id", "hours"])
    per = s.groupBy(month_start("day").alias("month"), "content_id").agg(
        F.min("author_id").alias("author_id"), F.count_distinct("user_id").alias("listeners"),
        _sum_hours(exact_hours()).alias("hours"))
    w = Window.partitionBy("month").orderBy(F.col("listeners").desc(), F.col("content_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("month", "rank", "content_id", "author_id", "listeners", "hours")


TOP_TITLES_BY_AUDIENCE_SQL = f"""
WITH {SESSIONS_CTE},
per AS (SELECT date_trunc('month', day)::DATE AS month, content_id, min(author_id) AS author_id,
               count(DISTINCT user_id) AS listeners, coalesce(sum(hours::DECIMAL(24,8)), 0)::DOUBLE AS hours
        FROM ok GROUP BY 1, 2)
SELECT month, row_number() OVER w AS rank, content_id, author_id, listeners, hours FROM per
WINDOW w AS (PARTITION BY month ORDER BY listeners DESC, content_id NULLS FIRST) QUALIFY rank <= 3
"""


def revenue_per_listen_hour(spark: SparkSession, data_dir: str, price: float = MONTHLY_PRICE) -> DataFrame:
    """Per month: monthly actives, hours (2-dp rounded per session), subscription revenue and revenue per hour."""
    s = listen_sessions(spark, data_dir, ["user_id", "hours"])
    out = s.groupBy(month_start("day").alias("month")).agg(
        F.count_distinct("user_id").alias("mau"), _sum_hours(rounded_hours()).alias("hours"))
    revenue = (F.col("mau") * F.lit(float(price))).cast("double")
    return out.select("month", "mau", "hours", revenue.alias("revenue"),
                      F.when(F.col("hours") != 0, revenue / F.col("hours")).alias("revenue_per_hour"))


REVENUE_PER_LISTEN_HOUR_SQL = f"""
WITH {SESSIONS_CTE},
m AS (SELECT date_trunc('month', day)::DATE AS month, count(DISTINCT user_id)::BIGINT AS mau,
             coalesce(sum(round(hours::DECIMAL(24,8), 2)), 0)::DOUBLE AS hours FROM ok GROUP BY 1)
SELECT month, mau, hours, (mau * 399.0)::DOUBLE AS revenue,
       CASE WHEN hours <> 0 THEN mau * 399.0 / hours END AS revenue_per_hour FROM m
"""


def subscription_ltv(spark: SparkSession, data_dir: str, price: float = MONTHLY_PRICE) -> DataFrame:
    """Per city: users seen there and the mean of (active months x price) over them.

    A user's active months are counted over all cities, then the per-user
    value is attached to every city the user appears in, so a user in two
    cities counts fully in both. Both sides are reduced to one row per user
    (and city) before the join.
    """
    s = listen_sessions(spark, data_dir, ["user_id", "city"]).filter(F.col("city").isNotNull())
    months = (s.select("user_id", month_start("day").alias("month")).distinct()
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("active_months")))
    cities = s.select("city", "user_id").distinct()
    per_city = cities.join(months, "user_id", "inner").groupBy("city").agg(
        F.count(F.lit(1)).alias("users"), F.sum("active_months").alias("months"))
    ltv = F.round(F.col("months") * F.lit(float(price)) / F.col("users"), 2)
    return per_city.select("city", "users", ltv.alias("ltv"))


SUBSCRIPTION_LTV_SQL = f"""
WITH {SESSIONS_CTE},
c AS (SELECT * FROM ok WHERE city IS NOT NULL),
um AS (SELECT user_id, count(DISTINCT date_trunc('month', day)) AS active_months FROM c GROUP BY 1),
uc AS (SELECT DISTINCT city, user_id FROM c)
SELECT uc.city, count(*)::BIGINT AS users, round(sum(um.active_months) * 399.0 / count(*), 2)::DOUBLE AS ltv
FROM uc JOIN um USING (user_id) GROUP BY 1
"""


# ------------------------------------------------------------ distributions

def trim_quantile_hours(spark: SparkSession, data_dir: str, lo: float = 0.05, hi: float = 0.95) -> DataFrame:
    """Sessions whose hours lie within the interpolated ``lo`` and ``hi`` quantiles, limits included.

    The two limits are exact quantiles computed from range-partitioned value
    counts (no task holds the whole table's values) and are applied as
    constants in the filter, so the rows themselves are read in parallel and
    never shuffled.
    """
    s = read_table(spark, data_dir, "listen_sessions", ["session_id", "user_id", "hours"])
    limits = {r.p: r.q for r in ranged_quantiles(s, "hours", [lo, hi]).collect()}
    if not limits:
        return s.limit(0)
    return s.filter((F.col("hours") >= F.lit(limits[lo])) & (F.col("hours") <= F.lit(limits[hi])))


TRIM_QUANTILE_HOURS_SQL = """
WITH q AS (SELECT quantile_cont(hours, 0.05) AS lo, quantile_cont(hours, 0.95) AS hi FROM listen_sessions)
SELECT session_id, user_id, hours FROM listen_sessions, q WHERE hours >= q.lo AND hours <= q.hi
"""


def dominant_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's platform with the most hours (ties by platform name), with its hours and the total."""
    s = read_table(spark, data_dir, "listen_sessions", ["user_id", "platform", "hours"]).withColumn(
        "platform", lower_trim("platform"))
    return dominant_platform_frame(s)


def dominant_platform_frame(s: DataFrame) -> DataFrame:
    """The per-user choice of ``dominant_platform`` on a frame of (user_id, platform, hours)."""
    per = s.groupBy("user_id", "platform").agg(F.coalesce(F.sum(exact_hours()), F.lit(0)).alias("h"))
    best = per.groupBy("user_id").agg(
        F.min_by(F.struct("platform", "h"), F.struct((-F.col("h")).alias("neg"), F.col("platform"))).alias("b"),
        F.sum("h").alias("t"))
    return best.select("user_id", F.col("b.platform").alias("platform"),
                       F.col("b.h").cast("double").alias("platform_hours"),
                       F.col("t").cast("double").alias("total_hours"))


DOMINANT_PLATFORM_SQL = """
WITH s AS (SELECT user_id, nullif(lower(trim(platform)), '') AS platform, hours FROM listen_sessions),
per AS (SELECT user_id, platform, coalesce(sum(hours::DECIMAL(24,8)), 0) AS h FROM s GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY h DESC, platform ASC NULLS FIRST) AS rn,
             sum(h) OVER (PARTITION BY user_id) AS t FROM per)
SELECT user_id, platform, h::DOUBLE AS platform_hours, t::DOUBLE AS total_hours FROM r WHERE rn = 1
"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per platform: interpolated quartiles, Tukey whiskers and the number of points beyond them.

    Quartiles come from ranges of value counts, so no task holds a platform's values; they are
    joined back onto the rows for the conditional minimum, maximum and count.
    """
    s = (read_table(spark, data_dir, "listen_sessions", ["platform", "hours"])
         .withColumn("platform", lower_trim("platform")).filter(F.col("hours").isNotNull()))
    return box_stats_frame(s, "platform", "hours")


def box_stats_frame(df: DataFrame, by: str, value: str) -> DataFrame:
    names = {0.25: "q1", 0.5: "median", 0.75: "q3"}
    q = ranged_quantiles(df, value, list(names), by=[by]).groupBy(F.col(by).alias("_of")).agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(name) for p, name in names.items()])
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumn("lo_fence", F.col("q1") - 1.5 * iqr).withColumn("hi_fence", F.col("q3") + 1.5 * iqr)
    v = F.col(value)
    joined = df.join(q, F.col(by).eqNullSafe(F.col("_of")), "inner")
    out = joined.groupBy(by).agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(v >= F.col("lo_fence"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("hi_fence"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("lo_fence")) | (v > F.col("hi_fence"))).alias("outliers"))
    return out.select(by, "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


BOX_STATS_SQL = """
WITH s AS (SELECT nullif(lower(trim(platform)), '') AS platform, hours FROM listen_sessions WHERE hours IS NOT NULL),
q AS (SELECT platform, quantile_cont(hours, 0.25) AS q1, quantile_cont(hours, 0.5) AS median,
             quantile_cont(hours, 0.75) AS q3 FROM s GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.platform, f.q1, f.median, f.q3, min(hours) FILTER (WHERE hours >= lo) AS lower_whisker,
       max(hours) FILTER (WHERE hours <= hi) AS upper_whisker,
       count(*) FILTER (WHERE hours < lo OR hours > hi)::BIGINT AS outliers
FROM s JOIN f ON s.platform IS NOT DISTINCT FROM f.platform GROUP BY f.platform, f.q1, f.median, f.q3
"""


def density_curve(spark: SparkSession, data_dir: str, points: int = 200, cutoff: float = 9.0) -> DataFrame:
    """Gaussian kernel density of hours on ``points`` even grid points from min to max (Scott bandwidth).

    Rows are first reduced to value counts. Each distinct value then adds its
    kernel only to the grid points within ``cutoff`` bandwidths of it, emitted
    with ``explode(sequence(...))``: a bounded fan-out per value instead of a
    cross product of values and grid. Kernel mass beyond 9 bandwidths is below
    1e-18 of the total and does not change the result at double precision.
    """
    s = read_table(spark, data_dir, "listen_sessions", ["hours"]).filter(F.col("hours").isNotNull())
    return kde_on_grid(s, "hours", points, cutoff)


def kde_on_grid(df: DataFrame, value: str, points: int = 200, cutoff: float = 9.0) -> DataFrame:
    spark = df.sparkSession
    stats = df.agg(F.count(value).alias("n"), F.stddev_samp(value).alias("s"),
                   F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    grid = spark.range(points).select(F.col("id").cast("int").alias("point"))
    if not stats["n"] or stats["s"] is None or stats["s"] == 0:
        return grid.select("point", F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("density"))
    n, s, lo, hi = stats["n"], stats["s"], stats["lo"], stats["hi"]
    h = s * n ** (-1.0 / 5.0)
    step = (hi - lo) / (points - 1)
    counts = df.groupBy(F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    first = F.greatest(F.lit(0), F.ceil((F.col("v") - cutoff * h - lo) / step)).cast("int")
    last = F.least(F.lit(points - 1), F.floor((F.col("v") + cutoff * h - lo) / step)).cast("int")
    spread = counts.select("v", "c", F.explode(F.sequence(first, last)).alias("point"))
    x = F.lit(lo) + F.col("point") * F.lit(step)
    u = (x - F.col("v")) / F.lit(h)
    contrib = F.col("c") * F.exp(-0.5 * u * u)
    sums = spread.groupBy("point").agg(F.sum(contrib).alias("k"))
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    out = grid.join(sums, "point", "left")
    return out.select("point", (F.lit(lo) + F.col("point") * F.lit(step)).alias("x"),
                      (F.coalesce(F.col("k"), F.lit(0.0)) * F.lit(norm)).alias("density"))


DENSITY_CURVE_SQL = """
WITH v AS (SELECT hours AS x FROM listen_sessions WHERE hours IS NOT NULL),
st AS (SELECT count(*) AS n, stddev_samp(x) AS s, min(x) AS lo, max(x) AS hi FROM v),
p AS (SELECT g.point::INTEGER AS point, st.lo + g.point * (st.hi - st.lo) / 199 AS gx,
             st.s * pow(st.n, -0.2) AS h, st.n FROM range(200) g(point), st),
vc AS (SELECT x, count(*) AS c FROM v GROUP BY 1)
SELECT p.point, p.gx AS x,
       sum(vc.c * exp(-0.5 * ((p.gx - vc.x) / p.h) * ((p.gx - vc.x) / p.h))) / (p.n * p.h * sqrt(2 * pi())) AS density
FROM p, vc GROUP BY p.point, p.gx, p.n, p.h
"""


def approx_hours_quantiles(spark: SparkSession, data_dir: str, ps: tuple[float, ...] = (0.5, 0.9, 0.99),
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate hours quantiles per platform (rank error at most n / ``accuracy``), long format.

    ``percentile_approx`` keeps a fixed-size sketch per group and merges
    sketches map-side, so memory does not grow with the rows.
    """
    s = (read_table(spark, data_dir, "listen_sessions", ["platform", "hours"])
         .withColumn("platform", lower_trim("platform")).filter(F.col("hours").isNotNull()))
    q = s.groupBy("platform").agg(approx_quantiles("hours", ps, accuracy).alias("q"))
    probs = F.array(*[F.lit(float(p)) for p in ps])
    zipped = F.arrays_zip(probs.alias("p"), F.col("q").alias("hours"))
    return q.select("platform", F.inline(zipped)).select("platform", "p", F.col("hours").cast("double"))


def ttest_welch_hours(spark: SparkSession, data_dir: str, treatment: str = "Northport",
                      control: str = "Eastvale", alternative: str = "greater") -> DataFrame:
    """Welch test of hours per user between two cities (treatment minus control).

    Each unit is a (city, user) pair with its summed hours; the two samples
    reduce to count, mean and variance in one aggregate.
    """
    s = read_table(spark, data_dir, "listen_sessions", ["city", "user_id", "hours"]).filter(
        F.col("city").isin(treatment, control))
    units = s.groupBy("city", "user_id").agg(
        F.coalesce(F.sum(exact_hours()), F.lit(0)).cast("double").alias("h"))
    is_t, is_c = F.col("city") == treatment, F.col("city") == control
    h = F.col("h")
    mom = units.agg(
        F.count_if(is_t).alias("n_treatment"), F.count_if(is_c).alias("n_control"),
        F.avg(F.when(is_t, h)).alias("mean_treatment"), F.avg(F.when(is_c, h)).alias("mean_control"),
        F.var_samp(F.when(is_t, h)).alias("_vt"), F.var_samp(F.when(is_c, h)).alias("_vc"))
    test = welch_ttest(F.col("n_treatment"), F.col("mean_treatment"), F.col("_vt"),
                       F.col("n_control"), F.col("mean_control"), F.col("_vc"), alternative)
    return mom.select("n_treatment", "n_control", "mean_treatment", "mean_control",
                      test["t"].alias("t"), test["df"].cast("double").alias("df"), test["p_value"].alias("p_value"))
