"""Start-up funding jobs: cleaning a raw export, duplicate resolution, tiers and funding trends.

Input ``startups`` is a raw export where every value arrives as delivered:
padded text, ``|``-delimited category lists with blanks, amounts with
thousands commas and ``' - '`` for none, dates as ISO text, and some rows
repeated exactly. Different companies may share a name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.functions.dates import calendar_days, midpoint_time, parse_iso_date
from metricloom.functions.text import lower_trim, normalize_delimited, parse_amount, trim_or_null
from metricloom.operators.quantiles import ranged_quantiles
from metricloom.session import checkpoint, output_root
from metricloom.sources.files import write_run
from metricloom.sources.tables import read_table

AMOUNT_COLUMNS = ["seed", "venture", "angel", "grant", "debt_financing", "private_equity", "equity_crowdfunding"]
CLEAN_COLUMNS = ["name", "homepage_url", "category_list", "market", "funding_total_usd", "status", "country_code",
                 "region", "city", "funding_rounds", "founded_at", "founded_year", "first_funding_at",
                 "last_funding_at", "lifespan_days", *AMOUNT_COLUMNS]


def typed_startups(raw: DataFrame) -> DataFrame:
    """Exact repeats removed, text trimmed, lists, amounts and dates parsed; rows without funding kept."""
    given_year = F.when(~F.isnan("founded_year"), F.col("founded_year"))
    out = raw.distinct().select(
        trim_or_null("name").alias("name"), trim_or_null("homepage_url").alias("homepage_url"),
        normalize_delimited("category_list", "|").alias("category_list"),
        lower_trim("market").alias("market"), parse_amount("funding_total_usd").alias("funding_total_usd"),
        lower_trim("status").alias("status"), trim_or_null("country_code").alias("country_code"),
        trim_or_null("region").alias("region"), trim_or_null("city").alias("city"), "funding_rounds",
        parse_iso_date("founded_at").alias("founded_at"), given_year.alias("_given_year"),
        parse_iso_date("first_funding_at").alias("first_funding_at"),
        parse_iso_date("last_funding_at").alias("last_funding_at"), *AMOUNT_COLUMNS)
    return out.select(
        *CLEAN_COLUMNS[:11],
        F.coalesce(F.col("_given_year"), F.year("founded_at")).cast("int").alias("founded_year"),
        "first_funding_at", "last_funding_at",
        calendar_days("last_funding_at", "first_funding_at").alias("lifespan_days"), *AMOUNT_COLUMNS)


def clean_startup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed start-up rows with a parsed total funding (rows without one are dropped)."""
    return typed_startups(read_table(spark, data_dir, "startups")).filter(F.col("funding_total_usd").isNotNull())


# Clean rows in SQL, shared by the statements below.
CLEAN_CTE = r"""
d AS (SELECT DISTINCT * FROM startups),
t AS (SELECT nullif(trim(name), '') AS name, nullif(trim(homepage_url), '') AS homepage_url,
             nullif(trim(regexp_replace(regexp_replace(category_list, '\s*\|\s*', '|', 'g'), '^\|+|\|+$', '', 'g')), '') AS category_list,
             nullif(lower(trim(market)), '') AS market,
             CASE WHEN regexp_matches(regexp_replace(funding_total_usd, '[,\s]', '', 'g'),
                                      '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                  THEN regexp_replace(funding_total_usd, '[,\s]', '', 'g')::DOUBLE END AS funding_total_usd,
             nullif(lower(trim(status)), '') AS status, nullif(trim(country_code), '') AS country_code,
             nullif(trim(region), '') AS region, nullif(trim(city), '') AS city, funding_rounds,
             try_strptime(trim(founded_at), '%Y-%m-%d')::DATE AS founded_at,
             CASE WHEN isnan(founded_year) THEN NULL ELSE founded_year END AS given_year,
             try_strptime(trim(first_funding_at), '%Y-%m-%d')::DATE AS first_funding_at,
             try_strptime(trim(last_funding_at), '%Y-%m-%d')::DATE AS last_funding_at,
             seed, venture, angel, "grant", debt_financing, private_equity, equity_crowdfunding
      FROM d),
c AS (SELECT name, homepage_url, category_list, market, funding_total_usd, status, country_code, region, city,
             funding_rounds, founded_at, coalesce(given_year, year(founded_at))::INTEGER AS founded_year,
             first_funding_at, last_funding_at, date_diff('day', first_funding_at, last_funding_at)::INTEGER AS lifespan_days,
             seed, venture, angel, "grant", debt_financing, private_equity, equity_crowdfunding
      FROM t WHERE funding_total_usd IS NOT NULL)"""


def clean_startups(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned company rows and a row-loss report per cleaning step; return the cleaned rows.

    The three row counts (raw, after removing exact repeats, after dropping rows
    without a parsable total) are observed during the single write.
    """
    root = output_root(spark, out_dir)
    raw_obs, dedup_obs, kept_obs = Observation("raw"), Observation("dedup"), Observation("kept")
    raw = read_table(spark, data_dir, "startups").observe(raw_obs, F.count(F.lit(1)).alias("n"))
    typed = typed_startups(raw).observe(dedup_obs, F.count(F.lit(1)).alias("n"))
    clean = typed.filter(F.col("funding_total_usd").isNotNull()).observe(kept_obs, F.count(F.lit(1)).alias("n"))
    path = write_run(clean, root, "startups_clean")
    n_raw, n_dedup, n_kept = raw_obs.get["n"], dedup_obs.get["n"], kept_obs.get["n"]
    report = spark.createDataFrame(
        [("exact_repeats", n_raw, n_dedup, n_raw - n_dedup), ("missing_funding", n_dedup, n_kept, n_dedup - n_kept)],
        "step string, rows_before long, rows_after long, rows_removed long")
    write_run(report, root, "startups_row_loss")
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)


CLEAN_STARTUPS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM c"


def _name_key() -> Column:
    return F.lower(F.trim(F.col("name")))


def _url_key() -> Column:
    return F.lower(F.trim(F.col("homepage_url")))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row whose lower-cased, trimmed (name, homepage) key repeats, with its copy count.

    ``exact`` tells whether all rows of the key are identical in every column.
    The per-key counts are one aggregate; it is joined back to the rows with
    null-safe keys, so a key held by very many rows is split by adaptive
    execution rather than landing in one task.
    """
    raw = read_table(spark, data_dir, "startups")
    keyed = raw.withColumn("name_key", _name_key()).withColumn("url_key", _url_key())
    whole = F.struct(*[F.col(c) for c in raw.columns])
    keys = keyed.groupBy("name_key", "url_key").agg(
        F.count(F.lit(1)).alias("copies"), (F.count_distinct(whole) == 1).alias("exact")).filter(F.col("copies") > 1)
    k = keys.select(F.col("name_key").alias("_nk"), F.col("url_key").alias("_uk"), "copies", "exact")
    j = keyed.join(k, keyed["name_key"].eqNullSafe(k["_nk"]) & keyed["url_key"].eqNullSafe(k["_uk"]), "inner")
    return j.select("name_key", "url_key", "name", "homepage_url", "funding_total_usd", "copies", "exact")


DUPLICATE_REPORT_SQL = """
WITH s AS (SELECT *, lower(trim(name)) AS name_key, lower(trim(homepage_url)) AS url_key FROM startups),
k AS (SELECT name_key, url_key, count(*) AS copies,
             count(DISTINCT (name, homepage_url, category_list, market, funding_total_usd, status, country_code,
                             region, city, funding_rounds, founded_at, founded_year, first_funding_at, last_funding_at,
                             seed, venture, angel, "grant", debt_financing, private_equity, equity_crowdfunding)) = 1 AS exact
      FROM s GROUP BY 1, 2 HAVING count(*) > 1)
SELECT s.name_key, s.url_key, s.name, s.homepage_url, s.funding_total_usd, k.copies::BIGINT AS copies, k.exact
FROM s JOIN k ON s.name_key IS NOT DISTINCT FROM k.name_key AND s.url_key IS NOT DISTINCT FROM k.url_key
"""


def collapse_rare_markets(spark: SparkSession, data_dir: str, low: int = 35, high: int = 120,
                          exempt: str = "unknown") -> DataFrame:
    """Tier each normalised market by its row count: above ``high`` keeps its name, ``low``..``high`` is 'mid',
    below ``low`` is 'niche'; the ``exempt`` value (missing markets) keeps its name."""
    raw = read_table(spark, data_dir, "startups").distinct()
    m = F.coalesce(lower_trim("market"), F.lit(exempt))
    freq = raw.groupBy(m.alias("market")).agg(F.count(F.lit(1)).alias("frequency"))
    n = F.col("frequency")
    tier = (F.when(F.col("market") == exempt, F.col("market")).when(n > high, F.col("market"))
            .when(n >= low, F.lit("mid")).otherwise(F.lit("niche")))
    return freq.select("market", "frequency", tier.alias("market_tier"))


COLLAPSE_RARE_MARKETS_SQL = """
WITH d AS (SELECT DISTINCT * FROM startups),
f AS (SELECT coalesce(nullif(lower(trim(market)), ''), 'unknown') AS market, count(*) AS frequency FROM d GROUP BY 1)
SELECT market, frequency::BIGINT AS frequency,
       CASE WHEN market = 'unknown' OR frequency > 120 THEN market WHEN frequency >= 35 THEN 'mid' ELSE 'niche' END AS market_tier
FROM f
"""


def keep_best_startup_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (name, homepage) key: the most funded, then most rounds, then latest last funding text.

    A grouped ``max_by`` on a struct score picks the row in one shuffle with a
    map-side partial aggregate; a missing total sorts lowest.
    """
    raw = read_table(spark, data_dir, "startups", ["name", "homepage_url", "funding_total_usd", "funding_rounds",
                                                   "last_funding_at"])
    s = raw.select(_name_key().alias("name_key"), _url_key().alias("url_key"),
                   parse_amount("funding_total_usd").alias("funding_total_usd"), "funding_rounds", "last_funding_at")
    score = F.struct("funding_total_usd", "funding_rounds", "last_funding_at")
    best = s.groupBy("name_key", "url_key").agg(F.max_by(score, score).alias("b"))
    return best.select("name_key", "url_key", "b.funding_total_usd", "b.funding_rounds", "b.last_funding_at")


KEEP_BEST_STARTUP_ROW_SQL = r"""
WITH s AS (SELECT lower(trim(name)) AS name_key, lower(trim(homepage_url)) AS url_key,
                  CASE WHEN regexp_matches(regexp_replace(funding_total_usd, '[,\s]', '', 'g'),
                                           '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                       THEN regexp_replace(funding_total_usd, '[,\s]', '', 'g')::DOUBLE END AS funding_total_usd,
                  funding_rounds, last_funding_at FROM startups)
SELECT name_key, url_key, funding_total_usd, funding_rounds, last_funding_at FROM s
QUALIFY row_number() OVER (PARTITION BY name_key, url_key
                           ORDER BY funding_total_usd DESC NULLS LAST, funding_rounds DESC NULLS LAST,
                                    last_funding_at DESC NULLS LAST) = 1
"""


def funding_lifespan_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies by span between first and last funding ('single', 'up_to_year', 'longer'), with shares of
    companies and of money."""
    c = clean_startup_rows(spark, data_dir)
    span = F.col("lifespan_days")
    group = (F.when(span.isNull() | (span == 0), "single").when((span >= 1) & (span <= 365), "up_to_year")
             .when(span > 365, "longer"))
    per = c.groupBy(group.alias("span_group")).agg(F.count(F.lit(1)).alias("companies"),
                                                   F.sum("funding_total_usd").alias("funding"))
    whole = Window.partitionBy(F.lit(0))
    return per.select("span_group", "companies",
                      (F.col("companies") / F.sum("companies").over(whole)).alias("company_share"), "funding",
                      (F.col("funding") / F.sum("funding").over(whole)).alias("funding_share"))


FUNDING_LIFESPAN_GROUPS_SQL = f"""
WITH {CLEAN_CTE},
g AS (SELECT CASE WHEN lifespan_days IS NULL OR lifespan_days = 0 THEN 'single'
                  WHEN lifespan_days BETWEEN 1 AND 365 THEN 'up_to_year' WHEN lifespan_days > 365 THEN 'longer' END AS span_group,
             count(*) AS companies, sum(funding_total_usd) AS funding FROM c GROUP BY 1)
SELECT span_group, companies::BIGINT AS companies, companies::DOUBLE / sum(companies) OVER () AS company_share,
       funding, funding / sum(funding) OVER () AS funding_share FROM g
"""


def deal_size_trend(spark: SparkSession, data_dir: str, minimum: int = 50) -> DataFrame:
    """Per founding year with at least ``minimum`` funded companies: companies, rounds and median funding per round."""
    c = clean_startup_rows(spark, data_dir).filter((F.col("funding_rounds") > 0) & F.col("founded_year").isNotNull())
    per = c.groupBy("founded_year").agg(F.count(F.lit(1)).alias("companies"), F.sum("funding_rounds").alias("rounds"))
    per = per.filter(F.col("companies") >= minimum)
    ratio = c.withColumn("_per_round", F.col("funding_total_usd") / F.col("funding_rounds"))
    med = ranged_quantiles(ratio, "_per_round", [0.5], ["founded_year"]).select(
        F.col("founded_year").alias("_y"), F.col("q").alias("median_per_round"))
    out = per.join(med, per["founded_year"] == med["_y"], "left")
    return out.select("founded_year", "companies", "rounds", "median_per_round")


DEAL_SIZE_TREND_SQL = f"""
WITH {CLEAN_CTE}
SELECT founded_year, count(*)::BIGINT AS companies, sum(funding_rounds)::DOUBLE AS rounds,
       quantile_cont(funding_total_usd / funding_rounds, 0.5) AS median_per_round
FROM c WHERE funding_rounds > 0 AND founded_year IS NOT NULL GROUP BY 1 HAVING count(*) >= 50
"""


def growing_markets(spark: SparkSession, data_dir: str, base: int = 2010, target: int = 2013) -> DataFrame:
    """Full yearly funding history of markets whose ``target``-year total beats their ``base``-year total."""
    c = (clean_startup_rows(spark, data_dir).filter(F.col("market").isNotNull())
         .withColumn("year", F.year("first_funding_at")).filter(F.col("year").isNotNull()))
    yearly = c.groupBy("market", "year").agg(F.count(F.lit(1)).alias("companies"),
                                             F.sum("funding_total_usd").alias("funding"))
    cmp = yearly.groupBy("market").agg(
        F.max(F.when(F.col("year") == base, F.col("funding"))).alias("_base"),
        F.max(F.when(F.col("year") == target, F.col("funding"))).alias("_target"))
    good = cmp.filter(F.col("_base").isNotNull() & F.col("_target").isNotNull() & (F.col("_target") > F.col("_base")))
    return yearly.join(good.select("market"), "market", "left_semi").select(
        "market", F.col("year").cast("int"), "companies", "funding")


GROWING_MARKETS_SQL = f"""
WITH {CLEAN_CTE},
y AS (SELECT market, year(first_funding_at)::INTEGER AS year, count(*) AS companies, sum(funding_total_usd) AS funding
      FROM c WHERE market IS NOT NULL AND first_funding_at IS NOT NULL GROUP BY 1, 2),
g AS (SELECT market FROM y GROUP BY 1
      HAVING max(funding) FILTER (WHERE year = 2013) > max(funding) FILTER (WHERE year = 2010))
SELECT market, year, companies::BIGINT AS companies, funding FROM y WHERE market IN (SELECT market FROM g)
"""


def funding_analysis_set(spark: SparkSession, data_dir: str, minimum: int = 50, k: float = 1.5) -> DataFrame:
    """Clean companies prepared for funding-structure analysis, with ``mid_funding_at`` and its ``year``.

    ``mid_funding_at`` is the midpoint of the first and last funding dates. A
    company name is dropped entirely when any of its rows has a total strictly
    outside its market's Tukey fences (``k`` times the interquartile range of
    the market's totals; rows without a market are never flagged). Only rows
    whose mid-funding year holds at least ``minimum`` companies are kept.
    """
    c = clean_startup_rows(spark, data_dir).withColumn(
        "mid_funding_at", midpoint_time("first_funding_at", "last_funding_at"))
    q = ranged_quantiles(c.filter(F.col("market").isNotNull()), "funding_total_usd", [0.25, 0.75], ["market"])
    fences = q.groupBy("market").agg(F.max(F.when(F.col("p") == 0.25, F.col("q"))).alias("_q1"),
                                     F.max(F.when(F.col("p") == 0.75, F.col("q"))).alias("_q3"))
    iqr = F.col("_q3") - F.col("_q1")
    total = F.col("funding_total_usd")
    outliers = (c.join(fences, "market", "inner")
                .filter((total < F.col("_q1") - k * iqr) | (total > F.col("_q3") + k * iqr))
                .select("name").distinct())
    kept = c.join(outliers, "name", "left_anti").withColumn("year", F.year("mid_funding_at"))
    dense = (kept.filter(F.col("year").isNotNull()).groupBy("year").agg(F.count(F.lit(1)).alias("_n"))
             .filter(F.col("_n") >= minimum).select("year"))
    # One row per calendar year: a bounded side, safe to broadcast.
    return kept.join(F.broadcast(dense), "year", "left_semi")


def funding_type_totals(spark: SparkSession, data_dir: str, minimum: int = 50) -> DataFrame:
    """Per funding type over the analysis set: total amount and the number of companies with a positive amount.

    Comparing the two shows types that are common but small against types that
    are rare but large. One pass computes every type's sums, then the single
    result row is turned into one row per type.
    """
    c = funding_analysis_set(spark, data_dir, minimum)

    def amount(name: str) -> Column:
        return F.when(~F.isnan(name), F.col(name))

    wide = c.agg(*[F.struct(F.lit(name).alias("funding_type"),
                            F.coalesce(F.sum(amount(name)), F.lit(0.0)).alias("total_usd"),
                            F.count_if(amount(name) > 0).alias("company_count")).alias(name)
                   for name in AMOUNT_COLUMNS])
    return wide.select(F.inline(F.array(*AMOUNT_COLUMNS)))


FUNDING_TYPE_TOTALS_SQL = f"""
WITH {CLEAN_CTE},
m AS (SELECT *, first_funding_at::TIMESTAMP + to_hours(date_diff('day', first_funding_at, last_funding_at) * 12)
                AS mid_funding_at FROM c),
f AS (SELECT market, quantile_cont(funding_total_usd, 0.25) AS q1, quantile_cont(funding_total_usd, 0.75) AS q3
      FROM m WHERE market IS NOT NULL GROUP BY 1),
bad AS (SELECT DISTINCT m.name FROM m JOIN f USING (market)
        WHERE m.funding_total_usd < q1 - 1.5 * (q3 - q1) OR m.funding_total_usd > q3 + 1.5 * (q3 - q1)),
k AS (SELECT *, year(mid_funding_at) AS year FROM m WHERE name NOT IN (SELECT name FROM bad)),
y AS (SELECT year FROM k WHERE year IS NOT NULL GROUP BY 1 HAVING count(*) >= 50),
a AS (SELECT * FROM k WHERE year IN (SELECT year FROM y)),
u AS (UNPIVOT (SELECT seed, venture, angel, "grant", debt_financing, private_equity, equity_crowdfunding FROM a)
      ON seed, venture, angel, "grant", debt_financing, private_equity, equity_crowdfunding
      INTO NAME funding_type VALUE amount)
SELECT n.funding_type, coalesce(sum(u.amount) FILTER (WHERE NOT isnan(u.amount)), 0)::DOUBLE AS total_usd,
       count(u.amount) FILTER (WHERE u.amount > 0 AND NOT isnan(u.amount))::BIGINT AS company_count
FROM (VALUES ('seed'), ('venture'), ('angel'), ('grant'), ('debt_financing'), ('private_equity'),
             ('equity_crowdfunding')) n(funding_type)
LEFT JOIN u USING (funding_type)
GROUP BY 1
"""


ANALYSIS_STEPS = ["missing_funding", "market_outlier", "missing_funding_dates", "thin_year"]


def startup_analysis_rows(raw: DataFrame, low: int = 35, high: int = 120, k: float = 1.5, minimum: int = 50) -> DataFrame:
    """Every distinct start-up row with its recoded values and, in ``lost_at``, the step that drops it (NULL: none).

    Steps judge what earlier ones left: fences come from funded rows, and years are counted without outliers.
    """
    rows = raw.distinct().withColumn("market", F.coalesce(lower_trim("market"), F.lit("unknown")))
    n = F.col("_n")
    code = (F.when((F.col("market") == "unknown") | (n > high), F.col("market")).when(n >= low, F.lit("mid")).otherwise(F.lit("niche")))
    mapping = rows.groupBy("market").agg(F.count(F.lit(1)).alias("_n")).select("market", code.alias("_code"))
    first, last = parse_iso_date("first_funding_at"), parse_iso_date("last_funding_at")
    half = F.floor(calendar_days(last, first) / F.lit(2)).cast("int")
    total = F.col("funding_total_usd")
    # Each later step needs the rows again, so they are settled once here.
    rows = checkpoint(rows.join(mapping, "market").select(
        F.trim("name").alias("name"), F.col("_code").alias("market"), parse_amount(total).alias("funding_total_usd"), "funding_rounds",
        F.date_add(first, half).alias("mid_funding_at"), *AMOUNT_COLUMNS))
    quartiles = ranged_quantiles(rows.filter(total.isNotNull()), "funding_total_usd", [0.25, 0.75], ["market"])
    fences = quartiles.groupBy("market").agg(*[F.max(F.when(F.col("p") == p, F.col("q"))).alias(c) for p, c in ((0.25, "_q1"), (0.75, "_q3"))])
    reach = k * (F.col("_q3") - F.col("_q1"))
    outside = (total < F.col("_q1") - reach) | (total > F.col("_q3") + reach)
    lost = (F.when(total.isNull(), ANALYSIS_STEPS[0]).when(outside, ANALYSIS_STEPS[1])
            .when(F.col("mid_funding_at").isNull(), ANALYSIS_STEPS[2]))
    judged = checkpoint(rows.join(fences, "market", "left").withColumn("lost_at", lost).drop("_q1", "_q3")
                        .withColumn("funding_year", F.year("mid_funding_at")))
    years = judged.filter("lost_at IS NULL").groupBy("funding_year").agg((F.count(F.lit(1)) < minimum).alias("_thin"))
    thin = F.when(F.col("lost_at").isNull() & F.col("_thin"), ANALYSIS_STEPS[3]).otherwise(F.col("lost_at"))
    return judged.join(years, "funding_year", "left").withColumn("lost_at", thin).drop("_thin")


def startup_analysis_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write start-ups ready for analysis and a report of the rows lost per step; return the written rows.

    Markets are recoded by how many rows they have, totals must be known and within their market's fences, and
    the midpoint of funding must fall in a year with enough rows.
    """
    root = output_root(spark, out_dir)
    raw = read_table(spark, data_dir, "startups")
    rows = checkpoint(startup_analysis_rows(raw))
    per_round = F.when(F.col("funding_rounds") != 0, F.col("funding_total_usd") / F.col("funding_rounds"))
    table = rows.filter("lost_at IS NULL").select(
        "name", "market", "funding_total_usd", "funding_rounds", "mid_funding_at", "funding_year", per_round.alias("funding_per_round"), *AMOUNT_COLUMNS)
    path = write_run(table, root, "startup_analysis")
    lost = {r["lost_at"]: r["count"] for r in rows.groupBy("lost_at").count().collect()}
    before, report = raw.count(), []
    for step, removed in [("exact_repeats", before - sum(lost.values())), *[(s, lost.get(s, 0)) for s in ANALYSIS_STEPS]]:
        report.append((step, before, before - removed, removed))
        before -= removed
    write_run(spark.createDataFrame(report, "step string, rows_before long, rows_after long, rows_removed long"), root, "startup_analysis_row_loss")
    return spark.read.parquet(path)


STARTUP_ANALYSIS_TABLE_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM startups),
m AS (SELECT *, coalesce(nullif(lower(trim(market)), ''), 'unknown') AS m FROM d),
c AS (SELECT *, CASE WHEN m = 'unknown' OR count(*) OVER (PARTITION BY m) > 120 THEN m WHEN count(*) OVER (PARTITION BY m) >= 35 THEN 'mid'
                ELSE 'niche' END AS code, try_cast(regexp_replace(funding_total_usd, '[,\s]', '', 'g') AS DOUBLE) AS total,
             try_strptime(trim(first_funding_at), '%Y-%m-%d')::DATE AS a, try_strptime(trim(last_funding_at), '%Y-%m-%d')::DATE AS b FROM m),
q AS (SELECT code, quantile_cont(total, 0.25) AS q1, quantile_cont(total, 0.75) AS q3 FROM c WHERE total IS NOT NULL GROUP BY 1),
f AS (SELECT c.*, a + floor((b - a) / 2.0)::INTEGER AS mid FROM c JOIN q USING (code)
      WHERE total BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AND a IS NOT NULL AND b IS NOT NULL)
SELECT trim(name) AS name, code AS market, total AS funding_total_usd, funding_rounds, mid AS mid_funding_at, year(mid)::INTEGER AS funding_year,
       CASE WHEN funding_rounds <> 0 THEN total / funding_rounds END AS funding_per_round, seed, venture, angel, "grant", debt_financing,
       private_equity, equity_crowdfunding
FROM f QUALIFY count(*) OVER (PARTITION BY year(mid)) >= 50
"""
