"""Data-quality jobs over the raw tables: profiles, key checks, join coverage and rule violations.

Each job reads the tables as stored (repeats and dirty values included),
because its purpose is to describe them before cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.text import upper_trim
from metricloom.operators import profiling
from metricloom.sources.tables import read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def column_profile(spark: SparkSession, data_dir: str, table: str = "startups") -> DataFrame:
    """Per column of ``table``: position, type, rows, missing count and share (NaN is missing), distinct values."""
    return profiling.column_profile(read_table(spark, data_dir, table))


def _profile_sql(table: str, columns: list[tuple[str, str, bool]]) -> str:
    parts = []
    for i, (name, spark_type, floating) in enumerate(columns):
        miss = f'"{name}" IS NULL' + (f' OR isnan("{name}")' if floating else "")
        parts.append(
            f"SELECT '{name}' AS column_name, {i + 1} AS position, '{spark_type}' AS data_type, count(*)::BIGINT AS rows, "
            f"count(*) FILTER (WHERE {miss})::BIGINT AS missing, "
            f"(count(*) FILTER (WHERE {miss}))::DOUBLE / count(*) AS missing_share, "
            f"count(DISTINCT \"{name}\"::VARCHAR) FILTER (WHERE NOT ({miss}))::BIGINT AS distinct_values FROM {table}")
    return " UNION ALL ".join(parts)


STARTUP_COLUMNS = [("name", "string", False), ("homepage_url", "string", False), ("category_list", "string", False),
                   ("market", "string", False), ("funding_total_usd", "string", False), ("status", "string", False),
                   ("country_code", "string", False), ("region", "string", False), ("city", "string", False),
                   ("funding_rounds", "double", True), ("founded_at", "string", False),
                   ("founded_year", "double", True), ("first_funding_at", "string", False),
                   ("last_funding_at", "string", False), ("seed", "double", True), ("venture", "double", True),
                   ("angel", "double", True), ("grant", "double", True), ("debt_financing", "double", True),
                   ("private_equity", "double", True), ("equity_crowdfunding", "double", True)]

COLUMN_PROFILE_SQL = _profile_sql("startups", STARTUP_COLUMNS)


# Keys checked for uniqueness: table and key columns.
KEY_CASES = [("shop_orders", ["order_id"]), ("shop_orders", ["order_id", "updated_at"]),
             ("app_events", ["event_id"]), ("assignments", ["user_id", "experiment"])]


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each proposed key identifies rows, with repeated keys and surplus rows."""
    frames = []
    for table, keys in KEY_CASES:
        df = read_table(spark, data_dir, table, keys)
        frames.append(profiling.key_uniqueness(df, keys).select(
            F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"), "*"))
    return _union(frames)


KEY_UNIQUENESS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{','.join(k)}' AS key_columns, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_keys, "
    f"count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_keys, (sum(n) - count(*))::BIGINT AS surplus, "
    f"sum(n) = count(*) AS is_unique FROM (SELECT {', '.join(k)}, count(*) AS n FROM {t} GROUP BY ALL)"
    for t, k in KEY_CASES)


def null_patterns(spark: SparkSession, data_dir: str, table: str = "listings") -> DataFrame:
    """Counts and shares of each combination of NULL columns in ``table``."""
    return profiling.null_patterns(read_table(spark, data_dir, table))


LISTING_COLUMN_NAMES = ["listing_id", "city", "settlement_type", "first_day_exposition", "days_exposition",
                        "last_price", "total_area", "rooms", "balcony", "ceiling_height", "floor"]

NULL_PATTERNS_SQL = f"""
WITH p AS (SELECT concat_ws(',', {', '.join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in LISTING_COLUMN_NAMES)}) AS pattern
           FROM listings)
SELECT pattern, count(*)::BIGINT AS rows, count(*)::DOUBLE / sum(count(*)) OVER () AS share FROM p GROUP BY 1
"""


def null_drilldown(spark: SparkSession, data_dir: str, table: str = "listings", column: str = "ceiling_height",
                   by: str = "city") -> DataFrame:
    """Rows of ``table`` missing ``column`` per value of ``by``: counts, the share within each group and of all gaps.

    Shows whether a gap is concentrated in a few groups (a source that never
    fills the field) or spread evenly.
    """
    df = read_table(spark, data_dir, table, [column, by])
    return profiling.null_drilldown(df, column, by)


NULL_DRILLDOWN_SQL = """
WITH g AS (SELECT city, count(*) AS group_rows, count(*) FILTER (WHERE ceiling_height IS NULL OR isnan(ceiling_height))
                  AS missing_rows FROM listings GROUP BY 1)
SELECT city, group_rows::BIGINT AS group_rows, missing_rows::BIGINT AS missing_rows,
       missing_rows::DOUBLE / group_rows AS missing_share_in_group,
       CASE WHEN sum(missing_rows) OVER () > 0 THEN missing_rows::DOUBLE / sum(missing_rows) OVER () END
           AS share_of_missing
FROM g
"""


def nullity_correlation(spark: SparkSession, data_dir: str, table: str = "startups") -> DataFrame:
    """Pearson correlation between the NULL indicators of every pair of sometimes-missing columns of ``table``."""
    return profiling.nullity_correlation(read_table(spark, data_dir, table))


NULLITY_CORRELATION_SQL = f"""
WITH ind AS (SELECT {', '.join(f'("{c}" IS NULL)::INTEGER AS "{c}"' for c, _, _ in STARTUP_COLUMNS)} FROM startups),
l AS ({' UNION ALL '.join(f"SELECT '{c}' AS col, sum(\"{c}\") AS s, count(*) AS n FROM ind" for c, _, _ in STARTUP_COLUMNS)}),
v AS (SELECT col FROM l WHERE s > 0 AND s < n),
pairs AS ({' UNION ALL '.join(f"SELECT '{a}' AS column_a, '{b}' AS column_b, corr(\"{a}\", \"{b}\") AS correlation FROM ind"
                              for a, _, _ in STARTUP_COLUMNS for b, _, _ in STARTUP_COLUMNS if a != b)})
SELECT column_a, column_b, correlation FROM pairs
WHERE column_a IN (SELECT col FROM v) AND column_b IN (SELECT col FROM v)
"""


# Foreign keys checked for containment: fact table, key, dimension table, key.
COVERAGE_CASES = [("app_events", "user_id", "accounts", "user_id"), ("order_lines", "product_id", "products", "product_id"),
                  ("reviews", "product_id", "products", "product_id"), ("shop_orders", "buyer_id", "accounts", "user_id")]


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and keys of each fact table that a join to its reference table would lose."""
    frames = []
    for fact, fk, dim, dk in COVERAGE_CASES:
        cov = profiling.join_coverage(read_table(spark, data_dir, fact, [fk]), fk,
                                      read_table(spark, data_dir, dim, [dk]), dk)
        frames.append(cov.select(F.lit(f"{fact}.{fk}").alias("fact"), F.lit(f"{dim}.{dk}").alias("dimension"), "*"))
    return _union(frames)


JOIN_COVERAGE_SQL = " UNION ALL ".join(
    f"SELECT '{f}.{fk}' AS fact, '{d}.{dk}' AS dimension, count(*)::BIGINT AS rows, "
    f"count(*) FILTER (WHERE f.{fk} IS NULL OR f.{fk} NOT IN (SELECT {dk} FROM {d} WHERE {dk} IS NOT NULL))::BIGINT AS unmatched_rows, "
    f"count(DISTINCT f.{fk})::BIGINT AS keys, "
    f"count(DISTINCT f.{fk}) FILTER (WHERE f.{fk} NOT IN (SELECT {dk} FROM {d} WHERE {dk} IS NOT NULL))::BIGINT AS unmatched_keys, "
    f"count(DISTINCT f.{fk}) FILTER (WHERE f.{fk} NOT IN (SELECT {dk} FROM {d} WHERE {dk} IS NOT NULL)) = 0 AS contained "
    f"FROM {f} f"
    for f, fk, d, dk in COVERAGE_CASES)


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows checked and rows breaking each business rule, one aggregate per table."""
    products = read_table(spark, data_dir, "products", ["price"]).agg(
        F.count(F.lit(1)).alias("rows_checked"), F.count_if(F.col("price") < 0).alias("violations")).select(
        F.lit("negative_price").alias("rule"), F.lit("products").alias("table_name"), "*")
    norm = upper_trim("arm")
    arms = read_table(spark, data_dir, "assignments", ["arm"]).agg(
        F.count(F.lit(1)).alias("rows_checked"),
        F.count_if(norm.isNull() | ~norm.isin("A", "B") | (F.col("arm") != norm)).alias("violations")).select(
        F.lit("unexpected_arm").alias("rule"), F.lit("assignments").alias("table_name"), "*")
    q = F.col("quantity")
    lines = read_table(spark, data_dir, "order_lines", ["quantity"]).agg(
        F.count(F.lit(1)).alias("rows_checked"), F.count_if(q.isNull() | (q <= 0)).alias("violations")).select(
        F.lit("missing_or_nonpositive_quantity").alias("rule"), F.lit("order_lines").alias("table_name"), "*")
    r = F.col("rating")
    reviews = read_table(spark, data_dir, "reviews", ["rating"]).agg(
        F.count(F.lit(1)).alias("rows_checked"), F.count_if((r < 1) | (r > 5)).alias("violations")).select(
        F.lit("rating_out_of_range").alias("rule"), F.lit("reviews").alias("table_name"), "*")
    return _union([products, arms, lines, reviews])


RULE_VIOLATIONS_SQL = """
SELECT 'negative_price' AS rule, 'products' AS table_name, count(*)::BIGINT AS rows_checked,
       count(*) FILTER (WHERE price < 0)::BIGINT AS violations FROM products
UNION ALL
SELECT 'unexpected_arm', 'assignments', count(*),
       count(*) FILTER (WHERE nullif(upper(trim(arm)), '') IS NULL OR upper(trim(arm)) NOT IN ('A', 'B')
                        OR arm <> upper(trim(arm))) FROM assignments
UNION ALL
SELECT 'missing_or_nonpositive_quantity', 'order_lines', count(*),
       count(*) FILTER (WHERE quantity IS NULL OR quantity <= 0) FROM order_lines
UNION ALL
SELECT 'rating_out_of_range', 'reviews', count(*), count(*) FILTER (WHERE rating < 1 OR rating > 5) FROM reviews
"""


DESCRIBE_COLUMNS = ["last_price", "total_area", "rooms", "ceiling_height", "days_exposition"]


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per listing measure and settlement type."""
    df = read_table(spark, data_dir, "listings", ["settlement_type", *DESCRIBE_COLUMNS])
    return profiling.describe(df, DESCRIBE_COLUMNS, "settlement_type")


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT settlement_type, '{c}' AS column_name, count({c})::BIGINT AS count, avg({c})::DOUBLE AS mean, "
    f"stddev_samp({c})::DOUBLE AS stddev, min({c})::DOUBLE AS min, quantile_cont({c}, 0.25)::DOUBLE AS p25, "
    f"quantile_cont({c}, 0.5)::DOUBLE AS p50, quantile_cont({c}, 0.75)::DOUBLE AS p75, max({c})::DOUBLE AS max "
    f"FROM listings WHERE {c} IS NOT NULL GROUP BY settlement_type"
    for c in DESCRIBE_COLUMNS)


def narrow_types(spark: SparkSession, data_dir: str, table: str = "listings") -> DataFrame:
    """The narrowest integer type holding each integer (or whole-valued float) column of ``table``."""
    return profiling.narrow_types(read_table(spark, data_dir, table))


def _narrow_sql(columns: list[tuple[str, str, str]]) -> str:
    parts = []
    for name, cur, kind in columns:
        if kind == "other":
            parts.append(f"SELECT '{name}' AS column_name, '{cur}' AS current_type, NULL::DOUBLE AS min_value, "
                         f"NULL::DOUBLE AS max_value, '{cur}' AS recommended_type")
            continue
        whole = "TRUE" if kind == "int" else f"count(*) FILTER (WHERE {name} <> floor({name}) OR isnan({name})) = 0"
        ok = f"({whole} AND min({name}) IS NOT NULL)"
        rec = (f"CASE WHEN NOT {ok} THEN '{cur}' WHEN min({name}) >= -128 AND max({name}) <= 127 THEN 'tinyint' "
               f"WHEN min({name}) >= -32768 AND max({name}) <= 32767 THEN 'smallint' "
               f"WHEN min({name}) >= -2147483648 AND max({name}) <= 2147483647 THEN 'int' ELSE 'bigint' END")
        parts.append(f"SELECT '{name}' AS column_name, '{cur}' AS current_type, "
                     f"CASE WHEN {ok} THEN min({name})::DOUBLE END AS min_value, "
                     f"CASE WHEN {ok} THEN max({name})::DOUBLE END AS max_value, {rec} AS recommended_type FROM listings")
    return " UNION ALL ".join(parts)


NARROW_TYPES_SQL = _narrow_sql([
    ("listing_id", "bigint", "int"), ("city", "string", "other"), ("settlement_type", "string", "other"),
    ("first_day_exposition", "date", "other"), ("days_exposition", "double", "float"),
    ("last_price", "double", "float"), ("total_area", "double", "float"), ("rooms", "int", "int"),
    ("balcony", "int", "int"), ("ceiling_height", "double", "float"), ("floor", "int", "int")])
