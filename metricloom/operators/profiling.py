"""Data-quality and distribution profiles of a DataFrame.

Each profile is a small number of aggregates over the whole table. Wide
per-column measures are computed on a long (column, value) form, so many
exact distinct counts share one shuffle whose map side already collapses
repeated values, instead of one ``Expand`` copy of every row per column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricloom.operators.quantiles import ranged_quantiles
from metricloom.operators.relational import with_totals

_FLOATS = (T.FloatType, T.DoubleType)
_INTEGERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

# Integer types from narrowest to widest with their value ranges.
INTEGER_RANGES = [("tinyint", -(2 ** 7), 2 ** 7 - 1), ("smallint", -(2 ** 15), 2 ** 15 - 1),
                  ("int", -(2 ** 31), 2 ** 31 - 1), ("bigint", -(2 ** 63), 2 ** 63 - 1)]


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for floating-point columns."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, _FLOATS):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_drilldown(df: DataFrame, column: str, by: str) -> DataFrame:
    """Where ``column`` is missing, how those rows spread over the values of ``by`` (NULL is a value).

    Returns ``(by, group_rows, missing_rows, missing_share_in_group,
    share_of_missing)``: one grouped pass with map-side partial counts; the
    number of all missing rows is a scalar subquery applied as a constant, so
    a key of many values never meets in one task.
    """
    g = df.groupBy(by).agg(F.count(F.lit(1)).alias("group_rows"),
                           F.count_if(is_missing(df, column)).alias("missing_rows"))
    g = with_totals(g, "missing_rows", [], "_all_missing")
    return g.select(by, "group_rows", "missing_rows",
                    (F.col("missing_rows") / F.col("group_rows")).alias("missing_share_in_group"),
                    F.try_divide(F.col("missing_rows").cast("double"), F.col("_all_missing")).alias("share_of_missing"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column in schema order: position, Spark type, rows, missing count and share, distinct present values."""
    fields = df.schema.fields
    rows = df.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.col(f.name).cast("string").alias("value"),
                 is_missing(df, f.name).alias("missing"))
        for i, f in enumerate(fields)])))
    per_value = rows.groupBy("position", "value", "missing").agg(F.count(F.lit(1)).alias("n"))
    per_col = per_value.groupBy("position").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("missing"), F.col("n")).otherwise(0)).alias("missing"),
        F.count_if(~F.col("missing")).alias("distinct_values"))
    meta = df.sparkSession.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "position int, column_name string, data_type string")
    out = meta.join(per_col, "position", "left")
    return out.select("column_name", "position", "data_type", F.col("rows").cast("long"),
                      F.col("missing").cast("long"), (F.col("missing") / F.col("rows")).alias("missing_share"),
                      F.col("distinct_values").cast("long"))


def key_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """rows, distinct keys (NULL is a value), keys with several rows, surplus rows and whether the key is unique."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    out = per_key.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_keys"),
                      F.count_if(F.col("n") > 1).alias("repeated_keys"))
    return out.select(F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"), "distinct_keys", "repeated_keys",
                      (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_keys")).cast("long").alias("surplus"),
                      (F.coalesce(F.col("rows"), F.lit(0)) == F.col("distinct_keys")).alias("is_unique"))


def null_patterns(df: DataFrame) -> DataFrame:
    """Rows and share of each combination of NULL columns (names comma-joined in schema order)."""
    pattern = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in df.columns])
    counts = df.groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(F.lit(0)))
    return counts.select("pattern", "rows", (F.col("rows") / total).alias("share"))


def pearson_matrix(df: DataFrame, columns: Sequence[str], diagonal: bool = True) -> DataFrame:
    """Pearson r and pair count of every ordered pair of ``columns`` on pairwise-complete rows.

    One aggregate computes every unordered pair (each column masked to the rows
    where both are present); a zero variance gives NULL instead of an error.
    """
    aggs = []
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:] if diagonal or a != b]
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa = F.when(both, F.col(a).cast("double"))
        xb = F.when(both, F.col(b).cast("double"))
        spread = F.stddev_samp(xa) * F.stddev_samp(xb)
        aggs += [F.count_if(both).alias(f"n{i}"),
                 F.when(spread > 0, F.try_divide(F.covar_samp(xa, xb), spread)).alias(f"r{i}")]
    row = df.agg(*aggs)
    structs = []
    for i, (a, b) in enumerate(pairs):
        for x, y in ([(a, b)] if a == b else [(a, b), (b, a)]):
            structs.append(F.struct(F.lit(x).alias("column_a"), F.lit(y).alias("column_b"),
                                    F.col(f"n{i}").alias("rows"), F.col(f"r{i}").alias("r")))
    return row.select(F.inline(F.array(*structs)))


def nullity_correlation(df: DataFrame) -> DataFrame:
    """Pearson correlation of the NULL indicators of every ordered pair of distinct, sometimes-NULL columns."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).first()
    varying = [c for c in df.columns if 0 < counts[c] < counts["_rows"]]
    if len(varying) < 2:
        return df.sparkSession.createDataFrame([], "column_a string, column_b string, correlation double")
    # Indicators are 0/1 and never NULL, so every correlation follows from the
    # column sums and the pairwise co-missing counts of one aggregate.
    pairs = [(a, b) for i, a in enumerate(varying) for b in varying[i + 1:]]
    both = df.agg(F.count(F.lit(1)).alias("_n"),
                  *[F.count_if(F.col(a).isNull() & F.col(b).isNull()).alias(f"{a}__with__{b}") for a, b in pairs]).first()
    n = both["_n"]
    rows = []
    for a, b in pairs:
        sa, sb, sab = counts[a], counts[b], both[f"{a}__with__{b}"]
        den = math.sqrt((n * sa - sa * sa) * (n * sb - sb * sb))
        r = (n * sab - sa * sb) / den if den > 0 else None
        rows += [(a, b, r), (b, a, r)]
    return df.sparkSession.createDataFrame(rows, "column_a string, column_b string, correlation double")


def join_coverage(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """rows, unmatched rows (NULL keys included), distinct keys, unmatched keys and containment.

    The fact side is reduced to one row per key (with its row count) before the
    join, so a key held by very many rows costs one row in the join.
    """
    per_key = fact.groupBy(F.col(fact_key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    dims = dim.select(F.col(dim_key).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    j = per_key.join(dims, "_k", "left")
    miss = F.col("_hit").isNull()
    out = j.agg(F.sum("_n").alias("rows"), F.sum(F.when(miss, F.col("_n")).otherwise(0)).alias("unmatched_rows"),
                F.count("_k").alias("keys"), F.count_if(miss & F.col("_k").isNotNull()).alias("unmatched_keys"))
    return out.select(F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                      F.coalesce(F.col("unmatched_rows"), F.lit(0)).cast("long").alias("unmatched_rows"),
                      F.col("keys").cast("long"), F.col("unmatched_keys").cast("long"),
                      (F.col("unmatched_keys") == 0).alias("contained"))


def describe(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Per group and column over present values: count, mean, sample deviation, min, quartiles and max."""
    long = df.select(by, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])))
    long = long.filter(F.col("v").isNotNull())
    keys = [by, "column_name"]
    basic = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    q = ranged_quantiles(long, "v", [0.25, 0.5, 0.75], keys).groupBy(*keys).agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(name) for p, name in
          [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]])
    cond = [basic[k].eqNullSafe(q[k]) for k in keys]
    out = basic.join(q, cond, "left").select(*[basic[k] for k in keys], "count", "mean", "stddev", "min",
                                             "p25", "p50", "p75", "max")
    return out


def narrow_types(df: DataFrame) -> DataFrame:
    """Per column: current type, observed range and the narrowest integer type holding it.

    Integer columns and floating columns whose present values are all whole
    numbers are candidates; every other column keeps its type.
    """
    fields = df.schema.fields
    aggs = []
    for f in fields:
        if isinstance(f.dataType, _INTEGERS + _FLOATS):
            c = F.col(f.name).cast("double")
            aggs += [F.min(c).alias(f"{f.name}__min"), F.max(c).alias(f"{f.name}__max")]
            if isinstance(f.dataType, _FLOATS):
                aggs.append(F.count_if(F.isnan(c) | (c != F.floor(c))).alias(f"{f.name}__frac"))
    stats = df.agg(*aggs) if aggs else None
    structs = []
    for f in fields:
        cur = f.dataType.simpleString()
        if isinstance(f.dataType, _INTEGERS + _FLOATS):
            lo, hi = F.col(f"{f.name}__min"), F.col(f"{f.name}__max")
            whole = F.lit(True) if isinstance(f.dataType, _INTEGERS) else (F.col(f"{f.name}__frac") == 0)
            eligible = whole & lo.isNotNull()
            rec = F.lit(cur)
            for name, a, b in reversed(INTEGER_RANGES):
                rec = F.when(eligible & (lo >= a) & (hi <= b), F.lit(name)).otherwise(rec)
            structs.append(F.struct(F.lit(f.name).alias("column_name"), F.lit(cur).alias("current_type"),
                                    F.when(eligible, lo).alias("min_value"), F.when(eligible, hi).alias("max_value"),
                                    rec.alias("recommended_type")))
        else:
            structs.append(F.struct(F.lit(f.name).alias("column_name"), F.lit(cur).alias("current_type"),
                                    F.lit(None).cast("double").alias("min_value"),
                                    F.lit(None).cast("double").alias("max_value"),
                                    F.lit(cur).alias("recommended_type")))
    base = stats if stats is not None else df.sparkSession.range(1)
    return base.select(F.inline(F.array(*structs)))
