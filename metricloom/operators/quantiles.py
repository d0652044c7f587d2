"""Exact and approximate quantiles.

Exact quantiles use Spark's ``percentile`` (linear interpolation between order
statistics) and ``percentile_disc`` (the smallest value whose cumulative share
reaches p). Both aggregate map-side into value -> count maps, so memory per
group grows with its distinct values, not its rows; request every quantile of
a column in one call so the map is built once. ``approx_quantiles`` trades a
bounded rank error for constant memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percentile_cont(c: Column | str, p: float | Sequence[float]) -> Column:
    """Linearly interpolated quantile(s) of the non-NULL values."""
    col = _name(c).cast("double")
    if isinstance(p, (list, tuple)):
        return F.percentile(col, F.array(*[F.lit(float(x)) for x in p]))
    return F.percentile(col, F.lit(float(p)))


def percentile_disc(c: str, p: float) -> Column:
    """Discrete quantile: the smallest value whose cumulative share reaches ``p``."""
    return F.expr(f"percentile_disc({float(p)}) WITHIN GROUP (ORDER BY `{c}`)")


def approx_quantiles(c: Column | str, ps: Sequence[float], accuracy: int = 10_000) -> Column:
    """Approximate quantiles; each answer is an observed value within ~1/accuracy of n in rank."""
    return F.percentile_approx(_name(c), [float(x) for x in ps], accuracy)


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL (a NULL group is a group)."""
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_rk_{k}")) for k in keys]
    return left.join(renamed, cond, "inner").drop(*[f"_rk_{k}" for k in keys])


def ranged_quantiles(df: DataFrame, value: str, ps: Sequence[float], by: Sequence[str] = (),
                     kind: str = "cont", ranges: int = 256) -> DataFrame:
    """Exact quantiles without gathering a group's values in one task.

    ``kind='cont'`` interpolates linearly between order statistics (like
    ``percentile``); ``kind='disc'`` returns the smallest value whose
    cumulative share reaches p (like ``percentile_disc``). Returns one row per
    group of ``by`` and p: ``(*by, p, q)``.

    The rows are reduced to value counts; each group's distinct values are cut
    into about ``ranges`` ranges at approximate quantiles; a running count
    inside each range (a window partitioned by group and range) plus the
    counts of all earlier ranges (a window over the small table of ranges)
    gives every value's cumulative count. The values at the target ranks are
    picked with a filter, so no task ever holds more than one range.
    """
    keys = list(by)
    v = F.col(value).cast("double")
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    grid = [i / ranges for i in range(1, ranges)]
    if keys:
        bounds = counts.groupBy(*keys).agg(F.percentile_approx("_v", grid, 10 * ranges).alias("_bounds"),
                                           F.sum("_c").alias("_n"))
        j = _join_null_safe(counts, bounds, keys)
    else:
        # One group: its range bounds (a bounded list) and size are applied as literals.
        row = counts.agg(F.percentile_approx("_v", grid, 10 * ranges).alias("b"), F.sum("_c").alias("n")).first()
        if row["n"] is None:
            return df.sparkSession.createDataFrame([], "p double, q double")
        j = counts.withColumns({"_bounds": F.array(*[F.lit(float(b)) for b in sorted(set(row["b"]))]),
                                "_n": F.lit(int(row["n"]))})
    j = j.withColumn("_r", F.size(F.filter("_bounds", lambda b: b <= F.col("_v")))).drop("_bounds")
    w_in = Window.partitionBy(*keys, "_r").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    j = j.withColumn("_cum_in", F.sum("_c").over(w_in))
    per_range = j.groupBy(*keys, "_r").agg(F.sum("_c").alias("_rc"))
    w_r = Window.partitionBy(*[F.col(k) for k in keys] or [F.lit(0)]).orderBy("_r").rowsBetween(
        Window.unboundedPreceding, -1)
    per_range = per_range.withColumn("_before", F.coalesce(F.sum("_rc").over(w_r), F.lit(0))).drop("_rc")
    j = _join_null_safe(j, per_range, [*keys, "_r"]).withColumn("_cum", F.col("_cum_in") + F.col("_before"))
    targets = []
    for i, p in enumerate(ps):
        if kind == "disc":
            # Smallest rank k with k / n >= p, judged in the same floating arithmetic as a cumulative share.
            k = F.ceil(F.lit(float(p)) * F.col("_n"))
            k = F.when((k - 1) / F.col("_n") >= F.lit(float(p)), k - 1).otherwise(k)
            rank = F.greatest(k, F.lit(1))
            targets.append(F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p"), rank.alias("rank"),
                                    F.lit("lo").alias("side")))
        else:
            h = (F.col("_n") - 1) * F.lit(float(p))
            for side, rank in (("lo", F.floor(h) + 1), ("hi", F.ceil(h) + 1)):
                targets.append(F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p"), rank.alias("rank"),
                                        F.lit(side).alias("side")))
    hits = (j.select(*keys, "_v", "_c", "_cum", "_n", F.explode(F.array(*targets)).alias("t"))
            .filter((F.col("t.rank") > F.col("_cum") - F.col("_c")) & (F.col("t.rank") <= F.col("_cum"))))
    picked = hits.groupBy(*keys, F.col("t.i").alias("_i"), F.col("t.p").alias("p")).agg(
        F.max(F.when(F.col("t.side") == "lo", F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("t.side") == "hi", F.col("_v"))).alias("_hi"),
        F.max("_n").alias("_n"))
    if kind == "disc":
        q = F.col("_lo")
    else:
        h = (F.col("_n") - 1) * F.col("p")
        q = F.col("_lo") + (h - F.floor(h)) * (F.col("_hi") - F.col("_lo"))
    return picked.select(*keys, "p", q.alias("q"))
