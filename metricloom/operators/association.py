"""Rank correlation and association measures computed from counts, never from row pairs.

Kendall's tau-b
    Pairs are counted from the table of distinct ``(x, y)`` cells. The ``x`` values
    are numbered in order; two of them first differ in one bit of their numbers, so
    each pair is counted once, in the block of numbers that share the higher bits:
    there, the upper half meets the lower half. The ``y`` axis is cut into ranges at
    approximate quantiles; how many points of the lower half lie below a ``y`` is a
    running count inside its range plus the totals of the earlier ranges. The cost
    grows with the logarithm of the number of ``x`` values. Counts are exact decimals.

phi-K
    Each column is binned (numeric: equal-width bins on its range;
    categorical: its values) and crossed with the binned target; Spark counts
    the contingency cells of every column pair in one aggregate and sums
    Pearson's chi-squared from them. A pandas function gets that sum and the
    totals of each side, and finds the correlation of a bivariate normal that
    would produce it (Baak et al., arXiv:1811.11440), after subtracting the
    chi-squared expected from noise (the degrees of freedom).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_BIG = "decimal(38,0)"


def _d(c: Column) -> Column:
    return c.cast(_BIG)


def _bucket(c: str, bounds: list[float]) -> Column:
    return F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b <= F.col(c))) if bounds else F.lit(0)


def _numbered(values: DataFrame, c: str, bounds: list[float]) -> DataFrame:
    """The distinct ``values`` of ``c`` with ``code``, their place in ascending order from 0."""
    inside = values.select(c, _bucket(c, bounds).alias("part")).withColumn(
        "at", F.row_number().over(Window.partitionBy("part").orderBy(c)))
    earlier = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = inside.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    before = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return inside.join(F.broadcast(before), "part").select(c, (F.col("before") + F.col("at") - 1).alias("code"))


def kendall_tau_b(df: DataFrame, x: str, y: str, ranges: int = 256) -> DataFrame:
    """One row: ``pairs`` (rows with both values) and tie-corrected Kendall ``tau_b`` (NULL if a side is constant)."""
    pts = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna()
    cells = pts.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = cells.agg(*[F.percentile_approx(c, shares, 1000).alias(c) for c in ("x", "y")]).first()
    cut_x, cut_y = (sorted(set(cuts[c] or [])) for c in ("x", "y"))

    def ties(c: str) -> tuple[int, int, int]:
        t = _d(F.col("t"))
        row = cells.groupBy(c).agg(F.sum("n").alias("t")).agg(
            F.count(F.lit(1)), F.coalesce(F.sum(t), F.lit(0)), F.coalesce(F.sum(t * (t - 1)), F.lit(0))).first()
        return int(row[0]), int(row[1]), int(row[2]) // 2

    levels, rows, tied_x = ties("x")
    _, _, tied_y = ties("y")
    bits = max(1, (levels - 1).bit_length())
    coded = cells.join(_numbered(cells.select("x").distinct(), "x", cut_x), "x")
    split = (coded.select("y", "n", "code", _bucket("y", cut_y).alias("part"),
                          F.explode(F.sequence(F.lit(0), F.lit(bits - 1))).alias("bit"))
             .withColumn("half", F.expr("shiftright(code, bit)")).withColumn("block", F.expr("shiftright(half, 1)")))
    upper = F.col("half") % 2 == 1
    per_y = split.groupBy("bit", "block", "part", "y").agg(
        F.sum(F.when(upper, 0).otherwise(F.col("n"))).alias("low"), F.sum(F.when(upper, F.col("n")).otherwise(0)).alias("high"))
    block = Window.partitionBy("bit", "block")
    earlier = block.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = per_y.groupBy("bit", "block", "part").agg(F.sum("low").alias("size")).select(
        "bit", "block", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"),
        F.sum("size").over(block).alias("all"))
    inside = Window.partitionBy("bit", "block", "part").orderBy("y").rowsBetween(Window.unboundedPreceding, -1)
    placed = per_y.withColumn("inside", F.coalesce(F.sum("low").over(inside), F.lit(0))).join(totals, ["bit", "block", "part"])
    below = F.col("before") + F.col("inside")
    gap = F.coalesce(F.sum(_d(F.col("high")) * _d(2 * below + F.col("low") - F.col("all"))), F.lit(0))
    every = rows * (rows - 1) // 2
    scale = math.sqrt((every - tied_x) * (every - tied_y))
    tau = gap.cast("double") / F.lit(scale) if scale else F.lit(None).cast("double")
    return placed.agg(F.lit(rows).cast("long").alias("pairs"), tau.alias("tau_b"))


# ----------------------------------------------------------------- phi-K

def _norm_cdf(z: np.ndarray) -> np.ndarray:
    """Standard normal CDF (Abramowitz-Stegun 7.1.26 for erf; absolute error below 2e-7)."""
    x = np.abs(z) / math.sqrt(2.0)
    t = 1.0 / (1.0 + 0.3275911 * x)
    poly = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    erf = 1.0 - poly * np.exp(-x * x)
    return 0.5 * (1.0 + np.sign(z) * erf)


def _edges(shares: np.ndarray) -> np.ndarray:
    """Normal-space bin edges whose probabilities equal the marginal shares (outer edges at +-8)."""
    cum = np.clip(np.cumsum(shares)[:-1], 1e-12, 1 - 1e-12)
    inner = np.array([_inv_norm(p) for p in cum])
    return np.concatenate([[-8.0], inner, [8.0]])


def _inv_norm(p: float) -> float:
    from statistics import NormalDist
    return NormalDist().inv_cdf(float(p))


def _bvn_table(rho: float, ex: np.ndarray, ey: np.ndarray, grid: int = 801) -> np.ndarray:
    """Probabilities of the r x k rectangles of a standard bivariate normal with correlation ``rho``."""
    s = math.sqrt(max(1.0 - rho * rho, 1e-12))
    xs = np.linspace(-8.0, 8.0, grid)
    wx = np.exp(-0.5 * xs * xs) / math.sqrt(2 * math.pi)
    cond = _norm_cdf((ey[None, :] - rho * xs[:, None]) / s)
    band = np.diff(cond, axis=1)
    dx = xs[1] - xs[0]
    idx = np.clip(np.searchsorted(ex, xs, side="right") - 1, 0, len(ex) - 2)
    table = np.zeros((len(ex) - 1, len(ey) - 1))
    np.add.at(table, idx, band * (wx * dx)[:, None])
    return table / table.sum()


def phik_from_totals(chi2: float, rows: np.ndarray, columns: np.ndarray) -> float:
    """phi-K of a contingency table from its chi-squared and the positive totals of its rows and columns."""
    n = rows.sum()
    if len(rows) < 2 or len(columns) < 2:
        return float("nan")
    px, py = rows / n, columns / n
    target = chi2 - (len(rows) - 1) * (len(columns) - 1)
    if target <= 0:
        return 0.0
    ex, ey = _edges(px), _edges(py)
    indep = np.outer(px, py)

    def chi2_of(rho: float) -> float:
        p = _bvn_table(rho, ex, ey)
        return float(n * ((p - indep) ** 2 / indep).sum())

    if chi2_of(0.999) <= target:
        return 1.0
    lo, hi = 0.0, 0.999
    for _ in range(40):
        mid = (lo + hi) / 2
        if chi2_of(mid) < target:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


@F.pandas_udf(DoubleType())
def _phik(chi2: pd.Series, rows: pd.Series, columns: pd.Series) -> pd.Series:
    return pd.Series([phik_from_totals(c, np.asarray(r, float), np.asarray(k, float)) for c, r, k in zip(chi2, rows, columns)], dtype=float)


def phik_against(df: DataFrame, target: str, interval: Sequence[str], categorical: Sequence[str],
                 bins: int = 10) -> DataFrame:
    """phi-K of every other column against ``target``, with chi-squared, degrees of freedom and rank."""
    numeric = [target, *[c for c in interval if c != target]]
    stats = df.agg(*[F.min(c).cast("double").alias(f"{c}__lo") for c in numeric],
                   *[F.max(c).cast("double").alias(f"{c}__hi") for c in numeric]).first()

    def binned(c: str) -> Column:
        lo, hi = stats[f"{c}__lo"], stats[f"{c}__hi"]
        if lo is None:
            return F.lit(None).cast("string")
        width = (hi - lo) / bins if hi > lo else 1.0
        b = F.least(F.floor((F.col(c).cast("double") - lo) / width).cast("int"), F.lit(bins - 1))
        # Text that sorts in the order of the bins. The least value passes over a null, so that is kept apart.
        return F.when(F.col(c).isNotNull(), F.lpad(b.cast("string"), len(str(bins)), "0"))

    others = [(c, binned(c)) for c in interval if c != target] + [(c, F.col(c).cast("string")) for c in categorical]
    tb = binned(target)
    long = df.select(tb.alias("tb"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), e.alias("ob")) for c, e in others])))
    cells = (long.filter(F.col("tb").isNotNull() & F.col("ob").isNotNull())
             .groupBy("column_name", "tb", "ob").agg(F.count(F.lit(1)).alias("n")))

    def totals(side: str, name: str) -> DataFrame:
        return cells.groupBy("column_name", side).agg(F.sum("n").alias(name))

    def in_order(side: str, name: str) -> DataFrame:
        sums = F.array_sort(F.collect_list(F.struct(side, name)))
        return totals(side, name).groupBy("column_name").agg(sums[name].alias(name))
    parts = cells.join(totals("tb", "in_row"), ["column_name", "tb"]).join(totals("ob", "in_column"), ["column_name", "ob"])
    share = F.col("n").cast("double") * F.col("n") / (F.col("in_row").cast("double") * F.col("in_column"))
    out = (parts.groupBy("column_name").agg(F.sum("n").alias("rows"), (F.sum("n") * F.greatest(F.sum(share) - 1, F.lit(0.0))).alias("chi2"))
           .join(in_order("tb", "in_row"), "column_name").join(in_order("ob", "in_column"), "column_name"))
    r, k = F.size("in_row"), F.size("in_column")
    several = (r > 1) & (k > 1)
    out = out.select("column_name", "rows", F.when(several, F.col("chi2")).otherwise(float("nan")).alias("chi2"),
                     F.when(several, (r - 1) * (k - 1)).otherwise(0).alias("dof"), _phik("chi2", "in_row", "in_column").alias("phik"))
    kinds = df.sparkSession.createDataFrame(
        [(c, "interval") for c in interval if c != target] + [(c, "categorical") for c in categorical],
        "column_name string, column_type string")
    ranked = out.join(kinds, "column_name", "inner")
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("phik").desc_nulls_last(), F.col("column_name"))
    return ranked.select(F.lit(target).alias("target"), "column_name", "column_type", "rows", "chi2", "dof",
                         F.nanvl("phik", F.lit(None)).alias("phik"), F.row_number().over(w).cast("int").alias("rank"))
