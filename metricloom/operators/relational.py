"""Relational building blocks: latest versions, ranked top-k, shares, grids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str | Sequence[str], version_col: str,
                   cols: Sequence[str]) -> DataFrame:
    """One row per key: the values of ``cols`` from the row with the greatest ``version_col``.

    One grouped ``max_by`` per column: a single shuffle on the key with a map-side partial
    aggregate. Spark leaves out the columns that a job doesn't use, and hashes instead of sorting
    as long as no text column remains. Rows equal in key and version must be copies of each other.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(*[F.max_by(c, version_col).alias(c) for c in cols], F.max(version_col).alias(version_col))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank column.

    ``orderBy().limit()`` runs as a per-partition top-k merged once, so only
    ``k`` rows per partition travel; the rank is then numbered on those k rows.
    ``order`` must end with a unique tie-break for the result to be stable.
    """
    limited = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return limited.withColumn(rank_col, F.row_number().over(w).cast("int"))


def with_totals(df: DataFrame, value: str, within: Sequence[str], total_col: str) -> DataFrame:
    """Attach the group total of ``value`` by aggregating and joining back.

    With no ``within`` keys the grand total is an uncorrelated scalar subquery,
    computed once and applied as a constant; it never funnels rows into one task.
    """
    if within:
        totals = df.groupBy(*within).agg(F.sum(value).alias(total_col))
        return df.join(totals, list(within), "left")
    return df.withColumn(total_col, df.select(F.sum(value)).scalar())


def complete_grid(df: DataFrame, dims: Sequence[str], fill: dict[str, object],
                  within: Sequence[str] = ()) -> DataFrame:
    """Add missing combinations of ``dims`` (per ``within`` group), filling measures.

    The domain of each dimension (NULL kept as a value) is gathered per group
    and exploded into the grid, which is then left-joined to the measures.
    It is meant for categorical dimensions of aggregated report frames, whose
    domains are small; it never pairs input rows with each other.
    """
    # Each value is wrapped in a one-element array so that NULL survives collect_set.
    domains = df.groupBy(*within).agg(
        *[F.collect_set(F.array(F.col(d))).alias(f"_dom_{d}") for d in dims])
    grid = domains
    for d in dims:
        grid = grid.withColumn(f"_one_{d}", F.explode(f"_dom_{d}")).withColumn(d, F.col(f"_one_{d}")[0])
    grid = grid.select(*within, *dims)
    keys = list(within) + list(dims)
    others = [c for c in df.columns if c not in keys]
    measures = df.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *others)
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    out = grid.join(measures, cond, "left").select(*keys, *others)
    return out.fillna(fill) if fill else out
