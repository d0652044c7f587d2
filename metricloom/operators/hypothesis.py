"""Hypothesis tests on sufficient statistics.

Each test takes a frame that already holds per-arm (or per-group) counts,
means and variances, produced by one Spark aggregation over the raw rows, and
adds the statistic and p-value as column expressions. Nothing is collected:
one job evaluates every experiment, segment and metric at once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricloom.functions.stats import normal_p_value, t_p_value


def two_proportion_ztest(n_t: Column, s_t: Column, n_c: Column, s_c: Column,
                         alternative: str = "two-sided") -> dict[str, Column]:
    """Pooled two-proportion z-test without continuity correction (treatment - control).

    NULL when an arm is empty or the pooled rate is 0 or 1.
    """
    n_t, n_c = n_t.cast("double"), n_c.cast("double")
    s_t, s_c = s_t.cast("double"), s_c.cast("double")
    p_t, p_c = F.try_divide(s_t, n_t), F.try_divide(s_c, n_c)
    pooled = F.try_divide(s_t + s_c, n_t + n_c)
    valid = (n_t > 0) & (n_c > 0) & (pooled > 0) & (pooled < 1)
    se = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), n_t) + F.try_divide(F.lit(1), n_c)))
    z = F.when(valid, F.try_divide(p_t - p_c, se))
    lift = F.when((n_t > 0) & (n_c > 0), p_t - p_c)
    return {"lift": lift, "z": z, "p_value": normal_p_value(z, alternative)}


def one_sample_ttest(n: Column, mean: Column, var: Column, mu: float,
                     alternative: str = "two-sided") -> dict[str, Column]:
    """t = (mean - mu) / sqrt(s^2 / n) with n - 1 degrees of freedom; NULL if n < 2 or s = 0."""
    n = n.cast("double")
    valid = (n >= 2) & (var > 0)
    t = F.when(valid, (mean - F.lit(mu)) / F.sqrt(var / n))
    df = F.when(valid, n - 1)
    return {"t": t, "df": df, "p_value": t_p_value(t, df, alternative)}


def pooled_ttest(n1: Column, m1: Column, v1: Column, n2: Column, m2: Column, v2: Column,
                 alternative: str = "two-sided") -> dict[str, Column]:
    """Equal-variance two-sample t-test of group 1 minus group 2."""
    n1, n2 = n1.cast("double"), n2.cast("double")
    dof = n1 + n2 - 2
    sp2 = ((n1 - 1) * v1 + (n2 - 1) * v2) / dof
    valid = (n1 >= 2) & (n2 >= 2) & (sp2 > 0)
    t = F.when(valid, (m1 - m2) / F.sqrt(sp2 * (1 / n1 + 1 / n2)))
    df = F.when(valid, dof)
    return {"t": t, "df": df, "p_value": t_p_value(t, df, alternative)}


def welch_ttest(n1: Column, m1: Column, v1: Column, n2: Column, m2: Column, v2: Column,
                alternative: str = "two-sided") -> dict[str, Column]:
    """Unequal-variance t-test of group 1 minus group 2, Welch-Satterthwaite df."""
    n1, n2 = n1.cast("double"), n2.cast("double")
    a, b = v1 / n1, v2 / n2
    valid = (n1 >= 2) & (n2 >= 2) & ((a + b) > 0)
    t = F.when(valid, (m1 - m2) / F.sqrt(a + b))
    df = F.when(valid, (a + b) * (a + b) / (a * a / (n1 - 1) + b * b / (n2 - 1)))
    return {"t": t, "df": df, "p_value": t_p_value(t, df, alternative)}
