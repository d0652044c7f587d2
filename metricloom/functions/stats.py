"""Distribution functions for p-values, evaluated after aggregation.

Spark has no error function or incomplete beta, but its JVM bundles Apache
Commons Math; ``java_method`` reaches ``Erf.erfc`` and
``Beta.regularizedBeta``. They run once per result row (per experiment,
segment or metric), never per input row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"


def _guard(value: Column, *inputs: Column) -> Column:
    cond = F.lit(True)
    for c in inputs:
        cond = cond & c.isNotNull() & ~F.isnan(c)
    return F.when(cond, value)


def normal_sf(z: Column) -> Column:
    """P(Z > z) for a standard normal variable."""
    val = F.java_method(F.lit(_ERF), F.lit("erfc"), (z / F.lit(math.sqrt(2.0))).cast("double"))
    return _guard(val.cast("double") / 2.0, z)


def normal_p_value(z: Column, alternative: str = "two-sided") -> Column:
    """p-value of a z statistic for 'two-sided', 'larger' or 'smaller'."""
    if alternative == "two-sided":
        return F.when(z.isNotNull(), F.least(F.lit(1.0), normal_sf(F.abs(z)) * 2.0))  # least() passes over NULL
    if alternative in ("larger", "greater"):
        return normal_sf(z)
    if alternative in ("smaller", "less"):
        return normal_sf(-z)
    raise ValueError(f"unknown alternative {alternative!r}")


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t: I_{df/(df+t^2)}(df/2, 1/2)."""
    x = (df / (df + t * t)).cast("double")
    val = F.java_method(F.lit(_BETA), F.lit("regularizedBeta"), x,
                        (df / 2.0).cast("double"), F.lit(0.5).cast("double"))
    return _guard(val.cast("double"), t, df)


def student_t_sf(t: Column, df: Column) -> Column:
    """P(T > t) with ``df`` degrees of freedom."""
    half = student_t_two_sided_p(t, df) / 2.0
    return F.when(t >= 0, half).otherwise(1.0 - half)


def t_p_value(t: Column, df: Column, alternative: str = "two-sided") -> Column:
    if alternative == "two-sided":
        return student_t_two_sided_p(t, df)
    if alternative in ("greater", "larger"):
        return student_t_sf(t, df)
    if alternative in ("less", "smaller"):
        return student_t_sf(-t, df)
    raise ValueError(f"unknown alternative {alternative!r}")


def clamp_floor(c: Column, floor: int | float = 0) -> Column:
    """Values below ``floor`` raised to it; NULL stays NULL (``greatest`` would turn NULL into the floor).

    An integer floor keeps a decimal column decimal. Count the repairs beside
    it with ``count_if(c < floor)``.
    """
    return F.when(c < F.lit(floor), F.lit(floor)).otherwise(c)


# The same tail probabilities as SQL text for DuckDB, which has no error function:
# Simpson's rule over a finite interval, used by the SQL statements that state
# the results of the hypothesis-test jobs.
_SIMPSON_STEPS = 40_000


def _simpson_sql(integrand: str, lo: str, hi: str) -> str:
    """Integral of ``integrand`` (with ``{x}`` for the variable) from ``lo`` to ``hi``."""
    n = _SIMPSON_STEPS
    step = f"(({hi}) - ({lo})) / {n}"
    point = f"(({lo}) + i * {step})"
    body = integrand.replace("{x}", point)
    weight = f"CASE WHEN i = 0 OR i = {n} THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END"
    return f"(SELECT sum({weight} * {body}) * {step} / 3 FROM range(0, {n + 1}) r(i))"


def normal_sf_sql(z: str) -> str:
    """P(Z > |z|) as a DuckDB expression (upper tail of the absolute value)."""
    integrand = "exp(-0.5 * {x} * {x})"
    return f"({_simpson_sql(integrand, f'abs({z})', f'abs({z}) + 40')} / sqrt(2 * pi()))"


def normal_p_value_sql(z: str, alternative: str = "two-sided") -> str:
    tail = normal_sf_sql(z)
    if alternative == "two-sided":
        return f"(CASE WHEN ({z}) IS NOT NULL THEN least(1.0, 2 * {tail}) END)"
    sign = "" if alternative in ("larger", "greater") else "-"
    return f"(CASE WHEN {sign}({z}) >= 0 THEN {tail} ELSE 1 - {tail} END)"


def t_sf_abs_sql(t: str, df: str) -> str:
    """P(T > |t|) for Student's t as a DuckDB expression.

    With t = sqrt(df) tan(theta) the tail is
    Gamma((df+1)/2) / (sqrt(pi) Gamma(df/2)) * integral of cos(theta)^(df-1) from atan(|t|/sqrt(df)) to pi/2.
    """
    lo = f"atan(abs({t}) / sqrt({df}))"
    integral = _simpson_sql(f"pow(cos({{x}}), ({df}) - 1)", lo, "pi() / 2")
    const = f"exp(lgamma(({df} + 1) / 2.0) - lgamma(({df}) / 2.0)) / sqrt(pi())"
    return f"({const} * {integral})"


def t_p_value_sql(t: str, df: str, alternative: str = "two-sided") -> str:
    tail = t_sf_abs_sql(t, df)
    if alternative == "two-sided":
        return f"(CASE WHEN ({t}) IS NOT NULL THEN least(1.0, 2 * {tail}) END)"
    sign = "" if alternative in ("greater", "larger") else "-"
    return f"(CASE WHEN {sign}({t}) >= 0 THEN {tail} ELSE 1 - {tail} END)"
