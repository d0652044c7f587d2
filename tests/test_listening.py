"""Listening-session jobs against their SQL statements at sf0.01, plus property and brute-force checks."""

from __future__ import annotations

import math

import numpy as np
import pytest

from metricloom.plans import listening as ls
from tests.oracle import assert_same, duckdb_result

CASES = [
    (ls.weekend_listening, ls.WEEKEND_LISTENING_SQL),
    (ls.top_authors_by_audience, ls.TOP_AUTHORS_BY_AUDIENCE_SQL),
    (ls.revenue_per_listen_hour, ls.REVENUE_PER_LISTEN_HOUR_SQL),
    (ls.subscription_ltv, ls.SUBSCRIPTION_LTV_SQL),
    (ls.trim_quantile_hours, ls.TRIM_QUANTILE_HOURS_SQL),
    (ls.dominant_platform, ls.DOMINANT_PLATFORM_SQL),
    (ls.box_stats, ls.BOX_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_daily_usage_written_and_quarantined(spark, sf001, out_dir):
    from metricloom.sources.files import read_latest_run
    got = ls.listen_daily_usage(spark, sf001, out_dir=out_dir)
    assert_same(got, sf001, ls.LISTEN_DAILY_USAGE_SQL)
    bad = read_latest_run(spark, out_dir, "listen_sessions_quarantine")
    want = duckdb_result(sf001, "SELECT count(*) AS n FROM listen_sessions "
                                "WHERE try_strptime(trim(business_dt), '%Y-%m-%d') IS NULL")
    assert bad.count() == int(want.n[0]) > 0


def test_density_matches_sql(spark, sf001):
    assert_same(ls.density_curve(spark, sf001), sf001, ls.DENSITY_CURVE_SQL, rel=1e-3, abs_=1e-6)


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = ls.approx_hours_quantiles(spark, sf001).toPandas()
    raw = duckdb_result(sf001, "SELECT nullif(lower(trim(platform)), '') AS platform, hours "
                               "FROM listen_sessions WHERE hours IS NOT NULL")
    assert len(got) == 3 * raw.platform.nunique(dropna=False)
    for r in got.itertuples():
        vals = np.sort(raw.hours[raw.platform == r.platform].to_numpy())
        n = len(vals)
        assert r.hours in set(vals)
        exact_rank = math.ceil(r.p * n)
        lo, hi = np.searchsorted(vals, r.hours, "left") + 1, np.searchsorted(vals, r.hours, "right")
        assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n


def _t_sf(t: float, df: float) -> float:
    """Upper tail of Student's t by numerical integration of its density."""
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    xs = np.linspace(t, t + 200.0, 400_001)
    ys = c * (1 + xs * xs / df) ** (-(df + 1) / 2)
    return float(np.trapezoid(ys, xs))


def test_welch_against_brute_force(spark, sf001):
    r = ls.ttest_welch_hours(spark, sf001).first()
    units = duckdb_result(sf001, "SELECT city, user_id, coalesce(sum(hours::DECIMAL(24,8)), 0)::DOUBLE AS h "
                                 "FROM listen_sessions WHERE city IN ('Northport', 'Eastvale') GROUP BY 1, 2")
    a = units.h[units.city == "Northport"].to_numpy()
    b = units.h[units.city == "Eastvale"].to_numpy()
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(va + vb)
    df = (va + vb) ** 2 / (va ** 2 / (len(a) - 1) + vb ** 2 / (len(b) - 1))
    assert (r.n_treatment, r.n_control) == (len(a), len(b))
    assert r.t == pytest.approx(t, rel=1e-9) and r.df == pytest.approx(df, rel=1e-9)
    assert r.p_value == pytest.approx(_t_sf(t, df), abs=1e-6)


def test_dominant_platform_ties_and_nulls(spark):
    # Made-up sessions: user 1 ties web and ios (web wins by name only if it sorts first),
    # user 2 has only NULL hours, user 3 has one platform.
    rows = [(1, "web", 1.0), (1, "ios", 1.0), (1, "web", None), (2, "android", None), (3, "ios", 2.5)]
    df = spark.createDataFrame(rows, "user_id long, platform string, hours double")
    got = {r.user_id: (r.platform, r.platform_hours, r.total_hours)
           for r in ls.dominant_platform_frame(df).collect()}
    assert got == {1: ("ios", 1.0, 2.0), 2: ("android", 0.0, 0.0), 3: ("ios", 2.5, 2.5)}
