"""Visit jobs: against SQL, and an experiment small enough to count by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from metricloom.plans import listening, visits as v
from tests.oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (v.plan_fulfilment, v.PLAN_FULFILMENT_SQL),
    (v.most_active_user_visits, v.MOST_ACTIVE_USER_VISITS_SQL),
    (listening.top_titles_by_audience, listening.TOP_TITLES_BY_AUDIENCE_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_session_success_by_hand(spark, tmp_path):
    day = lambda d: dt.datetime(2024, 1, d)
    rows = [(1, "x", "A", day(2)), (1, "x", "a ", day(3)), (2, "x", "B", day(2)), (3, "x", "A", day(2)),
            (3, "x", "B", day(2)), (4, "y", "A", day(2))]
    spark.createDataFrame([(*r, "pc", "EU") for r in rows],
                          "user_id long, experiment string, arm string, assigned_at timestamp_ntz, device string, region string"
                          ).write.parquet(str(tmp_path / "assignments.parquet"))
    seen = [(1, day(1), 9), (1, day(2), 4), (1, day(4), None), (2, day(3), 5), (2, day(4), 6), (3, day(5), 9), (None, day(5), 9)]
    spark.createDataFrame(seen, "user_id long, started_at timestamp_ntz, pages int").write.parquet(str(tmp_path / "visits.parquet"))
    got = {r.experiment: r for r in v.session_success_test(spark, str(tmp_path)).collect()}
    assert got["x"][1:8] == (2, 2, 1, 2, 0.5, 1.0, 0.5)
    assert got["x"].z == pytest.approx(0.5 / (0.75 * 0.25) ** 0.5)
    assert got["y"][1:] == (0, 0, 0, 0, None, None, None, None, None)
