"""Segment reports against their SQL statements at sf0.01."""

from __future__ import annotations

import os

import pytest

from metricloom.plans import segments as sg
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (sg.activity_by_attribute, sg.ACTIVITY_BY_ATTRIBUTE_SQL),
    (sg.payer_profile, sg.PAYER_PROFILE_SQL),
    (sg.parent_overview, sg.PARENT_OVERVIEW_SQL),
    (sg.traffic_parity, sg.TRAFFIC_PARITY_SQL),
    (sg.registered_share, sg.REGISTERED_SHARE_SQL),
    (sg.segment_ltv, sg.SEGMENT_LTV_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_metric_breakdown_matches_sql(spark, sf001):
    assert_same(sg.metric_breakdown(spark, sf001), sf001, sg.METRIC_BREAKDOWN_SQL)


def test_calendar_profile_matches_sql(spark, sf001):
    assert_same(sg.calendar_profile(spark, sf001), sf001, sg.CALENDAR_PROFILE_SQL)


def test_segment_ltv_on_odd_rows(spark):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables")
    assert_same(sg.segment_ltv(spark, odd), odd, sg.SEGMENT_LTV_SQL)
