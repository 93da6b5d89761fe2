"""Conversion, retention and store-trend questions against reference SQL."""

from __future__ import annotations

import pytest

from starhouse.plans import insights as I
from tests.conftest import assert_same_rows

CASES = [
    (I.paid_conversions_job, I.PAID_CONVERSIONS_SQL),
    (I.weekly_retention_job, I.WEEKLY_RETENTION_SQL),
    (I.store_monthly_revenue_job, I.STORE_MONTHLY_REVENUE_SQL),
    (I.session_summary_job, I.SESSION_SUMMARY_SQL),
    (I.daily_plays_by_level_job, I.DAILY_PLAYS_BY_LEVEL_SQL),
    (I.hourly_activity_job, I.HOURLY_ACTIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_insights_match_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_insights_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)
