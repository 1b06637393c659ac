"""Reporting jobs against independent DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from bazaar.plans import reporting as r
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    ("measures_by_state", r.measures_by_state, r.MEASURES_BY_STATE_SQL),
    ("calendar_kpis", r.calendar_kpis, r.CALENDAR_KPIS_SQL),
    ("revenue_month_over_month", r.revenue_month_over_month, r.REVENUE_MONTH_OVER_MONTH_SQL),
    ("monthly_kpi_trend", r.monthly_kpi_trend, r.MONTHLY_KPI_TREND_SQL),
    ("kpi_summary", r.kpi_summary, r.KPI_SUMMARY_SQL),
    ("seller_delays", r.seller_delays, r.SELLER_DELAYS_SQL),
    ("delivery_by_state_month", r.delivery_by_state_month, r.DELIVERY_BY_STATE_MONTH_SQL),
    ("category_performance", r.category_performance, r.CATEGORY_PERFORMANCE_SQL),
    ("category_growth", r.category_growth, r.CATEGORY_GROWTH_SQL),
    ("revenue_reconciliation", r.revenue_reconciliation, r.REVENUE_RECONCILIATION_SQL),
    ("slice_fact", r.slice_fact, r.SLICE_FACT_SQL),
    ("cohort_retention", r.cohort_retention, r.COHORT_RETENTION_SQL),
    ("payment_mix_by_month", r.payment_mix_by_month, r.PAYMENT_MIX_BY_MONTH_SQL),
    ("review_response_times", r.review_response_times, r.REVIEW_RESPONSE_TIMES_SQL),
    ("delivery_promise_accuracy", r.delivery_promise_accuracy, r.DELIVERY_PROMISE_ACCURACY_SQL),
    ("seller_cohort_growth", r.seller_cohort_growth, r.SELLER_COHORT_GROWTH_SQL),
    ("seller_review_trend", r.seller_review_trend, r.SELLER_REVIEW_TREND_SQL),
    ("customer_value_curve", r.customer_value_curve, r.CUSTOMER_VALUE_CURVE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, name, job, sql):
    root = request.getfixturevalue(scale)
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(duck(root), sql))
