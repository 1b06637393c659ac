"""Fact and marts against independent DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from bazaar.plans import marts
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    ("order_fact", marts.order_fact, marts.ORDER_FACT_SQL, False),
    ("daily_sales_kpis", marts.daily_sales_kpis, marts.DAILY_SALES_KPIS_SQL, False),
    ("kpi_extract", marts.kpi_extract, marts.KPI_EXTRACT_SQL, True),
    ("bi_fact", marts.bi_fact, marts.BI_FACT_SQL, False),
    ("seller_performance", marts.seller_performance, marts.SELLER_PERFORMANCE_SQL, False),
    ("top_sellers", marts.top_sellers, marts.TOP_SELLERS_SQL, True),
    ("customer_rfm", marts.customer_rfm, marts.CUSTOMER_RFM_SQL, False),
    ("customer_rfm_recent_best", marts.customer_rfm_recent_best, marts.CUSTOMER_RFM_RECENT_BEST_SQL, False),
    ("rfm_segment_summary", marts.rfm_segment_summary, marts.RFM_SEGMENT_SUMMARY_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, name, job, sql, ordered):
    root = request.getfixturevalue(scale)
    got = spark_rows(job(spark, root))
    want = duck_rows(duck(root), sql)
    assert_same_rows(got, want, ordered=ordered)
