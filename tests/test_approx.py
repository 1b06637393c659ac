"""Approximate dashboard numbers against their exact values on the same rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from bazaar.operators import marts, measures
from bazaar.plans.inputs import silver_fact


def test_approx_daily_customers_within_five_percent(spark, sf001):
    fact = silver_fact(spark, sf001)
    approx = {r.order_date: r.approx_customers for r in measures.approx_daily_customers(fact).collect()}
    exact = {r.order_date: r.customers for r in marts.daily_kpis(fact).collect()}
    assert set(approx) == set(exact)
    close = sum(1 for d, n in exact.items() if abs(approx[d] - n) <= 0.05 * n)
    assert close >= 0.95 * len(exact)
    assert all(approx[d] >= 0 for d in exact)
    assert all(approx[d] == 0 for d, n in exact.items() if n == 0)
    again = {r.order_date: r.approx_customers for r in measures.approx_daily_customers(fact).collect()}
    assert again == approx


def test_approx_quantiles_rank_error(spark, sf001):
    fact = silver_fact(spark, sf001)
    got = {r.customer_state: r for r in measures.approx_delivery_quantiles(fact).collect()}
    rows = (
        fact.filter((F.col("order_status") == "delivered") & F.col("delivery_days").isNotNull())
        .select("customer_state", "delivery_days")
        .collect()
    )
    by_state: dict = {}
    for r in rows:
        by_state.setdefault(r.customer_state, []).append(r.delivery_days)
    assert set(by_state) == set(got)
    for state, values in by_state.items():
        values.sort()
        n = len(values)
        assert got[state].orders == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, got[state].p50_days), (0.9, got[state].p90_days)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (state, q, v)
            target = q * n
            assert min(abs(r - target) for r in ranks) <= slack + 1, (state, q, v)
