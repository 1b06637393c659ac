"""Five hand-made orders that pin the NULL, fan-out, date and rounding rules.

All ids, times and amounts are made up for the test.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from bazaar.operators import marts, measures
from bazaar.operators.cleaning import drop_exact_duplicates
from bazaar.operators.fact import order_fact
from bazaar.operators.quality import quality_checks
from bazaar.plans.ledger import ledger_row
from bazaar.sources.schemas import SOURCE_SCHEMAS

RUN = datetime(2024, 6, 1, tzinfo=timezone.utc)


def ts(month, day, hour=0, minute=0):
    return datetime(2024, month, day, hour, minute, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def tables(spark):
    def df(name, rows):
        schema = SOURCE_SCHEMAS[name]
        full = [tuple(r) + (None,) * (len(schema.fields) - len(r)) for r in rows]
        return spark.createDataFrame(full, schema)

    orders = df(
        "shop_orders",
        [
            ("o1", "c1", "delivered", ts(1, 1, 23, 59), None, None, ts(1, 2, 0, 1), ts(1, 5)),
            ("o2", "c2", "delivered", ts(1, 1, 10), None, None, ts(1, 5, 9), ts(1, 5)),
            ("o3", "c3", "delivered", ts(3, 10, 8), None, None, None, ts(3, 20)),
            ("o4", "c3", "canceled", ts(3, 11, 8), None, None, None, ts(3, 21)),
            ("o5", "c9", "delivered", ts(3, 10, 12), None, None, ts(3, 12, 12), None),
        ],
    )
    customers = df("shop_customers", [("c1", "u1"), ("c2", "u1"), ("c3", "u2")])
    items = df(
        "order_items",
        [
            ("o1", 1, "p1", "s1", None, 10.0, 2.0),
            ("o1", 2, "p1", "s1", None, 10.0, 2.0),
            ("o1", 3, "p2", "s2", None, 30.0, 6.0),
            ("o2", 1, "p2", "s2", None, 40.0, 10.0),
            ("o2", 1, "p2", "s2", None, 40.0, 10.0),
            ("o4", 1, "p1", "s1", None, 100.0, 5.0),
        ],
    )
    payments = df(
        "order_payments",
        [
            ("o1", 1, "voucher", 1, 20.0),
            ("o1", 2, "card", 3, 40.0),
            ("o2", 1, "card", 1, 50.0),
            ("o4", 1, "card", 2, 105.0),
            ("o5", 1, None, 1, 8.0),
        ],
    )
    reviews = df("order_reviews", [("r1", "o1", 5), ("r2", "o1", 4), ("r3", "o2", 2)])
    sellers = df("sellers", [("s1", None, "city1", "S1")])
    t = {
        "shop_orders": orders,
        "shop_customers": customers,
        "order_items": items,
        "order_payments": payments,
        "order_reviews": reviews,
        "sellers": sellers,
    }
    return {k: drop_exact_duplicates(v) for k, v in t.items()}


@pytest.fixture(scope="module")
def fact(tables):
    t = tables
    return order_fact(
        t["shop_orders"], t["shop_customers"], t["order_items"], t["order_payments"], t["order_reviews"], RUN
    ).cache()


def test_fact_rows(fact):
    got = {r.order_id: r for r in fact.collect()}
    assert set(got) == {"o1", "o2", "o3", "o4", "o5"}
    expect = {
        "o1": ("u1", 50.0, 10.0, 60.0, 3, 2, 2, 3, "card,voucher", 4.5, 1, 1),
        "o2": ("u1", 40.0, 10.0, 50.0, 1, 1, 1, 1, "card", 2.0, 0, 4),
        "o3": ("u2", 0.0, 0.0, 0.0, 0, 0, 0, None, None, None, None, None),
        "o4": ("u2", 100.0, 5.0, 105.0, 1, 1, 1, 2, "card", None, None, None),
        "o5": (None, 0.0, 0.0, 8.0, 0, 0, 0, 1, "", None, 0, 2),
    }
    for k, e in expect.items():
        r = got[k]
        actual = (
            r.customer_unique_id,
            r.item_revenue,
            r.freight_value,
            r.payment_value,
            r.item_count,
            r.distinct_products,
            r.seller_count,
            r.max_installments,
            r.payment_types,
            r.review_score,
            r.delivered_on_time,
            r.delivery_days,
        )
        assert actual == e, k


def test_daily_kpis(fact):
    rows = {r.order_date: r for r in marts.daily_kpis(fact).collect()}
    jan, mar = rows[date(2024, 1, 1)], rows[date(2024, 3, 10)]
    assert (jan.orders, jan.customers, jan.revenue, jan.average_order_value) == (2, 1, 110.0, 55.0)
    assert (jan.freight_revenue, jan.freight_share, jan.on_time_delivery_rate) == (20.0, 0.1818, 0.5)
    assert (jan.average_delivery_days, jan.average_review_score) == (2.5, 3.25)
    assert (mar.orders, mar.customers, mar.revenue, mar.average_order_value) == (2, 1, 8.0, 4.0)
    assert (mar.freight_share, mar.on_time_delivery_rate, mar.average_delivery_days) == (None, 0.0, 2.0)
    assert mar.average_review_score is None


def test_seller_mart(tables):
    t = tables
    rows = {r.seller_id: r for r in marts.seller_performance(t["order_items"], t["sellers"], t["order_reviews"]).collect()}
    s1, s2 = rows["s1"], rows["s2"]
    assert (s1.orders, s1.item_revenue, s1.freight_value, s1.average_review_score) == (2, 120.0, 9.0, 4.5)
    assert (s2.orders, s2.item_revenue, s2.freight_value, s2.average_review_score) == (2, 70.0, 16.0, 3.25)
    assert (s2.seller_city, s2.seller_state) == (None, None)


def test_rfm_both_recency_directions(fact):
    best = {r.customer_unique_id: r for r in marts.customer_rfm(fact, recent_is_best=True).collect()}
    assert (best["u1"].recency_days, best["u1"].frequency, best["u1"].monetary_value) == (69, 2, 110.0)
    assert (best["u2"].recency_days, best["u2"].frequency, best["u2"].monetary_value) == (0, 1, 0.0)
    assert (best["u1"].rfm_code, best["u2"].rfm_code) == ("122", "211")
    assert {r.segment for r in best.values()} == {"Needs Attention"}
    stale = {r.customer_unique_id: r for r in marts.customer_rfm(fact, recent_is_best=False).collect()}
    assert (stale["u1"].rfm_code, stale["u2"].rfm_code) == ("522", "411")
    assert {r.segment for r in stale.values()} == {"Promising"}


def test_gate_and_months(tables, fact):
    checks = {r.name: r for r in quality_checks(tables["shop_orders"], fact).collect()}
    failed = [n for n, r in checks.items() if r.status == "FAIL"]
    assert failed == ["missing_customer_rate"]
    assert checks["missing_customer_rate"].observed == 0.2
    assert ledger_row(fact, RUN).first().processed_partitions == ["2024-01", "2024-03"]


def test_measures(fact):
    daily = marts.daily_kpis(fact)
    summary = measures.kpi_summary(daily).first()
    assert summary.on_time_delivery_rate == 0.25
    overall = measures.measure(fact.filter("order_status = 'delivered'"), ["on_time_delivery_rate"]).first()
    assert overall.on_time_delivery_rate == pytest.approx(1 / 3)
    assert measures.measure(fact, ["positive_review_rate"]).first().positive_review_rate == 0.5
    mom = {r.month_start: r for r in measures.revenue_month_over_month(fact).collect()}
    assert mom[date(2024, 3, 1)].previous_month_revenue is None
    assert mom[date(2024, 2, 1)].revenue is None


def test_generic_month_measures(fact):
    from bazaar.operators.measures import month_over_month

    rows = {r.month_start: r for r in month_over_month(fact, "orders").collect()}
    assert rows[date(2024, 1, 1)].orders == 2
    assert rows[date(2024, 3, 1)].previous_orders is None
    assert rows[date(2024, 3, 1)].orders_mom is None


def test_views_and_sql(spark, fact):
    from bazaar.sources.catalog import register_views, sql

    register_views({"edge_fact": fact})
    assert sql(spark, "SELECT COUNT(*) AS n FROM edge_fact").first().n == 5


def test_zero_fill_and_date_bounds(spark):
    from bazaar.operators.cleaning import date_bounds, zero_fill

    df = spark.createDataFrame([(None, None, date(2024, 1, 3)), (2, 1.5, None), (None, 2.0, date(2024, 1, 1))], "n long, x double, d date")
    filled = zero_fill(df, ["n", "x"]).collect()
    assert [(r.n, r.x) for r in filled] == [(0, 0.0), (2, 1.5), (0, 2.0)]
    b = date_bounds(df, "d").first()
    assert (b.start, b.end) == (date(2024, 1, 1), date(2024, 1, 3))
