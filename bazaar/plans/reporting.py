"""Reporting jobs over a folder of raw tables: measures, trends, categories, sellers,
reconciliation and approximate dashboard numbers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.money import cents, cents_to_double
from bazaar.operators import behaviour, marts, measures
from bazaar.operators.experiments import assign_variants
from bazaar.plans.inputs import fact_from, silver_fact, silver_tables
from bazaar.plans.sql_parts import naive_utc

FACT_SOURCES = ("shop_orders", "shop_customers", "order_items", "order_payments", "order_reviews")

SLICE_COLUMNS = (
    "order_id",
    "customer_unique_id",
    "customer_state",
    "order_status",
    "order_purchase_timestamp",
    "item_revenue",
    "freight_value",
    "payment_value",
    "review_score",
    "delivered_on_time",
    "delivery_days",
)


def measures_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Named business measures per customer state over all orders."""
    return measures.measures_by_state(silver_fact(spark, root))


def calendar_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Generated calendar over the KPI date range joined to the daily KPIs."""
    return measures.calendar_kpis(marts.daily_kpis(silver_fact(spark, root)))


def revenue_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue with the previous calendar month and the change."""
    return measures.revenue_month_over_month(silver_fact(spark, root))


def monthly_kpi_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly KPIs of delivered orders with month-over-month changes."""
    return measures.monthly_kpi_trend(silver_fact(spark, root))


def kpi_summary(spark: SparkSession, root: str, start: date | None = None, end: date | None = None) -> DataFrame:
    """Headline numbers over the daily KPIs of a date range (default: all days)."""
    return measures.kpi_summary(marts.daily_kpis(silver_fact(spark, root)), start, end)


def seller_delays(spark: SparkSession, root: str) -> DataFrame:
    """Sellers' late share of delivered orders and share of poor reviews."""
    t = silver_tables(spark, root, FACT_SOURCES)
    return measures.seller_delays(t["order_items"], fact_from(t))


def delivery_by_state_month(spark: SparkSession, root: str) -> DataFrame:
    """Delivery performance per customer state and purchase month."""
    return measures.delivery_by_state_month(silver_fact(spark, root))


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders, late rate and review score per product category."""
    t = silver_tables(spark, root, FACT_SOURCES + ("products", "category_names"))
    lines = measures.categorize(t["order_items"], t["products"], t["category_names"])
    return measures.category_performance(lines, fact_from(t))


def category_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly item revenue per category with the change from the previous month."""
    t = silver_tables(spark, root, ("order_items", "products", "category_names", "shop_orders"))
    lines = measures.categorize(t["order_items"], t["products"], t["category_names"])
    return measures.category_growth(lines, t["shop_orders"])


def approx_daily_customers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers per purchase day of delivered orders."""
    return measures.approx_daily_customers(silver_fact(spark, root))


def approx_delivery_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state."""
    return measures.approx_delivery_quantiles(silver_fact(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Repeat-purchase rates within 30, 90 and 365 days by month of first purchase."""
    return behaviour.cohort_retention(silver_fact(spark, root))


def payment_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Paid value share, count and instalments per payment type and purchase month."""
    t = silver_tables(spark, root, ("order_payments", "shop_orders"))
    return behaviour.payment_mix(t["order_payments"], t["shop_orders"])


def review_response_times(spark: SparkSession, root: str) -> DataFrame:
    """Hours from review creation to answer per customer state and month."""
    t = silver_tables(spark, root, FACT_SOURCES)
    return behaviour.review_response_times(t["order_reviews"], behaviour.order_states(fact_from(t)), 48)


def delivery_promise_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How delivery dates compare with the estimates, per customer state and month."""
    return behaviour.delivery_promise_accuracy(silver_fact(spark, root))


def seller_cohort_growth(spark: SparkSession, root: str) -> DataFrame:
    """New and returning sellers per month and the new sellers' revenue share."""
    t = silver_tables(spark, root, ("order_items", "shop_orders"))
    return behaviour.seller_cohorts(t["order_items"], t["shop_orders"])


def seller_review_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly review scores and share of poor reviews per seller."""
    t = silver_tables(spark, root, ("order_items", "order_reviews"))
    return behaviour.seller_review_trend(t["order_items"], t["order_reviews"])


def customer_value_curve(spark: SparkSession, root: str) -> DataFrame:
    """What persons have paid on average by months since their first purchase, per cohort."""
    return behaviour.customer_value_curve(silver_fact(spark, root))


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Money totals of sources, fact and seller mart side by side, in one row."""
    t = silver_tables(spark, root, FACT_SOURCES + ("sellers",))
    fact = fact_from(t)
    known = t["shop_orders"].select("order_id").distinct().withColumn("_known", F.lit(True))

    def totals(lines: DataFrame, amount: str, name: str) -> DataFrame:
        matched = F.when(F.col("_known"), cents(amount))
        return lines.join(known, "order_id", "left").agg(
            F.sum(cents(amount)).alias(f"{name}_total"), F.sum(matched).alias(f"matched_{name}_total")
        )

    parts = [
        totals(t["order_payments"], "payment_value", "payments"),
        totals(t["order_items"], "price", "items"),
        fact.agg(
            F.sum(cents("payment_value")).alias("fact_payment_total"), F.sum(cents("item_revenue")).alias("fact_item_total")
        ),
        marts.seller_performance_unrounded(t["order_items"], t["sellers"]).agg(F.sum("item_cents").alias("seller_mart_total")),
    ]
    row = parts[0].withColumn("_one", F.lit(1))
    for p in parts[1:]:
        row = row.join(F.broadcast(p.withColumn("_one", F.lit(1))), "_one")
    names = [
        "payments_total",
        "matched_payments_total",
        "fact_payment_total",
        "items_total",
        "matched_items_total",
        "fact_item_total",
        "seller_mart_total",
    ]
    return row.select(*[cents_to_double(n).alias(n) for n in names])


def slice_fact(
    spark: SparkSession,
    root: str,
    start: date | None = date(2022, 1, 1),
    end: date | None = date(2022, 12, 31),
    customer_states=("QA",),
    statuses=("delivered",),
    seller_states=("QB",),
    segments=None,
    variants=("treatment",),
) -> DataFrame:
    """Fact rows of one dashboard slice; defaults are the 2022 delivered QA orders with a
    QB seller in the treatment arm."""
    t = silver_tables(spark, root, FACT_SOURCES + ("sellers",))
    fact = fact_from(t)
    seller_orders = (
        t["order_items"].select("order_id", "seller_id").join(t["sellers"].select("seller_id", "seller_state"), "seller_id")
    )
    segment_of = marts.customer_rfm(fact, recent_is_best=True) if segments is not None else None
    variant_of = assign_variants(t["shop_orders"].select("order_id").distinct()) if variants is not None else None
    sliced = measures.slice_fact(
        fact,
        start,
        end,
        customer_states,
        statuses,
        seller_states,
        seller_orders,
        segments,
        segment_of,
        variants,
        variant_of,
    )
    return sliced.select(*SLICE_COLUMNS)


def _sql():
    from bazaar.plans.sql_parts import (
        DAILY_CTE,
        WITH_FACT,
        cents_sql,
        rounded_ratio_sql,
        scaled_sql,
        utc_date_sql,
    )

    month = f"CAST(date_trunc('month', {utc_date_sql('order_purchase_timestamp')}) AS DATE)"
    ol = """ol AS (
  SELECT order_id, o.delivered_on_time AS delivered_on_time, o.delivery_days AS delivery_days,
         o.review_score AS review_score
  FROM (SELECT order_id, min(struct_pack(a := delivered_on_time IS NULL, delivered_on_time := delivered_on_time,
                                         b := delivery_days IS NULL, delivery_days := delivery_days,
                                         c := review_score IS NULL, review_score := review_score)) AS o
        FROM fact GROUP BY order_id))"""
    lines = """s_products AS (SELECT DISTINCT * FROM products),
s_names AS (SELECT DISTINCT * FROM category_names),
lines AS (
  SELECT i.*, COALESCE(n.product_category_name_english, p.product_category_name) AS category
  FROM s_items i LEFT JOIN s_products p ON i.product_id = p.product_id
  LEFT JOIN s_names n ON p.product_category_name = n.product_category_name)"""
    rev = f"SUM({cents_sql('payment_value')})"
    sql = {}
    sql["measures_by_state"] = WITH_FACT + f"""SELECT customer_state, {rev} / 100.0 AS revenue,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(COUNT(DISTINCT customer_unique_id) AS BIGINT) AS customers,
       CASE WHEN COUNT(DISTINCT order_id) = 0 THEN NULL ELSE ({rev} / 100.0) / COUNT(DISTINCT order_id) END
           AS average_order_value,
       AVG(delivered_on_time) AS on_time_delivery_rate, AVG(review_score) AS average_review_score,
       CASE WHEN SUM({cents_sql('item_revenue')}) + SUM({cents_sql('freight_value')}) = 0 THEN NULL
            ELSE SUM({cents_sql('freight_value')})::DOUBLE
                 / (SUM({cents_sql('item_revenue')}) + SUM({cents_sql('freight_value')}))::DOUBLE END AS freight_share,
       CASE WHEN COUNT(DISTINCT customer_unique_id) = 0 THEN NULL
            ELSE ({rev} / 100.0) / COUNT(DISTINCT customer_unique_id) END AS revenue_per_customer,
       AVG(CASE WHEN review_score IS NULL THEN NULL WHEN review_score >= 4 THEN 1 ELSE 0 END) AS positive_review_rate
FROM fact GROUP BY customer_state"""
    sql["calendar_kpis"] = WITH_FACT + "," + DAILY_CTE + """, b AS (SELECT min(order_date) AS a, max(order_date) AS z FROM daily),
cal AS (SELECT CAST(unnest(generate_series(a, z, INTERVAL 1 DAY)) AS DATE) AS d FROM b WHERE a IS NOT NULL)
SELECT d AS calendar_date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(isodow(d) AS INTEGER) AS day_of_week, daily.orders, daily.revenue
FROM cal LEFT JOIN daily ON daily.order_date = cal.d"""
    sql["revenue_month_over_month"] = WITH_FACT + f""", m AS (
  SELECT {month} AS ms, {rev} AS c FROM fact WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(min(ms), max(ms), INTERVAL 1 MONTH)) AS DATE) AS ms FROM m),
f AS (SELECT spine.ms, m.c FROM spine LEFT JOIN m ON m.ms = spine.ms)
SELECT f.ms AS month_start, f.c / 100.0 AS revenue, p.c / 100.0 AS previous_month_revenue,
       CASE WHEN p.c IS NULL OR p.c = 0 OR f.c IS NULL THEN NULL
            ELSE (f.c / 100.0 - p.c / 100.0) / (p.c / 100.0) END AS mom_change
FROM f LEFT JOIN f p ON p.ms = CAST(f.ms - INTERVAL 1 MONTH AS DATE)"""
    sql["monthly_kpi_trend"] = WITH_FACT + f""", m AS (
  SELECT {month} AS ms, COUNT(*) AS n, {rev} AS c, SUM({cents_sql('freight_value')}) AS fr,
         SUM({cents_sql('item_revenue')}) AS it, AVG(delivered_on_time) AS ot
  FROM fact WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(min(ms), max(ms), INTERVAL 1 MONTH)) AS DATE) AS ms FROM m),
f AS (SELECT spine.ms, CAST(COALESCE(m.n, 0) AS BIGINT) AS n, m.c / 100.0 AS r, m.fr, m.it, m.ot
      FROM spine LEFT JOIN m ON m.ms = spine.ms)
SELECT f.ms AS month_start, f.n AS orders, f.r AS revenue,
       CASE WHEN f.n = 0 THEN NULL ELSE f.r / f.n END AS average_order_value,
       CASE WHEN f.it + f.fr = 0 THEN NULL ELSE f.fr::DOUBLE / (f.it + f.fr)::DOUBLE END AS freight_share,
       f.ot AS on_time_delivery_rate,
       CASE WHEN p.r IS NULL OR p.r = 0 OR f.r IS NULL THEN NULL ELSE (f.r - p.r) / p.r END AS revenue_change,
       CASE WHEN p.n IS NULL OR p.n = 0 THEN NULL ELSE (f.n - p.n)::DOUBLE / p.n END AS orders_change
FROM f LEFT JOIN f p ON p.ms = CAST(f.ms - INTERVAL 1 MONTH AS DATE)"""
    sql["kpi_summary"] = WITH_FACT + "," + DAILY_CTE + f""", d AS (SELECT * FROM daily WHERE order_date IS NOT NULL)
SELECT CAST(COALESCE(SUM(orders), 0) AS BIGINT) AS orders,
       COALESCE(SUM({cents_sql('revenue')}), 0) / 100.0 AS revenue,
       CASE WHEN COALESCE(SUM(orders), 0) = 0 THEN 0.0
            ELSE (COALESCE(SUM({cents_sql('revenue')}), 0) / 100.0) / SUM(orders) END AS average_order_value,
       CASE WHEN COALESCE(SUM(orders), 0) = 0 THEN NULL
            ELSE SUM(COALESCE(CAST(round(on_time_delivery_rate * 10000) AS BIGINT), 0) * orders)::DOUBLE
                 / (SUM(orders) * 10000.0) END AS on_time_delivery_rate
FROM d"""
    sql["seller_delays"] = WITH_FACT + "," + ol + f""",
pairs AS (SELECT DISTINCT seller_id, order_id FROM s_items WHERE seller_id IS NOT NULL),
j AS (SELECT p.seller_id, ol.* FROM pairs p JOIN ol ON p.order_id = ol.order_id)
SELECT seller_id, CAST(COUNT(*) AS BIGINT) AS orders, CAST(COUNT(delivered_on_time) AS BIGINT) AS delivered_orders,
       {rounded_ratio_sql('COUNT(*) FILTER (WHERE delivered_on_time = 0)', 'COUNT(delivered_on_time)', 4)} AS late_rate,
       CAST(COUNT(review_score) AS BIGINT) AS reviewed_orders,
       {rounded_ratio_sql('COUNT(*) FILTER (WHERE review_score < 3)', 'COUNT(review_score)', 4)} AS poor_review_rate,
       {rounded_ratio_sql('SUM(delivery_days)', 'COUNT(delivery_days)', 2)} AS average_delivery_days
FROM j GROUP BY seller_id"""
    sql["delivery_by_state_month"] = WITH_FACT + f"""SELECT customer_state, {month} AS month_start,
       CAST(COUNT(*) AS BIGINT) AS orders,
       {rounded_ratio_sql('SUM(delivered_on_time)', 'COUNT(delivered_on_time)', 4)} AS on_time_delivery_rate,
       {rounded_ratio_sql('SUM(delivery_days)', 'COUNT(delivery_days)', 2)} AS average_delivery_days,
       {rounded_ratio_sql(f"SUM({scaled_sql('review_score')})", 'COUNT(review_score) * 720720', 2)}
           AS average_review_score
FROM fact WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL GROUP BY 1, 2"""
    sql["category_performance"] = WITH_FACT + "," + ol + "," + lines + f""",
po AS (SELECT category, order_id, SUM({cents_sql('price')}) AS c, COUNT(*) AS n FROM lines GROUP BY category, order_id),
j AS (SELECT po.*, ol.delivered_on_time, ol.review_score FROM po LEFT JOIN ol ON po.order_id = ol.order_id)
SELECT category, SUM(c) / 100.0 AS item_revenue, CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(n) AS BIGINT) AS lines,
       {rounded_ratio_sql('COUNT(*) FILTER (WHERE delivered_on_time = 0)', 'COUNT(delivered_on_time)', 4)} AS late_rate,
       {rounded_ratio_sql(f"SUM({scaled_sql('review_score')})", 'COUNT(review_score) * 720720', 2)}
           AS average_review_score
FROM j GROUP BY category"""
    sql["category_growth"] = WITH_FACT + "," + lines + f""",
om AS (SELECT order_id, min({month}) AS ms FROM s_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY order_id),
m AS (SELECT l.category, om.ms, SUM({cents_sql('l.price')}) AS c FROM lines l JOIN om ON l.order_id = om.order_id
      GROUP BY l.category, om.ms),
spans AS (SELECT category, min(ms) AS a, max(ms) AS b FROM m GROUP BY category),
spine AS (SELECT category, CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE) AS ms FROM spans),
f AS (SELECT spine.category, spine.ms, m.c FROM spine LEFT JOIN m
      ON m.category IS NOT DISTINCT FROM spine.category AND m.ms = spine.ms)
SELECT f.category, f.ms AS month_start, f.c / 100.0 AS item_revenue, p.c / 100.0 AS previous_revenue,
       CASE WHEN f.c IS NULL OR p.c IS NULL OR p.c = 0 THEN NULL ELSE (f.c - p.c)::DOUBLE / p.c::DOUBLE END AS growth
FROM f LEFT JOIN f p ON p.category IS NOT DISTINCT FROM f.category AND p.ms = CAST(f.ms - INTERVAL 1 MONTH AS DATE)"""
    pay, price = cents_sql("payment_value"), cents_sql("price")
    sql["revenue_reconciliation"] = WITH_FACT + f""", s_sellers AS (SELECT DISTINCT * FROM sellers),
pairs AS (SELECT seller_id, order_id, SUM({price}) AS c FROM s_items GROUP BY seller_id, order_id),
sm AS (SELECT SUM(p.c) AS c FROM pairs p LEFT JOIN s_sellers s ON p.seller_id = s.seller_id)
SELECT (SELECT SUM({pay}) FROM s_payments) / 100.0 AS payments_total,
       (SELECT SUM({pay}) FROM s_payments WHERE order_id IN (SELECT order_id FROM s_orders)) / 100.0
           AS matched_payments_total,
       (SELECT SUM({pay}) FROM fact) / 100.0 AS fact_payment_total,
       (SELECT SUM({price}) FROM s_items) / 100.0 AS items_total,
       (SELECT SUM({price}) FROM s_items WHERE order_id IN (SELECT order_id FROM s_orders)) / 100.0
           AS matched_items_total,
       (SELECT SUM({cents_sql('item_revenue')}) FROM fact) / 100.0 AS fact_item_total,
       (SELECT c FROM sm) / 100.0 AS seller_mart_total"""
    u = "(CAST(('0x' || substr(sha256('20260910:' || order_id), 1, 16)) AS UBIGINT)::DOUBLE / 18446744073709551616.0)"
    sql["slice_fact"] = WITH_FACT + f"""SELECT order_id, customer_unique_id, customer_state, order_status,
       order_purchase_timestamp, item_revenue, freight_value, payment_value, review_score, delivered_on_time,
       delivery_days
FROM fact
WHERE {utc_date_sql('order_purchase_timestamp')} BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
  AND customer_state IN ('QA') AND order_status IN ('delivered')
  AND order_id IN (SELECT i.order_id FROM s_items i JOIN (SELECT DISTINCT * FROM sellers) s
                   ON i.seller_id = s.seller_id WHERE s.seller_state IN ('QB'))
  AND {u} < 0.5"""
    sql["cohort_retention"] = WITH_FACT + f""",
d AS (SELECT DISTINCT customer_unique_id, order_purchase_timestamp AS ts FROM fact
      WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
r AS (SELECT customer_unique_id, ts, row_number() OVER (PARTITION BY customer_unique_id ORDER BY ts) AS k FROM d),
p AS (SELECT customer_unique_id, max(ts) FILTER (WHERE k = 1) AS f, max(ts) FILTER (WHERE k = 2) AS s
      FROM r GROUP BY customer_unique_id),
g AS (SELECT CAST(date_trunc('month', {utc_date_sql('f')}) AS DATE) AS cohort_month, COUNT(*) AS customers,
             COUNT(*) FILTER (WHERE epoch_us(s) - epoch_us(f) <= 30 * 86400000000) AS r30,
             COUNT(*) FILTER (WHERE epoch_us(s) - epoch_us(f) <= 90 * 86400000000) AS r90,
             COUNT(*) FILTER (WHERE epoch_us(s) - epoch_us(f) <= 365 * 86400000000) AS r365
      FROM p GROUP BY 1)
SELECT cohort_month, CAST(customers AS BIGINT) AS customers, CAST(r30 AS BIGINT) AS repeat_30d,
       CAST(r90 AS BIGINT) AS repeat_90d, CAST(r365 AS BIGINT) AS repeat_365d,
       {rounded_ratio_sql('r30', 'customers', 4)} AS repeat_30d_rate,
       {rounded_ratio_sql('r90', 'customers', 4)} AS repeat_90d_rate,
       {rounded_ratio_sql('r365', 'customers', 4)} AS repeat_365d_rate
FROM g"""
    sql["payment_mix_by_month"] = f"""WITH s_orders AS (SELECT DISTINCT * FROM shop_orders),
s_payments AS (SELECT DISTINCT * FROM order_payments),
om AS (SELECT order_id, min({month}) AS ms FROM s_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY order_id),
g AS (SELECT om.ms, p.payment_type, COUNT(*) AS n, SUM({cents_sql('p.payment_value')}) AS paid,
             AVG(p.payment_installments) AS inst
      FROM s_payments p JOIN om ON p.order_id = om.order_id GROUP BY om.ms, p.payment_type),
m AS (SELECT ms, SUM(paid) AS tot FROM g GROUP BY ms)
SELECT g.ms AS month_start, g.payment_type, CAST(g.n AS BIGINT) AS payments, g.paid / 100.0 AS paid_value,
       CASE WHEN m.tot = 0 THEN NULL ELSE g.paid::DOUBLE / m.tot::DOUBLE END AS value_share,
       g.inst AS average_installments
FROM g JOIN m ON g.ms = m.ms"""
    created = "review_creation_date"
    sql["review_response_times"] = WITH_FACT + f""",
st AS (SELECT order_id, min(struct_pack(a := customer_state IS NULL, s := customer_state)).s AS customer_state
       FROM fact GROUP BY order_id),
r AS (SELECT v.*, st.customer_state,
             (epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3600000000.0 AS h
      FROM s_reviews v LEFT JOIN st ON v.order_id = st.order_id WHERE v.review_creation_date IS NOT NULL)
SELECT customer_state, CAST(date_trunc('month', {utc_date_sql(created)}) AS DATE) AS month_start,
       CAST(COUNT(*) AS BIGINT) AS reviews, CAST(COUNT(review_answer_timestamp) AS BIGINT) AS answered,
       AVG(h) AS average_response_hours,
       {rounded_ratio_sql('COUNT(*) FILTER (WHERE h <= 48)', 'COUNT(review_answer_timestamp)', 4)}
           AS answered_within_48h_rate
FROM r GROUP BY 1, 2"""
    est, dlv = "order_estimated_delivery_date", "order_delivered_customer_date"
    slack = f"date_diff('day', {utc_date_sql(dlv)}, {utc_date_sql(est)})"
    sql["delivery_promise_accuracy"] = WITH_FACT + f"""SELECT customer_state, {month} AS month_start,
       CAST(COUNT(*) AS BIGINT) AS orders,
       {rounded_ratio_sql(f'SUM({slack})', 'COUNT(*)', 2)} AS average_slack_days,
       {rounded_ratio_sql(f'COUNT(*) FILTER (WHERE {slack} < 0)', 'COUNT(*)', 4)} AS late_share,
       {rounded_ratio_sql(f'COUNT(*) FILTER (WHERE {slack} > 7)', 'COUNT(*)', 4)} AS over_a_week_early_share
FROM fact WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
  AND {dlv} IS NOT NULL AND {est} IS NOT NULL
GROUP BY 1, 2"""
    sql["seller_cohort_growth"] = f"""WITH s_orders AS (SELECT DISTINCT * FROM shop_orders),
s_items AS (SELECT DISTINCT * FROM order_items),
om AS (SELECT order_id, min({month}) AS ms FROM s_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY order_id),
sm AS (SELECT i.seller_id, om.ms, SUM({cents_sql('i.price')}) AS rev
       FROM s_items i JOIN om ON i.order_id = om.order_id WHERE i.seller_id IS NOT NULL GROUP BY 1, 2),
f AS (SELECT seller_id, min(ms) AS first_ms FROM sm GROUP BY seller_id),
t AS (SELECT sm.*, sm.ms = f.first_ms AS is_new FROM sm JOIN f ON sm.seller_id = f.seller_id)
SELECT ms AS month_start, CAST(COUNT(*) AS BIGINT) AS active_sellers,
       CAST(COUNT(*) FILTER (WHERE is_new) AS BIGINT) AS new_sellers,
       CAST(COUNT(*) FILTER (WHERE NOT is_new) AS BIGINT) AS returning_sellers,
       {rounded_ratio_sql('COALESCE(SUM(rev) FILTER (WHERE is_new), 0)', 'SUM(rev)', 4)} AS new_seller_revenue_share
FROM t GROUP BY ms"""
    sql["seller_review_trend"] = WITH_FACT + f""",
v AS (SELECT order_id, CAST(date_trunc('month', {utc_date_sql(created)}) AS DATE) AS ms, AVG(review_score) AS score
      FROM s_reviews WHERE review_score IS NOT NULL AND review_creation_date IS NOT NULL GROUP BY 1, 2),
p AS (SELECT DISTINCT seller_id, order_id FROM s_items WHERE seller_id IS NOT NULL),
g AS (SELECT p.seller_id, v.ms, COUNT(*) AS n, AVG(v.score) AS score, AVG(CASE WHEN v.score < 3 THEN 1.0 ELSE 0.0 END) AS poor
      FROM p JOIN v ON p.order_id = v.order_id GROUP BY 1, 2)
SELECT seller_id, ms AS month_start, CAST(n AS BIGINT) AS scored_orders, score AS average_review_score,
       poor AS poor_review_rate, SUM(n) OVER (PARTITION BY seller_id) >= 30 AS enough_reviews
FROM g"""
    sql["customer_value_curve"] = WITH_FACT + f""",
d AS (SELECT customer_unique_id AS person, {month} AS ms, {cents_sql('payment_value')} AS paid FROM fact
      WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
f AS (SELECT person, min(ms) AS cohort FROM d GROUP BY person),
k AS (SELECT cohort, COUNT(*) AS n FROM f GROUP BY cohort),
s AS (SELECT cohort, date_diff('month', cohort, ms) AS since, SUM(paid) AS paid
      FROM d JOIN f ON d.person = f.person GROUP BY 1, 2),
grid AS (SELECT cohort, n, unnest(range(0, date_diff('month', cohort, (SELECT max(ms) FROM d)) + 1)) AS since FROM k)
SELECT grid.cohort AS cohort_month, CAST(grid.since AS INTEGER) AS months_since_first,
       CAST(n AS BIGINT) AS customers, SUM(s.paid) / 100.0 / n AS average_cumulative_value
FROM grid JOIN s ON s.cohort = grid.cohort AND s.since <= grid.since
GROUP BY grid.cohort, grid.since, n"""
    return sql


_STATEMENTS = _sql()
SELLER_REVIEW_TREND_SQL = _STATEMENTS["seller_review_trend"]
CUSTOMER_VALUE_CURVE_SQL = _STATEMENTS["customer_value_curve"]
DELIVERY_PROMISE_ACCURACY_SQL = _STATEMENTS["delivery_promise_accuracy"]
SELLER_COHORT_GROWTH_SQL = _STATEMENTS["seller_cohort_growth"]
COHORT_RETENTION_SQL = _STATEMENTS["cohort_retention"]
PAYMENT_MIX_BY_MONTH_SQL = _STATEMENTS["payment_mix_by_month"]
REVIEW_RESPONSE_TIMES_SQL = _STATEMENTS["review_response_times"]
MEASURES_BY_STATE_SQL = _STATEMENTS["measures_by_state"]
CALENDAR_KPIS_SQL = _STATEMENTS["calendar_kpis"]
REVENUE_MONTH_OVER_MONTH_SQL = _STATEMENTS["revenue_month_over_month"]
MONTHLY_KPI_TREND_SQL = _STATEMENTS["monthly_kpi_trend"]
KPI_SUMMARY_SQL = _STATEMENTS["kpi_summary"]
SELLER_DELAYS_SQL = _STATEMENTS["seller_delays"]
DELIVERY_BY_STATE_MONTH_SQL = _STATEMENTS["delivery_by_state_month"]
CATEGORY_PERFORMANCE_SQL = _STATEMENTS["category_performance"]
CATEGORY_GROWTH_SQL = _STATEMENTS["category_growth"]
REVENUE_RECONCILIATION_SQL = _STATEMENTS["revenue_reconciliation"]
SLICE_FACT_SQL = naive_utc(_STATEMENTS["slice_fact"], ("order_purchase_timestamp",))
