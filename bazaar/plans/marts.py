"""Jobs that build the order fact and the gold marts from a folder of raw tables.

Each job takes ``(spark, root)`` where ``root`` holds one Parquet table per source, and
returns a lazy DataFrame.  The ``*_SQL`` constants state the same results in DuckDB SQL
over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import marts
from bazaar.operators.fact import FACT_COLUMNS, bi_fact as _bi_fact
from bazaar.plans.inputs import silver_fact, silver_tables
from bazaar.plans.sql_parts import DAILY_CTE, FACT_TIMESTAMPS, WITH_FACT, naive_utc

ORDER_FACT_SQL = naive_utc(WITH_FACT + "SELECT * FROM fact", FACT_TIMESTAMPS)

DAILY_SALES_KPIS_SQL = WITH_FACT + "," + DAILY_CTE + "SELECT * FROM daily"

KPI_EXTRACT_SQL = (
    WITH_FACT
    + ","
    + DAILY_CTE
    + """SELECT order_date, orders, customers, revenue, average_order_value, freight_share,
       on_time_delivery_rate, average_delivery_days, average_review_score
FROM daily ORDER BY order_date NULLS LAST"""
)

BI_FACT_SQL = (
    WITH_FACT
    + """SELECT order_id, customer_unique_id, customer_city, customer_state, order_status,
       order_purchase_timestamp, order_approved_at, order_delivered_customer_date,
       order_estimated_delivery_date, purchase_year, purchase_month,
       CAST(item_revenue AS DECIMAL(19,4)) AS item_revenue,
       CAST(freight_value AS DECIMAL(19,4)) AS freight_value,
       CAST(payment_value AS DECIMAL(19,4)) AS payment_value,
       item_count, distinct_products, seller_count, max_installments, payment_types,
       review_score, CAST(delivered_on_time AS BIGINT) AS delivered_on_time, delivery_days,
       _transformed_at, CAST(order_purchase_timestamp AT TIME ZONE 'UTC' AS DATE) AS order_purchase_date
FROM fact"""
)
BI_FACT_SQL = naive_utc(BI_FACT_SQL, FACT_TIMESTAMPS)


def order_fact(spark: SparkSession, root: str) -> DataFrame:
    """One row per order with customer place, rollups, delivery flags, year and month."""
    return silver_fact(spark, root).select(*FACT_COLUMNS)


def daily_sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPIs of delivered orders by UTC purchase date."""
    return marts.daily_kpis(silver_fact(spark, root))


def kpi_extract(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's nine-column KPI extract, ordered by date."""
    return marts.kpi_extract(marts.daily_kpis(silver_fact(spark, root)))


def bi_fact(spark: SparkSession, root: str) -> DataFrame:
    """The order fact with BI types and a purchase date."""
    return _bi_fact(silver_fact(spark, root))


def seller_performance(spark: SparkSession, root: str) -> DataFrame:
    """Seller mart over all order statuses."""
    t = silver_tables(spark, root, ("order_items", "sellers", "order_reviews"))
    return marts.seller_performance(t["order_items"], t["sellers"], t["order_reviews"])


def top_sellers(spark: SparkSession, root: str) -> DataFrame:
    """The twenty sellers with the highest item revenue."""
    return marts.top_sellers(seller_performance(spark, root), 20)


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    """RFM mart as the project scores it: the stalest buyers get recency score 5."""
    return marts.customer_rfm(silver_fact(spark, root), recent_is_best=False)


def customer_rfm_recent_best(spark: SparkSession, root: str) -> DataFrame:
    """Deterministic RFM: ties by person id, the most recent buyers get recency score 5."""
    return marts.customer_rfm(silver_fact(spark, root), recent_is_best=True)


def rfm_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customers, share and value per segment of the deterministic RFM mart."""
    return marts.segment_summary(customer_rfm_recent_best(spark, root))


def _seller_sql() -> str:
    from bazaar.plans.sql_parts import cents_sql, rounded_ratio_sql, scaled_sql

    return f"""WITH pairs AS (
  SELECT seller_id, order_id, SUM({cents_sql('price')}) AS ic, SUM({cents_sql('freight_value')}) AS fc
  FROM (SELECT DISTINCT * FROM order_items) GROUP BY seller_id, order_id),
sel AS (SELECT seller_id, seller_city, seller_state FROM (SELECT DISTINCT * FROM sellers)),
rv AS (SELECT order_id, AVG(review_score) AS rs FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY order_id),
seller_mart AS (
  SELECT p.seller_id, s.seller_city, s.seller_state,
         CAST(COUNT(DISTINCT p.order_id) AS BIGINT) AS orders,
         SUM(p.ic) / 100.0 AS item_revenue, SUM(p.fc) / 100.0 AS freight_value,
         {rounded_ratio_sql(f"SUM({scaled_sql('rv.rs')})", 'COUNT(rv.rs) * 720720', 2)}
             AS average_review_score
  FROM pairs p LEFT JOIN sel s ON p.seller_id = s.seller_id
  LEFT JOIN rv ON p.order_id = rv.order_id
  GROUP BY p.seller_id, s.seller_city, s.seller_state)
"""


SELLER_PERFORMANCE_SQL = _seller_sql() + "SELECT * FROM seller_mart"

TOP_SELLERS_SQL = (
    _seller_sql()
    + """SELECT CAST(row_number() OVER (ORDER BY item_revenue DESC NULLS LAST, seller_id NULLS FIRST,
                   seller_city NULLS FIRST, seller_state NULLS FIRST) AS INTEGER) AS rank,
       seller_id, seller_city, seller_state, item_revenue, average_review_score
FROM seller_mart
ORDER BY item_revenue DESC NULLS LAST, seller_id NULLS FIRST, seller_city NULLS FIRST,
         seller_state NULLS FIRST
LIMIT 20"""
)


def _rfm_sql(recent_is_best: bool) -> str:
    from bazaar.plans.sql_parts import cents_sql, utc_date_sql

    r = "rt" if recent_is_best else "6 - rt"
    return (
        WITH_FACT
        + f""",
dlv AS (SELECT * FROM fact WHERE order_status = 'delivered'),
anchor AS (SELECT max(order_purchase_timestamp) AS a FROM dlv),
m AS (
  SELECT customer_unique_id,
         CAST(date_diff('day', {utc_date_sql('max(order_purchase_timestamp)')}, {utc_date_sql('any_value(a)')})
              AS INTEGER) AS recency_days,
         CAST(COUNT(DISTINCT order_id) AS BIGINT) AS frequency,
         SUM({cents_sql('payment_value')}) AS mc
  FROM dlv, anchor WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id),
t AS (
  SELECT *, NTILE(5) OVER (ORDER BY recency_days DESC NULLS LAST, customer_unique_id) AS rt,
         NTILE(5) OVER (ORDER BY frequency NULLS FIRST, customer_unique_id) AS f_score,
         NTILE(5) OVER (ORDER BY mc NULLS FIRST, customer_unique_id) AS m_score
  FROM m),
s AS (SELECT *, CAST({r} AS INTEGER) AS r_score FROM t),
rfm AS (
  SELECT customer_unique_id, recency_days, frequency, mc / 100.0 AS monetary_value,
         r_score, CAST(f_score AS INTEGER) AS f_score, CAST(m_score AS INTEGER) AS m_score,
         CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code,
         CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
              WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal'
              WHEN r_score >= 4 AND f_score <= 2 THEN 'Promising'
              WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
              ELSE 'Needs Attention' END AS segment
  FROM s)
"""
    )


CUSTOMER_RFM_SQL = _rfm_sql(False) + "SELECT * FROM rfm"
CUSTOMER_RFM_RECENT_BEST_SQL = _rfm_sql(True) + "SELECT * FROM rfm"


def _segment_sql() -> str:
    from bazaar.plans.sql_parts import cents_sql, money_mean_sql, rounded_ratio_sql

    return (
        _rfm_sql(True)
        + f"""SELECT segment, CAST(COUNT(*) AS BIGINT) AS customers,
       {rounded_ratio_sql('COUNT(*)', '(SELECT COUNT(*) FROM rfm)', 4)} AS customer_share,
       SUM({cents_sql('monetary_value')}) / 100.0 AS monetary_value,
       {money_mean_sql(f"SUM({cents_sql('monetary_value')})", 'COUNT(*)')} AS average_monetary_value,
       {rounded_ratio_sql('SUM(recency_days)', 'COUNT(recency_days)', 2)} AS average_recency_days,
       {rounded_ratio_sql('SUM(frequency)', 'COUNT(frequency)', 4)} AS average_frequency
FROM rfm GROUP BY segment"""
    )


RFM_SEGMENT_SUMMARY_SQL = _segment_sql()
