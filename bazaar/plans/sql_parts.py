"""Shared pieces of the DuckDB statements that state what the gold queries return.

The statements read the raw tables by name and are used by the tests as independent
statements of the expected results.  Money is handled as integer cents and rounded
ratios with integer arithmetic, half away from zero, exactly as the Spark jobs do.
"""

from __future__ import annotations

RUN_TIME_SQL = "TIMESTAMPTZ '2024-01-15 00:00:00+00'"


def cents_sql(expr: str) -> str:
    return f"CAST(round(({expr}) * 100) AS BIGINT)"


def utc_date_sql(expr: str) -> str:
    return f"CAST(({expr}) AT TIME ZONE 'UTC' AS DATE)"


def rounded_ratio_sql(num: str, den: str, places: int) -> str:
    scale = 10**places
    n, d = f"CAST(({num}) AS HUGEINT)", f"CAST(({den}) AS HUGEINT)"
    return (
        f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL "
        f"ELSE CAST(sign({n}) * ((2 * abs({n}) * {scale} + {d}) // (2 * {d})) AS DOUBLE) "
        f"/ {float(scale)} END)"
    )


def money_mean_sql(total_cents: str, count: str) -> str:
    n, d = f"CAST(({total_cents}) AS HUGEINT)", f"CAST(({count}) AS HUGEINT)"
    return (
        f"(CASE WHEN ({count}) IS NULL OR ({count}) = 0 OR ({total_cents}) IS NULL THEN NULL "
        f"ELSE CAST(sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})) AS DOUBLE) / 100.0 END)"
    )


def scaled_sql(expr: str) -> str:
    return f"CAST(round(({expr}) * 720720) AS BIGINT)"


SILVER_CTES = """
s_orders AS (SELECT DISTINCT * FROM shop_orders),
s_customers AS (SELECT DISTINCT * FROM shop_customers),
s_items AS (SELECT DISTINCT * FROM order_items),
s_payments AS (SELECT DISTINCT * FROM order_payments),
s_reviews AS (SELECT DISTINCT * FROM order_reviews)
"""

FACT_CTE = f"""
item_r AS (
  SELECT order_id, SUM({cents_sql('price')}) AS ic, SUM({cents_sql('freight_value')}) AS fc,
         COUNT(*) AS n, COUNT(DISTINCT product_id) AS dp, COUNT(DISTINCT seller_id) AS ds
  FROM s_items GROUP BY order_id),
pay_r AS (
  SELECT order_id, SUM({cents_sql('payment_value')}) AS pc, MAX(payment_installments) AS mi,
         COALESCE(string_agg(DISTINCT payment_type, ',' ORDER BY payment_type), '') AS pt
  FROM s_payments GROUP BY order_id),
rev_r AS (SELECT order_id, AVG(review_score) AS rs FROM s_reviews GROUP BY order_id),
fact AS (
  SELECT o.order_id, c.customer_unique_id, c.customer_city, c.customer_state, o.order_status,
         o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_customer_date,
         o.order_estimated_delivery_date,
         CAST(year({utc_date_sql('o.order_purchase_timestamp')}) AS INTEGER) AS purchase_year,
         CAST(month({utc_date_sql('o.order_purchase_timestamp')}) AS INTEGER) AS purchase_month,
         COALESCE(ir.ic, 0) / 100.0 AS item_revenue,
         COALESCE(ir.fc, 0) / 100.0 AS freight_value,
         COALESCE(pr.pc, 0) / 100.0 AS payment_value,
         CAST(COALESCE(ir.n, 0) AS BIGINT) AS item_count,
         CAST(COALESCE(ir.dp, 0) AS BIGINT) AS distinct_products,
         CAST(COALESCE(ir.ds, 0) AS BIGINT) AS seller_count,
         CAST(pr.mi AS INTEGER) AS max_installments,
         pr.pt AS payment_types,
         CAST(rr.rs AS DOUBLE) AS review_score,
         CASE WHEN o.order_delivered_customer_date IS NULL THEN NULL
              WHEN o.order_estimated_delivery_date IS NOT NULL
                   AND o.order_delivered_customer_date <= o.order_estimated_delivery_date THEN 1
              ELSE 0 END AS delivered_on_time,
         CAST(date_diff('day', {utc_date_sql('o.order_purchase_timestamp')},
                        {utc_date_sql('o.order_delivered_customer_date')}) AS INTEGER) AS delivery_days,
         {RUN_TIME_SQL} AS _transformed_at
  FROM s_orders o
  LEFT JOIN s_customers c ON o.customer_id = c.customer_id
  LEFT JOIN item_r ir ON o.order_id = ir.order_id
  LEFT JOIN pay_r pr ON o.order_id = pr.order_id
  LEFT JOIN rev_r rr ON o.order_id = rr.order_id)
"""

WITH_FACT = "WITH " + SILVER_CTES.strip() + ",\n" + FACT_CTE.strip() + "\n"

DAILY_CTE = f"""
daily AS (
  SELECT {utc_date_sql('order_purchase_timestamp')} AS order_date,
         CAST(COUNT(*) AS BIGINT) AS orders,
         CAST(COUNT(DISTINCT customer_unique_id) AS BIGINT) AS customers,
         SUM({cents_sql('payment_value')}) / 100.0 AS revenue,
         {money_mean_sql(f"SUM({cents_sql('payment_value')})", 'COUNT(payment_value)')}
             AS average_order_value,
         SUM({cents_sql('freight_value')}) / 100.0 AS freight_revenue,
         {rounded_ratio_sql(f"SUM({cents_sql('freight_value')})",
                            f"SUM({cents_sql('item_revenue')}) + SUM({cents_sql('freight_value')})", 4)}
             AS freight_share,
         {rounded_ratio_sql('SUM(delivered_on_time)', 'COUNT(delivered_on_time)', 4)}
             AS on_time_delivery_rate,
         {rounded_ratio_sql('SUM(delivery_days)', 'COUNT(delivery_days)', 2)} AS average_delivery_days,
         {rounded_ratio_sql(f"SUM({scaled_sql('review_score')})", 'COUNT(review_score) * 720720', 2)}
             AS average_review_score
  FROM fact WHERE order_status = 'delivered'
  GROUP BY 1)
"""


def naive_utc(sql: str, cols: tuple[str, ...]) -> str:
    """Wrap a statement so that its timestamp columns come out as naive UTC values."""
    repl = ", ".join(f"timezone('UTC', {c}) AS {c}" for c in cols)
    return f"SELECT * REPLACE ({repl}) FROM ({sql})"


FACT_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "_transformed_at",
)
