"""Jobs that prepare what dashboards look up: measures by every filter, cities, review words.

The ``*_SQL`` constants state the same results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.functions.dates import month_start
from bazaar.operators import marts, spellings
from bazaar.operators.cube import measure_cube
from bazaar.plans.inputs import raw, silver_fact
from bazaar.plans.marts import CUSTOMER_RFM_RECENT_BEST_SQL
from bazaar.plans.sql_parts import WITH_FACT, cents_sql, utc_date_sql
from bazaar.session import cut_lineage, fresh_folder
from bazaar.sources.sinks import write_table

CUBE_FILTERS = ("month_start", "customer_state", "order_status", "segment")

DASHBOARD_CUBE_SQL = (
    WITH_FACT
    + f""", rfm AS ({CUSTOMER_RFM_RECENT_BEST_SQL}),
f AS (SELECT fact.*, rfm.segment,
             CAST(date_trunc('month', {utc_date_sql('order_purchase_timestamp')}) AS DATE) AS month_start
      FROM fact LEFT JOIN rfm ON fact.customer_unique_id = rfm.customer_unique_id)
SELECT concat_ws(',', CASE WHEN grouping(customer_state) = 1 THEN 'customer_state' END,
                 CASE WHEN grouping(month_start) = 1 THEN 'month_start' END,
                 CASE WHEN grouping(order_status) = 1 THEN 'order_status' END,
                 CASE WHEN grouping(segment) = 1 THEN 'segment' END) AS totals_over,
       month_start, customer_state, order_status, segment,
       SUM({cents_sql('payment_value')}) / 100.0 AS revenue,
       COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT customer_unique_id) AS customers,
       SUM({cents_sql('payment_value')}) / 100.0 / COUNT(DISTINCT order_id) AS average_order_value,
       AVG(delivered_on_time) AS on_time_delivery_rate, AVG(review_score) AS average_review_score
FROM f GROUP BY CUBE (month_start, customer_state, order_status, segment)"""
)

CITY_DIRECTORY_SQL = r"""WITH places AS (
  SELECT customer_state AS state, customer_city AS stored, customer_unique_id AS person, NULL AS seller FROM shop_customers
  UNION ALL SELECT seller_state, seller_city, NULL, seller_id FROM sellers)
SELECT state, nullif(trim(regexp_replace(nfc_normalize(lower(stored)), '\s+', ' ', 'g')), '') AS city,
       COUNT(DISTINCT stored) AS spellings, COUNT(DISTINCT person) AS customers, COUNT(DISTINCT seller) AS sellers
FROM places GROUP BY 1, 2"""

POOR_REVIEW_WORDS_SQL = r"""WITH r AS (
  SELECT review_score < 3 AS poor, review_comment_message AS message FROM (SELECT DISTINCT * FROM order_reviews)
  WHERE review_comment_message IS NOT NULL AND (review_score < 3 OR review_score >= 4)),
w AS (SELECT poor, unnest(list_distinct(regexp_extract_all(nfc_normalize(lower(message)), '\p{L}+'))) AS word FROM r)
SELECT word, COUNT(*) FILTER (WHERE poor) AS poor_reviews, COUNT(*) FILTER (WHERE NOT poor) AS good_reviews,
       COUNT(*) FILTER (WHERE poor) / nullif((SELECT COUNT(*) FROM r WHERE poor), 0)::DOUBLE AS poor_share,
       COUNT(*) FILTER (WHERE NOT poor) / nullif((SELECT COUNT(*) FROM r WHERE NOT poor), 0)::DOUBLE AS good_share
FROM w GROUP BY word"""


def dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    """Measures of all orders by month, state, status and the buyer's segment, with all subtotals."""
    fact = cut_lineage(
        silver_fact(spark, root)
        .select("order_id", "customer_unique_id", "customer_state", "order_status", "order_purchase_timestamp", "payment_value", "delivered_on_time", "review_score")
        .withColumn("month_start", month_start("order_purchase_timestamp"))
    )
    segments = marts.customer_rfm(fact).select("customer_unique_id", "segment")
    return measure_cube(cut_lineage(fact.join(segments, "customer_unique_id", "left")), CUBE_FILTERS)


def city_directory(spark: SparkSession, root: str) -> DataFrame:
    """Customers and sellers per state and city, each city under one spelling.

    The lookup from stored spellings to cities is written first and then joined: Spark knows its
    size by then, and sends it to all executors only if it is small.
    """
    tables = raw(spark, root, ("shop_customers", "sellers"))
    places = spellings.city_places(tables["shop_customers"], tables["sellers"])
    path = fresh_folder(spark, "city_lookup")
    write_table(spellings.city_lookup(places), path)
    return spellings.city_directory(places, spark.read.parquet(path))


def poor_review_words(spark: SparkSession, root: str) -> DataFrame:
    """Words of review comments with their share among poor and among good reviews."""
    return spellings.review_words(raw(spark, root, ("order_reviews",))["order_reviews"].distinct())
