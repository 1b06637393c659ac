"""Per-order rollups of the child tables.

Children are aggregated to one row per ``order_id`` before they are joined to orders, so
the joins cannot fan out.  All three rollups group on ``order_id``; their outputs are hash
partitioned on it, so the joins that follow shuffle only the order side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.money import exact_money_sum


def item_rollup(items: DataFrame) -> DataFrame:
    """Per order: price and freight sums (cents), lines, distinct products and sellers.

    Distinct counts use small per-order sets instead of ``count(distinct)``: two distinct
    aggregates would make Spark expand every line into three rows before the shuffle.
    """
    return items.groupBy("order_id").agg(
        exact_money_sum("price").alias("item_cents"),
        exact_money_sum("freight_value").alias("freight_cents"),
        F.count(F.lit(1)).alias("item_count"),
        F.size(F.collect_set("product_id")).cast("long").alias("distinct_products"),
        F.size(F.collect_set("seller_id")).cast("long").alias("seller_count"),
    )


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: paid total (cents), most instalments, sorted distinct types joined by ','.

    An order whose payment types are all NULL gets ``''``.
    """
    return payments.groupBy("order_id").agg(
        exact_money_sum("payment_value").alias("payment_cents"),
        F.max("payment_installments").alias("max_installments"),
        F.concat_ws(",", F.sort_array(F.collect_set("payment_type"))).alias("payment_types"),
    )


def review_rollup(reviews: DataFrame) -> DataFrame:
    """Per order: mean non-NULL review score."""
    return reviews.groupBy("order_id").agg(F.avg("review_score").alias("review_score"))


def seller_order_rollup(items: DataFrame) -> DataFrame:
    """Per seller and order: price and freight sums (cents); NULL ids are groups too."""
    return items.groupBy("seller_id", "order_id").agg(
        exact_money_sum("price").alias("item_cents"),
        exact_money_sum("freight_value").alias("freight_cents"),
    )
