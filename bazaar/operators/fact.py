"""The order fact: one row per order (times each distinct buyer record of its customer id)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.dates import delivery_days, on_time_flag, utc_date
from bazaar.functions.money import cents_to_double
from bazaar.operators.rollups import item_rollup, payment_rollup, review_rollup

FACT_COLUMNS: tuple[str, ...] = (
    "order_id",
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "purchase_year",
    "purchase_month",
    "item_revenue",
    "freight_value",
    "payment_value",
    "item_count",
    "distinct_products",
    "seller_count",
    "max_installments",
    "payment_types",
    "review_score",
    "delivered_on_time",
    "delivery_days",
    "_transformed_at",
)

LITE_FACT_COLUMNS: tuple[str, ...] = (
    "order_id",
    "customer_unique_id",
    "customer_state",
    "order_status",
    "order_purchase_timestamp",
    "purchase_year",
    "purchase_month",
    "item_revenue",
    "freight_value",
    "payment_value",
    "item_count",
    "seller_count",
    "review_score",
    "delivered_on_time",
    "delivery_days",
    "_transformed_at",
)

PARTITION_COLUMNS: tuple[str, ...] = ("purchase_year", "purchase_month")


def enrich_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join of orders to buyer records on ``customer_id``.

    Each order meets every buyer row with its id; unmatched orders keep NULL customer
    fields.  A NULL id can never match, so it is replaced in the join key by a per-order
    value that no real id equals: those orders spread over all partitions instead of
    piling up in the one partition that a NULL key hashes to.
    """
    cust = customers.select(
        F.col("customer_id").alias("_customer_key"),
        "customer_unique_id",
        "customer_city",
        "customer_state",
    )
    keyed = orders.withColumn(
        "_order_customer_key",
        F.coalesce(F.col("customer_id"), F.concat(F.lit("\u0000no-customer:").cast(orders.schema["order_id"].dataType), F.col("order_id"))),
    )
    joined = keyed.join(cust, keyed["_order_customer_key"] == cust["_customer_key"], "left")
    return joined.drop("_order_customer_key", "_customer_key")


def order_fact(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    run_time: datetime,
    zero_fill_counts: bool = True,
) -> DataFrame:
    """Build the 23-column order fact from (already de-duplicated) source tables.

    Amounts with nothing to sum are 0; so are line counts unless ``zero_fill_counts`` is
    off.  Instalments, payment types and review score stay NULL without children.
    """
    return fact_from_rollups(
        orders,
        customers,
        item_rollup(items),
        payment_rollup(payments),
        review_rollup(reviews),
        run_time,
        zero_fill_counts,
    )


def fact_from_rollups(
    orders: DataFrame,
    customers: DataFrame,
    items_r: DataFrame,
    payments_r: DataFrame,
    reviews_r: DataFrame,
    run_time: datetime,
    zero_fill_counts: bool = True,
) -> DataFrame:
    """The fact from orders, buyer records and per-order rollups of the three children."""
    # rollups first: orders and all three rollups are partitioned on order_id, so these
    # joins need no further shuffle; the customer join then moves only the joined rows
    rolled = (
        orders.select(
            "order_id",
            "customer_id",
            "order_status",
            "order_purchase_timestamp",
            "order_approved_at",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        )
        .join(items_r, "order_id", "left")
        .join(payments_r, "order_id", "left")
        .join(reviews_r, "order_id", "left")
    )
    return fact_rows(rolled, customers, run_time, zero_fill_counts)


def fact_rows(rolled: DataFrame, customers: DataFrame, run_time: datetime, zero_fill_counts: bool = True) -> DataFrame:
    """The fact from orders that carry the rollups of their children, and buyer records."""
    joined = enrich_customers(rolled, customers)

    def count_col(name: str):
        c = F.col(name)
        return F.coalesce(c, F.lit(0).cast("long")) if zero_fill_counts else c

    purchase_date = utc_date("order_purchase_timestamp")
    return joined.select(
        "order_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        F.year(purchase_date).alias("purchase_year"),
        F.month(purchase_date).alias("purchase_month"),
        cents_to_double(F.coalesce("item_cents", F.lit(0))).alias("item_revenue"),
        cents_to_double(F.coalesce("freight_cents", F.lit(0))).alias("freight_value"),
        cents_to_double(F.coalesce("payment_cents", F.lit(0))).alias("payment_value"),
        count_col("item_count").alias("item_count"),
        count_col("distinct_products").alias("distinct_products"),
        count_col("seller_count").alias("seller_count"),
        F.col("max_installments").cast("int").alias("max_installments"),
        "payment_types",
        F.col("review_score").cast("double").alias("review_score"),
        on_time_flag("order_delivered_customer_date", "order_estimated_delivery_date").alias(
            "delivered_on_time"
        ),
        delivery_days("order_delivered_customer_date", "order_purchase_timestamp").alias(
            "delivery_days"
        ),
        F.lit(run_time).cast("timestamp").alias("_transformed_at"),
    )


def lite_fact(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """The 16-column fact of the lite rebuild: no dedup, line counts NULL without lines."""
    fact = order_fact(orders, customers, items, payments, reviews, run_time, zero_fill_counts=False)
    return fact.select(*LITE_FACT_COLUMNS)


def bi_fact(fact: DataFrame) -> DataFrame:
    """The fact typed for BI tools: currency decimals, a bigint flag and a purchase date."""
    money = {
        c: F.col(c).cast("decimal(19,4)") for c in ("item_revenue", "freight_value", "payment_value")
    }
    return fact.withColumns(
        {
            **money,
            "review_score": F.col("review_score").cast("double"),
            "delivered_on_time": F.col("delivered_on_time").cast("long"),
            "order_purchase_date": utc_date("order_purchase_timestamp"),
        }
    )
