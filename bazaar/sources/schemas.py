"""Declared schemas of the raw marketplace tables.

Types are declared, never inferred: inference costs an extra pass over every file and,
on text input, silently drops leading zeros from zip codes.  Columns a file carries beyond
these pass through as they are.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, I, L, D, T = StringType(), IntegerType(), LongType(), DoubleType(), TimestampType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, StructType] = {
    "shop_orders": _schema(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        ("order_purchase_timestamp", T),
        ("order_approved_at", T),
        ("order_delivered_carrier_date", T),
        ("order_delivered_customer_date", T),
        ("order_estimated_delivery_date", T),
    ),
    "shop_customers": _schema(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", S),
        ("customer_city", S),
        ("customer_state", S),
    ),
    "order_items": _schema(
        ("order_id", S),
        ("order_item_id", I),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", T),
        ("price", D),
        ("freight_value", D),
    ),
    "order_payments": _schema(
        ("order_id", S),
        ("payment_sequential", I),
        ("payment_type", S),
        ("payment_installments", I),
        ("payment_value", D),
    ),
    "order_reviews": _schema(
        ("review_id", S),
        ("order_id", S),
        ("review_score", I),
        ("review_comment_title", S),
        ("review_comment_message", S),
        ("review_creation_date", T),
        ("review_answer_timestamp", T),
    ),
    "sellers": _schema(
        ("seller_id", S),
        ("seller_zip_code_prefix", S),
        ("seller_city", S),
        ("seller_state", S),
    ),
    "products": _schema(
        ("product_id", S),
        ("product_category_name", S),
        ("product_name_length", I),
        ("product_description_length", I),
        ("product_photos_qty", I),
        ("product_weight_g", I),
    ),
    "category_names": _schema(
        ("product_category_name", S),
        ("product_category_name_english", S),
    ),
    "status_changes": _schema(
        ("change_id", L),
        ("order_id", S),
        ("order_status", S),
        ("changed_at", T),
        ("received_at", T),
        ("source", S),
    ),
}

# The eight tables a full rebuild loads, in load order.
BATCH_SOURCES: tuple[str, ...] = (
    "shop_orders",
    "shop_customers",
    "order_items",
    "order_payments",
    "order_reviews",
    "sellers",
    "products",
    "category_names",
)

# The five tables the lite rebuild loads.
LITE_SOURCES: tuple[str, ...] = BATCH_SOURCES[:5]
