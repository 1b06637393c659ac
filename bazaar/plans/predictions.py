"""Predictions for single orders, learned from earlier ones."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import late_risk as risk
from bazaar.plans.inputs import silver_tables
from bazaar.session import cut_lineage

#: Orders bought from here on are judged; deliveries before it are learned from.
RISK_START = datetime(2023, 7, 1, tzinfo=timezone.utc)

RISK_SOURCES = ("shop_orders", "shop_customers", "order_items", "order_payments", "sellers", "products")


def late_delivery_risk(spark: SparkSession, root: str) -> DataFrame:
    """For every order since the start date, the probability that it arrives after its estimate."""
    tables = silver_tables(spark, root, RISK_SOURCES)
    orders = cut_lineage(risk.purchases(tables, risk.split_at(tables["shop_orders"], RISK_START)))
    return risk.late_risk(orders)
