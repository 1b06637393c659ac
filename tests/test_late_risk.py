"""The risk of late delivery ranks orders well and reads nothing that follows a purchase."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bazaar.operators import late_risk as risk
from bazaar.plans.inputs import silver_tables
from bazaar.plans.predictions import RISK_SOURCES, RISK_START


def test_risk_ranks_orders_by_what_is_known_at_purchase(spark, sf001):
    tables = silver_tables(spark, sf001, RISK_SOURCES)
    orders, bought = tables["shop_orders"], F.col("order_purchase_timestamp")
    new = bought >= F.lit(RISK_START)
    later = ("order_status", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
    changed = orders.withColumns({c: F.when(~new, F.col(c)) for c in later})
    risks = lambda given: {r[0]: r[1] for r in risk.late_risk(risk.purchases(tables, risk.split_at(given, RISK_START))).collect()}
    found = risks(orders)
    assert found == pytest.approx(risks(changed), abs=1e-6)
    rows = orders.where(new).select("order_id", (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late")).collect()
    assert found.keys() == {r[0] for r in rows} and all(0 <= v <= 1 for v in found.values())
    late, punctual = ([found[r[0]] for r in rows if r[1] is flag] for flag in (True, False))
    wins = sum((a > b) + (a == b) / 2 for a in late for b in punctual)
    assert wins >= 0.8 * len(late) * len(punctual)
    assert abs(sum(late + punctual) / len(late + punctual) - len(late) / len(late + punctual)) <= 0.05


def test_without_late_deliveries_all_risks_are_the_share(spark):
    orders = spark.createDataFrame([("a", 0), ("b", 0), ("c", None)], "order_id string, late int")
    assert [tuple(r) for r in risk.late_risk(orders).collect()] == [("c", 0.25)]
