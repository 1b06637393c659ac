"""Packed ids stay apart, come back as they were, and are what a rebuild shuffles."""

from __future__ import annotations

from pyspark.sql import functions as F

from bazaar.functions.ids import packed_id, with_packed_ids, with_plain_ids
from bazaar.plans.inputs import DEFAULT_RUN_TIME, FACT_SOURCES, raw
from bazaar.plans.refresh import gold_marts, stored_fact
from tests.test_plans import plan_of

HEX = "00ff" * 8
IDS = [HEX, HEX.upper(), HEX[:-1] + "\n", HEX + "0", "é" * 8, "é" * 8 + "\x00", "a" * 15, "a" * 16, "a" * 17, "", "o1", None]


def test_packed_ids_stay_apart_and_come_back(spark):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(IDS)], "n int, order_id string")
    packed = with_packed_ids(df)
    assert packed.select("order_id").distinct().count() == len(IDS)
    assert [r.order_id for r in with_plain_ids(packed).orderBy("n").collect()] == IDS
    assert df.where(F.col("order_id") == HEX).select(F.octet_length(packed_id("order_id"))).first()[0] == 16


def test_a_rebuild_shuffles_packed_ids(spark, sf0001):
    p = plan_of(stored_fact(raw(spark, sf0001, FACT_SOURCES), DEFAULT_RUN_TIME))
    assert p.count("unhex(order_id") >= 4 and p.count("unhex(customer_id") >= 2


def test_customer_mart_of_mixed_ids_is_that_of_plain_ones(spark):
    """Ties are broken by the text of ids, whatever their packed form is."""
    people = [HEX, "0a", "0", "ff" * 16, "b" * 20, "zz"]
    rows = [(f"o{i}", p, "delivered", 5.0) for i, p in enumerate(people)]
    fact = spark.createDataFrame(rows, "order_id string, customer_unique_id string, order_status string, payment_value double")
    fact = fact.withColumns({c: F.lit(1.0) for c in ("freight_value", "item_revenue", "review_score")})
    fact = fact.withColumns({"order_purchase_timestamp": F.lit(DEFAULT_RUN_TIME), "delivered_on_time": F.lit(1), "delivery_days": F.lit(1)})
    silver = {
        "order_items": spark.createDataFrame([], "order_id string, seller_id string, price double, freight_value double"),
        "order_reviews": spark.createDataFrame([], "order_id string, review_score int"),
        "sellers": spark.createDataFrame([], "seller_id string, seller_city string, seller_state string"),
    }
    found = gold_marts(fact, silver, checked=True)["customer_rfm"].orderBy("customer_unique_id").collect()
    assert [(r.customer_unique_id, r.f_score, r.monetary_value) for r in found] == [
        (p, t, 5.0) for p, t in zip(sorted(people), (1, 1, 2, 3, 4, 5))
    ]
