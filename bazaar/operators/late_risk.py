"""How likely an order is to arrive late, from what is known when it is bought.

A logistic regression over the days until the estimated delivery, the order's size and money,
and how often its seller, its route and its product category were late before.  These
histories come from finished deliveries only; for an order that is itself one of them, they
leave its own outcome out.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days until the estimated delivery at which the risk may change its slope.
KNOTS = (8, 11, 14, 17, 21, 26, 32, 40)
#: What an order's late deliveries are compared by.
HISTORIES = ("seller_id", "route", "product_category_name")
#: Deliveries at the general late share that each history starts with.
PRIOR = 50

PLAIN = ("lines", "sellers", "same_state", "price", "freight", "weight", "paid", "instalments", "hour", "no_estimate")


def purchases(tables: dict[str, DataFrame], bought: DataFrame) -> DataFrame:
    """One row per order of ``bought`` with what was known at purchase.

    ``bought`` has ``order_id``, ``bought_at``, ``estimated``, ``customer_id`` and ``late``.
    Of an order's sellers and products, those of its first line stand for it.
    """
    products = tables["products"].select("product_id", "product_category_name", "product_weight_g")
    first = lambda c: F.min_by(c, F.struct("order_item_id", "product_id", "seller_id")).alias(c)
    lines = tables["order_items"].join(products, "product_id", "left").groupBy("order_id").agg(
        first("seller_id"), first("product_category_name"), F.count("*").alias("lines"), F.count_distinct("seller_id").alias("sellers"),
        F.log1p(F.sum("price")).alias("price"), F.log1p(F.sum("freight_value")).alias("freight"), F.log1p(F.sum("product_weight_g")).alias("weight"),
    )
    paid = tables["order_payments"].groupBy("order_id").agg(F.log1p(F.sum("payment_value")).alias("paid"), F.max("payment_installments").alias("instalments"))
    buyers = tables["shop_customers"].groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    sellers = tables["sellers"].groupBy("seller_id").agg(F.min("seller_state").alias("seller_state"))
    orders = bought.join(lines, "order_id", "left").join(paid, "order_id", "left")
    orders = orders.join(buyers, "customer_id", "left").join(sellers, "seller_id", "left")
    days = (F.unix_micros("estimated") - F.unix_micros("bought_at")) / 86_400_000_000
    return orders.select(
        "order_id", "late", "seller_id", "product_category_name", *PLAIN[:2], *PLAIN[3:8],
        F.concat_ws(">", "seller_state", "customer_state").alias("route"),
        (F.col("seller_state") == F.col("customer_state")).cast("int").alias("same_state"),
        F.pmod(F.floor(F.unix_micros("bought_at") / 3_600_000_000), F.lit(24)).alias("hour"),
        F.col("estimated").isNull().cast("int").alias("no_estimate"),
        *(F.least(F.coalesce(days, F.lit(21.0)), F.lit(float(k))).alias(f"days_{k}") for k in (*KNOTS, 90)),
    )


def _with_history(orders: DataFrame, by: str) -> DataFrame:
    """Adds the log odds of late deliveries among finished ones of the same ``by``, but for the own."""
    past = orders.where(F.col("late").isNotNull() & F.col(by).isNotNull()).groupBy(by).agg(F.sum("late").alias("_late"), F.count("late").alias("_n"))
    own = F.when(F.col(by).isNotNull(), F.col("late"))
    late = F.coalesce(F.col("_late") - F.coalesce(own, F.lit(0)), F.lit(0)) + PRIOR * F.col("_share")
    n = F.coalesce(F.col("_n") - F.when(own.isNotNull(), 1).otherwise(0), F.lit(0)) + PRIOR
    return orders.join(past, by, "left").withColumn(f"{by}_odds", F.log(late / (n - late))).drop("_late", "_n")


def late_risk(orders: DataFrame) -> DataFrame:
    """The risk of each order whose ``late`` is NULL, learned from those where it is 0 or 1.

    ``orders`` comes from :func:`purchases`.  Where all or none of the finished deliveries were
    late, every risk is their share with one late and one punctual delivery added.
    """
    seen = orders.agg(F.coalesce(F.sum("late"), F.lit(0)).alias("late"), F.count("late").alias("n")).first()
    share = (seen["late"] + 1) / (seen["n"] + 2)
    new = F.col("late").isNull()
    if seen["late"] in (0, seen["n"]):
        return orders.where(new).select("order_id", F.lit(share).alias("late_risk"))
    told = reduce(_with_history, HISTORIES, orders.withColumn("_share", F.lit(share)))
    columns = [*PLAIN, *(f"days_{k}" for k in (*KNOTS, 90)), *(f"{by}_odds" for by in HISTORIES)]
    told = told.select("order_id", "late", *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in columns))
    vectors = VectorAssembler(inputCols=columns, outputCol="known").transform(told).select("order_id", "late", "known")
    model = LogisticRegression(featuresCol="known", labelCol="late", regParam=1e-4, maxIter=60).fit(vectors.where(~new))
    return model.transform(vectors.where(new)).select("order_id", vector_to_array("probability")[1].alias("late_risk"))


def split_at(orders: DataFrame, start: datetime) -> DataFrame:
    """Orders bought from ``start`` on, to be judged, and those delivered before, to learn from.

    One row per order, as :func:`purchases` takes it.  ``late`` is 1 or 0 for finished
    deliveries with an estimate; of later orders, nothing that follows the purchase is read.
    """
    bought, estimated, arrived = (F.col(f"order_{c}") for c in ("purchase_timestamp", "estimated_delivery_date", "delivered_customer_date"))
    known = F.min(bought).alias("bought_at"), F.min(estimated).alias("estimated"), F.min("customer_id").alias("customer_id")
    new = orders.where(bought >= F.lit(start)).groupBy("order_id").agg(*known, F.lit(None).cast("int").alias("late"))
    done = orders.where((bought < F.lit(start)) & (arrived < F.lit(start)) & estimated.isNotNull())
    past = done.groupBy("order_id").agg(*known, F.max((arrived > estimated).cast("int")).alias("late"))
    return new.union(past.join(new.select("order_id"), "order_id", "left_anti"))
