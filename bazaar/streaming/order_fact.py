"""A continuously maintained order fact over arriving order, line, payment and review files.

The four sources are read as one stream of tagged rows (each source's columns under a
``{table}__`` prefix).  Exact repeated rows are dropped by streaming de-duplication, and
the per-order rollups (sums, counts, small per-order sets, the order rows themselves) are
kept in Spark's state store by a streaming aggregation on ``order_id``.  Each micro-batch
therefore only touches the orders whose rollups it changed: it turns their rollups into
fact rows, joins the buyer records (a dimension read as it stands at that batch) and
writes them to a changelog.  The current fact holds, per order, the rows of the latest
batch that changed it.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.money import cents
from bazaar.operators.cleaning import drop_exact_duplicates, row_digest
from bazaar.operators.fact import FACT_COLUMNS, fact_rows
from bazaar.sources.schemas import SOURCE_SCHEMAS
from bazaar.streaming.feeds import file_stream

STREAMED = ("shop_orders", "order_items", "order_payments", "order_reviews")


def tagged_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The four fact sources as one stream: a table tag, a digest of the row, ``order_id`` and each
    source's columns under a ``{table}__`` prefix (NULL for the other tables' rows)."""

    def tagged(t: str) -> DataFrame:
        rows = file_stream(spark, folder, t, files_per_batch)
        columns = [F.col(c).alias(f"{t}__{c}") for c in SOURCE_SCHEMAS[t].fieldNames()]
        return rows.select(F.lit(t).alias("_table"), row_digest(rows, rows.columns).alias("_row"), "order_id", *columns)

    parts = [tagged(t) for t in STREAMED]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _of(table: str, value: Column) -> Column:
    return F.when(F.col("_table") == table, value)


def order_rollup_stream(tagged: DataFrame) -> DataFrame:
    """Per order id, the running rollups of everything received, exact repeats once.

    Repeats are told by their digests, so the state store keeps 32 bytes per distinct row.
    """
    once = tagged.dropDuplicates(["_table", "_row"])
    o = "shop_orders"
    order_row = F.struct(*[F.col(f"{o}__{c}").alias(c) for c in SOURCE_SCHEMAS[o].fieldNames()])
    i, p, r = "order_items", "order_payments", "order_reviews"
    return once.groupBy("order_id").agg(
        F.collect_set(_of(o, order_row)).alias("_orders"),
        F.count(_of(i, F.lit(1))).alias("_item_rows"),
        F.sum(_of(i, cents(f"{i}__price"))).alias("item_cents"),
        F.sum(_of(i, cents(f"{i}__freight_value"))).alias("freight_cents"),
        F.collect_set(_of(i, F.col(f"{i}__product_id"))).alias("_products"),
        F.collect_set(_of(i, F.col(f"{i}__seller_id"))).alias("_sellers"),
        F.count(_of(p, F.lit(1))).alias("_payment_rows"),
        F.sum(_of(p, cents(f"{p}__payment_value"))).alias("payment_cents"),
        F.max(_of(p, F.col(f"{p}__payment_installments"))).alias("max_installments"),
        F.collect_set(_of(p, F.col(f"{p}__payment_type"))).alias("_types"),
        F.count(_of(r, F.lit(1))).alias("_review_rows"),
        F.sum(_of(r, F.col(f"{r}__review_score").cast("long"))).alias("_score_sum"),
        F.count(_of(r, F.col(f"{r}__review_score"))).alias("_score_n"),
    )


def fact_from_state(rollups: DataFrame, customers: DataFrame, run_time: datetime) -> DataFrame:
    """Fact rows of the orders in a batch of updated rollups."""
    named = F.col("order_id").isNotNull()  # rows without an order id belong to no order
    children = {
        "item_cents": F.col("item_cents"),
        "freight_cents": F.col("freight_cents"),
        "item_count": F.col("_item_rows"),
        "distinct_products": F.size("_products").cast("long"),
        "seller_count": F.size("_sellers").cast("long"),
        "payment_cents": F.col("payment_cents"),
        "max_installments": F.col("max_installments"),
        "payment_types": F.when(F.col("_payment_rows") > 0, F.concat_ws(",", F.sort_array("_types"))),
        "review_score": F.try_divide(F.col("_score_sum").cast("double"), F.col("_score_n")),
    }
    orders = rollups.select(F.explode("_orders").alias("o"), *[F.when(named, c).alias(n) for n, c in children.items()])
    return fact_rows(orders.select("o.*", *children), customers, run_time).select(*FACT_COLUMNS)


def fact_batch_writer(warehouse: str, customers: DataFrame, run_time: datetime):
    """The ``foreachBatch`` function: fact rows of the changed orders into the changelog."""

    def write(batch: DataFrame, batch_id: int) -> None:
        fact = fact_from_state(batch, customers, run_time)
        fact.write.mode("overwrite").parquet(f"{warehouse}/fact_log/batch_id={batch_id}")

    return write


def maintain_order_fact(
    spark: SparkSession,
    folder: str,
    warehouse: str,
    checkpoint: str,
    customers: DataFrame,
    run_time: datetime,
    files_per_batch: int | None = None,
) -> None:
    """Process every available file of the four sources into the fact changelog."""
    q = (
        order_rollup_stream(tagged_stream(spark, folder, files_per_batch))
        .writeStream.outputMode("update")
        .foreachBatch(fact_batch_writer(warehouse, drop_exact_duplicates(customers), run_time))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def current_fact(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per order, the fact rows of the latest batch that changed it."""
    log = spark.read.parquet(f"{warehouse}/fact_log")
    newest = log.groupBy("order_id").agg(F.max("batch_id").alias("batch_id"))
    return log.join(newest, ["order_id", "batch_id"], "left_semi").select(*FACT_COLUMNS)
