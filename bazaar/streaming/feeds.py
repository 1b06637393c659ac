"""Structured Streaming jobs over arriving files of the status feed and the order tables.

Every job writes through ``foreachBatch`` into a *changelog* table: the rows a micro-batch
emits go to their own ``batch_id=N`` folder, overwritten if the batch is replayed after a
failure, so each batch lands exactly once.  The current table is the changelog reduced to
the latest row per key.  State lives in Spark's checkpointed state store, so a stopped job
restarts from its checkpoint without loss or double counting.

Everything here is native Spark: first receipts, latest statuses and order counts are
streaming aggregations whose results do not depend on arrival order or batching.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.dates import utc_date
from bazaar.sources.schemas import SOURCE_SCHEMAS


def file_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files of one raw table in ``folder``.

    Files named ``{table}.parquet`` or ``{table}-*.parquet``, and the part files in folders
    of these names, are picked up as they appear.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{table}{{.parquet,-*.parquet}}")


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def run_to_changelog(stream: DataFrame, sink: str, checkpoint: str, mode: str = "update") -> None:
    """Process everything available now into the changelog at ``sink``, however long it takes."""
    q = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(changelog_writer(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_changelog(spark: SparkSession, sink: str, schema) -> DataFrame:
    """All changelog rows with their ``batch_id``; empty with ``schema`` before any batch."""
    try:
        return spark.read.parquet(sink)
    except Exception as err:
        text = str(err)
        if "PATH_NOT_FOUND" in text or "UNABLE_TO_INFER_SCHEMA" in text or "Path does not exist" in text:
            return spark.createDataFrame([], schema.add("batch_id", "long"))
        raise


def latest_per_key(log: DataFrame, keys: Sequence[str], order: str = "batch_id") -> DataFrame:
    """The row of the highest ``order`` per key (NULL keys are keys too)."""
    values = [c for c in log.columns if c not in set(keys) | {order}]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(order)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def first_receipts_stream(feed: DataFrame) -> DataFrame:
    """Per change id, its earliest receipt so far, emitted only by the batch that brought it.

    A streaming aggregation keeps ``min`` over (received_at, changed_at, order_id, status)
    per change id in the state store, so the result does not depend on arrival order or
    batching.  Each row also carries the micro-batch time (``current_timestamp`` is fixed
    per batch and replayed identically after a restart); a change is emitted only when the
    batch that delivered its current earliest receipt is the batch being processed, so
    redeliveries and repeats add nothing.
    """
    # the batch time comes last, so that of equal receipts the one that came first is kept
    order = F.struct("received_at", "changed_at", "order_id", "order_status", "_batch_time")
    seen = feed.withColumn("_batch_time", F.current_timestamp())
    agg = seen.groupBy("change_id").agg(F.min(order).alias("_first"), F.max("_batch_time").alias("_now"))
    return agg.filter(F.col("_first._batch_time") == F.col("_now")).select(
        "change_id",
        F.col("_first.order_id").alias("order_id"),
        F.col("_first.order_status").alias("order_status"),
        F.col("_first.changed_at").alias("changed_at"),
        F.col("_first.received_at").alias("received_at"),
    )


DEDUP_SCHEMA = "change_id long, order_id string, order_status string, changed_at timestamp, received_at timestamp"


def current_first_receipts(log: DataFrame) -> DataFrame:
    """The change table: one row per change id with its earliest receipt in the log."""
    first = log.groupBy("change_id").agg(
        F.min(F.struct("received_at", "changed_at", "order_id", "order_status")).alias("f")
    )
    return first.select(
        "change_id",
        F.col("f.order_id").alias("order_id"),
        F.col("f.order_status").alias("order_status"),
        F.col("f.changed_at").alias("changed_at"),
        F.col("f.received_at").alias("received_at"),
    )


def hourly_counts(changes: DataFrame, allowance_hours: int = 72) -> DataFrame:
    """Hourly counts by event time and normalised status of changes received in time.

    A change counts in its window only when its earliest receipt came no later than the
    allowance after the window's end.
    """
    w = F.window("changed_at", "1 hour")
    dated = changes.withColumn("_w", w)
    on_time = dated.filter(F.col("received_at") <= F.col("_w.end") + F.expr(f"INTERVAL {allowance_hours} HOURS"))
    return (
        on_time.groupBy(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                        F.lower(F.trim("order_status")).alias("order_status"))
        .agg(F.count(F.lit(1)).alias("changes"))
    )


def latest_status_stream(feed: DataFrame) -> DataFrame:
    """Per order the winning change so far: latest ``changed_at``, ties the higher id."""
    w = F.max(F.struct("changed_at", "change_id", F.lower(F.trim("order_status")).alias("order_status")))
    return feed.groupBy("order_id").agg(w.alias("_w")).select(
        "order_id",
        F.col("_w.order_status").alias("order_status"),
        F.col("_w.changed_at").alias("changed_at"),
        F.col("_w.change_id").alias("change_id"),
    )


def order_day_counts_stream(orders: DataFrame) -> DataFrame:
    """Distinct orders per UTC purchase day and stored status."""
    dated = orders.select("order_id", utc_date("order_purchase_timestamp").alias("order_date"), "order_status")
    once = dated.dropDuplicates(["order_id", "order_date", "order_status"])
    return once.groupBy("order_date", "order_status").agg(F.count(F.lit(1)).alias("orders"))


__all__ = [
    "DEDUP_SCHEMA",
    "changelog_writer",
    "current_first_receipts",
    "first_receipts_stream",
    "hourly_counts",
    "file_stream",
    "latest_per_key",
    "latest_status_stream",
    "order_day_counts_stream",
    "read_changelog",
    "run_to_changelog",
]
