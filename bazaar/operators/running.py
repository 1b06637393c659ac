"""Per-key running totals that stay exact and distributed when one key is huge.

A window ``PARTITION BY key ORDER BY t`` sends every row of a key to one task, which
fails when a single key holds a large share of the data.  Here the rows are first summed
per (key, t), range-partitioned on (key, t) so a hot key is split across partitions by
time, and running totals are taken per (partition, key).  Only the keys that straddle a
partition boundary (at most two per partition) need an offset from earlier partitions;
those offsets form a table bounded by twice the partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import cut_lineage


def prior_total(df: DataFrame, key: str, order_col: str, value_col: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value_col`` (integral) over rows with the same ``key``
    and a strictly smaller ``order_col``; 0 without such rows or with a NULL key or order.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_point = (
        df.filter(F.col(key).isNotNull() & F.col(order_col).isNotNull())
        .groupBy(key, order_col)
        .agg(F.sum(F.col(value_col).cast("long")).alias("_v"))
    )
    ordered = per_point.repartitionByRange(parts, key, order_col).withColumn("_pid", F.spark_partition_id())
    # running total inside each range partition; a hot key is split across partitions,
    # so each window group holds at most one partition's rows
    inside = Window.partitionBy("_pid", key).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = cut_lineage(ordered.withColumn("_before", F.coalesce(F.sum("_v").over(inside), F.lit(0).cast("long"))))
    bounds = local.groupBy("_pid").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    edges = (
        local.join(F.broadcast(bounds), "_pid")
        .filter((F.col(key) == F.col("_first")) | (F.col(key) == F.col("_last")))
        .groupBy("_pid", key)
        .agg(F.sum("_v").alias("_tot"))
    )
    # at most two rows per partition
    w = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = edges.select("_pid", key, F.coalesce(F.sum("_tot").over(w), F.lit(0)).alias("_off"))
    totals = local.join(F.broadcast(offsets), ["_pid", key], "left").select(
        key, order_col, (F.col("_before") + F.coalesce("_off", F.lit(0))).alias(out)
    )
    # rows without a key never match; a salt from the row keeps them off a single NULL partition
    salted = df.withColumn(
        "_probe",
        F.coalesce(F.col(key), F.concat(F.lit("\u0000"), F.xxhash64(*df.columns).cast("string"))),
    )
    found = totals.withColumnRenamed(key, "_probe").withColumnRenamed(order_col, "_at")
    joined = salted.join(
        found, (salted["_probe"] == found["_probe"]) & (salted[order_col] == found["_at"]), "left"
    ).drop("_probe", "_at")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(0).cast("long")))
