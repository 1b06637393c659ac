"""Exact equal-count buckets (``ntile``) without a single-partition window.

``ntile(n) OVER (ORDER BY v)`` with no ``PARTITION BY`` moves every row into one task.
Here rows are range-partitioned on ``(value, id)``, sorted inside each partition and
numbered there; the per-partition row counts (one small row per partition) give each
partition's offset, so every row learns its global rank without leaving its partition.
Range boundaries are sampled, so the numbered rows are checkpointed before the offsets
are taken: a recomputation after a lost executor could otherwise draw other boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import cut_lineage


@dataclass(frozen=True)
class TileSpec:
    """One bucket column: ``out`` from ordering on ``value`` (ties by the id)."""

    out: str
    value: str
    ascending: bool = True


def _floor_div(a: Column, b: Column) -> Column:
    return ((a - a % b) / b).cast("long")


def tile_from_rank(rank: Column, total: Column, n: int) -> Column:
    """``ntile(n)`` bucket of a 1-based rank among ``total`` rows (larger buckets first)."""
    r = rank.cast("long")
    nn = F.lit(n).cast("long")
    q = _floor_div(total.cast("long"), nn)
    m = total.cast("long") % nn
    big = m * (q + 1)
    head = _floor_div(r - 1, q + 1) + 1
    tail = m + _floor_div(r - big - 1, F.when(q == 0, F.lit(1)).otherwise(q)) + 1
    return F.when(r <= big, head).otherwise(tail).cast("int")


def _order(spec: TileSpec, id_col: Column) -> list[Column]:
    v = F.col(spec.value)
    return [v.asc_nulls_first() if spec.ascending else v.desc_nulls_last(), id_col.asc()]


def add_tile(
    df: DataFrame, spec: TileSpec, id_col: str | Column, n: int = 5, partitions: int | None = None
) -> DataFrame:
    """Add ``spec.out``: the ``ntile(n)`` bucket of each row ordered by value, then id.

    An id given as an expression is computed anew on both sides of the shuffle, not moved.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_id = F.col(id_col) if isinstance(id_col, str) else id_col
    numbered = (
        df.repartitionByRange(parts, *_order(spec, by_id))
        .withColumn("_id", by_id)
        .sortWithinPartitions(*_order(spec, F.col("_id")))
        .drop("_id")
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    numbered = cut_lineage(
        numbered.withColumn("_seq", F.col("_seq") - F.shiftleft(F.col("_pid").cast("long"), 33))
    )
    # one row per partition: bounded by the partition count, never by the data
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(F.lit(1))).alias("_total"),
    )
    ranked = numbered.join(F.broadcast(offsets), "_pid")
    rank = F.col("_offset") + F.col("_seq") + 1
    return ranked.withColumn(spec.out, tile_from_rank(rank, F.col("_total"), n)).drop(
        "_pid", "_seq", "_offset", "_total"
    )


def add_tiles(
    df: DataFrame, specs: Sequence[TileSpec], id_col: str | Column, n: int = 5
) -> DataFrame:
    """Add several bucket columns; each is one range shuffle of the whole row."""
    for spec in specs:
        df = add_tile(df, spec, id_col, n)
    return df
