"""Run history as an append-only ledger table, and retention of run-stamped tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampType

from bazaar.functions.dates import month_label
from bazaar.sources.sinks import append_table, table_exists

LEDGER_SCHEMA = StructType(
    [
        StructField("last_successful_run", TimestampType(), True),
        StructField("processed_partitions", ArrayType(StringType(), True), True),
    ]
)


def partition_labels(fact: DataFrame) -> DataFrame:
    """Distinct non-NULL purchase months of a fact as ``YYYY-MM`` (one row per month)."""
    label = month_label("purchase_year", "purchase_month")
    return fact.select(label.alias("partition")).filter(F.col("partition").isNotNull()).distinct()


def ledger_row(fact: DataFrame, run_time: datetime) -> DataFrame:
    """The ledger row of a run: its time and its sorted distinct months."""
    labels = partition_labels(fact)
    return labels.agg(
        F.lit(run_time).cast("timestamp").alias("last_successful_run"),
        F.sort_array(F.collect_list("partition")).alias("processed_partitions"),
    )


def record_run(fact: DataFrame, ledger: str, run_time: datetime) -> None:
    """Append the run's ledger row; write it last so it marks a complete run."""
    append_table(ledger_row(fact, run_time), ledger)


def latest_state(spark: SparkSession, ledger: str) -> DataFrame:
    """The latest run time and its months; NULL time and no months without a ledger."""
    if not table_exists(spark, ledger):
        return spark.createDataFrame([(None, [])], LEDGER_SCHEMA)
    rows = spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    return rows.agg(
        F.max("last_successful_run").alias("last_successful_run"),
        F.coalesce(
            F.max_by("processed_partitions", "last_successful_run"),
            F.array().cast(ArrayType(StringType())),
        ).alias("processed_partitions"),
    )


def retain_latest(
    df: DataFrame, run_col: str = "run_id", time_col: str = "run_time", keep: int = 20
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split a run-stamped table into the rows of the newest ``keep`` runs and the rest.

    A run is a distinct ``run_col`` with its latest ``time_col``; runs are ordered by time,
    ties by id descending.  Returns ``(runs, retained, expired)`` where ``runs`` has one
    row per run with a ``kept`` flag.  Ranking runs over a table of runs (one row each)
    keeps the window small; rows are split by semi and anti joins on the kept run ids.
    """
    runs = df.groupBy(run_col).agg(F.max(time_col).alias(time_col))
    order = Window.orderBy(F.col(time_col).desc_nulls_last(), F.col(run_col).desc())
    ranked = runs.withColumn("kept", F.row_number().over(order) <= keep)
    kept_ids = ranked.filter("kept").select(run_col)
    retained = df.join(F.broadcast(kept_ids.limit(keep)), run_col, "left_semi")
    expired = df.join(F.broadcast(kept_ids.limit(keep)), run_col, "left_anti")
    return ranked.select(run_col, time_col, "kept"), retained, expired
