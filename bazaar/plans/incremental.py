"""Incremental fact refresh and run retention.

An incremental refresh rebuilds only the fact months that are new since the latest ledger
row, plus months named as touched.  Every step can be repeated: the months to rebuild are
derived from the ledger, which is appended only at the end, and each month is replaced
whole, so a job stopped anywhere and run again reaches the same tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from bazaar.functions.dates import month_label, utc_date
from bazaar.operators.cleaning import split_by_keys
from bazaar.operators.fact import FACT_COLUMNS, PARTITION_COLUMNS
from bazaar.plans.inputs import FACT_SOURCES, fact_from, raw, without_repeats
from bazaar.plans.ledger import latest_state, record_run, retain_latest
from bazaar.sources.sinks import write_table

REBUILT_SCHEMA = StructType([StructField("partition", StringType(), True), StructField("rows", LongType(), True)])


def months_to_rebuild(present: DataFrame, ledger_state: DataFrame, touched: Sequence[str]) -> DataFrame:
    """Months in ``present`` (a ``partition`` column) missing from the latest ledger row,
    plus the ``touched`` months."""
    spark = present.sparkSession
    recorded = ledger_state.select(F.explode("processed_partitions").alias("partition"))
    new = present.join(recorded, "partition", "left_anti")
    named = spark.createDataFrame([(m,) for m in touched], "partition string")
    return new.unionByName(named).distinct()


def _label_parts(label: str) -> tuple[int, int]:
    year, month = label.split("-")
    return int(year), int(month)


def purchased_in(months: Sequence[str]) -> Column:
    """Whether an order was bought in one of the UTC months, as time bounds that reach the scan."""

    def within(label: str) -> Column:
        year, month = _label_parts(label)
        start = datetime(year, month, 1, tzinfo=timezone.utc)
        end = datetime(year + month // 12, month % 12 + 1, 1, tzinfo=timezone.utc)
        bought = F.col("order_purchase_timestamp")
        return (bought >= F.lit(start)) & (bought < F.lit(end))

    return reduce(lambda a, b: a | b, map(within, months))


def fact_for_months(
    tables: dict[str, DataFrame], months: Sequence[str], run_time: datetime, repeats: bool = False
) -> DataFrame:
    """The order fact of just the orders purchased in ``months``.

    Children and buyers are cut to those orders before they are shuffled, so the work follows
    the size of the rebuilt months, not of the whole history.  ``repeats`` says that the
    tables are as delivered: exact repeated rows are then dropped after the cut.
    """
    orders = tables["shop_orders"].filter(purchased_in(months))
    keys = dict.fromkeys(("order_items", "order_payments", "order_reviews"), "order_id") | {"shop_customers": "customer_id"}
    cut = {name: split_by_keys(tables[name], orders, key)[0] for name, key in keys.items()} | {"shop_orders": orders}
    return fact_from(without_repeats(cut) if repeats else cut, run_time)


def incremental_refresh(
    spark: SparkSession,
    source_root: str,
    warehouse: str,
    touched: Sequence[str] = (),
    run_time: datetime | None = None,
) -> DataFrame:
    """Replace the new and touched months of ``{warehouse}/gold/fact_orders``.

    Returns one row per rebuilt month with the rows it now holds (0 removes the month).
    The ledger row, listing all months now present, is appended last.
    """
    for m in touched:
        _label_parts(m)
    when = run_time or datetime.now().astimezone()
    fact_path = f"{warehouse}/gold/fact_orders"
    ledger = f"{warehouse}/ledger"
    tables = raw(spark, source_root, FACT_SOURCES)
    ts = "order_purchase_timestamp"
    present = (
        tables["shop_orders"]
        .select(month_label(F.year(utc_date(ts)), F.month(utc_date(ts))).alias("partition"))
        .filter(F.col("partition").isNotNull())
        .distinct()
    )
    rebuild = months_to_rebuild(present, latest_state(spark, ledger), touched)
    # one row per calendar month: a small list that plans the writes
    labels = sorted(r.partition for r in rebuild.collect())
    counts: dict[str, int] = {}
    if labels:
        staged = f"{warehouse}/staging/incremental-{uuid.uuid4().hex[:8]}"
        write_table(fact_for_months(tables, labels, when, repeats=True).select(*FACT_COLUMNS), staged, PARTITION_COLUMNS)
        written = spark.read.parquet(staged)
        label = month_label("purchase_year", "purchase_month")
        per_month = written.groupBy(label.alias("partition")).agg(F.count(F.lit(1)).alias("rows"))
        counts = {r.partition: r.rows for r in per_month.collect() if r.partition is not None}
        if counts:
            write_table(written.select(*FACT_COLUMNS), fact_path, PARTITION_COLUMNS, dynamic=True)
        emptied = [m for m in labels if m not in counts]
        if emptied:
            clear_months(spark, fact_path, [_label_parts(m) for m in emptied])
    record_run(spark.read.parquet(fact_path), ledger, when)
    return spark.createDataFrame([(m, int(counts.get(m, 0))) for m in labels], REBUILT_SCHEMA)


def clear_months(spark: SparkSession, path: str, months: Sequence[tuple[int | None, int | None]]) -> None:
    """Overwrite months of a table with nothing, through a catalog table.

    A dynamic overwrite only replaces months that still have rows.
    """
    database = "cleared_" + uuid.uuid4().hex[:10]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.catalog.createTable(f"{database}.months", path=path, source="parquet")
    spark.catalog.recoverPartitions(f"{database}.months")
    spark.createDataFrame([], spark.read.parquet(path).drop(*PARTITION_COLUMNS).schema).createOrReplaceTempView("_no_rows")
    for parts in months:
        named = ", ".join(f"{c}={'NULL' if p is None else p}" for c, p in zip(PARTITION_COLUMNS, parts))
        spark.sql(f"INSERT OVERWRITE TABLE `{database}`.`months` PARTITION ({named}) SELECT * FROM _no_rows")
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`months`")
    spark.sql(f"DROP DATABASE IF EXISTS `{database}`")


def retain_runs(spark: SparkSession, stamped: DataFrame, out: str, keep: int = 20) -> DataFrame:
    """Write the rows of the newest ``keep`` runs and the rest apart; one row per run."""
    runs, retained, expired = retain_latest(stamped, "run_id", "run_time", keep)
    write_table(retained, f"{out}/retained")
    write_table(expired, f"{out}/expired")
    return runs
