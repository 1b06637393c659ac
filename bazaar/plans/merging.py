"""Merge a delivery of new and changed source rows into a warehouse that exists already.

Only what the delivery touches is written: rows are added to silver tables, orders are
replaced in the months that they fall in, and the same months of the order fact are rebuilt.
The marts, which are small, follow from the new fact.

What was touched is noted under ``{warehouse}/merges/<run>`` before anything changes, new
orders and fact months are staged there, and the ledger row comes last.  So a merge that was
stopped anywhere reaches the same tables when it runs again, and one that the ledger already
holds changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.cleaning import split_by_keys
from bazaar.operators.fact import FACT_COLUMNS, PARTITION_COLUMNS
from bazaar.plans.incremental import clear_months
from bazaar.plans.ledger import LEDGER_SCHEMA, record_run
from bazaar.plans.refresh import CHILDREN, gold_marts, read_silver, save_checks, stored_fact, with_purchase_month, write_gold
from bazaar.sources.schemas import BATCH_SOURCES
from bazaar.sources.sinks import append_table, table_exists, write_table

Month = tuple[int | None, int | None]


def _months(df: DataFrame) -> set[Month]:
    """The distinct purchase months of rows; one row per calendar month, so a small list."""
    return {tuple(r) for r in df.select(*PARTITION_COLUMNS).distinct().collect()}


def _in_months(months: set[Month]) -> Column:
    """Whether a row lies in one of the months, as a filter on the stored partitions."""
    year, month = map(F.col, PARTITION_COLUMNS)
    return reduce(lambda a, b: a | b, [year.eqNullSafe(y) & month.eqNullSafe(m) for y, m in months], F.lit(False))


def _replace_months(rows: DataFrame, path: str, staged: str, months: set[Month]) -> None:
    """Make ``rows`` the content of these months of a stored table, by way of a staged copy."""
    spark = rows.sparkSession
    if not table_exists(spark, f"{staged}/done"):
        write_table(rows, f"{staged}/rows", PARTITION_COLUMNS)
        write_table(spark.range(1), f"{staged}/done")
    new = spark.read.schema(rows.schema).parquet(f"{staged}/rows")
    write_table(new.select(rows.columns), path, PARTITION_COLUMNS, dynamic=True)
    emptied = (months - _months(new)) & _months(spark.read.parquet(path))
    if emptied:
        clear_months(spark, path, sorted(emptied, key=str))


def touched_orders(delivery: Mapping[str, DataFrame], orders: DataFrame) -> DataFrame:
    """The orders that a delivery has any row of, and the months in which ``orders`` has them.

    New buyer records touch the orders that name them.  ``known`` tells whether ``orders``
    had the order before; an order without a row there has no month.
    """
    named = [delivery[t].select("order_id") for t in ("shop_orders", *CHILDREN) if t in delivery]
    if "shop_customers" in delivery:
        named.append(orders.join(delivery["shop_customers"].select("customer_id").distinct(), "customer_id", "left_semi").select("order_id"))
    ids = reduce(DataFrame.union, named).distinct()
    known, _ = split_by_keys(orders.select("order_id", *PARTITION_COLUMNS), ids, "order_id")
    before = known.distinct().withColumn("known", F.lit(True))
    return ids.join(before, "order_id", "left").withColumn("known", F.coalesce("known", F.lit(False)))


def _add_rows(delivered: DataFrame, warehouse: str, name: str) -> None:
    """Append the delivered rows that the silver table doesn't have, once each."""
    silver, key = read_silver(delivered.sparkSession, warehouse, name), delivered.columns[0]
    rows = delivered.select(silver.columns)
    alike = silver.join(rows.select(key).distinct(), key, "left_semi").select(silver.columns)
    append_table(rows.subtract(alike), f"{warehouse}/silver/{name}")


def merge_delivery(delivery: Mapping[str, DataFrame], warehouse: str, run_time: datetime) -> DataFrame:
    """Merges source rows into silver by key and brings fact and marts up to date.

    ``delivery`` holds source tables by name; any may be missing.  Its ``shop_orders`` rows
    replace all earlier ones of their ``order_id``; other rows are added if they are new.
    ``run_time`` names the merge and must not be that of an earlier run.

    Returns one row per purchase month of the touched orders: ``month_start``,
    ``new_orders`` and ``changed_orders``.
    """
    spark = next(iter(delivery.values())).sparkSession
    orders_path, fact_path = f"{warehouse}/silver/shop_orders", f"{warehouse}/gold/fact_orders"
    own = f"{warehouse}/merges/{run_time:%Y%m%dT%H%M%S}"
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{warehouse}/ledger")
    if not ledger.where(F.col("last_successful_run") == F.lit(run_time)).count():
        if not table_exists(spark, f"{own}/touched"):
            write_table(touched_orders(delivery, spark.read.parquet(orders_path)), f"{own}/touched")
        touched = spark.read.parquet(f"{own}/touched")
        old_months = _months(touched.where("known"))
        if "shop_orders" in delivery:
            _merge_orders(delivery["shop_orders"], orders_path, f"{own}/orders", old_months)
        for name in set(delivery) - {"shop_orders"}:
            _add_rows(delivery[name], warehouse, name)
        _rebuild_fact(spark, warehouse, f"{own}/fact", old_months | _months(_now(spark, orders_path, touched)), run_time)
        silver = {name: read_silver(spark, warehouse, name) for name in BATCH_SOURCES}
        fact = spark.read.parquet(fact_path).select(*FACT_COLUMNS)
        write_gold(gold_marts(fact, silver), lambda name: f"{warehouse}/gold/{name}")
        record_run(fact, f"{warehouse}/ledger", run_time)
    merged = _now(spark, orders_path, spark.read.parquet(f"{own}/touched"))
    count = lambda known: F.count_distinct(F.when(F.col("known") == known, F.col("order_id")))
    months = merged.groupBy(*PARTITION_COLUMNS).agg(count(False).alias("new_orders"), count(True).alias("changed_orders"))
    return months.select(F.make_date(*PARTITION_COLUMNS, F.lit(1)).alias("month_start"), "new_orders", "changed_orders")


def _now(spark: SparkSession, orders_path: str, touched: DataFrame) -> DataFrame:
    """The touched orders with the months that they have now."""
    orders = spark.read.parquet(orders_path).select("order_id", *PARTITION_COLUMNS)
    return orders.join(touched.select("order_id", "known").distinct(), "order_id")


def _merge_orders(delivered: DataFrame, path: str, staged: str, old_months: set[Month]) -> None:
    rows = with_purchase_month(delivered.distinct())
    months = old_months | _months(rows)
    stored = delivered.sparkSession.read.parquet(path)
    kept = stored.where(_in_months(months)).join(rows.select("order_id").distinct(), "order_id", "left_anti")
    _replace_months(kept.select(stored.columns).unionByName(rows.select(stored.columns)), path, staged, months)


def _rebuild_fact(spark: SparkSession, warehouse: str, staged: str, months: set[Month], run_time: datetime) -> None:
    """Rebuild these months of the fact from silver, after a check of the whole new fact."""
    path = f"{warehouse}/gold/fact_orders"
    orders = spark.read.parquet(f"{warehouse}/silver/shop_orders")
    in_months = orders.where(_in_months(months)).drop(*PARTITION_COLUMNS)
    children = {name: split_by_keys(read_silver(spark, warehouse, name), in_months, "order_id")[0] for name in CHILDREN}
    customers, _ = split_by_keys(read_silver(spark, warehouse, "shop_customers"), in_months, "customer_id")
    fact = stored_fact({**children, "shop_orders": in_months, "shop_customers": customers}, run_time)
    write_table(fact, f"{staged}-checked", PARTITION_COLUMNS)
    new = spark.read.parquet(f"{staged}-checked").select(*FACT_COLUMNS)
    others = spark.read.parquet(path).where(~_in_months(months)).select(*FACT_COLUMNS)
    save_checks(orders, new.unionByName(others), f"{staged}-report", run_time)
    _replace_months(new, path, staged, months)
