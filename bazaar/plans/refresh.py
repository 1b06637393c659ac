"""Lakehouse rebuilds: raw sources to bronze, silver, a gated gold layer and the run ledger.

Layout under a warehouse folder::

    bronze/<table>        every source row, names normalised, ``_ingested_at`` stamped
    silver/<table>        bronze without exact repeated rows (stamps ignored); orders are
                          partitioned by purchase month, so that a merge rewrites few of them
    staging/<run>/fact_orders   the fact of a run, checked before publication
    reports/<run>         the quality report of a run (JSON)
    gold/fact_orders      partitioned by purchase_year, purchase_month
    gold/daily_sales_kpis, gold/seller_performance, gold/customer_rfm
    ledger                one appended row per successful run

A failed gate leaves gold and ledger as they were; the ledger row is written last, so it
marks a complete run.  Plain Parquet has no multi-table commit: a reader that looks at
gold while a run publishes can see some tables new and some old.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.dates import month_label, utc_date
from bazaar.functions.ids import with_packed_ids, with_plain_ids
from bazaar.operators import marts
from bazaar.operators.cleaning import distinct_stored
from bazaar.operators.fact import FACT_COLUMNS, PARTITION_COLUMNS, lite_fact
from bazaar.operators.quality import (
    REPORT_SCHEMA,
    QualityGateError,
    failed_checks,
    quality_checks,
    quality_report,
)
from bazaar.plans.inputs import DEFAULT_RUN_TIME, fact_from
from bazaar.plans.ledger import latest_state, record_run
from bazaar.sources.load import load_sources, stamp
from bazaar.sources.schemas import BATCH_SOURCES, LITE_SOURCES
from bazaar.sources.sinks import read_json, write_json, write_table

#: Writes a table as :func:`write_table` does; a caller may record what is written.
Writer = Callable[..., None]

#: Tables with rows of an order, besides the orders themselves.
CHILDREN = ("order_items", "order_payments", "order_reviews")

GOLD_TABLES = ("fact_orders", "daily_sales_kpis", "seller_performance", "customer_rfm")


def run_together(*jobs: Callable[[], None], threads: int = 8) -> None:
    """Run independent Spark writes as concurrent jobs of one application.

    Small tables each leave most executors idle; submitting their writes together keeps
    the cluster busy.  The first failure is raised after all jobs finish.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(jobs)))) as pool:
        futures = [pool.submit(job) for job in jobs]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]


def _run_tag(run_time: datetime) -> str:
    return run_time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def write_bronze(
    spark: SparkSession,
    source_root: str,
    warehouse: str,
    run_time: datetime,
    names: Sequence[str] = BATCH_SOURCES,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Load every source (failing before any write if one is missing) and write bronze."""
    return store_bronze(load_sources(spark, source_root, names, fmt), warehouse, run_time)


def store_bronze(
    tables: Mapping[str, DataFrame], warehouse: str, run_time: datetime, write: Writer = write_table
) -> dict[str, DataFrame]:
    """Write loaded source tables as bronze."""
    run_together(
        *[
            (lambda n=name, d=df: write(stamp(d, "_ingested_at", run_time), f"{warehouse}/bronze/{n}", ()))
            for name, df in tables.items()
        ]
    )
    return {n: df.sparkSession.read.parquet(f"{warehouse}/bronze/{n}") for n, df in tables.items()}


def write_silver(
    spark: SparkSession, warehouse: str, names: Iterable[str], write: Writer = write_table
) -> dict[str, DataFrame]:
    """Silver: one copy of each distinct bronze row, ignoring the ingest stamp."""
    names = list(names)

    def one(name: str) -> None:
        distinct = distinct_stored(spark.read.parquet(f"{warehouse}/bronze/{name}")).drop("_ingested_at")
        by_month = name == "shop_orders"
        rows = with_purchase_month(distinct) if by_month else distinct
        write(rows, f"{warehouse}/silver/{name}", PARTITION_COLUMNS if by_month else (), gather=False)

    run_together(*[(lambda n=name: one(n)) for name in names])
    return {n: read_silver(spark, warehouse, n) for n in names}


def with_purchase_month(orders: DataFrame) -> DataFrame:
    """Orders with the UTC year and month of their purchase, by which they are stored."""
    bought = utc_date("order_purchase_timestamp")
    return orders.withColumns(dict(zip(PARTITION_COLUMNS, (F.year(bought), F.month(bought)))))


def read_silver(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A silver table with the columns of its source."""
    return spark.read.parquet(f"{warehouse}/silver/{name}").drop(*PARTITION_COLUMNS)


def by_order(silver: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Silver tables with packed ids and the rows of an order together, so that its sums and joins share one shuffle."""
    packed = {n: with_packed_ids(df) for n, df in silver.items()}
    return {n: df.repartition("order_id") if n in CHILDREN else df for n, df in packed.items()}


def stored_fact(silver: Mapping[str, DataFrame], run_time: datetime) -> DataFrame:
    """The order fact over stored silver tables."""
    return with_plain_ids(fact_from(by_order(silver), run_time)).select(*FACT_COLUMNS)


def gold_marts(fact: DataFrame, silver: Mapping[str, DataFrame], checked: bool = False) -> dict[str, DataFrame]:
    """The three marts over an order fact and silver sources; a ``checked`` fact has no order twice."""
    silver, fact = by_order(silver), with_packed_ids(fact)
    found = {
        "daily_sales_kpis": marts.daily_kpis(fact),
        "seller_performance": marts.seller_performance(silver["order_items"], silver["sellers"], silver["order_reviews"]),
        "customer_rfm": marts.customer_rfm(fact, recent_is_best=False, unique_orders=checked),
    }
    return {name: with_plain_ids(df) for name, df in found.items()}


def write_gold(tables: Mapping[str, DataFrame], path: Callable[[str], str], write: Writer = write_table) -> None:
    """Write gold tables, each to ``path(name)``; the fact, a stored table, is partitioned by purchase month."""
    run_together(
        *[
            (lambda n=name, d=df: write(d, path(n), PARTITION_COLUMNS if n == "fact_orders" else (), gather=False))
            for name, df in tables.items()
        ]
    )


def checked_gold(
    tables: Mapping[str, DataFrame], warehouse: str, run_time: datetime, write: Writer = write_table, fact_path: str | None = None
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Bronze and silver of the source tables, and the four gold tables, not yet published.

    The fact is staged and checked; returns the gold tables and the saved report.  With
    ``fact_path``, a place that no reader looks at yet, it is written there by purchase month
    and needs no further copy.  Raises :class:`QualityGateError` when a check fails.
    """
    tag = _run_tag(run_time)
    spark = tables["shop_orders"].sparkSession
    store_bronze(tables, warehouse, run_time, write)
    silver = write_silver(spark, warehouse, tables, write)
    staged_path = fact_path or f"{warehouse}/staging/{tag}/fact_orders"
    write_table(stored_fact(silver, run_time), staged_path, PARTITION_COLUMNS if fact_path else (), gather=False)
    staged = spark.read.parquet(staged_path).select(*FACT_COLUMNS)
    report = save_checks(silver["shop_orders"], staged, f"{warehouse}/reports/{tag}", run_time)
    return {"fact_orders": staged, **gold_marts(staged, silver, checked=True)}, report


def save_checks(orders: DataFrame, fact: DataFrame, path: str, run_time: datetime) -> DataFrame:
    """Check a fact against its orders, save the report, and raise if a check failed."""
    write_json(quality_report(quality_checks(orders, with_packed_ids(fact)), run_time), path)
    report = read_json(fact.sparkSession, path, REPORT_SCHEMA)
    failed = failed_checks(report)
    if failed:
        raise QualityGateError(failed)
    return report


def full_refresh(
    spark: SparkSession,
    source_root: str,
    warehouse: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    fmt: str = "parquet",
) -> DataFrame:
    """Weekly full rebuild; returns the five check rows that gated the run.

    Raises :class:`MissingSourceError` before writing anything when a source is missing,
    and :class:`QualityGateError` after saving the report when a check fails.
    """
    return refresh_from(load_sources(spark, source_root, BATCH_SOURCES, fmt), warehouse, run_time)


def refresh_from(
    tables: Mapping[str, DataFrame], warehouse: str, run_time: datetime = DEFAULT_RUN_TIME, write: Writer = write_table
) -> DataFrame:
    """The full rebuild from source tables that are loaded already."""
    gold, report = checked_gold(tables, warehouse, run_time, write)
    write_gold(gold, lambda name: f"{warehouse}/gold/{name}", write)
    record_run(report.sparkSession.read.parquet(f"{warehouse}/gold/fact_orders"), f"{warehouse}/ledger", run_time)
    return report.select(F.inline("checks"))


def lite_refresh(
    spark: SparkSession,
    source_root: str,
    warehouse: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    fmt: str = "parquet",
) -> DataFrame:
    """Cloud variant: five sources, no dedup, gate or ledger; returns the lite daily KPIs."""
    bronze = write_bronze(spark, source_root, warehouse, run_time, LITE_SOURCES, fmt)
    b = {n: df.drop("_ingested_at") for n, df in bronze.items()}
    fact = lite_fact(
        b["shop_orders"], b["shop_customers"], b["order_items"], b["order_payments"], b["order_reviews"], run_time
    )
    write_table(fact, f"{warehouse}/gold/fact_orders", PARTITION_COLUMNS)
    published = spark.read.parquet(f"{warehouse}/gold/fact_orders")
    write_table(marts.lite_daily_kpis(published), f"{warehouse}/gold/daily_sales_kpis")
    return spark.read.parquet(f"{warehouse}/gold/daily_sales_kpis")


def publish_months(fact: DataFrame, path: str, months: DataFrame) -> None:
    """Replace only the given months of a partitioned fact (dynamic overwrite)."""
    label = month_label("purchase_year", "purchase_month")
    rows = fact.withColumn("_label", label).join(F.broadcast(months.select(F.col("partition").alias("_label"))), "_label", "left_semi")
    write_table(rows.drop("_label"), path, PARTITION_COLUMNS, dynamic=True)


def partition_counts(fact: DataFrame) -> DataFrame:
    """Rows per (purchase_year, purchase_month) partition."""
    return fact.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))


def partition_reconciliation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Months of the published fact against the months of the latest ledger row."""
    fact = spark.read.parquet(f"{warehouse}/gold/fact_orders")
    label = month_label("purchase_year", "purchase_month")
    in_fact = fact.groupBy(label.alias("partition")).agg(F.count(F.lit(1)).alias("fact_rows"))
    state = latest_state(spark, f"{warehouse}/ledger")
    recorded = state.select(F.explode("processed_partitions").alias("partition")).distinct().withColumn("_rec", F.lit(True))
    both = in_fact.join(recorded, "partition", "full_outer")
    in_ledger = F.coalesce(F.col("_rec"), F.lit(False)) & F.col("partition").isNotNull()
    has_rows = F.col("fact_rows").isNotNull()
    return both.select(
        "partition",
        F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
        in_ledger.alias("in_ledger"),
        F.when(has_rows & in_ledger, "ok").when(has_rows, "unrecorded").otherwise("missing").alias("status"),
    )

