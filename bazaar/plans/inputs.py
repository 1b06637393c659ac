"""Loading the raw tables a job reads, in bronze (as stored) or silver (de-duplicated) form."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators.cleaning import drop_exact_duplicates
from bazaar.operators.fact import order_fact
from bazaar.sources.load import load_sources

# A fixed run time keeps audit stamps, and so whole tables, identical across reruns.
DEFAULT_RUN_TIME = datetime(2024, 1, 15, 0, 0, 0, tzinfo=timezone.utc)

FACT_SOURCES = ("shop_orders", "shop_customers", "order_items", "order_payments", "order_reviews")


def raw(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """The named raw tables with declared types, every stored row kept."""
    return load_sources(spark, root, list(names))


# The column each table is joined or grouped on first; de-duplicating on a partitioning by
# it lets the dedup, the per-order rollups and the joins share one shuffle.
CLUSTER_KEYS = {
    "shop_orders": ("order_id",),
    "order_items": ("order_id",),
    "order_payments": ("order_id",),
    "order_reviews": ("order_id",),
    "shop_customers": ("customer_id",),
}


# Long texts that no job on these tables reads.
LEFT_OUT = {"order_reviews": ("review_comment_title", "review_comment_message")}


def silver_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """The named raw tables without exact repeated rows, and without the texts of reviews."""
    return without_repeats(raw(spark, root, names))


def without_repeats(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Raw tables in the form of :func:`silver_tables`."""
    return {
        n: drop_exact_duplicates(df, cluster_by=CLUSTER_KEYS.get(n, ()), leave_out=LEFT_OUT.get(n, ()))
        for n, df in tables.items()
    }


def fact_from(tables: dict[str, DataFrame], run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The order fact from a dict holding the five fact sources."""
    return order_fact(
        tables["shop_orders"],
        tables["shop_customers"],
        tables["order_items"],
        tables["order_payments"],
        tables["order_reviews"],
        run_time,
    )


def silver_fact(spark: SparkSession, root: str, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The order fact over de-duplicated sources."""
    return fact_from(silver_tables(spark, root, FACT_SOURCES), run_time)
