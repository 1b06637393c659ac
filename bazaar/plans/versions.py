"""Gold tables in versions, which readers see change all at once and which can be restored.

Layout under a folder::

    <table>/version=<n>   a table as publication n wrote it
    current               one row for each switch: its number and the version it leads to

The last switch names the current version of all tables.  So a publication, or a return to an
earlier one, takes effect by appending a single row, whatever was written before; a job that
stops earlier leaves readers where they were, and its version is written anew by the next.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.money import cents_to_double, exact_money_sum
from bazaar.operators.marts import with_scalar
from bazaar.plans.inputs import DEFAULT_RUN_TIME
from bazaar.plans.ledger import record_run
from bazaar.plans.refresh import GOLD_TABLES, checked_gold, write_gold
from bazaar.sources.sinks import append_table, table_exists

SWITCH_SCHEMA = "switch long, version int"


def _switches(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{folder}/current"
    if not table_exists(spark, path):
        return spark.createDataFrame([], SWITCH_SCHEMA)
    return spark.read.schema(SWITCH_SCHEMA).parquet(path)


def current_version(spark: SparkSession, folder: str) -> int | None:
    """The version that readers get now; None before the first publication."""
    return _switches(spark, folder).agg(F.max_by("version", "switch")).first()[0]


def switch_to(spark: SparkSession, folder: str, version: int) -> None:
    """Make a published version the current one of all tables; nothing changes if it is."""
    last = _switches(spark, folder).agg(F.coalesce(F.max("switch"), F.lit(0)), F.max_by("version", "switch")).first()
    if last[1] != version:
        append_table(spark.createDataFrame([(last[0] + 1, version)], SWITCH_SCHEMA).coalesce(1), f"{folder}/current")


def restore(spark: SparkSession, folder: str, version: int) -> None:
    """Return all tables to a version that was current before; later ones stay readable."""
    if not _switches(spark, folder).where(F.col("version") == version).count():
        raise ValueError(f"version {version} was never published")
    switch_to(spark, folder, version)


def next_version(spark: SparkSession, folder: str) -> int:
    """The number of the next publication."""
    return 1 + (_switches(spark, folder).agg(F.max("version")).first()[0] or 0)


def write_version(spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]) -> int:
    """Write the tables as a new version that readers don't get yet; returns its number."""
    version = next_version(spark, folder)
    write_gold(tables, lambda name: f"{folder}/{name}/version={version}")
    return version


def publish_version(spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]) -> int:
    """Write the tables as a new version and make it the current one."""
    version = write_version(spark, folder, tables)
    switch_to(spark, folder, version)
    return version


def read_version(spark: SparkSession, folder: str, name: str, version: int | None = None) -> DataFrame:
    """A table as one version has it, by default the current one."""
    return spark.read.parquet(f"{folder}/{name}/version={version or current_version(spark, folder)}")


def register_versions(spark: SparkSession, folder: str, database: str) -> None:
    """Name the tables for SQL: views that follow the current version whenever they are read."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    current = f"SELECT max_by(version, switch) FROM parquet.`{folder}/current`"
    for name in GOLD_TABLES:
        columns = ", ".join(f"`{c}`" for c in read_version(spark, folder, name).columns)
        spark.sql(
            f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS "
            f"SELECT {columns} FROM parquet.`{folder}/{name}` WHERE version = ({current})"
        )


def refresh_version(tables: Mapping[str, DataFrame], warehouse: str, run_time: datetime = DEFAULT_RUN_TIME) -> int:
    """The full rebuild of gold as a new version under ``{warehouse}/versions``; returns its number.

    The fact is written to its version at once and checked there, as no reader gets it yet.
    """
    spark, folder = tables["shop_orders"].sparkSession, f"{warehouse}/versions"
    version = next_version(spark, folder)
    path = lambda name: f"{folder}/{name}/version={version}"
    gold, _ = checked_gold(tables, warehouse, run_time, fact_path=path("fact_orders"))
    write_gold({name: df for name, df in gold.items() if name != "fact_orders"}, path)
    switch_to(spark, folder, version)
    record_run(read_version(spark, folder, "fact_orders", version), f"{warehouse}/ledger", run_time)
    return version


def version_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per published version: rows and revenue of its order fact, and whether readers get it now."""
    facts = spark.read.parquet(f"{folder}/fact_orders")
    published = _switches(spark, folder).groupBy("version").agg(F.max("switch").alias("switch"))
    latest = published.agg(F.max_by("version", "switch").alias("current"))
    totals = facts.groupBy("version").agg(F.count("*").alias("fact_rows"), cents_to_double(exact_money_sum("payment_value")).alias("revenue"))
    joined = with_scalar(published.select("version").join(totals, "version", "left"), latest)
    return joined.select("version", F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"), "revenue", (F.col("version") == F.col("current")).alias("is_current"))
