"""Naming tables for SQL: session views and catalog tables over stored folders."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def register_views(tables: Mapping[str, DataFrame]) -> list[str]:
    """Expose each DataFrame to SQL under its name; returns the names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def sql(spark: SparkSession, text: str) -> DataFrame:
    """Run SQL text over registered views and tables."""
    return spark.sql(text)


def register_table(spark: SparkSession, database: str, name: str, path: str, partitioned: bool = False) -> None:
    """Register a Parquet folder as ``database.name``; discover partitions when asked.

    Registering again keeps the table and only picks up partitions written since.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if not spark.catalog.tableExists(f"{database}.{name}"):
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(f"{database}.{name}")
