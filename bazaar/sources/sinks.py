"""Writing and re-reading tables and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Smaller than Spark's default, for tables that are read more often than written.
CODEC = "zstd"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    dynamic: bool = False,
    written: Observation | None = None,
    gather: bool = True,
) -> None:
    """Overwrite a Parquet table.

    With ``partition_by``, rows are first rebalanced on the partition columns so each
    partition folder gets few, evenly sized files.  Without ``gather`` they stay where they are,
    and each task adds a file to every partition that it has rows of: for large tables that are
    read from few files and have few partitions.  ``dynamic=False`` replaces the whole
    table (a full rebuild leaves no stale partition behind); ``dynamic=True`` replaces only
    the partitions present in ``df`` and keeps the others.  ``written`` observes the number
    of ``rows`` during the write, in its last stage, where a repeated task counts once.
    """
    writer = df
    if partition_by and gather:
        writer = df.hint("rebalance", *partition_by)
    if written is not None:
        writer = writer.observe(written, F.count(F.lit(1)).alias("rows"))
    w = writer.write.mode("overwrite").option("compression", CODEC)
    if partition_by:
        w = w.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "dynamic" if dynamic else "static"
        )
    w.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table."""
    df.write.mode("append").option("compression", CODEC).parquet(path)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, discovering ``key=value`` partition folders."""
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a small result as one headed CSV file."""
    df.coalesce(1).write.mode("overwrite").option("header", True).option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(path)


def read_csv_result(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV result with its known schema."""
    return spark.read.schema(schema).option("header", True).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write nested rows as JSON lines (one small file)."""
    df.coalesce(1).write.mode("overwrite").json(path)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON lines back with the schema they were written with."""
    return spark.read.schema(schema).json(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as err:  # the reader raises AnalysisException for a missing path
        text = str(err)
        if "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER" in text:
            return False
        raise


def empty_like(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty DataFrame with ``schema``."""
    return spark.createDataFrame([], schema)


__all__ = [
    "append_table",
    "empty_like",
    "read_back",
    "read_csv_result",
    "read_json",
    "table_exists",
    "write_csv",
    "write_json",
    "write_table",
]
