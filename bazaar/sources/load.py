"""Reading raw source tables into typed, normalised DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampType

from bazaar.sources.csv_text import read_csv_text
from bazaar.sources.schemas import SOURCE_SCHEMAS
from bazaar.sources.sinks import write_table


class MissingSourceError(FileNotFoundError):
    """Raised before anything is written when source tables are missing."""

    def __init__(self, missing: Iterable[str]):
        self.missing = sorted(missing)
        super().__init__("missing source tables: " + ", ".join(self.missing))


def source_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of a raw table: ``{root}/{name}.{fmt}`` (a file or a folder of files)."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names; two names that collide are an error."""
    names = [c.strip().lower() for c in df.columns]
    seen: dict[str, str] = {}
    for raw, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {raw!r} both normalise to {name!r}")
        seen[name] = raw
    return df.toDF(*names)


def parse_timestamps(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Parse the listed columns as timestamps; values that do not parse become NULL.

    Columns that are already timestamps are kept, absent ones are skipped.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    changes: dict[str, Column] = {}
    for c in cols:
        if c not in types or isinstance(types[c], TimestampType):
            continue
        changes[c] = F.try_to_timestamp(F.col(c).cast("string"))
    return df.withColumns(changes) if changes else df


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Give declared columns their declared types without ever failing on a bad value."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    ts_cols = [f.name for f in schema.fields if isinstance(f.dataType, TimestampType)]
    df = parse_timestamps(df, ts_cols)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    changes: dict[str, Column] = {}
    for field in schema.fields:
        have = types.get(field.name)
        if have is None or have == field.dataType:
            continue
        if isinstance(field.dataType, StringType):
            changes[field.name] = F.col(field.name).cast("string")
        else:
            changes[field.name] = F.col(field.name).try_cast(field.dataType)
    return df.withColumns(changes) if changes else df


def stamp(df: DataFrame, name: str, at: datetime) -> DataFrame:
    """Add an audit column holding one fixed run time on every row."""
    return df.withColumn(name, F.lit(at).cast("timestamp"))


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Header CSV, read as text and then typed by ``schema`` with lenient casts.

    Quoted fields may span lines and escape quotes by doubling them, as exporters write them;
    surrounding blanks are kept, since dirty values must reach the checks as they are.  An
    empty field is NULL and ``""`` an empty text.  Large files are read by many tasks.
    """
    df = normalize_columns(read_csv_text(spark, path))
    return conform(df, schema) if schema is not None else df


def write_parsed_csv(spark: SparkSession, path: str, schema: StructType, out: str) -> DataFrame:
    """Load a headed CSV into a typed table at ``out`` and count what did not parse.

    Returns one row per column: ``column_name``, ``row_count``, ``loaded_values`` (not NULL)
    and ``unparsed_values``, whose text does not fit the declared type and became NULL.  The
    counts are taken while the table is written.
    """
    text = normalize_columns(read_csv_text(spark, path))
    typed = conform(text.withColumn("_text", F.struct("*")), schema)
    counts, seen = [F.count(F.lit(1)).alias("rows")], Observation()
    for i, name in enumerate(text.columns):
        counts.append(F.count(name).alias(f"loaded_{i}"))
        counts.append(F.count(F.when(F.col(name).isNull(), F.col("_text")[name])).alias(f"unparsed_{i}"))
    write_table(typed.observe(seen, *counts).drop("_text"), out)
    found = seen.get
    rows = [(name, found["rows"], found[f"loaded_{i}"], found[f"unparsed_{i}"]) for i, name in enumerate(text.columns)]
    return spark.createDataFrame(rows, "column_name string, row_count long, loaded_values long, unparsed_values long")


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A Parquet table (file or partitioned folder), names normalised, types declared."""
    df = normalize_columns(spark.read.parquet(path))
    return conform(df, schema) if schema is not None else df


def load_sources(
    spark: SparkSession,
    root: str,
    names: Iterable[str],
    fmt: str = "parquet",
    schemas: Mapping[str, StructType] = SOURCE_SCHEMAS,
) -> dict[str, DataFrame]:
    """Load every named raw table; fail listing all missing tables, sorted, if any is absent.

    Nothing is read beyond file listings and footers until an action runs.
    """
    tables: dict[str, DataFrame] = {}
    missing: list[str] = []
    for name in names:
        path = source_path(root, name, fmt)
        try:
            if fmt == "csv":
                tables[name] = read_csv(spark, path, schemas.get(name))
            else:
                tables[name] = read_table(spark, path, schemas.get(name))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                missing.append(name)
            else:
                raise
    if missing:
        raise MissingSourceError(missing)
    return tables
