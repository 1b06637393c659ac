"""Row and column cleaning: exact-duplicate removal, projections, status and date filters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, TimestampType

from bazaar.session import cut_lineage

AUDIT_COLUMNS: tuple[str, ...] = ("_ingested_at", "_transformed_at", "run_id", "run_time")


def row_digest(df: DataFrame, cols: Sequence[str]) -> Column:
    """SHA-256 of the values of ``cols``, equal just where all of them are (NULL equals NULL).

    Every value is written with its length, so that no two rows have the same encoding.
    """

    def encoded(name: str) -> Column:
        value, kind = F.col(f"`{name}`"), df.schema[name].dataType
        if isinstance(kind, TimestampType):
            value = F.unix_micros(value)
        elif isinstance(kind, (DoubleType, FloatType)):
            value = value + F.lit(0.0)  # -0.0 equals 0.0
        text = value.cast("string")
        return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(encoded, cols)), 256))


def drop_exact_duplicates(
    df: DataFrame,
    ignore: Iterable[str] = AUDIT_COLUMNS,
    cluster_by: Sequence[str] = (),
    leave_out: Sequence[str] = (),
) -> DataFrame:
    """Keep one copy of each distinct row, comparing every column except audit stamps.

    NULL equals NULL and text compares exactly.  Rows that merely share a key survive.
    With ``cluster_by`` the rows are first hash-partitioned on those columns: equal rows
    then meet in one partition, so the de-duplication needs no shuffle of its own and the
    result stays partitioned for a later grouping or join on the same columns.

    Columns in ``leave_out``, such as long texts that the caller doesn't read, are compared
    by a digest taken at the scan; they are neither shuffled nor returned.
    """
    if leave_out:
        slim = df.select(*[c for c in df.columns if c not in leave_out], row_digest(df, leave_out).alias("_left_out"))
        return drop_exact_duplicates(slim, ignore, cluster_by).drop("_left_out")
    skip = set(ignore)
    compare = [c for c in df.columns if c not in skip]
    if cluster_by:
        df = df.repartition(*cluster_by)
    if len(compare) == len(df.columns):
        return df.distinct()
    return df.dropDuplicates(compare)


#: Repeated hashes up to this number are sent to all executors, 8 bytes each.
MOST_REPEATED = 4_000_000


def split_repeated(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose values in ``cols`` surely occur once, and all others.

    Only hashes of the values are shuffled, so a table with few repeats stays where it is.
    Equal values have equal hashes; different ones that happen to share a hash are among the
    others, as are all rows of a table with very many repeats.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*[f"`{c}`" for c in cols]))
    found = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    repeated = cut_lineage(found)
    if repeated.count() > MOST_REPEATED:
        return df.where(F.lit(False)), df
    once, others = (hashed.join(F.broadcast(repeated), "_hash", how).select(df.columns) for how in ("left_anti", "left_semi"))
    return once, others


def distinct_stored(df: DataFrame, ignore: Iterable[str] = AUDIT_COLUMNS) -> DataFrame:
    """The rows of :func:`drop_exact_duplicates` for a stored table, shuffling only repeated ones."""
    skip = set(ignore)
    once, others = split_repeated(df, [c for c in df.columns if c not in skip])
    return once.unionByName(drop_exact_duplicates(others, ignore))


def split_by_keys(df: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows of a stored table whose ``key`` is among those of ``keys``, and all others.

    Hashes of the keys are sent to the table, so that only rows that may match are shuffled
    and compared; with very many keys all rows are.  A row without a key is among the others.
    """
    hashes = cut_lineage(keys.select(F.xxhash64(key).alias("_hash")).distinct())
    near, far = df, []
    if hashes.count() <= MOST_REPEATED:
        hashed = df.withColumn("_hash", F.xxhash64(key))
        near, rest = (hashed.join(F.broadcast(hashes), "_hash", how).select(df.columns) for how in ("left_semi", "left_anti"))
        far = [rest]
    found, others = (near.join(keys.select(key), key, how).select(df.columns) for how in ("left_semi", "left_anti"))
    return found, reduce(DataFrame.union, [others, *far])


def require_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project ``cols``; the error names every missing column, sorted."""
    missing = sorted(set(cols) - set(df.columns))
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*cols)


def filter_status(
    df: DataFrame,
    statuses: Sequence[str] = ("delivered",),
    not_null: Sequence[str] = (),
    col: str = "order_status",
) -> DataFrame:
    """Rows whose status is exactly one of ``statuses`` and whose ``not_null`` are set."""
    cond = F.col(col).isin(list(statuses))
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def filter_dates(df: DataFrame, col: Column | str, start=None, end=None) -> DataFrame:
    """Rows whose date lies in ``[start, end]``; an open end keeps that side, NULL never matches."""
    c = F.col(col) if isinstance(col, str) else col
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= F.lit(start))
    if end is not None:
        cond = cond & (c <= F.lit(end))
    return df.filter(cond)


def clean_numeric(col: Column | str, default: float, lo: float, hi: float) -> Column:
    """Coerce to double, replace NULL/NaN/unparseable with ``default``, clip to ``[lo, hi]``.

    Imputation comes before clipping: ``greatest`` skips NULL and ranks NaN highest.
    """
    c = F.col(col) if isinstance(col, str) else col
    x = c.try_cast("double")
    x = F.when(x.isNull() | F.isnan(x), F.lit(float(default))).otherwise(x)
    return F.least(F.greatest(x, F.lit(float(lo))), F.lit(float(hi)))


def outside_clip(col: Column | str, lo: float, hi: float) -> Column:
    """True when a raw value would be imputed or clipped by :func:`clean_numeric`."""
    c = F.col(col) if isinstance(col, str) else col
    x = c.try_cast("double")
    return x.isNull() | F.isnan(x) | (x < lo) | (x > hi)


def zero_fill(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace NULL with 0 in the given columns (amounts and counts without children)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in cols})


def date_bounds(df: DataFrame, col: str) -> DataFrame:
    """One row: the first and last non-NULL value of ``col`` as ``start`` and ``end``."""
    return df.agg(F.min(col).alias("start"), F.max(col).alias("end"))
