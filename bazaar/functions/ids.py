"""Ids as bytes, so that shuffles of large tables move half as much.

An id of 32 lower-case hex digits becomes 16 bytes.  Any other keeps its text, with a zero
byte added from 16 bytes on, so that different ids always stay different.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

ID_COLUMNS: tuple[str, ...] = ("order_id", "customer_id", "customer_unique_id", "product_id", "seller_id")


def packed_id(name: str) -> Column:
    """A text id as bytes; NULL for a NULL id."""
    text = F.col(name)
    raw, size = text.cast("binary"), F.octet_length(text)
    is_hex = (size == 32) & ~text.rlike("[^0-9a-f]")
    return F.when(is_hex, F.unhex(text)).when(size >= 16, F.concat(raw, F.lit(b"\x00"))).otherwise(raw)


def plain_id(name: str) -> Column:
    """The text of an id that :func:`packed_id` packed."""
    packed = F.col(name)
    size = F.octet_length(packed)
    text = F.when(size > 16, F.substring(packed, F.lit(1), size - 1)).otherwise(packed).cast("string")
    return F.when(size == 16, F.lower(F.hex(packed))).otherwise(text)


def with_packed_ids(df: DataFrame) -> DataFrame:
    """``df`` with its text ids packed."""
    return df.withColumns({c: packed_id(c) for c in ID_COLUMNS if c in df.columns and isinstance(df.schema[c].dataType, StringType)})


def with_plain_ids(df: DataFrame) -> DataFrame:
    """``df`` with its packed ids as text again."""
    return df.withColumns({c: plain_id(c) for c in ID_COLUMNS if c in df.columns and isinstance(df.schema[c].dataType, BinaryType)})
