"""Small column helpers shared by the operators that stay within Spark SQL functions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.session import fresh_folder

#: One or more of the characters that separate words.
SPACE = r"[ \t-\r]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and all other characters as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


#: Rows up to which a table of one or a few numbers a row is sent to all executors.
SMALL_ROWS = 1_000_000


def if_small(df: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """``df`` marked for a broadcast if it has at most ``rows`` rows, else as it is.

    Spark then joins a larger table by a shuffle, with the same result.
    """
    return F.broadcast(df) if df.count() <= rows else df


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so later steps don't recompute it."""
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
