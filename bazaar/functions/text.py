"""Text in one spelling: composed accents, lower case, single blanks."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def composed(text: Column) -> Column:
    """The text in composed Unicode form (NFC), which Spark SQL has no function for.

    Runs on Arrow batches; the inner function needs no module of this library on executors.
    """

    def compose(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return F.pandas_udf(compose, "string")(text)


def one_spelling(text: Column) -> Column:
    """Lower case and composed, without outer white space and with single blanks inside.

    NULL if nothing is left.  Applying it twice changes nothing.
    """
    return F.nullif(F.trim(F.regexp_replace(composed(F.lower(text)), r"(?U)\s+", " ")), F.lit(""))
