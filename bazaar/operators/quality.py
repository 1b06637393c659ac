"""Quality checks that gate publication, their report, and the gate.

Checks are column expressions fused into as few aggregates as possible: the count, rate
and negative-amount checks share one pass over the fact; the duplicate check needs its own
grouping on ``order_id``.  Results are rows ``(name, status, observed, expectation)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from bazaar.functions.money import rounded_ratio

CHECK_ORDER: tuple[str, ...] = (
    "source_order_count",
    "fact_matches_orders",
    "duplicate_order_rate",
    "negative_amount_rate",
    "missing_customer_rate",
)

CHECK_SCHEMA = StructType(
    [
        StructField("name", StringType(), True),
        StructField("status", StringType(), True),
        StructField("observed", DoubleType(), True),
        StructField("expectation", StringType(), True),
    ]
)

REPORT_SCHEMA = StructType(
    [
        StructField("generated_at_utc", TimestampType(), True),
        StructField("status", StringType(), True),
        StructField("checks", ArrayType(CHECK_SCHEMA), True),
    ]
)


class QualityGateError(RuntimeError):
    """Raised when a quality report has failed checks; names them in check order."""

    def __init__(self, failed: Sequence[str]):
        self.failed = list(failed)
        super().__init__("quality gate failed: " + ", ".join(self.failed))


def _one(df: DataFrame, other: DataFrame) -> DataFrame:
    key = "_one"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(other.withColumn(key, F.lit(1))), key).drop(key)


def _status(ok: Column) -> Column:
    return F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL"))


def min_count(name: str, observed: Column, minimum: int = 1) -> Column:
    """PASS when a count reaches ``minimum``."""
    return F.struct(
        F.lit(name).alias("name"),
        _status(observed >= minimum).alias("status"),
        observed.cast("double").alias("observed"),
        F.lit(f">= {minimum}").alias("expectation"),
    )


def max_rate(name: str, hits: Column, rows: Column, maximum: float) -> Column:
    """PASS when ``hits / rows`` (0 without rows) is at most ``maximum``, compared unrounded."""
    rate = F.coalesce(F.try_divide(hits.cast("double"), rows), F.lit(0.0))
    shown = F.coalesce(rounded_ratio(hits, rows, 6), F.lit(0.0))
    return F.struct(
        F.lit(name).alias("name"),
        _status(rate <= maximum).alias("status"),
        shown.alias("observed"),
        F.lit(f"<= {maximum}").alias("expectation"),
    )


def row_count_matches(name: str, observed: Column, expected: Column) -> Column:
    """PASS when two counts are equal; the expectation shows the target count."""
    return F.struct(
        F.lit(name).alias("name"),
        _status(observed == expected).alias("status"),
        observed.cast("double").alias("observed"),
        F.concat(F.lit("== "), expected.cast("string")).alias("expectation"),
    )


def quality_checks(silver_orders: DataFrame, fact: DataFrame) -> DataFrame:
    """The five publication checks, one row each, in check order."""
    src = silver_orders.agg(F.count(F.lit(1)).alias("_orders"))
    amounts = (F.col("item_revenue") < 0) | (F.col("freight_value") < 0) | (F.col("payment_value") < 0)
    main = fact.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(amounts, F.lit(1))).alias("_negative"),
        F.count(F.when(F.col("customer_unique_id").isNull(), F.lit(1))).alias("_missing"),
    )
    dups = (
        fact.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count(F.when(F.col("_n") > 1, F.lit(1))).alias("_dup_keys"))
    )
    row = _one(_one(src, main), dups)
    checks = F.array(
        min_count("source_order_count", F.col("_orders"), 1),
        row_count_matches("fact_matches_orders", F.col("_rows"), F.col("_orders")),
        max_rate("duplicate_order_rate", F.col("_dup_keys"), F.col("_rows"), 0.0),
        max_rate("negative_amount_rate", F.col("_negative"), F.col("_rows"), 0.0),
        max_rate("missing_customer_rate", F.col("_missing"), F.col("_rows"), 0.001),
    )
    return row.select(F.inline(checks))


def quality_report(checks: DataFrame, at: datetime) -> DataFrame:
    """One report row: run time, overall status (PASS also when empty), ordered checks."""
    order = F.create_map(*[x for i, n in enumerate(CHECK_ORDER) for x in (F.lit(n), F.lit(i))])
    keyed = checks.select(
        F.struct(
            F.coalesce(order[F.col("name")], F.lit(len(CHECK_ORDER))).alias("_o"),
            F.col("name").alias("_n"),
            F.struct("name", "status", "observed", "expectation").alias("_c"),
        ).alias("_k"),
        (F.col("status") == "PASS").alias("_ok"),
    )
    return keyed.agg(
        F.lit(at).cast("timestamp").alias("generated_at_utc"),
        F.when(F.coalesce(F.bool_and("_ok"), F.lit(True)), F.lit("PASS"))
        .otherwise(F.lit("FAIL"))
        .alias("status"),
        F.transform(F.array_sort(F.collect_list("_k")), lambda k: k["_c"]).alias("checks"),
    )


def failed_checks(report: DataFrame) -> list[str]:
    """Names of failed checks in report order; the report holds a handful of rows."""
    rows = report.select(F.inline("checks")).filter(F.col("status") != "PASS").select("name").collect()
    return [r.name for r in rows]


def gate(report: DataFrame) -> None:
    """Raise :class:`QualityGateError` naming every failed check, in order."""
    failed = failed_checks(report)
    if failed:
        raise QualityGateError(failed)
