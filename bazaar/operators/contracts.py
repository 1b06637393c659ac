"""Data contracts of the raw tables, executed: checks, quarantine, duplicate keys, orphans,
freshness.

A contract names a table's key and its other required columns; ``shop_orders`` also has
an allowed status list.  Every rule compiles to aggregates over the table, so checking a
table is one pass plus one grouping on its key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.operators.cleaning import row_digest, split_repeated

ALLOWED_STATUSES: tuple[str, ...] = (
    "approved",
    "canceled",
    "created",
    "delivered",
    "invoiced",
    "processing",
    "shipped",
    "unavailable",
)


@dataclass(frozen=True)
class Contract:
    """Key columns, other required columns, and optional allowed values of one column."""

    table: str
    key: tuple[str, ...]
    required: tuple[str, ...]
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def columns(self) -> tuple[str, ...]:
        return self.key + self.required


CONTRACTS: tuple[Contract, ...] = (
    Contract(
        "shop_orders",
        ("order_id",),
        ("customer_id", "order_status", "order_purchase_timestamp"),
        {"order_status": ALLOWED_STATUSES},
    ),
    Contract(
        "order_items",
        ("order_id", "order_item_id"),
        ("product_id", "seller_id", "price", "freight_value"),
    ),
    Contract("order_payments", ("order_id", "payment_sequential"), ("payment_type", "payment_value")),
    Contract("shop_customers", ("customer_id",), ("customer_unique_id", "customer_city", "customer_state")),
    Contract("products", ("product_id",), ("product_category_name",)),
    Contract("order_reviews", ("review_id",), ("order_id", "review_score")),
)


def _any_null(cols: Sequence[str]) -> Column:
    if not cols:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def key_text(cols: Sequence[str]) -> Column:
    """Key columns as text joined by ``|``, NULL written as empty."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def _rule(table: str, rule: str, violations: Column) -> Column:
    v = violations.cast("long")
    return F.struct(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), v.alias("violations"), (v == 0).alias("passed")
    )


def check_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """One row per rule: ``(table_name, rule, violations, passed)`` on the rows as stored.

    Without all of its columns a key can't be tested for repeats; ``required_columns`` fails then.
    """
    present = set(df.columns)
    missing = [c for c in contract.columns if c not in present]
    key = [c for c in contract.key if c in present]
    req = [c for c in contract.required if c in present]
    aggs = [
        F.count(F.when(_any_null(key), F.lit(1))).alias("_key_null"),
        F.count(F.when(_any_null(req), F.lit(1))).alias("_req_null"),
    ]
    for col, values in contract.allowed.items():
        if col in present:
            bad = F.col(col).isNull() | ~F.col(col).isin(list(values))
            aggs.append(F.count(F.when(bad, F.lit(1))).alias(f"_allowed_{col}"))
    main = df.agg(*aggs)
    if len(key) == len(contract.key):
        dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.count(F.when(F.col("_n") > 1, F.lit(1))).alias("_dups")
        )
    else:
        dup = df.agg(F.lit(0).alias("_dups"))
    both = main.withColumn("_one", F.lit(1)).join(F.broadcast(dup.withColumn("_one", F.lit(1))), "_one")
    rules = [
        _rule(contract.table, "required_columns", F.lit(len(missing))),
        _rule(contract.table, "key_not_null", F.col("_key_null")),
        _rule(contract.table, "key_unique", F.col("_dups")),
        _rule(contract.table, "required_not_null", F.col("_req_null")),
    ]
    for col in contract.allowed:
        if col in present:
            rules.append(_rule(contract.table, "allowed_status", F.col(f"_allowed_{col}")))
        else:
            rules.append(_rule(contract.table, "allowed_status", F.lit(1)))
    return both.select(F.inline(F.array(*rules)))


def quarantine(df: DataFrame, contract: Contract) -> tuple[DataFrame, DataFrame]:
    """Split distinct rows into clean rows and quarantined rows with sorted reasons.

    Reasons: ``null_required`` (a key or required column is NULL), ``duplicate_key``
    (another distinct row has the same key), ``bad_status`` (status NULL or off the list).
    Returns ``(clean, quarantined)``; quarantined rows carry ``row_key`` and ``reasons``.
    Only rows whose key occurs again are shuffled to be compared.
    """
    key = list(contract.key)
    once, others = split_repeated(df, key)
    distinct = others.distinct()
    counts = distinct.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows_with_key"))
    dup_keys = counts.filter(F.col("_rows_with_key") > 1).select(
        *[F.col(k).alias(f"_dk_{k}") for k in key], F.lit(True).alias("_dup")
    )
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_dk_{k}")) for k in key])
    flagged = distinct.join(dup_keys, cond, "left").drop(*[f"_dk_{k}" for k in key])
    flagged = flagged.unionByName(once.withColumn("_dup", F.lit(False)))
    reasons = [F.when(_any_null(list(contract.columns)), F.lit("null_required"))]
    reasons.append(F.when(F.coalesce(F.col("_dup"), F.lit(False)), F.lit("duplicate_key")))
    for col, values in contract.allowed.items():
        reasons.append(F.when(F.col(col).isNull() | ~F.col(col).isin(list(values)), F.lit("bad_status")))
    tagged = flagged.withColumn(
        "reasons", F.array_sort(F.array_distinct(F.filter(F.array(*reasons), lambda r: r.isNotNull())))
    ).drop("_dup")
    clean = tagged.filter(F.size("reasons") == 0).drop("reasons")
    quarantined = tagged.filter(F.size("reasons") > 0).withColumn("row_key", key_text(key))
    return clean, quarantined


def duplicate_keys(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Key values on more than one stored row, with how often and how many distinct rows.

    Rows are told apart by a digest taken at the scan, so only keys and digests are shuffled.
    """
    slim = df.select(*key, row_digest(df, df.columns).alias("_row"))
    rows = slim.groupBy(*key, "_row").agg(F.count(F.lit(1)).alias("_n"))
    g = rows.groupBy(*key).agg(F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows"))
    return g.filter(F.col("occurrences") > 1).select(
        F.lit(table).alias("table_name"),
        key_text(key).alias("key_value"),
        F.col("occurrences").cast("long").alias("occurrences"),
        F.col("distinct_rows").cast("long").alias("distinct_rows"),
    )


@dataclass(frozen=True)
class Relationship:
    child: str
    child_column: str
    parent: str
    parent_column: str


RELATIONSHIPS: tuple[Relationship, ...] = (
    Relationship("order_items", "order_id", "shop_orders", "order_id"),
    Relationship("order_payments", "order_id", "shop_orders", "order_id"),
    Relationship("order_reviews", "order_id", "shop_orders", "order_id"),
    Relationship("status_changes", "order_id", "shop_orders", "order_id"),
    Relationship("shop_orders", "customer_id", "shop_customers", "customer_id"),
    Relationship("order_items", "product_id", "products", "product_id"),
    Relationship("order_items", "seller_id", "sellers", "seller_id"),
    Relationship("products", "product_category_name", "category_names", "product_category_name"),
)


def orphans(child: DataFrame, parent: DataFrame, rel: Relationship) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key, and child rows with a NULL key."""
    c = child.select(F.col(rel.child_column).alias("_k"))
    p = parent.select(F.col(rel.parent_column).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    # rows per child key first: a hot key collapses to one row before the anti-join
    per_key = c.filter(F.col("_k").isNotNull()).groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
    lost = per_key.join(p, "_k", "left_anti")
    lost_stats = lost.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.lit(1)).cast("long").alias("orphan_keys"),
    )
    nulls = c.agg(F.count(F.when(F.col("_k").isNull(), F.lit(1))).cast("long").alias("null_keys"))
    both = lost_stats.withColumn("_one", F.lit(1)).join(F.broadcast(nulls.withColumn("_one", F.lit(1))), "_one")
    return both.select(
        F.lit(rel.child).alias("child_table"),
        F.lit(rel.child_column).alias("child_column"),
        F.lit(rel.parent).alias("parent_table"),
        "orphan_rows",
        "orphan_keys",
        "null_keys",
    )


def freshness(df: DataFrame, table: str, ts: str, as_of: datetime, max_age_hours: float = 720.0) -> DataFrame:
    """Age in hours of the newest non-NULL ``ts`` against ``as_of``; stale beyond the limit."""
    newest = df.agg(F.max(ts).alias("newest"))
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("newest"))) / 3.6e9
    return newest.select(
        F.lit(table).alias("table_name"),
        F.lit(ts).alias("time_column"),
        "newest",
        age.alias("age_hours"),
        F.coalesce(age > max_age_hours, F.lit(True)).alias("stale"),
    )
