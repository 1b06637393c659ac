"""Business measures for every combination of dashboard filters, subtotals included.

Revenue, rates and scores are sums, so subtotals follow from the rows of the full combinations.
Distinct orders and persons don't add up: one person may buy in several months.  Each is
therefore reduced to the set of full combinations it occurs in, those with the same set are
counted together, and only these few counted sets are spread over the subtotals.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.money import cents, cents_to_double
from bazaar.operators.marts import _SCORE_SCALE, scaled

SUMS = ("_revenue", "_on_time", "_flagged", "_score", "_scored")
COUNTS = {"orders": "order_id", "customers": "customer_unique_id"}


def _subtotals(values: Column, dims: Sequence[str]) -> Column:
    """A combination's values in every subset of the dimensions, the others NULL, with
    ``totals_over`` naming the others."""
    subsets = [s for n in range(len(dims) + 1) for s in combinations(dims, n)]
    return F.array(
        *(
            F.struct(
                F.lit(",".join(sorted(set(dims) - set(kept)))).alias("totals_over"),
                *(F.when(F.lit(d in kept), values[d]).alias(d) for d in dims),
            )
            for kept in subsets
        )
    )


def _distinct_counts(fact: DataFrame, dims: Sequence[str], key: str, name: str) -> DataFrame:
    """Per subtotal, the number of distinct non-NULL keys in its rows."""
    places = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.array_sort(F.collect_set(F.struct(*dims))).alias("_places"))
    counted = places.groupBy("_places").agg(F.count("*").alias(name))
    reached = F.array_distinct(F.flatten(F.transform("_places", lambda place: _subtotals(place, dims))))
    return counted.select(F.explode(reached).alias("_at"), name).groupBy("_at").agg(F.sum(name).alias(name))


def measure_cube(fact: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Revenue, orders, customers, order value, on-time rate and review score for each subset of
    ``dims`` and each combination of its values that occurs; NULL is a value of its own.

    ``totals_over`` names the dimensions summed over, sorted and joined by commas, which tells a
    total from a NULL value.  A fact without rows gives none.
    """
    full = fact.groupBy(*dims).agg(
        F.sum(cents("payment_value")).alias("_revenue"),
        F.sum("delivered_on_time").alias("_on_time"),
        F.count("delivered_on_time").alias("_flagged"),
        F.sum(scaled("review_score")).alias("_score"),
        F.count("review_score").alias("_scored"),
    )
    sums = full.select(F.explode(_subtotals(F.struct(*dims), dims)).alias("_at"), *SUMS)
    parts = [sums, *(_distinct_counts(fact, dims, key, name) for name, key in COUNTS.items())]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    total = every.groupBy("_at").agg(*(F.sum(c).alias(c) for c in (*SUMS, *COUNTS)))
    orders = F.coalesce("orders", F.lit(0))
    return total.select(
        "_at.*",
        cents_to_double("_revenue").alias("revenue"),
        orders.alias("orders"),
        F.coalesce("customers", F.lit(0)).alias("customers"),
        F.try_divide(cents_to_double("_revenue"), orders).alias("average_order_value"),
        F.try_divide(F.col("_on_time").cast("double"), "_flagged").alias("on_time_delivery_rate"),
        F.try_divide(F.col("_score") / F.lit(float(_SCORE_SCALE)), "_scored").alias("average_review_score"),
    )
