"""Checks for any table: rows present, keys unique, amounts not below 0, values and groups present.

Rules are data, compiled into one aggregate a table.  Results have the columns of
:mod:`bazaar.operators.quality`, whose count and rate checks they use.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.marts import with_scalar
from bazaar.operators.quality import max_rate, min_count


@dataclass(frozen=True)
class TableRules:
    """What a table must meet.

    ``key``: columns that no two rows share; NULL is a value.  ``amounts``: columns that are
    never below 0.  ``required``: columns with the largest share of rows in which they may be
    NULL.  ``group``: a column that must hold every value of the groups given to the check.
    """

    key: tuple[str, ...]
    amounts: tuple[str, ...] = ()
    required: Mapping[str, float] = field(default_factory=dict)
    group: str | None = None


def check_table(table: DataFrame, rules: TableRules, groups: DataFrame | None = None) -> DataFrame:
    """One row for each check; a rate over nothing is 0.

    ``groups`` has one column with the values that ``rules.group`` must hold; NULLs don't count.
    """
    if (groups is None) != (rules.group is None):
        raise ValueError("a group column and the groups it must hold go together")
    negative = reduce(lambda a, b: a | b, (F.coalesce(F.col(c) < 0, F.lit(False)) for c in rules.amounts), F.lit(False))
    missing = {c: f"_missing{i}" for i, c in enumerate(rules.required)}
    per_key = table.groupBy(*rules.key).agg(
        F.count("*").alias("_n"), F.count_if(negative).alias("_negative"), *(F.count_if(F.col(c).isNull()).alias(n) for c, n in missing.items())
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    found = per_key.agg(F.count_if(F.col("_n") > 1).alias("_repeated"), *map(total, ("_n", "_negative", *missing.values())))
    checks = [min_count("row_count", F.col("_n")), max_rate("duplicate_key_rate", F.col("_repeated"), F.col("_n"), 0.0)]
    if rules.amounts:
        checks.append(max_rate("negative_amount_rate", F.col("_negative"), F.col("_n"), 0.0))
    checks += [max_rate(f"missing_{c}_rate", F.col(n), F.col("_n"), rules.required[c]) for c, n in missing.items()]
    if groups is not None:
        wanted = groups.toDF("_group").where("_group IS NOT NULL").distinct()
        present = table.select(F.col(rules.group).alias("_group"), F.lit(True).alias("_present")).distinct()
        lost = wanted.join(present, "_group", "left").agg(F.count("*").alias("_groups"), F.count_if(F.col("_present").isNull()).alias("_lost"))
        found = with_scalar(found, lost)
        checks.append(max_rate("missing_group_rate", F.col("_lost"), F.col("_groups"), 0.0))
    return found.select(F.inline(F.array(*checks)))
