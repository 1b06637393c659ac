"""Exact money arithmetic.

Amounts arrive as doubles with two decimals.  Summing doubles makes the last digit depend
on row order, which changes with partitioning, so every amount is summed as a whole number
of cents (a ``long``) and only turned back into a double at the end.  Rounded ratios are
computed with integer arithmetic, half away from zero, so the result does not depend on
how a decimal division was scaled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: Column | str) -> Column:
    """Amount as whole cents (long); the decimal cast reads the double's shortest form."""
    return F.round(_col(c).cast("decimal(19,4)") * 100, 0).cast("long")


def exact_money_sum(c: Column | str) -> Column:
    """Aggregate: exact sum of an amount column in cents (NULL when nothing to sum)."""
    return F.sum(cents(c))


def cents_to_double(c: Column | str) -> Column:
    """Cents back to a double amount with two decimals."""
    return _col(c).cast("double") / 100.0


def _floor_div(a: Column, b: Column) -> Column:
    # a >= 0, b > 0; a - a % b is an exact multiple of b, so the double quotient is exact
    return ((a - a % b) / b).cast("long")


def rounded_ratio(num: Column | str, den: Column | str, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    ``num`` and ``den`` must be integral (counts, sums of flags or cents).  NULL when the
    denominator is NULL or 0.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    scale = 10**places
    q = _floor_div(F.abs(n) * (2 * scale) + d, d * 2)
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("double")).otherwise(
        signed.cast("double") / float(scale)
    )


def rounded_money_mean(total_cents: Column | str, count: Column | str, places: int = 2) -> Column:
    """Mean amount from a cents total and a row count, rounded half up to ``places``."""
    if places > 2:
        raise ValueError("money means are rounded to at most two places")
    shift = 10 ** (2 - places)
    n = _col(total_cents).cast("long")
    d = _col(count).cast("long") * shift
    q = _floor_div(F.abs(n) * 2 + d, d * 2)
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("double")).otherwise(
        signed.cast("double") / float(10**places)
    )
