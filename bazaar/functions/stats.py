"""Normal and chi-square tail probabilities as Spark column expressions.

Spark has no ``erf``, so the two-sided normal tail ``2 * (1 - Phi(|z|))`` is evaluated with
a higher-order ``aggregate`` over a fixed number of terms:

* ``|z| < 3``: the power series ``Phi(z) - 1/2 = phi(z) * z * (1 + z^2/3 + z^4/(3*5) + ...)``
  in Horner form, so the tail is ``1 - g * z * S`` with ``g = sqrt(2/pi) * exp(-z^2/2)``.
* ``|z| >= 3``: the continued fraction ``1 - Phi(z) = phi(z) / (z + 1/(z + 2/(z + ...)))``,
  which keeps full relative precision far in the tail where ``1 - cdf`` would reach 0.

The chi-square tail with one degree of freedom at ``x`` is the normal tail at ``sqrt(x)``.
Quantiles are needed only for literal probabilities (alpha, power), so they are Python
constants from :class:`statistics.NormalDist`.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

_TERMS = 60
_SQRT_2_OVER_PI = math.sqrt(2.0 / math.pi)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normal_two_sided_tail(z: Column | str) -> Column:
    """``P(|Z| >= |z|)`` for a standard normal ``Z``; NULL for NULL input."""
    x = F.abs(_col(z).cast("double"))
    g = F.lit(_SQRT_2_OVER_PI) * F.exp(-x * x / 2.0)
    ks = F.sequence(F.lit(_TERMS), F.lit(1), F.lit(-1))
    series = F.aggregate(
        ks, F.lit(1.0), lambda acc, k: F.lit(1.0) + acc * x * x / (k * 2 + 1).cast("double")
    )
    fraction = F.aggregate(ks, x, lambda acc, k: x + k.cast("double") / acc)
    near = F.lit(1.0) - g * series * x
    far = g / fraction
    tail = F.when(x < 3.0, near).otherwise(far)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(F.least(tail, F.lit(1.0)), F.lit(0.0))
    )


def chi_square_1df_tail(statistic: Column | str) -> Column:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    s = _col(statistic).cast("double")
    return normal_two_sided_tail(F.sqrt(F.greatest(s, F.lit(0.0))))


def normal_quantile(p: float) -> float:
    """Standard normal quantile of a literal probability."""
    return NormalDist().inv_cdf(p)
