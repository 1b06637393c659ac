"""Column-level helpers: exact money, UTC dates, stable hashing and test statistics."""

from bazaar.functions.dates import delivery_days, month_label, month_start, on_time_flag, utc_date
from bazaar.functions.hashing import hash_uniform
from bazaar.functions.money import cents, cents_to_double, exact_money_sum, rounded_ratio
from bazaar.functions.stats import chi_square_1df_tail, normal_quantile, normal_two_sided_tail

__all__ = [
    "cents",
    "cents_to_double",
    "chi_square_1df_tail",
    "delivery_days",
    "exact_money_sum",
    "hash_uniform",
    "month_label",
    "month_start",
    "normal_quantile",
    "normal_two_sided_tail",
    "on_time_flag",
    "rounded_ratio",
    "utc_date",
]
