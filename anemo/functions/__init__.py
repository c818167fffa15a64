"""Column-level helpers: pure ``Column -> Column`` functions built on Spark built-ins."""

from anemo.functions.numeric import is_finite, is_valid_non_negative, round_half_up
from anemo.functions.quantiles import approx_quantile, exact_quantile
from anemo.functions.time import (
    floor_to_step,
    micros,
    utc_date,
    utc_hour_of_day,
    utc_month_start,
)

__all__ = [
    "approx_quantile",
    "exact_quantile",
    "floor_to_step",
    "is_finite",
    "is_valid_non_negative",
    "micros",
    "round_half_up",
    "utc_date",
    "utc_hour_of_day",
    "utc_month_start",
]
