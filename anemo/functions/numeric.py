"""Numeric predicates and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def is_valid_non_negative(c: Column | str) -> Column:
    """True for a finite value that is not below zero."""
    x = _col(c)
    return is_finite(x) & (x >= 0)


def round_half_up(numerator: Column, denominator: Column, scale: int) -> Column:
    """``numerator / denominator`` rounded half up to ``scale`` decimals, as a double.

    The division runs in decimal arithmetic so that ties such as 0.125 round the
    same way on every engine instead of depending on binary floating point.
    """
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    return F.round(num / den, scale).cast("double")
