"""Discrete quantiles.

Every quantile in this library is an observed value: the one at 1-based
ascending rank ``ceil(p * n)``. ``percentile_disc`` returns exactly that value
(the smallest value whose cumulative share reaches ``p``) and works both as a
grouped aggregate and over a partition-only window. Its buffer holds one count
per distinct value, so use it where a group is bounded; ``approx_quantile`` is
the mergeable sketch for unbounded groups, with a rank error of at most
``n / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_quantile(col: str, p: float) -> Column:
    """Value at rank ``ceil(p*n)`` among the non-null values of ``col`` (exact)."""
    return F.expr(f"percentile_disc({float(p)!r}) WITHIN GROUP (ORDER BY `{col}`)")


def approx_quantile(col: str | Column, p: float | list[float], accuracy: int = 10_000) -> Column:
    """Sketch-based quantile(s) of ``col``; rank error at most ``n / accuracy``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile_approx(c, p, accuracy)
