"""Joins with a checked broadcast side.

A side is broadcast only when its row count is known to be small: the caller
passes a proven bound, such as the number of days in a time range or the count
of a small reference table (``row_bound``). Without a bound the join is left to
Spark's shuffle joins, where adaptive execution may still pick a broadcast
from runtime sizes. Nothing here counts a side implicitly, since counting a
derived side would run its whole plan twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def row_bound(table: DataFrame) -> int:
    """Row count of a small stored table, as a bound for the sides derived from it."""
    return table.count()


def maybe_broadcast(df: DataFrame, known_rows: int | None = None, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``known_rows`` is given and at most ``max_rows``."""
    if known_rows is not None and known_rows <= max_rows:
        return F.broadcast(df)
    return df


def join_small(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str] | Column,
    how: str = "left",
    known_rows: int | None = None,
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``right`` to ``left``, broadcasting ``right`` only behind a size check."""
    return left.join(maybe_broadcast(right, known_rows, max_rows), on, how)
