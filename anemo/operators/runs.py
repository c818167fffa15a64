"""Runs of consecutive flagged steps (gaps and islands).

A run is found without a self-join: among the flagged rows of an entity in
step order, ``step_index - row_number()`` is constant exactly within a run of
consecutive steps. The window is per entity, over flagged rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_runs(
    df: DataFrame,
    entity: str,
    step_index: Column,
    flag: Column,
    order_col: str,
    aggs: list[Column],
) -> DataFrame:
    """Group each entity's maximal runs of consecutive steps where ``flag`` is true.

    ``step_index`` is an integer that grows by one per step (hour number, day
    number). Returns one row per run with ``entity`` and ``aggs``.
    """
    flagged = df.where(flag).withColumn("_step", step_index.cast("long"))
    w = Window.partitionBy(entity).orderBy(order_col)
    islands = flagged.withColumn("_island", F.col("_step") - F.row_number().over(w))
    return islands.groupBy(entity, "_island").agg(*aggs).drop("_island")
