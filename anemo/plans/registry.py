"""Joins to the turbine registry and the reference tables.

The registry grows with the fleet, so it is broadcast only when its stored row
count (a cheap count of a small table) is under the broadcast limit; otherwise
the join shuffles, and adaptive execution splits a skewed turbine's partition.
``turbine_models`` and ``sites`` are fixed small tables and are treated alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.operators.joins import join_small, row_bound
from anemo.sources import tables


def registry_columns(spark: SparkSession, data_dir: str, *cols: str, site_required: bool = False) -> tuple[DataFrame, int]:
    """(turbine_id plus ``cols`` from the registry, the registry's row count)."""
    table = tables.turbines(spark, data_dir)
    reg = table.select("turbine_id", *cols)
    if site_required:
        reg = reg.where(F.col("site_code").isNotNull())
    return reg, row_bound(table)


def join_registry(
    df: DataFrame,
    spark: SparkSession,
    data_dir: str,
    *cols: str,
    how: str = "inner",
    site_required: bool = False,
) -> DataFrame:
    """Add registry ``cols`` to ``df`` by turbine_id (broadcast when the registry is small)."""
    reg, rows = registry_columns(spark, data_dir, *cols, site_required=site_required)
    return join_small(df, reg, "turbine_id", how, known_rows=rows)
