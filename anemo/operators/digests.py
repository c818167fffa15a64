"""Daily digests of measurements, from which any run of days is answered without the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of the distinct-count sketches (2 ** 14 cells, 0.8 % standard error) and of the quantile sketches (0.4 % rank error).
DISTINCT_BITS = 14
QUANTILE_SIZE = 800


def daily_digests(rows: DataFrame, keys: list[str], entity: str, value: Column) -> DataFrame:
    """Per ``keys``: rows, a sketch of distinct entities, and count and quantile sketch of the non-null values."""
    return rows.withColumn("_value", value).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg(entity, DISTINCT_BITS).alias("entities"),
        F.count("_value").alias("value_count"),
        F.kll_sketch_agg_double("_value", QUANTILE_SIZE).alias("value_sketch"),
    )


def merge_digests(digests: DataFrame, keys: list[str], quantiles: dict[str, float]) -> DataFrame:
    """Per ``keys``: exact ``rows`` and ``value_count``, approximate distinct ``entities``, and the named quantiles.

    A quantile is an observed value, null where there are none.
    """
    merged = digests.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.hll_sketch_estimate(F.hll_union_agg("entities")).alias("entities"),
        F.sum("value_count").alias("value_count"),
        F.kll_merge_agg_double(F.when(F.col("value_count") > 0, F.col("value_sketch")), QUANTILE_SIZE).alias("_sketch"),
    )
    at = lambda share: F.when(F.col("value_count") > 0, F.kll_sketch_get_quantile_double("_sketch", F.lit(share)))
    return merged.withColumns({name: at(share) for name, share in quantiles.items()}).drop("_sketch")
