"""Daily statistics and completeness per entity.

One grouped aggregate computes the power statistics and all completeness
counts. On the slot table, which is partitioned by entity, grouping by
(entity, day) needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemo.functions.numeric import round_half_up
from anemo.functions.time import utc_month_start


def daily_stats_aggs(col: str, prefix: str = "power_output") -> list[Column]:
    """Min, max, mean and sample stddev of ``col`` (nulls ignored)."""
    return [
        F.min(col).alias(f"min_{prefix}_mw"),
        F.max(col).alias(f"max_{prefix}_mw"),
        F.avg(col).alias(f"avg_{prefix}_mw"),
        F.stddev_samp(col).alias(f"stddev_{prefix}_mw"),
    ]


def completeness_aggs(
    missing_flag: str = "is_missing_record",
    imputed_flag: str = "power_output_imputed",
    outlier_flag: str = "power_output_outlier",
) -> list[Column]:
    """Expected, observed, imputed and outlier slot counts."""
    return [
        F.count(F.lit(1)).alias("expected_reading_count"),
        F.count_if(~F.col(missing_flag)).alias("observed_reading_count"),
        F.count_if(F.col(imputed_flag)).alias("imputed_power_reading_count"),
        F.count_if(F.col(outlier_flag)).alias("power_outlier_reading_count"),
    ]


def completeness_pct(observed: Column, expected: Column) -> Column:
    """Observed share of expected slots in percent, rounded half up to 2 decimals."""
    return round_half_up(observed * 100, expected, 2)


def daily_summary(
    cleaned: DataFrame,
    entity: str = "turbine_id",
    day: str = "event_date",
    power: str = "power_output",
) -> DataFrame:
    """Per entity and day: statistics of the cleaned power plus completeness counts and percent."""
    counts = completeness_aggs(imputed_flag=f"{power}_imputed", outlier_flag=f"{power}_outlier")
    out = cleaned.groupBy(entity, day).agg(*daily_stats_aggs(f"{power}_clean"), *counts)
    return out.withColumn(
        "completeness_pct", completeness_pct(F.col("observed_reading_count"), F.col("expected_reading_count"))
    )


def daily_stats(cleaned: DataFrame, entity: str = "turbine_id", day: str = "event_date", col: str = "power_output_clean") -> DataFrame:
    return cleaned.groupBy(entity, day).agg(*daily_stats_aggs(col))


def daily_completeness(cleaned: DataFrame, entity: str = "turbine_id", day: str = "event_date") -> DataFrame:
    out = cleaned.groupBy(entity, day).agg(*completeness_aggs())
    return out.withColumn(
        "completeness_pct", completeness_pct(F.col("observed_reading_count"), F.col("expected_reading_count"))
    )


def monthly_entity_stats(
    cleaned: DataFrame,
    entity: str = "turbine_id",
    time: str = "timestamp",
    col: str = "power_output_clean",
) -> DataFrame:
    """Mean, min and max of ``col`` and the slot count per entity and UTC calendar month."""
    return (
        cleaned.withColumn("month", utc_month_start(time))
        .groupBy(entity, "month")
        .agg(
            F.count(F.lit(1)).alias("slots"),
            F.avg(col).alias("mean_power_mw"),
            F.min(col).alias("min_power_mw"),
            F.max(col).alias("max_power_mw"),
        )
    )
