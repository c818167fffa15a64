"""Daily summaries side by side: both feeds as one fleet, first against final figures, and other settings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.functions.time import MICROS_PER_SECOND, micros
from anemo.operators.anomaly import score_against_peers
from anemo.operators.lineage import materialize
from anemo.plans.cleaning import clean_readings, clean_slots, clean_tables, summarise
from anemo.sources import csv_lines, tables

DAY_MICROS = 86_400 * MICROS_PER_SECOND


def combined_fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summary of the turbines of both feeds, typed and CSV, scored as one fleet."""
    typed = tables.readings(spark, data_dir)
    landed = csv_lines.parse_reading_lines(tables.reading_lines(spark, data_dir), keep=["landed_at"])
    landed = landed.withColumnRenamed("landed_at", "received_at").select(*typed.columns)
    return summarise(clean_readings(typed.unionByName(landed)))


def summary_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each turbine-day as first published, a day after it ended, beside its final figures."""
    readings = tables.readings(spark, data_dir)
    published = (F.floor(micros("timestamp") / F.lit(DAY_MICROS)) + 2) * F.lit(DAY_MICROS)
    keys = ["turbine_id", "event_date"]

    def figures(rows: DataFrame, run: str) -> DataFrame:
        return summarise(clean_readings(rows)).select(
            *keys,
            F.col("observed_reading_count").alias(f"{run}_observed"),
            F.col("avg_power_output_mw").alias(f"{run}_avg_power_mw"),
            F.col("is_anomaly").alias(f"{run}_is_anomaly"),
        )

    first = figures(readings.where(micros("received_at") < published), "first")
    both = first.join(figures(readings, "final"), keys, "full")
    return both.select(
        *keys,
        "first_observed",
        "final_observed",
        "first_avg_power_mw",
        "final_avg_power_mw",
        (F.col("final_avg_power_mw") - F.col("first_avg_power_mw")).alias("change_mw"),
        "first_is_anomaly",
        "final_is_anomaly",
        (~F.col("first_is_anomaly").eqNullSafe(F.col("final_is_anomaly"))).alias("verdict_changed"),
    )


def anomaly_settings_sweep(
    spark: SparkSession,
    data_dir: str,
    multipliers: tuple[float, ...] = (1.5, 2.0, 3.0),
    thresholds: tuple[float, ...] = (1.5, 2.0, 2.5, 3.0),
) -> DataFrame:
    """What each pair of IQR multiplier and anomaly threshold masks and flags.

    The slots are built once; cleaning runs once per multiplier, and all
    thresholds share its daily means.
    """
    run = clean_tables(spark, data_dir)
    slots = materialize(run.slots.drop("source_file", "received_at"))

    def days(multiplier: float) -> DataFrame:
        return clean_slots(slots, iqr_multiplier=multiplier).groupBy("turbine_id", "event_date").agg(
            F.avg("power_output_clean").alias("avg_power_output_mw"),
            F.count_if("wind_speed_outlier").alias("_speed"),
            F.count_if("power_output_outlier").alias("_power"),
            F.lit(multiplier).alias("iqr_multiplier"),
        )

    daily = materialize(reduce(DataFrame.unionByName, [days(m) for m in multipliers]))
    settings = ["iqr_multiplier", "stddev_threshold"]
    tried = daily.withColumn("stddev_threshold", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])))
    groups = len(multipliers) * len(thresholds) * run.bounds.days
    scored = score_against_peers(
        tried, [*settings, "event_date"], k=F.col("stddev_threshold"), baseline_rows=groups, with_deviation=True
    )
    found = scored.groupBy(*settings).agg(
        F.sum("_speed").alias("speed_outliers"),
        F.sum("_power").alias("power_outliers"),
        F.count_if(F.col("deviation") == "low").alias("low_anomalies"),
        F.count_if(F.col("deviation") == "high").alias("high_anomalies"),
        F.count_distinct(F.when(F.col("is_anomaly"), F.col("turbine_id"))).alias("anomalous_turbines"),
    )
    pairs = spark.createDataFrame([(float(m), float(t)) for m in multipliers for t in thresholds], "iqr_multiplier double, stddev_threshold double")
    return pairs.join(found, settings, "left").na.fill(0)
