"""Day-ahead forecast of each site's hourly power, tested on the last week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anemo.functions.time import micros, utc_date
from anemo.operators.lineage import materialize
from anemo.plans.cleaning import clean_tables
from anemo.plans.registry import join_registry

HOUR_MICROS = 3_600_000_000


def week_mean_forecast(power: DataFrame, test_days: int = 7) -> DataFrame:
    """Forecast each site's power a day ahead as its mean over the week known by then.

    ``power`` has site_code, timestamp and actual_mw for every site and hour. A
    forecast uses only hours at least 24 before its own. The last ``test_days``
    dates are returned, with the power 24 hours earlier for comparison.
    """
    hours = Window.partitionBy("site_code").orderBy("_hour")
    last = F.date_sub(F.lit(power.agg(F.max(utc_date("timestamp"))).first()[0]).cast("date"), test_days - 1)
    forecast = power.withColumn("_hour", F.floor(micros("timestamp") / F.lit(HOUR_MICROS))).select(
        "site_code",
        "timestamp",
        "actual_mw",
        F.first("actual_mw").over(hours.rangeBetween(-24, -24)).alias("persistence_mw"),
        F.avg("actual_mw").over(hours.rangeBetween(-24 - 167, -24)).alias("forecast_mw"),
    )
    return forecast.where((utc_date("timestamp") >= last) & F.col("actual_mw").isNotNull() & F.col("persistence_mw").isNotNull())


def day_ahead_site_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's hourly power in the last week, forecast a day ahead and beside the day before."""
    full = clean_tables(spark, data_dir).full.select("turbine_id", "timestamp", "power_output_clean")
    located = join_registry(full, spark, data_dir, "site_code", site_required=True)
    power = located.groupBy("site_code", "timestamp").agg(F.avg("power_output_clean").alias("actual_mw"))
    return week_mean_forecast(materialize(power))
