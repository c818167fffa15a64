"""What changed over time: performance, published values and site figures of any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.functions.numeric import is_valid_non_negative
from anemo.functions.time import utc_date, utc_month_start
from anemo.operators.changes import changed_rows
from anemo.operators.digests import daily_digests, merge_digests
from anemo.operators.lineage import materialize
from anemo.operators.regimes import steady_regimes
from anemo.plans.cleaning import clean_readings, clean_tables, dedupe_readings
from anemo.plans.corrections import apply_keyed_edits
from anemo.plans.models import expected_power, expected_power_shortfall, fitted_curves
from anemo.plans.registry import join_registry


def performance_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All periods of steady performance of each turbine against its power curve."""
    days = expected_power_shortfall(spark, data_dir).where("expected_mwh > 0 and actual_mwh is not null")
    return steady_regimes(days, "turbine_id", "event_date", "actual_mwh", "expected_mwh")


def correction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the cleaned table that keyed edits change, those that no edit names included.

    Both versions are stored whole and then compared.
    """
    before = materialize(clean_tables(spark, data_dir).cleaned)
    after = materialize(clean_readings(apply_keyed_edits(spark, data_dir).drop("edited")).cleaned)
    return changed_rows(before, after, "event_date", "turbine_id")


def site_day_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored table with a digest of the readings of each site and UTC day."""
    located = join_registry(dedupe_readings(spark, data_dir), spark, data_dir, "site_code", site_required=True)
    power = F.when(is_valid_non_negative("power_output"), F.col("power_output"))
    return materialize(daily_digests(located.withColumn("day", utc_date("timestamp")), ["site_code", "day"], "turbine_id", power))


def period_overview(digests: DataFrame) -> DataFrame:
    """Weeks (from Monday) and calendar months of each site, from the digests of ``site_day_digests`` alone."""
    periods = F.array(*(F.struct(F.lit(name).alias("period"), F.trunc("day", name).alias("period_start")) for name in ("week", "month")))
    dated = digests.withColumn("_p", F.explode(periods)).select("*", "_p.*")
    quantiles = {"p05_power_mw": 0.05, "p50_power_mw": 0.5, "p95_power_mw": 0.95}
    merged = merge_digests(dated, ["site_code", "period", "period_start"], quantiles)
    renamed = merged.withColumnsRenamed({"rows": "readings", "entities": "turbines", "value_count": "power_values"})
    return renamed.select("site_code", "period", "period_start", "readings", "turbines", "power_values", *quantiles)


def site_period_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting turbines and power percentiles per site for weeks and months, answered from daily digests."""
    return period_overview(site_day_digests(spark, data_dir))


def site_energy_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly energy balance per site: offered by the wind, produced, and lost to stopped, unmeasured and weak turbines."""
    columns = ["wind_speed_clean_raw", "power_output_clean_raw", "wind_speed_clean", "power_output_clean", "power_output"]
    full = materialize(clean_tables(spark, data_dir).full.select("turbine_id", "timestamp", "event_date", *columns))
    curves = fitted_curves(spark, data_dir, full).where("cubic_coef is not null")
    located = join_registry(full.join(curves, "turbine_id"), spark, data_dir, "site_code", "commissioned_on", "decommissioned_on", site_required=True)
    in_service = located.where("event_date >= commissioned_on and (decommissioned_on is null or event_date <= decommissioned_on)")
    curve = ["intercept_mw", "cubic_coef", "cut_in_speed_ms", "rated_speed_ms", "cut_out_speed_ms", "rated_power_mw"]
    offered, produced = expected_power(F.col("wind_speed_clean"), *map(F.col, curve)), F.col("power_output_clean_raw")
    stopped = F.coalesce(F.col("power_output") == 0, F.lit(False))
    state = F.when(stopped, "stopped").when(produced.isNull(), "unmeasured").otherwise("running")
    slots = in_service.select("site_code", utc_month_start("timestamp").alias("month"), offered.alias("_e"), produced.alias("_p"), state.alias("_state"))
    total = lambda value, state=None: F.coalesce(F.sum(value if state is None else F.when(F.col("_state") == state, value)), F.lit(0.0))
    return slots.groupBy("site_code", "month").agg(
        total(F.col("_e")).alias("expected_mwh"),
        total(F.col("_p"), "running").alias("produced_mwh"),
        total(F.col("_e"), "stopped").alias("stopped_mwh"),
        total(F.col("_e"), "unmeasured").alias("unmeasured_mwh"),
        total(F.col("_e") - F.col("_p"), "running").alias("underperformance_mwh"),
    )
