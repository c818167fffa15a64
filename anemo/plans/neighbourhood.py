"""Readings against those near them: other turbines of the site, and the hours around."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.functions.numeric import is_valid_non_negative
from anemo.functions.time import MICROS_PER_HOUR, micros
from anemo.operators import timeline
from anemo.operators.lineage import materialize
from anemo.operators.neighbours import latest_of_others
from anemo.operators.overlaps import overlapping_runs
from anemo.operators.spikes import find_spikes
from anemo.plans.cleaning import dedupe_readings
from anemo.plans.fleet_reports import missing_hour_runs
from anemo.plans.registry import join_registry
from anemo.sources import tables

#: How old a neighbour's reading may be.
NEIGHBOUR_SECONDS = 2 * 3600

#: Hours on each side that a reading is compared with, and how many standard deviations make a spike.
SPIKE_SECONDS = 6 * 3600
SPIKE_DEVIATIONS = 7.0


def latest_neighbour_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beside each reading the latest one of another turbine at its site, at most two hours old."""
    measures = ["wind_speed", "power_output"]
    located = join_registry(dedupe_readings(spark, data_dir), spark, data_dir, "site_code", site_required=True)
    rows = materialize(located.select("turbine_id", "timestamp", "site_code", *measures))
    return latest_of_others(rows, "site_code", "turbine_id", "timestamp", measures, NEIGHBOUR_SECONDS, "neighbour_")


def shared_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each outage with the number of turbines of its site that were out at the same time."""
    runs = join_registry(missing_hour_runs(spark, data_dir), spark, data_dir, "site_code", site_required=True)
    hour = lambda time: F.floor(micros(time) / MICROS_PER_HOUR)
    stored = materialize(runs.withColumns({"_from": hour("run_start"), "_to": hour("run_end")}))
    reporting = timeline.entities_of(timeline.require_keys(tables.readings(spark, data_dir)))
    located = join_registry(reporting, spark, data_dir, "site_code", site_required=True)
    sizes = located.groupBy("site_code").agg(F.count(F.lit(1)).alias("site_turbines"))
    return overlapping_runs(stored, "site_code", "turbine_id", "_from", "_to").join(sizes, "site_code").select(
        "turbine_id",
        "site_code",
        "run_start",
        "run_end",
        "missing_hours",
        F.col("overlapping").alias("overlapping_turbines"),
        F.col("most_at_once").alias("most_out"),
        "site_turbines",
    )


def sensor_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single readings that jump away from the turbine's values of the surrounding hours."""
    readings = dedupe_readings(spark, data_dir).select("turbine_id", "timestamp", "wind_speed", "power_output")
    values = readings.unpivot(["turbine_id", "timestamp"], ["wind_speed", "power_output"], "measure", "value")
    found = find_spikes(values.where(is_valid_non_negative("value")), ["turbine_id", "measure"], "timestamp", SPIKE_SECONDS, SPIKE_DEVIATIONS)
    return found.select("turbine_id", "timestamp", "measure", "value", "window_values", "window_median", "window_deviation")
