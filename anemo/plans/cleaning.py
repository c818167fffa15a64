"""The cleaning chain: raw readings to the cleaned hourly table and the daily summary.

``clean_readings`` composes the operators; the module-level jobs read a data
folder and return one result each. Physical shape of the chain:

1. scan (only needed columns), keep keyed rows;
2. one scalar job for the grid bounds and the entities with millions of rows;
3. keep on-grid readings, shuffle once by entity, dedupe and generate the missing hours there;
4. only for entities with millions of rows: dedupe before that, in tasks that each
   take a bounded number of their rows;
5. fences, direction fill and medians as windows over that partitioning, with
   one re-sort (for the entity-day medians);
6. daily summary grouped by (entity, day) on the same partitioning, stored once
   in the shared folder because it feeds two branches;
7. a per-day baseline aggregate, broadcast back (its size is the day count).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.functions.time import floor_to_step, micros, utc_date
from anemo.operators import impute, outliers, timeline
from anemo.operators.lineage import materialize
from anemo.operators.anomaly import anomaly_report as _anomaly_report
from anemo.operators.anomaly import peer_baseline, score_against_peers
from anemo.operators.spec import ANOMALY_THRESHOLD, IQR_MULTIPLIER, TURBINE, FleetSpec
from anemo.operators.summary import daily_completeness as _daily_completeness
from anemo.operators.summary import daily_stats, daily_summary, monthly_entity_stats
from anemo.sources import tables

CLEANED_COLUMNS = [
    "turbine_id",
    "timestamp",
    "wind_speed",
    "wind_direction",
    "power_output",
    "source_file",
    "is_missing_record",
    "wind_speed_outlier",
    "power_output_outlier",
    "wind_direction_outlier",
    "wind_speed_clean_raw",
    "power_output_clean_raw",
    "wind_direction_clean_raw",
    "wind_speed_clean",
    "power_output_clean",
    "wind_direction_clean",
    "wind_speed_imputed",
    "power_output_imputed",
    "wind_direction_imputed",
    "event_date",
]

SUMMARY_COLUMNS = [
    "event_date",
    "turbine_id",
    "min_power_output_mw",
    "max_power_output_mw",
    "avg_power_output_mw",
    "stddev_power_output_mw",
    "expected_reading_count",
    "observed_reading_count",
    "imputed_power_reading_count",
    "power_outlier_reading_count",
    "completeness_pct",
    "fleet_mean_power_mw",
    "fleet_stddev_power_mw",
    "anomaly_lower_bound_mw",
    "anomaly_upper_bound_mw",
    "z_score",
    "is_anomaly",
]


@dataclass
class CleaningRun:
    """Intermediate frames of one cleaning run (all lazy except ``bounds``)."""

    keyed: DataFrame
    deduped: DataFrame
    bounds: timeline.GridBounds
    slots: DataFrame
    full: DataFrame
    spec: FleetSpec

    @property
    def cleaned(self) -> DataFrame:
        """The published cleaned-readings columns, under the names of the feed."""
        return self.full.select(*cleaned_columns(self.spec))


def cleaned_columns(spec: FleetSpec = TURBINE) -> list[str]:
    """``CLEANED_COLUMNS`` with the names that ``spec`` gives to keys, source, day and measures."""
    named = {getattr(TURBINE, part): getattr(spec, part) for part in ("entity", "time", "source", "day")}
    measures = dict(zip(TURBINE.measures, spec.measures))

    def renamed(column: str) -> str:
        for old, new in measures.items():
            if column == old or column.startswith(f"{old}_"):
                return new + column[len(old) :]
        return named.get(column, column)

    return [renamed(column) for column in CLEANED_COLUMNS]


def clean_readings(
    raw: DataFrame,
    spec: FleetSpec = TURBINE,
    iqr_multiplier: float = IQR_MULTIPLIER,
    deduped: DataFrame | None = None,
    bounds: timeline.GridBounds | None = None,
    snap_to_step: bool = False,
) -> CleaningRun:
    """Run the whole cleaning chain on raw readings.

    ``deduped`` may be passed when the caller resolved duplicates by other rules
    (for example landed CSV lines ordered by landing time); it must hold one row
    per key. ``bounds`` pins the expected timeline instead of taking it from the
    data, so one stray timestamp cannot stretch every turbine's grid.
    ``snap_to_step`` truncates times to the step before dedupe, so readings off
    the hour count for their hour instead of being lost.
    """
    if snap_to_step:
        raw = raw.withColumn(spec.time, floor_to_step(spec.time, spec.step_seconds))
    keyed = timeline.require_keys(raw, spec.keys)
    if bounds is not None:
        lo, hi = F.lit(bounds.start_micros), F.lit(bounds.start_micros) + F.lit((bounds.slots - 1) * bounds.step_micros)
        keyed = keyed.where((micros(spec.time) >= lo) & (micros(spec.time) <= hi))
    # Dedupe keeps every key, so the bounds come from a two-column scan of the
    # keyed rows instead of the deduplicated frame.
    measured = timeline.time_bounds(keyed, spec.time, spec.step_seconds, spec.entity)
    found = {"entities": measured.entities or 0, "crowded": measured.crowded}
    bounds = measured if bounds is None else replace(bounds, **found)
    source, first_by = deduped, None
    if deduped is None:
        order = [c for c in spec.dedupe_order if c in keyed.columns]  # files have no arrival time
        deduped = timeline.dedupe_readings(keyed, spec.keys, order)
        source, first_by = keyed, order
    entities = timeline.entities_of(keyed, spec.entity)
    slots = timeline.fill_gaps(source, bounds, spec.entity, spec.time, entities=entities, first_by=first_by)
    return CleaningRun(keyed, deduped, bounds, slots, clean_slots(slots, spec, iqr_multiplier), spec)


def clean_slots(slots: DataFrame, spec: FleetSpec = TURBINE, iqr_multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    """Flag, mask and impute the measures of gap-filled slots."""
    flagged = outliers.flag_iqr_outliers(slots, spec.entity, spec.iqr_measures, iqr_multiplier)
    flagged = outliers.flag_out_of_range(flagged, spec.direction)
    flagged = outliers.mask_outliers(flagged, spec.measures)
    flagged = flagged.withColumn(spec.day, utc_date(spec.time))
    # The slots arrive sorted by (entity, time): the time-ordered direction fill
    # runs first on that order, and only the entity-day medians need a re-sort.
    full = impute.impute_neighbour_fill(flagged, spec.entity, spec.time, spec.direction)
    return impute.impute_median_cascade(full, spec.entity, spec.day, spec.iqr_measures)


def summarise(run: CleaningRun, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Daily summary with completeness and fleet anomaly scores (17 columns).

    The per-turbine daily rows feed both the scores and the per-day baseline,
    so they are materialized once rather than recomputed by each branch.
    """
    spec = run.spec
    summary = materialize(daily_summary(run.full, spec.entity, spec.day, spec.power))
    scored = score_against_peers(summary, [spec.day], k=threshold, baseline_rows=run.bounds.days)
    return scored.select(spec.day, spec.entity, *SUMMARY_COLUMNS[2:])


def scored_daily_stats(run: CleaningRun, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Daily power statistics scored against the fleet, with the deviation side."""
    stats = materialize(daily_stats(run.full, run.spec.entity, run.spec.day, f"{run.spec.power}_clean"))
    return score_against_peers(stats, [run.spec.day], k=threshold, baseline_rows=run.bounds.days, with_deviation=True)


def clean_tables(spark: SparkSession, data_dir: str) -> CleaningRun:
    """The cleaning chain over the ``turbine_readings`` table of ``data_dir``."""
    raw = tables.readings(spark, data_dir)
    return clean_readings(raw)


# Jobs: each reads a data folder and returns one result frame.


def require_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that can be tied to a turbine and an hour, unchanged."""
    return timeline.require_keys(tables.readings(spark, data_dir))


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per turbine and timestamp: the first arrival."""
    return timeline.dedupe_readings(timeline.require_keys(tables.readings(spark, data_dir)))


def expected_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reporting turbine times every hour from the first to the last reading."""
    keyed = timeline.require_keys(tables.readings(spark, data_dir))
    bounds = timeline.time_bounds(keyed)
    return timeline.expected_grid(timeline.entities_of(keyed), bounds)


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated readings aligned to the hourly grid, with missing slots flagged."""
    run = clean_tables(spark, data_dir)
    return run.slots.select(
        "turbine_id",
        "timestamp",
        "wind_speed",
        "wind_direction",
        "power_output",
        "source_file",
        "received_at",
        "is_missing_record",
    )


def off_grid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated readings that the hourly grid loses, with their offset in seconds."""
    run = clean_tables(spark, data_dir)
    return timeline.off_grid_readings(run.deduped, run.bounds)


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-turbine quartiles and fences of speed and power over the whole deduplicated history."""
    deduped = dedupe_readings(spark, data_dir)
    return outliers.iqr_fences(deduped, "turbine_id", {"wind_speed": "speed", "power_output": "power"})


def flag_bad_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier flags and masked values on the hourly slots."""
    return clean_tables(spark, data_dir).full.select(
        "turbine_id",
        "timestamp",
        "wind_speed_outlier",
        "power_output_outlier",
        "wind_direction_outlier",
        "wind_speed_clean_raw",
        "power_output_clean_raw",
        "wind_direction_clean_raw",
    )


def impute_speed_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-cascade fills of speed and power with the level that filled each value."""
    return clean_tables(spark, data_dir).full.select(
        "turbine_id",
        "timestamp",
        "wind_speed_clean",
        "wind_speed_imputed",
        "wind_speed_fill_level",
        "power_output_clean",
        "power_output_imputed",
        "power_output_fill_level",
    )


def fill_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous-else-next fill of wind direction."""
    return clean_tables(spark, data_dir).full.select(
        "turbine_id", "timestamp", "wind_direction_clean", "wind_direction_imputed", "fill_source"
    )


def cleaned_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned hourly table: raw, masked and imputed values with quality flags."""
    return clean_tables(spark, data_dir).cleaned


def daily_power_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily min, max, mean and sample stddev of cleaned power per turbine."""
    return daily_stats(clean_tables(spark, data_dir).full).select(
        "turbine_id",
        "event_date",
        "min_power_output_mw",
        "max_power_output_mw",
        "avg_power_output_mw",
        "stddev_power_output_mw",
    )


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected, observed, imputed and outlier counts per turbine-day with completeness."""
    return _daily_completeness(clean_tables(spark, data_dir).full)


def daily_turbine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summary per turbine scored against the whole fleet's daily means."""
    return summarise(clean_tables(spark, data_dir))


def fleet_daily_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: the fleet's mean and sample stddev of turbine daily mean power."""
    stats = daily_stats(clean_tables(spark, data_dir).full)
    return peer_baseline(stats, ["event_date"]).select(
        "event_date", "turbines", "reporting_turbines", "fleet_mean_power_mw", "fleet_stddev_power_mw"
    )


def fleet_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each turbine-day scored against its fleet's daily baseline, with the deviation side."""
    scored = scored_daily_stats(clean_tables(spark, data_dir))
    return scored.select(
        "event_date",
        "turbine_id",
        "avg_power_output_mw",
        "fleet_mean_power_mw",
        "fleet_stddev_power_mw",
        "anomaly_lower_bound_mw",
        "anomaly_upper_bound_mw",
        "z_score",
        "is_anomaly",
        "deviation",
    )


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first hundred anomalous turbine-days by date and turbine."""
    return _anomaly_report(daily_turbine_summary(spark, data_dir))


def monthly_turbine_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, min and max cleaned power per turbine and calendar month."""
    return monthly_entity_stats(clean_tables(spark, data_dir).full).select(
        "turbine_id", "month", "slots", "mean_power_mw", "min_power_mw", "max_power_mw"
    )


def flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary with fleet anomaly scores: the main product of a cleaning run."""
    return daily_turbine_summary(spark, data_dir)

