"""Data-quality, lineage and profiling reports over the raw and cleaned readings.

Every report over raw rows is a grouped aggregate (combined map-side, so a hot
turbine or file does not pile up in one task). Joins to the registry come
after the raw rows are reduced per turbine, or per turbine and day.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anemo.functions.numeric import is_finite, is_valid_non_negative
from anemo.functions.time import MICROS_PER_HOUR, floor_to_step, micros, utc_date
from anemo.operators import timeline
from anemo.operators.lineage import materialize
from anemo.operators.summary import completeness_pct
from anemo.operators.joins import join_small
from anemo.plans.cleaning import CleaningRun, clean_tables, summarise
from anemo.plans.registry import join_registry, registry_columns
from anemo.sources import tables

# Data-quality limits: minimum completeness in percent and maximum share of
# null raw values among observed slots.
MIN_COMPLETENESS_PCT = 95.0
MAX_NULL_SHARE = 0.05
# Readings that land more than this many hours after their event time are late.
LATENESS_HOURS = 72


def _materialized_run(spark: SparkSession, data_dir: str):
    """A cleaning run whose slot table is stored once, for reports that count it several ways."""
    run = clean_tables(spark, data_dir)
    return dataclasses.replace(run, full=materialize(run.full))


def _keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.require_keys(tables.readings(spark, data_dir))


def unregistered_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turbines that send readings but have no registry row, with volume and time range."""
    raw = tables.readings(spark, data_dir).where(F.col("turbine_id").isNotNull())
    per_turbine = raw.groupBy("turbine_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count_distinct("source_file").alias("files"),
    )
    registry, rows = registry_columns(spark, data_dir)
    return join_small(per_turbine, registry, "turbine_id", "left_anti", known_rows=rows)


def busiest_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten turbines with the most raw rows and their share of all rows (a top-k)."""
    raw = tables.readings(spark, data_dir).where(F.col("turbine_id").isNotNull())
    counts = raw.groupBy("turbine_id").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    top = counts.orderBy(F.col("rows").desc(), F.col("turbine_id").asc()).limit(10)
    # At most ten rows remain, so numbering them in one window is cheap.
    w = Window.orderBy(F.col("rows").desc(), F.col("turbine_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("row_rank"),
        "turbine_id",
        "rows",
        (F.col("rows") / total).alias("share"),
    )


def service_date_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered turbines reporting before commissioning or after decommissioning."""
    per_day = (
        _keyed(spark, data_dir)
        .groupBy("turbine_id", utc_date("timestamp").alias("_day"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = join_registry(per_day, spark, data_dir, "commissioned_on", "decommissioned_on")
    out = joined.groupBy("turbine_id", "commissioned_on", "decommissioned_on").agg(
        F.coalesce(F.sum(F.when(F.col("_day") < F.col("commissioned_on"), F.col("_n"))), F.lit(0))
        .cast("long")
        .alias("rows_before"),
        F.coalesce(F.sum(F.when(F.col("_day") > F.col("decommissioned_on"), F.col("_n"))), F.lit(0))
        .cast("long")
        .alias("rows_after"),
    )
    return out.where((F.col("rows_before") + F.col("rows_after")) > 0).select(
        "turbine_id", "commissioned_on", "decommissioned_on", "rows_before", "rows_after"
    )


def silent_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered turbines in service during the data period that sent no keyed reading."""
    raw = tables.readings(spark, data_dir)
    dated = raw.where(F.col("timestamp").isNotNull())
    period = dated.agg(F.min(utc_date("timestamp")).alias("first_day"), F.max(utc_date("timestamp")).alias("last_day"))
    first_day = period.select("first_day").scalar()
    last_day = period.select("last_day").scalar()
    reg = tables.turbines(spark, data_dir)
    in_service = reg.where(
        (F.col("commissioned_on") <= last_day)
        & (F.col("decommissioned_on").isNull() | (F.col("decommissioned_on") >= first_day))
    )
    reporting = dated.where(F.col("turbine_id").isNotNull()).select("turbine_id").distinct()
    return in_service.join(reporting, "turbine_id", "left_anti").select("turbine_id", "site_code", "model_code", "feed")


def sensor_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per turbine and measure: null, non-finite, negative and out-of-range raw values."""
    raw = tables.readings(spark, data_dir).where(F.col("turbine_id").isNotNull())
    aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    for m in ("wind_speed", "wind_direction", "power_output"):
        c = F.col(m)
        aggs.append(F.count_if(c.isNull()).alias(f"{m}__null"))
        if m == "wind_direction":
            aggs.append(F.lit(0).cast("long").alias(f"{m}__nonfinite"))
            aggs.append(F.count_if(c < 0).alias(f"{m}__negative"))
            aggs.append(F.count_if(c >= 360).alias(f"{m}__range"))
        else:
            aggs.append(F.count_if(c.isNotNull() & ~is_finite(c)).alias(f"{m}__nonfinite"))
            aggs.append(F.count_if(is_finite(c) & (c < 0)).alias(f"{m}__negative"))
            aggs.append(F.lit(0).cast("long").alias(f"{m}__range"))
    wide = raw.groupBy("turbine_id").agg(*aggs)
    parts = []
    for m in ("wind_speed", "wind_direction", "power_output"):
        parts.append(f"'{m}', `{m}__null`, `{m}__nonfinite`, `{m}__negative`, `{m}__range`")
    stacked = wide.selectExpr(
        "turbine_id",
        "rows",
        f"stack(3, {', '.join(parts)}) AS (measure, null_values, non_finite_values, negative_values, out_of_range_values)",
    )
    return stacked.select(
        "turbine_id",
        "measure",
        "rows",
        F.col("null_values").cast("long"),
        F.col("non_finite_values").cast("long"),
        F.col("negative_values").cast("long"),
        F.col("out_of_range_values").cast("long"),
        (F.col("null_values") / F.col("rows")).alias("null_share"),
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: keyed readings landing more than 72 hours late and the worst delay."""
    delay = (micros("received_at") - micros("timestamp")) / F.lit(float(MICROS_PER_HOUR))
    keyed = _keyed(spark, data_dir).select(utc_date("timestamp").alias("event_date"), delay.alias("_delay"))
    out = keyed.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > LATENESS_HOURS).alias("late_rows"),
        F.max("_delay").alias("max_delay_hours"),
    )
    return out.select("event_date", "rows", "late_rows", (F.col("late_rows") / F.col("rows")).alias("late_share"), "max_delay_hours")


def source_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: rows, keyed rows, turbines, event-time and arrival ranges."""
    raw = tables.readings(spark, data_dir)
    keyed = F.col("timestamp").isNotNull() & F.col("turbine_id").isNotNull()
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(keyed).alias("keyed_rows"),
        F.count_distinct("turbine_id").alias("turbines"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turbine-hour keys whose copies disagree on a measure."""
    keyed = _keyed(spark, data_dir)
    version = F.struct("wind_speed", "wind_direction", "power_output")
    finite_power = F.when(is_finite("power_output"), F.col("power_output"))
    out = keyed.groupBy("turbine_id", "timestamp").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(version).alias("versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        (F.max(finite_power) - F.min(finite_power)).alias("power_spread_mw"),
    )
    return out.where(F.col("versions") >= 2)


def quality_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turbine-days below the completeness limit or above the null-share limit."""
    full = clean_tables(spark, data_dir).full
    observed = ~F.col("is_missing_record")

    def null_share(m: str) -> Column:
        n_obs = F.count_if(observed)
        return F.when(n_obs > 0, F.count_if(observed & F.col(m).isNull()) / n_obs)

    out = full.groupBy("turbine_id", "event_date").agg(
        completeness_pct(F.count_if(observed), F.count(F.lit(1))).alias("completeness_pct"),
        null_share("wind_speed").alias("speed_null_share"),
        null_share("power_output").alias("power_null_share"),
        null_share("wind_direction").alias("direction_null_share"),
    )
    any_null = (
        (F.col("speed_null_share") > MAX_NULL_SHARE)
        | (F.col("power_null_share") > MAX_NULL_SHARE)
        | (F.col("direction_null_share") > MAX_NULL_SHARE)
    )
    out = out.withColumn("completeness_breach", F.col("completeness_pct") < MIN_COMPLETENESS_PCT).withColumn(
        "null_breach", F.coalesce(any_null, F.lit(False))
    )
    return out.where(F.col("completeness_breach") | F.col("null_breach"))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile: files, turbines, rows, timestamps, null cells, slots and anomalies."""
    raw = tables.readings(spark, data_dir)
    run = _materialized_run(spark, data_dir)
    slot_counts = run.full.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_missing_record").alias("m"))
    anomalies = summarise(run).agg(F.count_if("is_anomaly"))
    null_cells = sum(
        (F.col(c).isNull().cast("long") for c in ("timestamp", "turbine_id", "wind_speed", "wind_direction", "power_output")),
        F.lit(0).cast("long"),
    )
    return raw.agg(
        F.count_distinct("source_file").alias("files"),
        F.count_distinct("turbine_id").alias("turbines"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("timestamp").alias("distinct_timestamps"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
        F.sum(null_cells).cast("long").alias("null_cells"),
    ).select(
        "*",
        slot_counts.select("n").scalar().cast("long").alias("expected_slots"),
        slot_counts.select("m").scalar().cast("long").alias("missing_slots"),
        anomalies.scalar().cast("long").alias("anomalies"),
    )


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of stage counts of a cleaning run, and whether they balance."""
    return reconcile(tables.readings(spark, data_dir), _materialized_run(spark, data_dir))


def reconcile(raw: DataFrame, run: CleaningRun) -> DataFrame:
    """Stage counts of a cleaning run of ``raw``, each counted on its own, so that a lost or doubled row shows."""
    keyed = F.col("timestamp").isNotNull() & F.col("turbine_id").isNotNull()
    raw_counts = raw.agg(
        F.count_distinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~keyed).alias("null_key_rows"),
        (F.count_if(keyed) - F.count_distinct("turbine_id", "timestamp")).alias("duplicate_rows"),
    )
    dedup_counts = run.deduped.agg(
        F.count(F.lit(1)).alias("d"),
        F.count_if(~timeline.is_grid_time(F.col("timestamp"), run.bounds)).alias("o"),
    )
    full_counts = run.full.agg(
        F.count(F.lit(1)).alias("grid_rows"),
        F.count_if("is_missing_record").alias("missing_slots"),
        F.count_if("wind_speed_outlier").alias("speed_outliers"),
        F.count_if("power_output_outlier").alias("power_outliers"),
        F.count_if("wind_direction_outlier").alias("direction_outliers"),
        F.count_if("wind_speed_imputed").alias("speed_imputed"),
        F.count_if("power_output_imputed").alias("power_imputed"),
        F.count_if("wind_direction_imputed").alias("direction_imputed"),
    )
    summary_counts = summarise(run).agg(F.count(F.lit(1)).alias("s"), F.count_if("is_anomaly").alias("a"))

    def sc(df: DataFrame, c: str) -> Column:
        return df.select(c).scalar().cast("long")

    deduped_rows = sc(dedup_counts, "d")
    out = raw_counts.select(
        "files",
        "raw_rows",
        "null_key_rows",
        "duplicate_rows",
        deduped_rows.alias("deduped_rows"),
        sc(dedup_counts, "o").alias("off_grid_rows"),
        *[
            sc(full_counts, c).alias(c)
            for c in (
                "grid_rows",
                "missing_slots",
                "speed_outliers",
                "power_outliers",
                "direction_outliers",
                "speed_imputed",
                "power_imputed",
                "direction_imputed",
            )
        ],
        sc(summary_counts, "s").alias("summary_rows"),
        sc(summary_counts, "a").alias("anomalies"),
    )
    balanced = (F.col("raw_rows") == F.col("null_key_rows") + F.col("duplicate_rows") + F.col("deduped_rows")) & (
        F.col("deduped_rows") == F.col("off_grid_rows") + F.col("grid_rows") - F.col("missing_slots")
    )
    return out.withColumn("balanced", balanced)


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deduplicated reading, off-hour ones included, aggregated per turbine and clock hour."""
    deduped = timeline.dedupe_readings(_keyed(spark, data_dir))
    valid_dir = F.col("wind_direction").isNotNull() & (F.col("wind_direction") >= 0) & (F.col("wind_direction") < 360)
    return deduped.groupBy("turbine_id", floor_to_step("timestamp", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(F.when(is_valid_non_negative("wind_speed"), F.col("wind_speed"))).alias("mean_wind_speed_ms"),
        F.avg(F.when(is_valid_non_negative("power_output"), F.col("power_output"))).alias("mean_power_mw"),
        F.max_by(F.when(valid_dir, F.col("wind_direction")), F.when(valid_dir, F.col("timestamp"))).alias(
            "last_direction"
        ),
    )


def approx_reporting_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and approximate distinct turbines per day (HyperLogLog, 1% standard error)."""
    keyed = _keyed(spark, data_dir)
    return keyed.groupBy(utc_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("turbine_id", 0.01).alias("turbines"),
    )


def approx_fleet_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily 5th, 50th and 95th percentiles of valid deduplicated power."""
    deduped = timeline.dedupe_readings(_keyed(spark, data_dir))
    valid = deduped.where(is_valid_non_negative("power_output"))
    out = valid.groupBy(utc_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("values"),
        F.percentile_approx("power_output", [0.05, 0.5, 0.95], 10_000).alias("_q"),
    )
    return out.select(
        "event_date",
        "values",
        F.col("_q")[0].alias("p05_power_mw"),
        F.col("_q")[1].alias("p50_power_mw"),
        F.col("_q")[2].alias("p95_power_mw"),
    )


def approx_site_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily 10th, 50th and 90th percentiles of valid deduplicated wind speed per site."""
    deduped = timeline.dedupe_readings(_keyed(spark, data_dir))
    valid = deduped.where(is_valid_non_negative("wind_speed")).select(
        "turbine_id", utc_date("timestamp").alias("event_date"), "wind_speed"
    )
    # Broadcasting the registry keeps a busy turbine's readings where they are;
    # a registry too large to broadcast is joined by shuffle with skew splitting.
    joined = join_registry(valid, spark, data_dir, "site_code", site_required=True)
    out = joined.groupBy("site_code", "event_date").agg(
        F.count(F.lit(1)).alias("values"),
        F.percentile_approx("wind_speed", [0.1, 0.5, 0.9], 10_000).alias("_q"),
    )
    return out.select(
        "site_code",
        "event_date",
        "values",
        F.col("_q")[0].alias("p10_speed_ms"),
        F.col("_q")[1].alias("p50_speed_ms"),
        F.col("_q")[2].alias("p90_speed_ms"),
    )


# A raw value repeated unchanged over at least this many consecutive hourly
# slots is reported as a stuck sensor.
STUCK_MIN_HOURS = 6


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive observed slots where a raw measure repeats the same value.

    A frozen logger or a failed sensor keeps sending its last value; such runs
    pass the IQR fences but are not real readings. Per turbine and measure, a
    run is a maximal stretch of consecutive grid hours whose raw value is
    present and equal; runs of at least ``STUCK_MIN_HOURS`` are reported. Zero
    power is left out, since a stopped turbine legitimately reports 0.
    """
    slots = clean_tables(spark, data_dir).slots
    # Every hour has a slot, so a run goes on where the slot before has the same value. One
    # sort serves the three measures, and only the last slot of each long run is unpivoted.
    hours = Window.partitionBy("turbine_id").orderBy("timestamp")
    so_far = hours.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    measures = ("wind_speed", "wind_direction", "power_output")
    values, goes_on, starts, runs = {}, {}, {}, []
    for m in measures:
        value = F.col(m).cast("double")
        usable = value.isNotNull() & ~F.isnan(value) & (F.lit(m != "power_output") | (value != 0))
        values[f"_{m}"] = F.when(usable, value)
        goes_on[f"_{m}_on"] = F.coalesce(F.lag(f"_{m}").over(hours) == F.col(f"_{m}"), F.lit(False))
        starts[f"_{m}_start"] = F.last(F.when(~F.col(f"_{m}_on"), F.col("timestamp")), ignorenulls=True).over(so_far)
        starts[f"_{m}_ends"] = ~F.coalesce(F.lead(f"_{m}_on").over(hours), F.lit(False))
        length = ((micros("timestamp") - micros(f"_{m}_start")) / MICROS_PER_HOUR + 1).cast("long")
        run = F.struct(F.lit(m).alias("measure"), F.col(f"_{m}").alias("value"), F.col(f"_{m}_start").alias("run_start"), F.col("timestamp").alias("run_end"), length.alias("hours"))
        runs.append(F.when(F.col(f"_{m}").isNotNull() & F.col(f"_{m}_ends") & (length >= STUCK_MIN_HOURS), run))
    marked = slots.select("turbine_id", "timestamp", *(v.alias(k) for k, v in values.items())).withColumns(goes_on).withColumns(starts)
    return marked.select("turbine_id", F.explode(F.array_compact(F.array(*runs))).alias("_run")).select("turbine_id", "_run.*")


def daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per turbine and day: share of observed hours producing power, and of all grid hours.

    ``producing_hours`` counts observed slots with valid positive raw power;
    ``availability`` is producing over observed hours (null when none was
    observed) and ``time_availability`` producing over the day's grid hours.
    """
    full = clean_tables(spark, data_dir).full
    observed = ~F.col("is_missing_record")
    producing = observed & F.col("power_output_clean_raw").isNotNull() & (F.col("power_output_clean_raw") > 0)
    out = full.groupBy("turbine_id", "event_date").agg(
        F.count(F.lit(1)).alias("grid_hours"),
        F.count_if(observed).alias("observed_hours"),
        F.count_if(producing).alias("producing_hours"),
    )
    return out.select(
        "turbine_id",
        "event_date",
        "grid_hours",
        "observed_hours",
        "producing_hours",
        F.when(F.col("observed_hours") > 0, F.col("producing_hours") / F.col("observed_hours")).alias("availability"),
        (F.col("producing_hours") / F.col("grid_hours")).alias("time_availability"),
    )
