"""Reports over the cleaned hourly table and the registry.

Joins to the registry happen after the cleaned slots are reduced to one row
per (turbine, day) or per turbine wherever the report allows, so the join moves
a fraction of the slot rows. The fixed reference tables (``turbine_models``,
``sites``) are broadcast behind a row-count check; the registry grows with the
fleet and is joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anemo.functions.time import micros, utc_hour_of_day
from anemo.operators.anomaly import score_against_peers
from anemo.operators.joins import join_small, row_bound
from anemo.operators.lineage import materialize
from anemo.operators.ranking import rank_within_groups, top_k_per_group
from anemo.operators.runs import consecutive_runs
from anemo.operators.summary import daily_stats
from anemo.plans.cleaning import clean_tables, fleet_anomaly_scores, summarise
from anemo.plans.registry import join_registry, registry_columns
from anemo.sources import tables

# Dimension tables with at most this many rows are broadcast.
DIMENSION_ROW_LIMIT = 100_000


def _energy_per_turbine_day(full: DataFrame) -> DataFrame:
    """Per (turbine, day): slots, observed slots and energy (one hour per slot)."""
    return full.groupBy("turbine_id", "event_date").agg(
        F.count(F.lit(1)).alias("expected_slots"),
        F.count_if(~F.col("is_missing_record")).alias("observed_slots"),
        F.sum("power_output_clean").alias("_energy"),
    )


def site_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy per site with turbine and slot counts; unregistered turbines form a null site."""
    per_day = _energy_per_turbine_day(clean_tables(spark, data_dir).full)
    joined = join_registry(per_day, spark, data_dir, "site_code", how="left")
    return joined.groupBy("site_code", "event_date").agg(
        F.count(F.lit(1)).alias("turbines"),
        F.sum("expected_slots").cast("long").alias("expected_slots"),
        F.sum("observed_slots").cast("long").alias("observed_slots"),
        F.coalesce(F.sum("_energy"), F.lit(0.0)).alias("energy_mwh"),
    )


def country_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy, turbines and sites per country through the registry and the site table."""
    per_day = _energy_per_turbine_day(clean_tables(spark, data_dir).full)
    reg, reg_rows = registry_columns(spark, data_dir, "site_code", site_required=True)
    site_table = tables.sites(spark, data_dir)
    sites = site_table.select("site_code", "country_code")
    located = join_small(reg, sites, "site_code", "inner", known_rows=row_bound(site_table), max_rows=DIMENSION_ROW_LIMIT)
    joined = join_small(per_day, located, "turbine_id", "inner", known_rows=reg_rows)
    return joined.groupBy("country_code", "event_date").agg(
        F.count_distinct("site_code").alias("sites"),
        F.count(F.lit(1)).alias("turbines"),
        F.coalesce(F.sum("_energy"), F.lit(0.0)).alias("energy_mwh"),
    )


def site_model_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy over the whole period by site and model, by site and in total (a rollup)."""
    full = clean_tables(spark, data_dir).full
    per_turbine = full.groupBy("turbine_id").agg(F.sum("power_output_clean").alias("_energy"))
    joined = join_registry(per_turbine, spark, data_dir, "site_code", "model_code", site_required=True)
    rolled = joined.rollup("site_code", "model_code").agg(
        F.coalesce(F.sum("_energy"), F.lit(0.0)).alias("energy_mwh"),
        F.count(F.lit(1)).alias("turbines"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "site_model").when(F.col("_gid") == 1, "site").otherwise("total")
    return rolled.select(level.alias("level"), "site_code", "model_code", "energy_mwh", "turbines")


def capacity_factor_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean cleaned power over the rated power of the turbine's model."""
    stats = daily_stats(clean_tables(spark, data_dir).full)
    model_table = tables.turbine_models(spark, data_dir)
    models = model_table.select("model_code", "rated_power_mw")
    reg, reg_rows = registry_columns(spark, data_dir, "model_code")
    rated = join_small(reg, models, "model_code", "inner", known_rows=row_bound(model_table), max_rows=DIMENSION_ROW_LIMIT)
    joined = join_small(stats, rated, "turbine_id", "inner", known_rows=reg_rows)
    return joined.select(
        "turbine_id",
        "event_date",
        "model_code",
        "rated_power_mw",
        "avg_power_output_mw",
        (F.col("avg_power_output_mw") / F.col("rated_power_mw")).alias("capacity_factor"),
    )


def _valid_speed_power(full: DataFrame) -> DataFrame:
    return full.where(F.col("wind_speed_clean_raw").isNotNull() & F.col("power_output_clean_raw").isNotNull())


def power_curve_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empirical power curve per model in 0.5 m/s bins of valid speed."""
    full = _valid_speed_power(clean_tables(spark, data_dir).full)
    joined = join_registry(full, spark, data_dir, "model_code")
    binned = joined.withColumn("speed_bin_ms", F.floor(F.col("wind_speed_clean_raw") / 0.5) * 0.5)
    p = "power_output_clean_raw"
    return binned.groupBy("model_code", "speed_bin_ms").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(p).alias("mean_power_mw"),
        F.stddev_samp(p).alias("stddev_power_mw"),
        F.min(p).alias("min_power_mw"),
        F.max(p).alias("max_power_mw"),
    ).select("model_code", F.col("speed_bin_ms").cast("double"), "readings", "mean_power_mw", "stddev_power_mw", "min_power_mw", "max_power_mw")


# Speed classes of the wind rose: label and lower bound in m/s, each class
# running up to the next lower bound; the last is open-ended.
WIND_ROSE_SPEED_CLASSES = [("0-3", 0.0), ("3-6", 3.0), ("6-9", 6.0), ("9-12", 9.0), ("12-15", 12.0), ("15+", 15.0)]


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of valid readings per site by 16 direction sectors and six speed classes."""
    full = clean_tables(spark, data_dir).full
    valid = full.where(F.col("wind_speed_clean_raw").isNotNull() & F.col("wind_direction_clean_raw").isNotNull())
    sector = F.floor(F.pmod(F.col("wind_direction_clean_raw") + F.lit(11.25), F.lit(360.0)) / 22.5).cast("int")
    v = F.col("wind_speed_clean_raw")
    speed_class = None
    for label, lower in reversed(WIND_ROSE_SPEED_CLASSES):
        cond = v >= lower
        speed_class = F.when(cond, F.lit(label)) if speed_class is None else speed_class.when(cond, F.lit(label))
    # Pre-aggregate per turbine so the registry join moves one row per turbine and cell.
    per_turbine = valid.groupBy("turbine_id", sector.alias("sector"), speed_class.alias("speed_class")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    cells = (
        join_registry(per_turbine, spark, data_dir, "site_code", site_required=True)
        .groupBy("site_code", "sector", "speed_class")
        .agg(F.sum("_n").cast("long").alias("readings"))
    )
    # At most sites x 96 rows remain, so a window per site is small.
    share = F.col("readings") / F.sum("readings").over(Window.partitionBy("site_code"))
    return cells.select("site_code", "sector", "speed_class", "readings", share.alias("share"))


def hourly_fleet_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet totals per grid hour: slots, observed turbines, total and mean power, imputed share."""
    full = clean_tables(spark, data_dir).full
    return full.groupBy("timestamp").agg(
        F.count(F.lit(1)).alias("slots"),
        F.count_if(~F.col("is_missing_record")).alias("observed_turbines"),
        F.sum("power_output_clean").alias("total_power_mw"),
        F.avg("power_output_clean").alias("mean_power_mw"),
        (F.count_if(F.col("power_output_imputed")) / F.count(F.lit(1))).alias("imputed_share"),
    )


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cleaned power and speed per turbine and UTC hour of day."""
    full = clean_tables(spark, data_dir).full
    return full.groupBy("turbine_id", utc_hour_of_day("timestamp").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("slots"),
        F.avg("power_output_clean").alias("mean_power_mw"),
        F.avg("wind_speed_clean").alias("mean_wind_speed_ms"),
    )


def hour_of_day_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per turbine with its mean cleaned power in each UTC hour h00..h23."""
    full = clean_tables(spark, data_dir).full.withColumn("_hour", utc_hour_of_day("timestamp"))
    pivoted = full.groupBy("turbine_id").pivot("_hour", list(range(24))).agg(F.avg("power_output_clean"))
    return pivoted.select("turbine_id", *[F.col(str(h)).alias(f"h{h:02d}") for h in range(24)])


def missing_hour_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive missing hourly slots per turbine."""
    run = clean_tables(spark, data_dir)
    step = (micros("timestamp") - F.lit(run.bounds.start_micros or 0)) / F.lit(run.bounds.step_micros)
    return consecutive_runs(
        run.slots,
        "turbine_id",
        step,
        F.col("is_missing_record"),
        "timestamp",
        [
            F.min("timestamp").alias("run_start"),
            F.max("timestamp").alias("run_end"),
            F.count(F.lit(1)).alias("missing_hours"),
        ],
    )


def site_top_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three longest outages per site (salted two-phase top-k)."""
    runs = missing_hour_runs(spark, data_dir)
    located = join_registry(runs, spark, data_dir, "site_code", site_required=True)
    order = [F.col("missing_hours").desc(), F.col("run_start").asc(), F.col("turbine_id").asc()]
    top = top_k_per_group(located, ["site_code"], order, 3, ["turbine_id", "run_start"], rank_col="outage_rank")
    return top.select(
        "site_code", F.col("outage_rank").cast("int"), "turbine_id", "run_start", "run_end", "missing_hours"
    )


def anomaly_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive anomalous days per turbine with their low and high days."""
    summary = summarise(clean_tables(spark, data_dir))
    day_no = F.datediff(F.col("event_date"), F.lit("1970-01-01").cast("date"))
    return consecutive_runs(
        summary,
        "turbine_id",
        day_no,
        F.coalesce(F.col("is_anomaly"), F.lit(False)),
        "event_date",
        [
            F.min("event_date").alias("streak_start"),
            F.max("event_date").alias("streak_end"),
            F.count(F.lit(1)).alias("days"),
            F.count_if(F.col("avg_power_output_mw") < F.col("anomaly_lower_bound_mw")).alias("low_days"),
            F.count_if(F.col("avg_power_output_mw") > F.col("anomaly_upper_bound_mw")).alias("high_days"),
        ],
    )


def _day_number(col: str = "event_date"):
    return F.datediff(F.col(col), F.lit("1970-01-01").cast("date"))


def rolling_7day_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-calendar-day mean of each turbine's daily mean power."""
    stats = daily_stats(clean_tables(spark, data_dir).full).withColumn("_day", _day_number())
    w = Window.partitionBy("turbine_id").orderBy("_day").rangeBetween(-6, 0)
    return stats.select(
        "turbine_id",
        "event_date",
        "avg_power_output_mw",
        F.avg("avg_power_output_mw").over(w).alias("rolling_avg_power_mw"),
        F.count("avg_power_output_mw").over(w).alias("days_in_window"),
    )


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each turbine's daily mean power against the previous calendar day."""
    stats = daily_stats(clean_tables(spark, data_dir).full).withColumn("_day", _day_number())
    w = Window.partitionBy("turbine_id").orderBy("_day").rangeBetween(-1, -1)
    prev = F.first("avg_power_output_mw").over(w)
    out = stats.withColumn("previous_avg_power_mw", prev)
    change = F.col("avg_power_output_mw") - F.col("previous_avg_power_mw")
    pct = F.when(F.col("previous_avg_power_mw") != 0, change / F.col("previous_avg_power_mw") * 100)
    return out.select(
        "turbine_id",
        "event_date",
        "avg_power_output_mw",
        "previous_avg_power_mw",
        change.alias("change_mw"),
        pct.alias("change_pct"),
    )


def fleet_rank_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each turbine within its day by daily mean power, with percent rank."""
    run = clean_tables(spark, data_dir)
    # The daily means feed the bucket cut points, the bucket counts and the ranks.
    stats = materialize(daily_stats(run.full))
    ranked = rank_within_groups(
        stats,
        ["event_date"],
        "avg_power_output_mw",
        True,
        "power_rank",
        "turbines_ranked",
        groups_bound=run.bounds.days,
    )
    pct = F.when(F.col("turbines_ranked") > 1, (F.col("power_rank") - 1) / (F.col("turbines_ranked") - 1)).otherwise(
        F.lit(0.0)
    )
    return ranked.select(
        "event_date",
        "turbine_id",
        "avg_power_output_mw",
        "power_rank",
        pct.alias("percent_rank"),
        F.col("turbines_ranked").cast("long"),
    )


def anomaly_rate_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of turbine-days flagged anomalous per site, split into low and high."""
    scores = fleet_anomaly_scores(spark, data_dir)
    joined = join_registry(scores, spark, data_dir, "site_code", site_required=True)
    out = joined.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("turbine_days"),
        F.count_if(F.col("is_anomaly")).alias("anomalies"),
        F.count_if(F.col("deviation") == "low").alias("low"),
        F.count_if(F.col("deviation") == "high").alias("high"),
    )
    return out.withColumn("anomaly_rate", F.col("anomalies") / F.col("turbine_days"))


def site_peer_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly scoring with peers limited to the same site and day."""
    run = clean_tables(spark, data_dir)
    stats = daily_stats(run.full)
    reg, _ = registry_columns(spark, data_dir, "site_code", site_required=True)
    # The located daily rows feed both the scores and the site baselines.
    located = materialize(join_registry(stats, spark, data_dir, "site_code", site_required=True))
    # Peer groups are (site, day): at most the registry's sites times the days
    # of the grid, counted on the registry instead of the scored rows.
    sites = reg.select("site_code").distinct().count()
    scored = score_against_peers(
        located,
        ["site_code", "event_date"],
        mean_col="peer_mean_power_mw",
        stddev_col="peer_stddev_power_mw",
        baseline_rows=sites * run.bounds.days,
        extra_baseline_cols=True,
    )
    return scored.select(
        "site_code",
        "event_date",
        "turbine_id",
        "avg_power_output_mw",
        "peer_mean_power_mw",
        "peer_stddev_power_mw",
        F.col("_peer_rows").alias("peers"),
        "z_score",
        "is_anomaly",
    )


def imputation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per turbine: imputed slot counts per measure and turbine-level power fills."""
    full = clean_tables(spark, data_dir).full
    out = full.groupBy("turbine_id").agg(
        F.count(F.lit(1)).alias("slots"),
        F.count_if(F.col("wind_speed_imputed")).alias("speed_imputed"),
        F.count_if(F.col("power_output_imputed")).alias("power_imputed"),
        F.count_if(F.col("wind_direction_imputed")).alias("direction_imputed"),
        F.count_if(F.col("power_output_fill_level") == "turbine_median").alias("power_turbine_median_fills"),
        F.count_if(F.col("power_output_clean").isNull()).alias("unfilled_power"),
    )
    return out.withColumn("power_imputed_share", F.col("power_imputed") / F.col("slots"))

