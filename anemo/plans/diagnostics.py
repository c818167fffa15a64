"""Faults that show in a turbine's own history or against its site: stoppages, shifts, sensors, imputation error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anemo.functions.numeric import is_valid_non_negative
from anemo.operators.lineage import materialize
from anemo.plans.cleaning import clean_tables
from anemo.plans.models import expected_power, expected_power_shortfall, fitted_curves
from anemo.plans.registry import join_registry


def windy_stoppages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times when a turbine stood still in sufficient wind, with the energy lost.

    A stoppage goes on until the next hour with power; hours without a valid
    power reading do not end it.
    """
    columns = ["turbine_id", "timestamp", "wind_speed", "power_output", "wind_speed_clean_raw", "power_output_clean_raw"]
    full = materialize(clean_tables(spark, data_dir).full.select(*columns))
    by_turbine = Window.partitionBy("turbine_id").orderBy("timestamp")
    running = full.where(is_valid_non_negative("power_output")).withColumn(
        "_restarts", F.sum((F.col("power_output") > 0).cast("int")).over(by_turbine)
    )
    still = running.where("power_output = 0").join(fitted_curves(spark, data_dir, full), "turbine_id")
    v, cut_in, cut_out = F.col("wind_speed"), F.col("cut_in_speed_ms"), F.col("cut_out_speed_ms")
    windy = F.coalesce((v >= cut_in) & (v < cut_out), F.lit(False))
    a, b = F.col("intercept_mw"), F.col("cubic_coef")
    lost = F.when(windy & a.isNotNull(), expected_power(v, a, b, cut_in, F.col("rated_speed_ms"), cut_out, F.col("rated_power_mw")))
    stoppages = still.groupBy("turbine_id", "_restarts").agg(
        F.min("timestamp").alias("stopped_from"),
        F.max("timestamp").alias("stopped_to"),
        F.count(F.lit(1)).alias("stopped_hours"),
        F.count_if(windy).alias("windy_hours"),
        F.sum(lost).alias("lost_mwh"),
    )
    return stoppages.where("windy_hours > 0").drop("_restarts")


def largest_shifts(days: DataFrame, least_days: int = 7) -> DataFrame:
    """The day that best splits each turbine's days into two constant ratios of actual to expected energy.

    ``days`` has turbine_id, event_date, actual_mwh and expected_mwh (above 0).
    The error of a split is summed over the days themselves, not derived from
    sums of squares, so a perfect fit has no error left from rounding.
    """
    turbine = Window.partitionBy("turbine_id")
    order = turbine.orderBy("event_date")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    a, e = F.col("actual_mwh"), F.col("expected_mwh")
    ratio = lambda frame: F.sum(a * e).over(frame) / F.sum(e * e).over(frame)
    split = days.select(
        "turbine_id",
        "event_date",
        F.count(F.lit(1)).over(before).alias("_before"),
        F.count(F.lit(1)).over(after).alias("_after"),
        ratio(before).alias("ratio_before"),
        ratio(after).alias("ratio_after"),
        ratio(turbine).alias("_ratio"),
        F.collect_list(F.struct(F.col("event_date").alias("d"), a.alias("a"), e.alias("e"))).over(turbine).alias("_days"),
    ).where((F.col("_before") >= least_days) & (F.col("_after") >= least_days))

    def error(of) -> Column:
        return F.aggregate("_days", F.lit(0.0), lambda total, x: total + F.pow(x["a"] - of(x) * x["e"], 2))

    two = error(lambda x: F.when(x["d"] < F.col("event_date"), F.col("ratio_before")).otherwise(F.col("ratio_after")))
    errors = split.select("turbine_id", "event_date", "ratio_before", "ratio_after", two.alias("two"), error(lambda x: F.col("_ratio")).alias("one"))
    best = errors.groupBy("turbine_id").agg(F.min(F.struct("two", "event_date", "ratio_before", "ratio_after", "one")).alias("b"))
    share = F.when(F.col("b.one") > 0, F.greatest(F.lit(0.0), 1 - F.col("b.two") / F.col("b.one")))
    return best.select(
        "turbine_id",
        F.col("b.event_date").alias("shift_date"),
        "b.ratio_before",
        "b.ratio_after",
        (F.col("b.ratio_after") - F.col("b.ratio_before")).alias("ratio_change"),
        share.alias("explained_share"),
    )


def performance_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each turbine's output relative to its model's power curve shifted most."""
    days = expected_power_shortfall(spark, data_dir)
    return largest_shifts(days.where("expected_mwh > 0 and actual_mwh is not null"))


def misaligned_sensors(located: DataFrame) -> DataFrame:
    """Each turbine's direction offset and speed bias against all other turbines of its site at the same times.

    Sums over a site and time stand in for its pairs: the differences to all
    others follow from a turbine's own value and the site's totals.
    """
    speed, angle = F.col("wind_speed_clean_raw"), F.radians("wind_direction_clean_raw")
    rows = located.select("turbine_id", "site_code", "timestamp", speed.alias("_v"), F.cos(angle).alias("_cos"), F.sin(angle).alias("_sin"))
    site = rows.groupBy("site_code", "timestamp").agg(
        F.count("_v").alias("_speeds"),
        F.sum("_v").alias("_speed_sum"),
        F.count("_cos").alias("_directions"),
        F.sum("_cos").alias("_cos_sum"),
        F.sum("_sin").alias("_sin_sum"),
    )
    own_cos, own_sin, all_cos, all_sin = (F.col(c) for c in ("_cos", "_sin", "_cos_sum", "_sin_sum"))
    sums = rows.join(site, ["site_code", "timestamp"]).groupBy("turbine_id", "site_code").agg(
        F.coalesce(F.sum(F.when(F.col("_v").isNotNull(), F.col("_speeds") - 1)), F.lit(0)).alias("speed_pairs"),
        F.sum(F.col("_speeds") * F.col("_v") - F.col("_speed_sum")).alias("_bias"),
        F.coalesce(F.sum(F.when(own_cos.isNotNull(), F.col("_directions") - 1)), F.lit(0)).alias("direction_pairs"),
        F.sum(own_cos * all_cos + own_sin * all_sin - 1).alias("_x"),
        F.sum(own_sin * all_cos - own_cos * all_sin).alias("_y"),
    )
    pairs = F.when(F.col("direction_pairs") > 0, F.col("direction_pairs"))
    agreement = F.when(pairs.isNotNull(), F.least(F.lit(1.0), F.hypot("_x", "_y") / pairs))
    degrees = F.degrees(F.atan2("_y", "_x"))
    return sums.select(
        "turbine_id",
        "site_code",
        "speed_pairs",
        F.when(F.col("speed_pairs") > 0, F.col("_bias") / F.col("speed_pairs")).alias("speed_bias_ms"),
        "direction_pairs",
        F.when(agreement >= 1e-6, F.when(degrees <= -180, F.lit(180.0)).otherwise(degrees)).alias("direction_offset_deg"),
        agreement.alias("direction_agreement"),
    )


def sensor_misalignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind vanes and anemometers that are out of line with the rest of their site."""
    columns = ["turbine_id", "timestamp", "wind_speed_clean_raw", "wind_direction_clean_raw"]
    full = clean_tables(spark, data_dir).full.select(*columns)
    return misaligned_sensors(materialize(join_registry(full, spark, data_dir, "site_code", site_required=True)))


def imputation_errors(values: DataFrame) -> DataFrame:
    """Error of median fills for rows of (turbine_id, event_date, measure, value), each left out in turn.

    A value is filled with the median of its turbine-day's other values, or of the
    turbine's other values where the day has none. A day has few expected times,
    and so has a turbine, so their sorted values fit in one row.
    """

    def fill(ordered: Column, place: Column) -> Column:
        """Median of the sorted values without the one at ``place`` (from 0)."""
        middle = F.floor(F.size(ordered) / 2).cast("int")
        return F.get(ordered, F.when(place >= middle, middle - 1).otherwise(middle))

    keys = ["turbine_id", "measure"]
    day = F.col("_day")
    days = values.where("value is not null").groupBy(*keys, "event_date").agg(F.array_sort(F.collect_list("value")).alias("_day"))
    errors = F.when(F.size(day) > 1, F.transform(day, lambda x, i: fill(day, i) - x)).otherwise(F.array().cast("array<double>"))
    turbines = days.withColumn("_errors", errors).groupBy(*keys).agg(
        F.flatten(F.collect_list("_errors")).alias("_errors"),
        F.collect_list(F.when(F.size(day) == 1, day[0])).alias("_alone"),
        F.array_sort(F.flatten(F.collect_list("_day"))).alias("_all"),
    )
    every = F.col("_all")
    lone = F.transform("_alone", lambda x: fill(every, (F.array_position(every, x) - 1).cast("int")) - x)
    lone = F.when(F.size(every) > 1, lone).otherwise(F.array().cast("array<double>"))
    error = turbines.withColumn("_lone", lone).select(
        *keys, F.size("_lone").cast("long").alias("turbine_median_fills"), F.explode(F.concat("_errors", "_lone")).alias("_e")
    )
    return error.groupBy(*keys, "turbine_median_fills").agg(
        F.count(F.lit(1)).alias("tested_slots"), F.avg("_e").alias("mean_error"), F.avg(F.abs("_e")).alias("mean_abs_error")
    ).select(*keys, "tested_slots", "turbine_median_fills", "mean_error", "mean_abs_error")


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far imputed speed and power lie from the truth, with every valid value imputed in turn."""
    measures = [F.col(f"{m}_clean_raw").alias(m) for m in ("wind_speed", "power_output")]
    full = clean_tables(spark, data_dir).full.select("turbine_id", "event_date", *measures)
    return imputation_errors(full.unpivot(["turbine_id", "event_date"], ["wind_speed", "power_output"], "measure", "value"))
