"""The report jobs agree with their reference SQL on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from anemo.plans import fleet_reports as R
from anemo.plans import fleet_reports_sql as S
from tests.compare import assert_matches_sql

CASES = [
    ("site_daily_energy", R.site_daily_energy, S.SITE_DAILY_ENERGY_SQL),
    ("country_daily_energy", R.country_daily_energy, S.COUNTRY_DAILY_ENERGY_SQL),
    ("site_model_rollup", R.site_model_rollup, S.SITE_MODEL_ROLLUP_SQL),
    ("capacity_factor_daily", R.capacity_factor_daily, S.CAPACITY_FACTOR_DAILY_SQL),
    ("power_curve_bins", R.power_curve_bins, S.POWER_CURVE_BINS_SQL),
    ("wind_rose", R.wind_rose, S.WIND_ROSE_SQL),
    ("hourly_fleet_output", R.hourly_fleet_output, S.HOURLY_FLEET_OUTPUT_SQL),
    ("hour_of_day_profile", R.hour_of_day_profile, S.HOUR_OF_DAY_PROFILE_SQL),
    ("hour_of_day_pivot", R.hour_of_day_pivot, S.HOUR_OF_DAY_PIVOT_SQL),
    ("missing_hour_runs", R.missing_hour_runs, S.MISSING_HOUR_RUNS_SQL),
    ("site_top_outages", R.site_top_outages, S.SITE_TOP_OUTAGES_SQL),
    ("anomaly_streaks", R.anomaly_streaks, S.ANOMALY_STREAKS_SQL),
    ("rolling_7day_power", R.rolling_7day_power, S.ROLLING_7DAY_POWER_SQL),
    ("day_over_day_change", R.day_over_day_change, S.DAY_OVER_DAY_CHANGE_SQL),
    ("anomaly_rate_by_site", R.anomaly_rate_by_site, S.ANOMALY_RATE_BY_SITE_SQL),
    ("site_peer_anomalies", R.site_peer_anomalies, S.SITE_PEER_ANOMALIES_SQL),
    ("imputation_rates", R.imputation_rates, S.IMPUTATION_RATES_SQL),
]
IDS = [c[0] for c in CASES]


@pytest.mark.parametrize("name,job,sql", CASES, ids=IDS)
def test_report_matches_sql_tiny(spark, sf_tiny, name, job, sql):
    assert_matches_sql(job(spark, sf_tiny), sql, sf_tiny, rel=1e-9, abs_=1e-9)


@pytest.mark.parametrize("name,job,sql", CASES, ids=IDS)
def test_report_matches_sql_odd(spark, odd_dir, name, job, sql):
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd tables")
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir, rel=1e-9, abs_=1e-9)


def _brute_force_rank(stats):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    w = Window.partitionBy("event_date").orderBy(F.col("avg_power_output_mw").desc())
    n = F.count(F.lit(1)).over(Window.partitionBy("event_date"))
    ranked = stats.where(F.col("avg_power_output_mw").isNotNull()).select(
        "event_date", "turbine_id", "avg_power_output_mw", F.rank().over(w).cast("long").alias("power_rank"), n.alias("n")
    )
    return ranked.select(
        "event_date",
        "turbine_id",
        "avg_power_output_mw",
        "power_rank",
        F.when(F.col("n") > 1, (F.col("power_rank") - 1) / (F.col("n") - 1)).otherwise(0.0).alias("percent_rank"),
        F.col("n").cast("long").alias("turbines_ranked"),
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fleet_rank_daily_matches_window_rank(spark, data_root, folder):
    """Bucketed ranking equals one window rank per day over the same means."""
    from anemo.plans import cleaning
    from tests.compare import spark_rows

    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip("no such tables")
    got = sorted(spark_rows(R.fleet_rank_daily(spark, data_dir))[1])
    expected = sorted(spark_rows(_brute_force_rank(cleaning.daily_power_stats(spark, data_dir)))[1])
    assert got == expected
