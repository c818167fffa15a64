"""The cleaning jobs agree with their reference SQL on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from anemo.plans import cleaning, cleaning_sql
from tests.compare import assert_matches_sql

CASES = [
    ("require_keys", cleaning.require_keys, cleaning_sql.REQUIRE_KEYS_SQL, False),
    ("dedupe_readings", cleaning.dedupe_readings, cleaning_sql.DEDUPE_READINGS_SQL, False),
    ("expected_grid", cleaning.expected_grid, cleaning_sql.EXPECTED_GRID_SQL, False),
    ("fill_gaps", cleaning.fill_gaps, cleaning_sql.FILL_GAPS_SQL, False),
    ("off_grid_readings", cleaning.off_grid_readings, cleaning_sql.OFF_GRID_READINGS_SQL, False),
    ("iqr_fences", cleaning.iqr_fences, cleaning_sql.IQR_FENCES_SQL, False),
    ("flag_bad_readings", cleaning.flag_bad_readings, cleaning_sql.FLAG_BAD_READINGS_SQL, False),
    ("impute_speed_power", cleaning.impute_speed_power, cleaning_sql.IMPUTE_SPEED_POWER_SQL, False),
    ("fill_direction", cleaning.fill_direction, cleaning_sql.FILL_DIRECTION_SQL, False),
    ("cleaned_readings", cleaning.cleaned_readings, cleaning_sql.CLEANED_READINGS_SQL, False),
    ("daily_power_stats", cleaning.daily_power_stats, cleaning_sql.DAILY_POWER_STATS_SQL, False),
    ("daily_completeness", cleaning.daily_completeness, cleaning_sql.DAILY_COMPLETENESS_SQL, False),
    ("daily_turbine_summary", cleaning.daily_turbine_summary, cleaning_sql.DAILY_TURBINE_SUMMARY_SQL, False),
    ("fleet_daily_baseline", cleaning.fleet_daily_baseline, cleaning_sql.FLEET_DAILY_BASELINE_SQL, False),
    ("fleet_anomaly_scores", cleaning.fleet_anomaly_scores, cleaning_sql.FLEET_ANOMALY_SCORES_SQL, False),
    ("anomaly_report", cleaning.anomaly_report, cleaning_sql.ANOMALY_REPORT_SQL, True),
    ("monthly_turbine_power", cleaning.monthly_turbine_power, cleaning_sql.MONTHLY_TURBINE_POWER_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_tiny(spark, sf_tiny, name, job, sql, ordered):
    assert_matches_sql(job(spark, sf_tiny), sql, sf_tiny, rel=1e-9, abs_=1e-9, ordered=ordered)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_odd(spark, odd_dir, name, job, sql, ordered):
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd tables")
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir, rel=1e-9, abs_=1e-9, ordered=ordered)
