"""Quality, lineage and profile reports agree with their reference SQL; approximate
reports stay within their stated error of exact brute-force answers."""

from __future__ import annotations

import math
import os

import pytest

from anemo.plans import quality as Q
from anemo.plans import quality_sql as S
from tests.compare import assert_matches_sql, duckdb_rows, spark_rows

CASES = [
    ("unregistered_turbines", Q.unregistered_turbines, S.UNREGISTERED_TURBINES_SQL, False),
    ("busiest_turbines", Q.busiest_turbines, S.BUSIEST_TURBINES_SQL, True),
    ("service_date_violations", Q.service_date_violations, S.SERVICE_DATE_VIOLATIONS_SQL, False),
    ("silent_turbines", Q.silent_turbines, S.SILENT_TURBINES_SQL, False),
    ("sensor_null_rates", Q.sensor_null_rates, S.SENSOR_NULL_RATES_SQL, False),
    ("late_arrivals", Q.late_arrivals, S.LATE_ARRIVALS_SQL, False),
    ("source_file_inventory", Q.source_file_inventory, S.SOURCE_FILE_INVENTORY_SQL, False),
    ("duplicate_conflicts", Q.duplicate_conflicts, S.DUPLICATE_CONFLICTS_SQL, False),
    ("quality_breaches", Q.quality_breaches, S.QUALITY_BREACHES_SQL, False),
    ("dataset_profile", Q.dataset_profile, S.DATASET_PROFILE_SQL, False),
    ("run_reconciliation", Q.run_reconciliation, S.RUN_RECONCILIATION_SQL, False),
    ("hourly_resample", Q.hourly_resample, S.HOURLY_RESAMPLE_SQL, False),
    ("stuck_sensor_runs", Q.stuck_sensor_runs, S.STUCK_SENSOR_RUNS_SQL, False),
    ("daily_availability", Q.daily_availability, S.DAILY_AVAILABILITY_SQL, False),
]
IDS = [c[0] for c in CASES]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=IDS)
def test_quality_matches_sql_tiny(spark, sf_tiny, name, job, sql, ordered):
    assert_matches_sql(job(spark, sf_tiny), sql, sf_tiny, ordered=ordered)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=IDS)
def test_quality_matches_sql_odd(spark, odd_dir, name, job, sql, ordered):
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd tables")
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir, ordered=ordered)


def test_reconciliation_balances(spark, sf_small):
    row = Q.run_reconciliation(spark, sf_small).first()
    assert row["balanced"] is True


def _ranks_ok(values: list[float], got: float, p: float, tolerance: float) -> bool:
    """``got`` is a value whose rank is within ``tolerance`` ranks of ceil(p*n)."""
    n = len(values)
    target = max(1, math.ceil(p * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tolerance


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_fleet_power_quantiles_within_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip("no such tables")
    from anemo.plans import cleaning_sql

    _, rows = duckdb_rows(
        "WITH "
        + cleaning_sql.CLEANING_STEPS_SQL
        + """SELECT CAST(timezone('UTC', timestamp) AS DATE) AS d, list(power_output ORDER BY power_output)
             FROM deduped WHERE isfinite(power_output) AND power_output >= 0 GROUP BY 1""",
        data_dir,
    )
    exact = {d: vals for d, vals in rows}
    _, got = spark_rows(Q.approx_fleet_power_quantiles(spark, data_dir))
    assert len(got) == len(exact)
    for d, n, p05, p50, p95 in got:
        vals = exact[d]
        assert n == len(vals)
        tol = 0.01 * n
        assert _ranks_ok(vals, p05, 0.05, tol) and _ranks_ok(vals, p50, 0.5, tol) and _ranks_ok(vals, p95, 0.95, tol)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_site_speed_quantiles_within_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip("no such tables")
    from anemo.plans import cleaning_sql

    _, rows = duckdb_rows(
        "WITH "
        + cleaning_sql.CLEANING_STEPS_SQL
        + """SELECT t.site_code, CAST(timezone('UTC', d.timestamp) AS DATE) AS day,
                    list(d.wind_speed ORDER BY d.wind_speed)
             FROM deduped d JOIN turbines t ON t.turbine_id = d.turbine_id
             WHERE t.site_code IS NOT NULL AND isfinite(d.wind_speed) AND d.wind_speed >= 0 GROUP BY 1, 2""",
        data_dir,
    )
    exact = {(s, d): vals for s, d, vals in rows}
    _, got = spark_rows(Q.approx_site_speed_quantiles(spark, data_dir))
    assert len(got) == len(exact)
    for s, d, n, p10, p50, p90 in got:
        vals = exact[(s, d)]
        assert n == len(vals)
        tol = 0.01 * n
        assert _ranks_ok(vals, p10, 0.1, tol) and _ranks_ok(vals, p50, 0.5, tol) and _ranks_ok(vals, p90, 0.9, tol)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_reporting_turbines_within_five_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip("no such tables")
    _, rows = duckdb_rows(
        """SELECT CAST(timezone('UTC', timestamp) AS DATE), CAST(count(*) AS BIGINT), count(DISTINCT turbine_id)
           FROM turbine_readings WHERE timestamp IS NOT NULL AND turbine_id IS NOT NULL GROUP BY 1""",
        data_dir,
    )
    exact = {d: (n, t) for d, n, t in rows}
    _, got = spark_rows(Q.approx_reporting_turbines(spark, data_dir))
    assert len(got) == len(exact)
    for d, n, t in got:
        assert n == exact[d][0]
        assert abs(t - exact[d][1]) <= 0.05 * exact[d][1]
