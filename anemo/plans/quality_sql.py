"""Reference SQL (DuckDB dialect) for the exact reports in ``anemo.plans.quality``."""

from anemo.plans.cleaning_sql import CLEANING_STEPS_SQL

_W = "WITH " + CLEANING_STEPS_SQL

UNREGISTERED_TURBINES_SQL = """
SELECT r.turbine_id, CAST(count(*) AS BIGINT) AS rows, min(r.timestamp) AS first_timestamp,
       max(r.timestamp) AS last_timestamp, CAST(count(DISTINCT r.source_file) AS BIGINT) AS files
FROM turbine_readings r
WHERE r.turbine_id IS NOT NULL AND r.turbine_id NOT IN (SELECT turbine_id FROM turbines)
GROUP BY r.turbine_id
"""

BUSIEST_TURBINES_SQL = """
WITH c AS (SELECT turbine_id, CAST(count(*) AS BIGINT) AS rows FROM turbine_readings
           WHERE turbine_id IS NOT NULL GROUP BY turbine_id)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, turbine_id) AS INTEGER) AS row_rank, turbine_id, rows,
       rows / (SELECT sum(rows) FROM c) AS share
FROM c ORDER BY rows DESC, turbine_id LIMIT 10
"""

SERVICE_DATE_VIOLATIONS_SQL = """
WITH r AS (SELECT turbine_id, CAST(timezone('UTC', timestamp) AS DATE) AS d FROM turbine_readings
           WHERE timestamp IS NOT NULL AND turbine_id IS NOT NULL),
v AS (SELECT t.turbine_id, t.commissioned_on, t.decommissioned_on,
             CAST(count(*) FILTER (WHERE r.d < t.commissioned_on) AS BIGINT) AS rows_before,
             CAST(count(*) FILTER (WHERE r.d > t.decommissioned_on) AS BIGINT) AS rows_after
      FROM r JOIN turbines t ON t.turbine_id = r.turbine_id GROUP BY 1, 2, 3)
SELECT * FROM v WHERE rows_before + rows_after > 0
"""

SILENT_TURBINES_SQL = """
WITH p AS (SELECT min(CAST(timezone('UTC', timestamp) AS DATE)) AS a, max(CAST(timezone('UTC', timestamp) AS DATE)) AS b
           FROM turbine_readings WHERE timestamp IS NOT NULL)
SELECT t.turbine_id, t.site_code, t.model_code, t.feed
FROM turbines t, p
WHERE t.commissioned_on <= p.b AND (t.decommissioned_on IS NULL OR t.decommissioned_on >= p.a)
  AND NOT EXISTS (SELECT 1 FROM turbine_readings r WHERE r.turbine_id = t.turbine_id AND r.timestamp IS NOT NULL)
"""

SENSOR_NULL_RATES_SQL = """
WITH r AS (SELECT * FROM turbine_readings WHERE turbine_id IS NOT NULL)
SELECT turbine_id, 'wind_speed' AS measure, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE wind_speed IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE wind_speed IS NOT NULL AND NOT isfinite(wind_speed)) AS BIGINT) AS non_finite_values,
       CAST(count(*) FILTER (WHERE isfinite(wind_speed) AND wind_speed < 0) AS BIGINT) AS negative_values,
       CAST(0 AS BIGINT) AS out_of_range_values,
       count(*) FILTER (WHERE wind_speed IS NULL) / count(*) AS null_share
FROM r GROUP BY turbine_id
UNION ALL
SELECT turbine_id, 'wind_direction', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE wind_direction IS NULL) AS BIGINT), CAST(0 AS BIGINT),
       CAST(count(*) FILTER (WHERE wind_direction < 0) AS BIGINT),
       CAST(count(*) FILTER (WHERE wind_direction >= 360) AS BIGINT),
       count(*) FILTER (WHERE wind_direction IS NULL) / count(*)
FROM r GROUP BY turbine_id
UNION ALL
SELECT turbine_id, 'power_output', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE power_output IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE power_output IS NOT NULL AND NOT isfinite(power_output)) AS BIGINT),
       CAST(count(*) FILTER (WHERE isfinite(power_output) AND power_output < 0) AS BIGINT), CAST(0 AS BIGINT),
       count(*) FILTER (WHERE power_output IS NULL) / count(*)
FROM r GROUP BY turbine_id
"""

LATE_ARRIVALS_SQL = """
WITH r AS (SELECT CAST(timezone('UTC', timestamp) AS DATE) AS event_date,
                  (epoch_us(received_at) - epoch_us(timestamp)) / 3600000000.0 AS delay
           FROM turbine_readings WHERE timestamp IS NOT NULL AND turbine_id IS NOT NULL)
SELECT event_date, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE delay > 72) AS BIGINT) AS late_rows,
       count(*) FILTER (WHERE delay > 72) / count(*) AS late_share, max(delay) AS max_delay_hours
FROM r GROUP BY event_date
"""

SOURCE_FILE_INVENTORY_SQL = """
SELECT source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE timestamp IS NOT NULL AND turbine_id IS NOT NULL) AS BIGINT) AS keyed_rows,
       CAST(count(DISTINCT turbine_id) AS BIGINT) AS turbines, min(timestamp) AS min_timestamp,
       max(timestamp) AS max_timestamp, min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM turbine_readings GROUP BY source_file
"""

DUPLICATE_CONFLICTS_SQL = """
WITH k AS (SELECT * FROM turbine_readings WHERE timestamp IS NOT NULL AND turbine_id IS NOT NULL),
g AS (
    SELECT turbine_id, timestamp, CAST(count(*) AS BIGINT) AS row_count,
           CAST(count(DISTINCT (coalesce(CAST(wind_speed AS VARCHAR), '<null>') || '|'
                || coalesce(CAST(wind_direction AS VARCHAR), '<null>') || '|'
                || coalesce(CAST(power_output AS VARCHAR), '<null>'))) AS BIGINT) AS versions,
           min(received_at) AS first_received_at, max(received_at) AS last_received_at,
           max(power_output) FILTER (WHERE isfinite(power_output))
             - min(power_output) FILTER (WHERE isfinite(power_output)) AS power_spread_mw
    FROM k GROUP BY turbine_id, timestamp
)
SELECT * FROM g WHERE versions >= 2
"""

QUALITY_BREACHES_SQL = (
    _W
    + """,
q AS (
    SELECT turbine_id, event_date,
        round(CAST(count(*) FILTER (WHERE NOT is_missing_record) AS DECIMAL(38, 6)) * 100 / count(*), 2)::DOUBLE
            AS completeness_pct,
        CASE WHEN count(*) FILTER (WHERE NOT is_missing_record) > 0 THEN
            count(*) FILTER (WHERE NOT is_missing_record AND wind_speed IS NULL)
            / count(*) FILTER (WHERE NOT is_missing_record) END AS speed_null_share,
        CASE WHEN count(*) FILTER (WHERE NOT is_missing_record) > 0 THEN
            count(*) FILTER (WHERE NOT is_missing_record AND power_output IS NULL)
            / count(*) FILTER (WHERE NOT is_missing_record) END AS power_null_share,
        CASE WHEN count(*) FILTER (WHERE NOT is_missing_record) > 0 THEN
            count(*) FILTER (WHERE NOT is_missing_record AND wind_direction IS NULL)
            / count(*) FILTER (WHERE NOT is_missing_record) END AS direction_null_share
    FROM cleaned GROUP BY turbine_id, event_date
),
f AS (
    SELECT *, completeness_pct < 95.0 AS completeness_breach,
        coalesce(speed_null_share > 0.05 OR power_null_share > 0.05 OR direction_null_share > 0.05, false)
            AS null_breach
    FROM q
)
SELECT * FROM f WHERE completeness_breach OR null_breach
"""
)

DATASET_PROFILE_SQL = (
    _W
    + """
SELECT CAST(count(DISTINCT source_file) AS BIGINT) AS files, CAST(count(DISTINCT turbine_id) AS BIGINT) AS turbines,
       CAST(count(*) AS BIGINT) AS total_rows, CAST(count(DISTINCT timestamp) AS BIGINT) AS distinct_timestamps,
       min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp,
       CAST(sum(CAST(timestamp IS NULL AS INT) + CAST(turbine_id IS NULL AS INT) + CAST(wind_speed IS NULL AS INT)
           + CAST(wind_direction IS NULL AS INT) + CAST(power_output IS NULL AS INT)) AS BIGINT) AS null_cells,
       (SELECT CAST(count(*) AS BIGINT) FROM grid) AS expected_slots,
       (SELECT CAST(count(*) AS BIGINT) FROM slots WHERE is_missing_record) AS missing_slots,
       (SELECT CAST(count(*) AS BIGINT) FROM scored WHERE is_anomaly) AS anomalies
FROM turbine_readings
"""
)

RUN_RECONCILIATION_SQL = (
    _W
    + """,
c AS (
    SELECT
        (SELECT CAST(count(DISTINCT source_file) AS BIGINT) FROM turbine_readings) AS files,
        (SELECT CAST(count(*) AS BIGINT) FROM turbine_readings) AS raw_rows,
        (SELECT CAST(count(*) AS BIGINT) FROM turbine_readings WHERE timestamp IS NULL OR turbine_id IS NULL)
            AS null_key_rows,
        (SELECT CAST(count(*) AS BIGINT) FROM keyed) - (SELECT CAST(count(*) AS BIGINT) FROM deduped)
            AS duplicate_rows,
        (SELECT CAST(count(*) AS BIGINT) FROM deduped) AS deduped_rows,
        (SELECT CAST(count(*) AS BIGINT) FROM deduped d WHERE NOT EXISTS (
            SELECT 1 FROM grid g WHERE g.turbine_id = d.turbine_id AND g.timestamp = d.timestamp)) AS off_grid_rows,
        (SELECT CAST(count(*) AS BIGINT) FROM cleaned) AS grid_rows,
        (SELECT CAST(count(*) AS BIGINT) FROM cleaned WHERE is_missing_record) AS missing_slots,
        (SELECT CAST(count(*) AS BIGINT) FROM cleaned WHERE wind_speed_outlier) AS speed_outliers,
        (SELECT CAST(count(*) AS BIGINT) FROM cleaned WHERE power_output_outlier) AS power_outliers,
        (SELECT CAST(count(*) AS BIGINT) FROM cleaned WHERE wind_direction_outlier) AS direction_outliers,
        (SELECT CAST(count(*) AS BIGINT) FROM cleaned WHERE wind_speed_imputed) AS speed_imputed,
        (SELECT CAST(count(*) AS BIGINT) FROM cleaned WHERE power_output_imputed) AS power_imputed,
        (SELECT CAST(count(*) AS BIGINT) FROM cleaned WHERE wind_direction_imputed) AS direction_imputed,
        (SELECT CAST(count(*) AS BIGINT) FROM scored) AS summary_rows,
        (SELECT CAST(count(*) AS BIGINT) FROM scored WHERE is_anomaly) AS anomalies
)
SELECT *, raw_rows = null_key_rows + duplicate_rows + deduped_rows
          AND deduped_rows = off_grid_rows + grid_rows - missing_slots AS balanced
FROM c
"""
)

HOURLY_RESAMPLE_SQL = (
    _W
    + """
SELECT turbine_id, date_trunc('hour', timestamp) AS hour, CAST(count(*) AS BIGINT) AS readings,
       avg(wind_speed) FILTER (WHERE isfinite(wind_speed) AND wind_speed >= 0) AS mean_wind_speed_ms,
       avg(power_output) FILTER (WHERE isfinite(power_output) AND power_output >= 0) AS mean_power_mw,
       arg_max(wind_direction, timestamp) FILTER (WHERE wind_direction >= 0 AND wind_direction < 360)
           AS last_direction
FROM deduped GROUP BY 1, 2
"""
)

STUCK_SENSOR_RUNS_SQL = (
    _W
    + """,
v AS (
    SELECT turbine_id, timestamp, m.measure,
        (epoch_us(timestamp) - (SELECT epoch_us(lo) FROM bounds)) // 3600000000 AS step,
        CASE m.measure WHEN 'wind_speed' THEN wind_speed WHEN 'wind_direction' THEN CAST(wind_direction AS DOUBLE)
             ELSE CASE WHEN power_output <> 0 THEN power_output END END AS val
    FROM slots, (VALUES ('wind_speed'), ('wind_direction'), ('power_output')) m(measure)
),
p AS (SELECT * FROM v WHERE val IS NOT NULL AND NOT isnan(val)),
s AS (
    SELECT *, CASE WHEN lag(val) OVER w IS NULL OR lag(val) OVER w <> val OR lag(step) OVER w <> step - 1
                   THEN 1 ELSE 0 END AS new_run
    FROM p WINDOW w AS (PARTITION BY turbine_id, measure ORDER BY step)
),
r AS (SELECT *, sum(new_run) OVER (PARTITION BY turbine_id, measure ORDER BY step
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id FROM s)
SELECT turbine_id, measure, min(val) AS value, min(timestamp) AS run_start, max(timestamp) AS run_end,
       CAST(count(*) AS BIGINT) AS hours
FROM r GROUP BY turbine_id, measure, run_id HAVING count(*) >= 6
"""
)

DAILY_AVAILABILITY_SQL = (
    _W
    + """
SELECT turbine_id, event_date, CAST(count(*) AS BIGINT) AS grid_hours,
       CAST(count(*) FILTER (WHERE NOT is_missing_record) AS BIGINT) AS observed_hours,
       CAST(count(*) FILTER (WHERE NOT is_missing_record AND power_output_clean_raw > 0) AS BIGINT) AS producing_hours,
       CASE WHEN count(*) FILTER (WHERE NOT is_missing_record) > 0 THEN
           count(*) FILTER (WHERE NOT is_missing_record AND power_output_clean_raw > 0)
           / count(*) FILTER (WHERE NOT is_missing_record) END AS availability,
       count(*) FILTER (WHERE NOT is_missing_record AND power_output_clean_raw > 0) / count(*) AS time_availability
FROM cleaned GROUP BY turbine_id, event_date
"""
)
