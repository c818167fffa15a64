"""Reference SQL (DuckDB dialect) for the corrections jobs."""

from anemo.plans.cleaning_sql import CLEANING_STEPS_SQL

EDIT_STEPS_SQL = """
e AS (
    SELECT *, lower(trim(action)) AS a, lower(trim(column_name)) AS c FROM reading_edits
),
v AS (
    SELECT *, coalesce(a = 'drop' OR (a IN ('null', 'set') AND c IN ('wind_speed', 'power_output', 'wind_direction')
                       AND (a = 'null' OR value IS NOT NULL)), false) AS valid
    FROM e
),
drops AS (SELECT DISTINCT turbine_id, timestamp FROM v WHERE valid AND a = 'drop'),
cells AS (
    SELECT turbine_id, timestamp, c, arg_max(a, (issued_at, edit_id)) AS act, arg_max(value, (issued_at, edit_id)) AS val
    FROM v WHERE valid AND a IN ('null', 'set') GROUP BY turbine_id, timestamp, c
),
edited AS (
    SELECT r.timestamp, r.turbine_id,
        CASE WHEN s.act IS NULL THEN r.wind_speed WHEN s.act = 'null' THEN NULL ELSE s.val END AS wind_speed,
        CASE WHEN d.act IS NULL THEN r.wind_direction WHEN d.act = 'null' THEN NULL
             ELSE CAST(trunc(d.val) AS INTEGER) END AS wind_direction,
        CASE WHEN p.act IS NULL THEN r.power_output WHEN p.act = 'null' THEN NULL ELSE p.val END AS power_output,
        r.source_file, r.received_at,
        (s.act IS NOT NULL OR d.act IS NOT NULL OR p.act IS NOT NULL) AS edited
    FROM turbine_readings r
    LEFT JOIN cells s ON s.turbine_id = r.turbine_id AND s.timestamp = r.timestamp AND s.c = 'wind_speed'
    LEFT JOIN cells d ON d.turbine_id = r.turbine_id AND d.timestamp = r.timestamp AND d.c = 'wind_direction'
    LEFT JOIN cells p ON p.turbine_id = r.turbine_id AND p.timestamp = r.timestamp AND p.c = 'power_output'
    WHERE NOT EXISTS (SELECT 1 FROM drops x WHERE x.turbine_id = r.turbine_id AND x.timestamp = r.timestamp)
)
"""

APPLY_KEYED_EDITS_SQL = "WITH " + EDIT_STEPS_SQL + "SELECT * FROM edited"

EDIT_REJECTIONS_SQL = (
    "WITH "
    + EDIT_STEPS_SQL
    + """
SELECT edit_id, turbine_id, timestamp, action,
       CASE WHEN NOT valid THEN 'invalid' ELSE 'no_match' END AS reason
FROM v
WHERE NOT valid OR NOT EXISTS (
    SELECT 1 FROM turbine_readings r WHERE r.turbine_id = v.turbine_id AND r.timestamp = v.timestamp)
"""
)

CORRECTED_DAILY_SUMMARY_SQL = (
    "WITH "
    + EDIT_STEPS_SQL.rstrip()
    + ",\n"
    + CLEANING_STEPS_SQL.replace(
        "SELECT * FROM turbine_readings WHERE timestamp IS NOT NULL AND turbine_id IS NOT NULL",
        "SELECT * EXCLUDE (edited) FROM edited WHERE timestamp IS NOT NULL AND turbine_id IS NOT NULL",
    )
    + """
SELECT event_date, turbine_id, min_power_output_mw, max_power_output_mw, avg_power_output_mw,
       stddev_power_output_mw, expected_reading_count, observed_reading_count,
       imputed_power_reading_count, power_outlier_reading_count, completeness_pct,
       fleet_mean_power_mw, fleet_stddev_power_mw, anomaly_lower_bound_mw, anomaly_upper_bound_mw,
       z_score, is_anomaly
FROM scored
"""
)
