"""Reference SQL (DuckDB dialect) for the publishing jobs."""

from anemo.plans.cleaning_sql import CLEANING_STEPS_SQL
from anemo.plans.landing_sql import CSV_PARSE_STEPS_SQL

PUBLISH_TABLES_SQL = (
    "WITH "
    + CLEANING_STEPS_SQL
    + """
SELECT 'cleaned_turbine_readings' AS table_name, event_date, CAST(count(*) AS BIGINT) AS row_count
FROM cleaned GROUP BY event_date
UNION ALL
SELECT 'daily_turbine_summary', event_date, CAST(count(*) AS BIGINT) FROM scored GROUP BY event_date
"""
)

INCREMENTAL_REFRESH_SQL = (
    "WITH "
    + CLEANING_STEPS_SQL
    + "SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS event_date FROM deduped"
)

FLEET_CLEANING_RUN_SQL = (
    "WITH "
    + CSV_PARSE_STEPS_SQL
    + ",\n"
    + CLEANING_STEPS_SQL.replace(
        """    SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, source_file, received_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY turbine_id, timestamp
            ORDER BY received_at NULLS LAST, source_file NULLS LAST, wind_speed NULLS LAST,
                     wind_direction NULLS LAST, power_output NULLS LAST
        ) AS rn
        FROM keyed
    ) WHERE rn = 1""",
        """    SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, source_file,
           landed_at AS received_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY turbine_id, timestamp ORDER BY landed_at, source_file, line_no
        ) AS rn
        FROM keyed
    ) WHERE rn = 1""",
    ).replace(
        "SELECT * FROM turbine_readings WHERE timestamp IS NOT NULL AND turbine_id IS NOT NULL",
        "SELECT * FROM parsed WHERE timestamp IS NOT NULL AND turbine_id IS NOT NULL",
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
