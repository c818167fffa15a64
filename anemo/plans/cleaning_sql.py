"""Reference SQL (DuckDB dialect) for the cleaning jobs.

Each constant states, over views named after the tables, what one job in
``anemo.plans.cleaning`` returns. They are the plain-SQL statement of the rules
and are used by the tests to check the Spark jobs row by row.
"""

# Shared steps: keyed rows, first arrival per key, the hourly grid, slots,
# outlier flags and masks, the median cascade and the direction fill.
CLEANING_STEPS_SQL = """
keyed AS (
    SELECT * FROM turbine_readings WHERE timestamp IS NOT NULL AND turbine_id IS NOT NULL
),
deduped AS (
    SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, source_file, received_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY turbine_id, timestamp
            ORDER BY received_at NULLS LAST, source_file NULLS LAST, wind_speed NULLS LAST,
                     wind_direction NULLS LAST, power_output NULLS LAST
        ) AS rn
        FROM keyed
    ) WHERE rn = 1
),
bounds AS (SELECT min(timestamp) AS lo, max(timestamp) AS hi FROM deduped),
grid_hours AS (
    SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS timestamp FROM bounds WHERE lo IS NOT NULL
),
grid AS (
    SELECT e.turbine_id, h.timestamp
    FROM (SELECT DISTINCT turbine_id FROM deduped) e, grid_hours h
),
slots AS (
    SELECT g.turbine_id, g.timestamp, d.wind_speed, d.wind_direction, d.power_output,
           d.source_file, d.received_at, d.received_at IS NULL AS is_missing_record
    FROM grid g LEFT JOIN deduped d ON d.turbine_id = g.turbine_id AND d.timestamp = g.timestamp
),
quartiles AS (
    SELECT turbine_id,
           quantile_disc(wind_speed, 0.25) FILTER (WHERE isfinite(wind_speed)) AS s_q1,
           quantile_disc(wind_speed, 0.75) FILTER (WHERE isfinite(wind_speed)) AS s_q3,
           quantile_disc(power_output, 0.25) FILTER (WHERE isfinite(power_output)) AS p_q1,
           quantile_disc(power_output, 0.75) FILTER (WHERE isfinite(power_output)) AS p_q3
    FROM slots GROUP BY turbine_id
),
flagged AS (
    SELECT s.*,
        coalesce(s.wind_speed IS NOT NULL AND (NOT isfinite(s.wind_speed) OR s.wind_speed < 0
            OR s.wind_speed < q.s_q1 - 1.5 * (q.s_q3 - q.s_q1)
            OR s.wind_speed > q.s_q3 + 1.5 * (q.s_q3 - q.s_q1)), false) AS wind_speed_outlier,
        coalesce(s.power_output IS NOT NULL AND (NOT isfinite(s.power_output) OR s.power_output < 0
            OR s.power_output < q.p_q1 - 1.5 * (q.p_q3 - q.p_q1)
            OR s.power_output > q.p_q3 + 1.5 * (q.p_q3 - q.p_q1)), false) AS power_output_outlier,
        coalesce(s.wind_direction IS NOT NULL
            AND (s.wind_direction < 0 OR s.wind_direction >= 360), false) AS wind_direction_outlier,
        CAST(timezone('UTC', s.timestamp) AS DATE) AS event_date
    FROM slots s LEFT JOIN quartiles q ON q.turbine_id = s.turbine_id
),
masked AS (
    SELECT *,
        CASE WHEN NOT wind_speed_outlier THEN wind_speed END AS wind_speed_clean_raw,
        CASE WHEN NOT power_output_outlier THEN power_output END AS power_output_clean_raw,
        CASE WHEN NOT wind_direction_outlier THEN wind_direction END AS wind_direction_clean_raw
    FROM flagged
),
day_medians AS (
    SELECT turbine_id, event_date,
           quantile_disc(wind_speed_clean_raw, 0.5) AS s_day, quantile_disc(power_output_clean_raw, 0.5) AS p_day
    FROM masked GROUP BY turbine_id, event_date
),
turbine_medians AS (
    SELECT turbine_id,
           quantile_disc(wind_speed_clean_raw, 0.5) AS s_all, quantile_disc(power_output_clean_raw, 0.5) AS p_all
    FROM masked GROUP BY turbine_id
),
filled AS (
    SELECT m.*, dm.s_day, dm.p_day, tm.s_all, tm.p_all,
        coalesce(m.wind_speed_clean_raw, dm.s_day, tm.s_all) AS wind_speed_clean,
        coalesce(m.power_output_clean_raw, dm.p_day, tm.p_all) AS power_output_clean,
        last_value(m.wind_direction_clean_raw IGNORE NULLS) OVER (
            PARTITION BY m.turbine_id ORDER BY m.timestamp
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dir_prev,
        first_value(m.wind_direction_clean_raw IGNORE NULLS) OVER (
            PARTITION BY m.turbine_id ORDER BY m.timestamp
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS dir_next
    FROM masked m
    LEFT JOIN day_medians dm ON dm.turbine_id = m.turbine_id AND dm.event_date = m.event_date
    LEFT JOIN turbine_medians tm ON tm.turbine_id = m.turbine_id
),
cleaned AS (
    SELECT *,
        coalesce(wind_direction_clean_raw, dir_prev, dir_next) AS wind_direction_clean,
        wind_speed_clean_raw IS NULL AND wind_speed_clean IS NOT NULL AS wind_speed_imputed,
        power_output_clean_raw IS NULL AND power_output_clean IS NOT NULL AS power_output_imputed,
        wind_direction_clean_raw IS NULL
            AND coalesce(wind_direction_clean_raw, dir_prev, dir_next) IS NOT NULL AS wind_direction_imputed
    FROM filled
),
daily AS (
    SELECT turbine_id, event_date,
        min(power_output_clean) AS min_power_output_mw,
        max(power_output_clean) AS max_power_output_mw,
        avg(power_output_clean) AS avg_power_output_mw,
        stddev_samp(power_output_clean) AS stddev_power_output_mw,
        CAST(count(*) AS BIGINT) AS expected_reading_count,
        CAST(count(*) FILTER (WHERE NOT is_missing_record) AS BIGINT) AS observed_reading_count,
        CAST(count(*) FILTER (WHERE power_output_imputed) AS BIGINT) AS imputed_power_reading_count,
        CAST(count(*) FILTER (WHERE power_output_outlier) AS BIGINT) AS power_outlier_reading_count
    FROM cleaned GROUP BY turbine_id, event_date
),
fleet AS (
    SELECT event_date, avg(avg_power_output_mw) AS m, stddev_samp(avg_power_output_mw) AS s,
           CAST(count(*) AS BIGINT) AS turbines, CAST(count(avg_power_output_mw) AS BIGINT) AS reporting
    FROM daily GROUP BY event_date
),
scored AS (
    SELECT d.*,
        round(CAST(d.observed_reading_count AS DECIMAL(38, 6)) * 100 / d.expected_reading_count, 2)::DOUBLE
            AS completeness_pct,
        f.m AS fleet_mean_power_mw, f.s AS fleet_stddev_power_mw,
        f.m - 2.0 * f.s AS anomaly_lower_bound_mw, f.m + 2.0 * f.s AS anomaly_upper_bound_mw,
        CASE WHEN f.s > 0 THEN (d.avg_power_output_mw - f.m) / f.s ELSE 0.0 END AS z_score,
        CASE WHEN f.s IS NULL OR f.s = 0 THEN false
             WHEN d.avg_power_output_mw IS NULL THEN NULL
             ELSE d.avg_power_output_mw < f.m - 2.0 * f.s OR d.avg_power_output_mw > f.m + 2.0 * f.s END
            AS is_anomaly,
        CASE WHEN f.s > 0 AND d.avg_power_output_mw > f.m + 2.0 * f.s THEN 'high'
             WHEN f.s > 0 AND d.avg_power_output_mw < f.m - 2.0 * f.s THEN 'low' END AS deviation
    FROM daily d JOIN fleet f ON f.event_date = d.event_date
)
"""

CLEANED_READINGS_SQL = (
    "WITH "
    + CLEANING_STEPS_SQL
    + """
SELECT turbine_id, timestamp, wind_speed, wind_direction, power_output, source_file, is_missing_record,
       wind_speed_outlier, power_output_outlier, wind_direction_outlier,
       wind_speed_clean_raw, power_output_clean_raw, wind_direction_clean_raw,
       wind_speed_clean, power_output_clean, wind_direction_clean,
       wind_speed_imputed, power_output_imputed, wind_direction_imputed, event_date
FROM cleaned
"""
)

DAILY_TURBINE_SUMMARY_SQL = (
    "WITH "
    + CLEANING_STEPS_SQL
    + """
SELECT event_date, turbine_id, min_power_output_mw, max_power_output_mw, avg_power_output_mw,
       stddev_power_output_mw, expected_reading_count, observed_reading_count,
       imputed_power_reading_count, power_outlier_reading_count, completeness_pct,
       fleet_mean_power_mw, fleet_stddev_power_mw, anomaly_lower_bound_mw, anomaly_upper_bound_mw,
       z_score, is_anomaly
FROM scored
"""
)

DEDUPE_READINGS_SQL = "WITH " + CLEANING_STEPS_SQL + "SELECT * FROM deduped"

REQUIRE_KEYS_SQL = "SELECT * FROM turbine_readings WHERE timestamp IS NOT NULL AND turbine_id IS NOT NULL"

EXPECTED_GRID_SQL = "WITH " + CLEANING_STEPS_SQL + "SELECT turbine_id, timestamp FROM grid"

FILL_GAPS_SQL = (
    "WITH "
    + CLEANING_STEPS_SQL
    + """
SELECT turbine_id, timestamp, wind_speed, wind_direction, power_output, source_file, received_at,
       is_missing_record
FROM slots
"""
)

OFF_GRID_READINGS_SQL = (
    "WITH "
    + CLEANING_STEPS_SQL
    + """
SELECT d.*, CAST(floor(((epoch_us(d.timestamp) - epoch_us(b.lo)) % 3600000000) / 1000000) AS BIGINT)
           AS offset_seconds
FROM deduped d, bounds b
WHERE NOT EXISTS (SELECT 1 FROM grid g WHERE g.turbine_id = d.turbine_id AND g.timestamp = d.timestamp)
"""
)

IQR_FENCES_SQL = (
    "WITH "
    + CLEANING_STEPS_SQL
    + """,
q AS (
    SELECT turbine_id,
        CAST(count(wind_speed) FILTER (WHERE isfinite(wind_speed)) AS BIGINT) AS speed_n,
        quantile_disc(wind_speed, 0.25) FILTER (WHERE isfinite(wind_speed)) AS speed_q1,
        quantile_disc(wind_speed, 0.75) FILTER (WHERE isfinite(wind_speed)) AS speed_q3,
        CAST(count(power_output) FILTER (WHERE isfinite(power_output)) AS BIGINT) AS power_n,
        quantile_disc(power_output, 0.25) FILTER (WHERE isfinite(power_output)) AS power_q1,
        quantile_disc(power_output, 0.75) FILTER (WHERE isfinite(power_output)) AS power_q3
    FROM deduped GROUP BY turbine_id
)
SELECT turbine_id, speed_n, speed_q1, speed_q3,
       speed_q1 - 1.5 * (speed_q3 - speed_q1) AS speed_lower_fence,
       speed_q3 + 1.5 * (speed_q3 - speed_q1) AS speed_upper_fence,
       power_n, power_q1, power_q3,
       power_q1 - 1.5 * (power_q3 - power_q1) AS power_lower_fence,
       power_q3 + 1.5 * (power_q3 - power_q1) AS power_upper_fence
FROM q
"""
)

FLAG_BAD_READINGS_SQL = (
    "WITH "
    + CLEANING_STEPS_SQL
    + """
SELECT turbine_id, timestamp, wind_speed_outlier, power_output_outlier, wind_direction_outlier,
       wind_speed_clean_raw, power_output_clean_raw, wind_direction_clean_raw
FROM cleaned
"""
)

IMPUTE_SPEED_POWER_SQL = (
    "WITH "
    + CLEANING_STEPS_SQL
    + """
SELECT turbine_id, timestamp, wind_speed_clean, wind_speed_imputed,
       CASE WHEN wind_speed_clean_raw IS NOT NULL THEN 'value' WHEN s_day IS NOT NULL THEN 'day_median'
            WHEN s_all IS NOT NULL THEN 'turbine_median' END AS wind_speed_fill_level,
       power_output_clean, power_output_imputed,
       CASE WHEN power_output_clean_raw IS NOT NULL THEN 'value' WHEN p_day IS NOT NULL THEN 'day_median'
            WHEN p_all IS NOT NULL THEN 'turbine_median' END AS power_output_fill_level
FROM cleaned
"""
)

FILL_DIRECTION_SQL = (
    "WITH "
    + CLEANING_STEPS_SQL
    + """
SELECT turbine_id, timestamp, wind_direction_clean, wind_direction_imputed,
       CASE WHEN wind_direction_clean_raw IS NOT NULL THEN 'value' WHEN dir_prev IS NOT NULL THEN 'previous'
            WHEN dir_next IS NOT NULL THEN 'next' END AS fill_source
FROM cleaned
"""
)

DAILY_POWER_STATS_SQL = (
    "WITH "
    + CLEANING_STEPS_SQL
    + """
SELECT turbine_id, event_date, min_power_output_mw, max_power_output_mw, avg_power_output_mw,
       stddev_power_output_mw
FROM daily
"""
)

DAILY_COMPLETENESS_SQL = (
    "WITH "
    + CLEANING_STEPS_SQL
    + """
SELECT turbine_id, event_date, expected_reading_count, observed_reading_count,
       imputed_power_reading_count, power_outlier_reading_count, completeness_pct
FROM scored
"""
)

FLEET_DAILY_BASELINE_SQL = (
    "WITH "
    + CLEANING_STEPS_SQL
    + """
SELECT event_date, turbines, reporting AS reporting_turbines, m AS fleet_mean_power_mw,
       s AS fleet_stddev_power_mw
FROM fleet
"""
)

FLEET_ANOMALY_SCORES_SQL = (
    "WITH "
    + CLEANING_STEPS_SQL
    + """
SELECT event_date, turbine_id, avg_power_output_mw, fleet_mean_power_mw, fleet_stddev_power_mw,
       anomaly_lower_bound_mw, anomaly_upper_bound_mw, z_score, is_anomaly, deviation
FROM scored
"""
)

ANOMALY_REPORT_SQL = (
    "WITH "
    + CLEANING_STEPS_SQL
    + """
SELECT event_date, turbine_id, avg_power_output_mw, fleet_mean_power_mw, z_score, completeness_pct
FROM scored WHERE is_anomaly ORDER BY event_date, turbine_id LIMIT 100
"""
)

MONTHLY_TURBINE_POWER_SQL = (
    "WITH "
    + CLEANING_STEPS_SQL
    + """
SELECT turbine_id, CAST(date_trunc('month', event_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS slots,
       avg(power_output_clean) AS mean_power_mw, min(power_output_clean) AS min_power_mw,
       max(power_output_clean) AS max_power_mw
FROM cleaned GROUP BY 1, 2
"""
)
