"""Reference SQL (DuckDB dialect) for the reports in ``anemo.plans.fleet_reports``."""

from anemo.plans.cleaning_sql import CLEANING_STEPS_SQL

_W = "WITH " + CLEANING_STEPS_SQL

SITE_DAILY_ENERGY_SQL = (
    _W
    + """
SELECT t.site_code, c.event_date, CAST(count(DISTINCT c.turbine_id) AS BIGINT) AS turbines,
       CAST(count(*) AS BIGINT) AS expected_slots,
       CAST(count(*) FILTER (WHERE NOT c.is_missing_record) AS BIGINT) AS observed_slots,
       coalesce(sum(c.power_output_clean), 0.0) AS energy_mwh
FROM cleaned c LEFT JOIN turbines t ON t.turbine_id = c.turbine_id
GROUP BY 1, 2
"""
)

COUNTRY_DAILY_ENERGY_SQL = (
    _W
    + """
SELECT s.country_code, c.event_date, CAST(count(DISTINCT t.site_code) AS BIGINT) AS sites,
       CAST(count(DISTINCT c.turbine_id) AS BIGINT) AS turbines,
       coalesce(sum(c.power_output_clean), 0.0) AS energy_mwh
FROM cleaned c JOIN turbines t ON t.turbine_id = c.turbine_id JOIN sites s ON s.site_code = t.site_code
GROUP BY 1, 2
"""
)

SITE_MODEL_ROLLUP_SQL = (
    _W
    + """,
j AS (SELECT t.site_code, t.model_code, c.turbine_id, c.power_output_clean
      FROM cleaned c JOIN turbines t ON t.turbine_id = c.turbine_id WHERE t.site_code IS NOT NULL)
SELECT 'site_model' AS level, site_code, model_code, coalesce(sum(power_output_clean), 0.0) AS energy_mwh,
       CAST(count(DISTINCT turbine_id) AS BIGINT) AS turbines FROM j GROUP BY site_code, model_code
UNION ALL
SELECT 'site', site_code, NULL, coalesce(sum(power_output_clean), 0.0), CAST(count(DISTINCT turbine_id) AS BIGINT)
FROM j GROUP BY site_code
UNION ALL
SELECT 'total', NULL, NULL, coalesce(sum(power_output_clean), 0.0), CAST(count(DISTINCT turbine_id) AS BIGINT) FROM j
"""
)

CAPACITY_FACTOR_DAILY_SQL = (
    _W
    + """
SELECT d.turbine_id, d.event_date, t.model_code, m.rated_power_mw, d.avg_power_output_mw,
       d.avg_power_output_mw / m.rated_power_mw AS capacity_factor
FROM daily d JOIN turbines t ON t.turbine_id = d.turbine_id JOIN turbine_models m ON m.model_code = t.model_code
"""
)

POWER_CURVE_BINS_SQL = (
    _W
    + """
SELECT t.model_code, floor(c.wind_speed_clean_raw / 0.5) * 0.5 AS speed_bin_ms, CAST(count(*) AS BIGINT) AS readings,
       avg(c.power_output_clean_raw) AS mean_power_mw, stddev_samp(c.power_output_clean_raw) AS stddev_power_mw,
       min(c.power_output_clean_raw) AS min_power_mw, max(c.power_output_clean_raw) AS max_power_mw
FROM cleaned c JOIN turbines t ON t.turbine_id = c.turbine_id
WHERE c.wind_speed_clean_raw IS NOT NULL AND c.power_output_clean_raw IS NOT NULL
GROUP BY 1, 2
"""
)

WIND_ROSE_SQL = (
    _W
    + """,
cells AS (
    SELECT t.site_code,
        CAST(floor(((c.wind_direction_clean_raw + 11.25) % 360) / 22.5) AS INTEGER) AS sector,
        CASE WHEN c.wind_speed_clean_raw >= 15 THEN '15+' WHEN c.wind_speed_clean_raw >= 12 THEN '12-15'
             WHEN c.wind_speed_clean_raw >= 9 THEN '9-12' WHEN c.wind_speed_clean_raw >= 6 THEN '6-9'
             WHEN c.wind_speed_clean_raw >= 3 THEN '3-6' ELSE '0-3' END AS speed_class
    FROM cleaned c JOIN turbines t ON t.turbine_id = c.turbine_id
    WHERE t.site_code IS NOT NULL AND c.wind_speed_clean_raw IS NOT NULL AND c.wind_direction_clean_raw IS NOT NULL
)
SELECT site_code, sector, speed_class, CAST(count(*) AS BIGINT) AS readings,
       count(*) / sum(count(*)) OVER (PARTITION BY site_code) AS share
FROM cells GROUP BY 1, 2, 3
"""
)

HOURLY_FLEET_OUTPUT_SQL = (
    _W
    + """
SELECT timestamp, CAST(count(*) AS BIGINT) AS slots,
       CAST(count(*) FILTER (WHERE NOT is_missing_record) AS BIGINT) AS observed_turbines,
       sum(power_output_clean) AS total_power_mw, avg(power_output_clean) AS mean_power_mw,
       count(*) FILTER (WHERE power_output_imputed) / count(*) AS imputed_share
FROM cleaned GROUP BY timestamp
"""
)

HOUR_OF_DAY_PROFILE_SQL = (
    _W
    + """
SELECT turbine_id, CAST(hour(timezone('UTC', timestamp)) AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS slots,
       avg(power_output_clean) AS mean_power_mw, avg(wind_speed_clean) AS mean_wind_speed_ms
FROM cleaned GROUP BY 1, 2
"""
)

HOUR_OF_DAY_PIVOT_SQL = (
    _W
    + """
SELECT turbine_id,
"""
    + ",\n".join(
        f"       avg(power_output_clean) FILTER (WHERE hour(timezone('UTC', timestamp)) = {h}) AS h{h:02d}"
        for h in range(24)
    )
    + """
FROM cleaned GROUP BY turbine_id
"""
)

MISSING_HOUR_RUNS_SQL = (
    _W
    + """,
m AS (
    SELECT turbine_id, timestamp,
        (epoch_us(timestamp) - (SELECT epoch_us(lo) FROM bounds)) // 3600000000
            - row_number() OVER (PARTITION BY turbine_id ORDER BY timestamp) AS island
    FROM slots WHERE is_missing_record
)
SELECT turbine_id, min(timestamp) AS run_start, max(timestamp) AS run_end, CAST(count(*) AS BIGINT) AS missing_hours
FROM m GROUP BY turbine_id, island
"""
)

SITE_TOP_OUTAGES_SQL = (
    _W
    + """,
m AS (
    SELECT turbine_id, timestamp,
        (epoch_us(timestamp) - (SELECT epoch_us(lo) FROM bounds)) // 3600000000
            - row_number() OVER (PARTITION BY turbine_id ORDER BY timestamp) AS island
    FROM slots WHERE is_missing_record
),
r AS (SELECT turbine_id, min(timestamp) AS run_start, max(timestamp) AS run_end, CAST(count(*) AS BIGINT) AS missing_hours
      FROM m GROUP BY turbine_id, island),
ranked AS (
    SELECT t.site_code, r.*, row_number() OVER (
        PARTITION BY t.site_code ORDER BY r.missing_hours DESC, r.run_start, r.turbine_id) AS outage_rank
    FROM r JOIN turbines t ON t.turbine_id = r.turbine_id WHERE t.site_code IS NOT NULL
)
SELECT site_code, CAST(outage_rank AS INTEGER) AS outage_rank, turbine_id, run_start, run_end, missing_hours
FROM ranked WHERE outage_rank <= 3
"""
)

ANOMALY_STREAKS_SQL = (
    _W
    + """,
a AS (
    SELECT *, date_diff('day', DATE '1970-01-01', event_date)
        - row_number() OVER (PARTITION BY turbine_id ORDER BY event_date) AS island
    FROM scored WHERE is_anomaly
)
SELECT turbine_id, min(event_date) AS streak_start, max(event_date) AS streak_end, CAST(count(*) AS BIGINT) AS days,
       CAST(count(*) FILTER (WHERE avg_power_output_mw < anomaly_lower_bound_mw) AS BIGINT) AS low_days,
       CAST(count(*) FILTER (WHERE avg_power_output_mw > anomaly_upper_bound_mw) AS BIGINT) AS high_days
FROM a GROUP BY turbine_id, island
"""
)

ROLLING_7DAY_POWER_SQL = (
    _W
    + """
SELECT a.turbine_id, a.event_date, a.avg_power_output_mw,
       avg(b.avg_power_output_mw) AS rolling_avg_power_mw,
       CAST(count(b.avg_power_output_mw) AS BIGINT) AS days_in_window
FROM daily a JOIN daily b ON b.turbine_id = a.turbine_id
    AND b.event_date BETWEEN a.event_date - INTERVAL 6 DAY AND a.event_date
GROUP BY a.turbine_id, a.event_date, a.avg_power_output_mw
"""
)

DAY_OVER_DAY_CHANGE_SQL = (
    _W
    + """
SELECT a.turbine_id, a.event_date, a.avg_power_output_mw, b.avg_power_output_mw AS previous_avg_power_mw,
       a.avg_power_output_mw - b.avg_power_output_mw AS change_mw,
       CASE WHEN b.avg_power_output_mw <> 0
            THEN (a.avg_power_output_mw - b.avg_power_output_mw) / b.avg_power_output_mw * 100 END AS change_pct
FROM daily a LEFT JOIN daily b ON b.turbine_id = a.turbine_id AND b.event_date = a.event_date - INTERVAL 1 DAY
"""
)

FLEET_RANK_DAILY_SQL = (
    _W
    + """
SELECT event_date, turbine_id, avg_power_output_mw,
       CAST(rank() OVER (PARTITION BY event_date ORDER BY avg_power_output_mw DESC) AS BIGINT) AS power_rank,
       CASE WHEN count(*) OVER (PARTITION BY event_date) > 1
            THEN (rank() OVER (PARTITION BY event_date ORDER BY avg_power_output_mw DESC) - 1)
                 / (count(*) OVER (PARTITION BY event_date) - 1)
            ELSE 0.0 END AS percent_rank,
       CAST(count(*) OVER (PARTITION BY event_date) AS BIGINT) AS turbines_ranked
FROM daily WHERE avg_power_output_mw IS NOT NULL
"""
)

ANOMALY_RATE_BY_SITE_SQL = (
    _W
    + """
SELECT t.site_code, CAST(count(*) AS BIGINT) AS turbine_days,
       CAST(count(*) FILTER (WHERE s.is_anomaly) AS BIGINT) AS anomalies,
       CAST(count(*) FILTER (WHERE s.deviation = 'low') AS BIGINT) AS low,
       CAST(count(*) FILTER (WHERE s.deviation = 'high') AS BIGINT) AS high,
       count(*) FILTER (WHERE s.is_anomaly) / count(*) AS anomaly_rate
FROM scored s JOIN turbines t ON t.turbine_id = s.turbine_id WHERE t.site_code IS NOT NULL
GROUP BY 1
"""
)

SITE_PEER_ANOMALIES_SQL = (
    _W
    + """,
j AS (SELECT t.site_code, d.event_date, d.turbine_id, d.avg_power_output_mw
      FROM daily d JOIN turbines t ON t.turbine_id = d.turbine_id WHERE t.site_code IS NOT NULL),
p AS (SELECT site_code, event_date, avg(avg_power_output_mw) AS m, stddev_samp(avg_power_output_mw) AS s,
             CAST(count(*) AS BIGINT) AS peers
      FROM j GROUP BY 1, 2)
SELECT j.site_code, j.event_date, j.turbine_id, j.avg_power_output_mw, p.m AS peer_mean_power_mw,
       p.s AS peer_stddev_power_mw, p.peers,
       CASE WHEN p.s > 0 THEN (j.avg_power_output_mw - p.m) / p.s ELSE 0.0 END AS z_score,
       CASE WHEN p.s IS NULL OR p.s = 0 THEN false WHEN j.avg_power_output_mw IS NULL THEN NULL
            ELSE j.avg_power_output_mw < p.m - 2.0 * p.s OR j.avg_power_output_mw > p.m + 2.0 * p.s END AS is_anomaly
FROM j JOIN p ON p.site_code = j.site_code AND p.event_date = j.event_date
"""
)

IMPUTATION_RATES_SQL = (
    _W
    + """
SELECT turbine_id, CAST(count(*) AS BIGINT) AS slots,
       CAST(count(*) FILTER (WHERE wind_speed_imputed) AS BIGINT) AS speed_imputed,
       CAST(count(*) FILTER (WHERE power_output_imputed) AS BIGINT) AS power_imputed,
       CAST(count(*) FILTER (WHERE wind_direction_imputed) AS BIGINT) AS direction_imputed,
       CAST(count(*) FILTER (WHERE power_output_clean_raw IS NULL AND p_day IS NULL AND p_all IS NOT NULL)
            AS BIGINT) AS power_turbine_median_fills,
       CAST(count(*) FILTER (WHERE power_output_clean IS NULL) AS BIGINT) AS unfilled_power,
       count(*) FILTER (WHERE power_output_imputed) / count(*) AS power_imputed_share
FROM cleaned GROUP BY turbine_id
"""
)
