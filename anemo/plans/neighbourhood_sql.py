"""Reference SQL for the jobs of ``neighbourhood``."""

from __future__ import annotations

from anemo.plans.cleaning_sql import DEDUPE_READINGS_SQL, FILL_GAPS_SQL
from anemo.plans.fleet_reports_sql import MISSING_HOUR_RUNS_SQL

LATEST_NEIGHBOUR_READING_SQL = f"""
WITH located AS (
    SELECT r.turbine_id, r.timestamp, t.site_code, r.wind_speed, r.power_output
    FROM ({DEDUPE_READINGS_SQL}) r JOIN turbines t USING (turbine_id) WHERE t.site_code IS NOT NULL
)
SELECT a.turbine_id, a.timestamp, a.site_code, a.wind_speed, a.power_output,
       b.turbine_id AS neighbour_id, b.timestamp AS neighbour_timestamp,
       b.wind_speed AS neighbour_wind_speed, b.power_output AS neighbour_power_output
FROM located a LEFT JOIN located b
  ON a.site_code = b.site_code AND a.turbine_id <> b.turbine_id
 AND b.timestamp BETWEEN a.timestamp - INTERVAL 2 HOUR AND a.timestamp
QUALIFY row_number() OVER (PARTITION BY a.turbine_id, a.timestamp ORDER BY b.timestamp DESC NULLS LAST, b.turbine_id) = 1
"""

SHARED_OUTAGES_SQL = f"""
WITH located AS (
    SELECT o.*, t.site_code FROM ({MISSING_HOUR_RUNS_SQL}) o JOIN turbines t USING (turbine_id) WHERE t.site_code IS NOT NULL
), slots AS (
    SELECT turbine_id, site_code, unnest(generate_series(run_start, run_end, INTERVAL 1 HOUR)) AS slot FROM located
), out AS (
    SELECT site_code, slot, count(*) AS n FROM slots GROUP BY ALL
), peaks AS (
    SELECT l.turbine_id, l.run_start, max(o.n) AS most_out
    FROM located l JOIN out o ON o.site_code = l.site_code AND o.slot BETWEEN l.run_start AND l.run_end GROUP BY ALL
), met AS (
    SELECT a.turbine_id, a.run_start, count(DISTINCT b.turbine_id) AS n
    FROM located a JOIN located b
      ON a.site_code = b.site_code AND a.turbine_id <> b.turbine_id AND a.run_start <= b.run_end AND b.run_start <= a.run_end
    GROUP BY ALL
), sizes AS (
    SELECT t.site_code, count(DISTINCT s.turbine_id) AS n FROM ({FILL_GAPS_SQL}) s JOIN turbines t USING (turbine_id) GROUP BY ALL
)
SELECT l.turbine_id, l.site_code, l.run_start, l.run_end, l.missing_hours,
       coalesce(m.n, 0) AS overlapping_turbines, p.most_out, s.n AS site_turbines
FROM located l JOIN peaks p USING (turbine_id, run_start) LEFT JOIN met m USING (turbine_id, run_start) JOIN sizes s USING (site_code)
"""

SENSOR_SPIKES_SQL = f"""
WITH wide AS ({DEDUPE_READINGS_SQL}), counted AS (
    SELECT turbine_id, timestamp, 'wind_speed' AS measure, wind_speed AS value FROM wide WHERE isfinite(wind_speed) AND wind_speed >= 0
    UNION ALL
    SELECT turbine_id, timestamp, 'power_output', power_output FROM wide WHERE isfinite(power_output) AND power_output >= 0
), windows AS (
    SELECT *, list(value) OVER (
        PARTITION BY turbine_id, measure ORDER BY timestamp RANGE BETWEEN INTERVAL 6 HOUR PRECEDING AND INTERVAL 6 HOUR FOLLOWING
    ) AS around FROM counted
), middles AS (
    SELECT *, list_sort(around)[(len(around) + 1) // 2] AS m FROM windows
), spreads AS (
    SELECT *, list_sort([abs(x - m) FOR x IN around])[(len(around) + 1) // 2] AS d FROM middles
)
SELECT turbine_id, timestamp, measure, value, len(around) AS window_values, m AS window_median, d AS window_deviation
FROM spreads WHERE d > 0 AND abs(value - m) > 7 * 1.4826 * d
"""
