"""Reference SQL for jobs of ``history``."""

from __future__ import annotations

from anemo.plans.cleaning_sql import CLEANED_READINGS_SQL, CLEANING_STEPS_SQL, DEDUPE_READINGS_SQL
from anemo.plans.corrections_sql import EDIT_STEPS_SQL
from anemo.plans.models_sql import CURVE_STEPS_SQL

_CORRECTED_SQL = CLEANED_READINGS_SQL.replace("FROM turbine_readings", "FROM (WITH " + EDIT_STEPS_SQL + "SELECT * EXCLUDE (edited) FROM edited)")

CORRECTION_CHANGES_SQL = f"""
WITH before AS ({CLEANED_READINGS_SQL}), after AS ({_CORRECTED_SQL})
SELECT 'before' AS version, * FROM (SELECT * FROM before EXCEPT ALL SELECT * FROM after)
UNION ALL
SELECT 'after' AS version, * FROM (SELECT * FROM after EXCEPT ALL SELECT * FROM before)
"""

SITE_ENERGY_LOSSES_SQL = (
    "WITH "
    + CLEANING_STEPS_SQL
    + CURVE_STEPS_SQL
    + """,
offered AS (
    SELECT t.site_code, CAST(date_trunc('month', c.event_date) AS DATE) AS month, c.power_output_clean_raw AS p,
        CASE WHEN c.wind_speed_clean IS NULL OR c.wind_speed_clean < m.cut_in_speed_ms OR c.wind_speed_clean >= m.cut_out_speed_ms THEN 0.0
             WHEN c.wind_speed_clean >= m.rated_speed_ms THEN m.rated_power_mw
             ELSE least(greatest(f.intercept_mw + f.cubic_coef * power(c.wind_speed_clean, 3), 0.0), m.rated_power_mw) END AS e,
        CASE WHEN c.power_output = 0 THEN 'stopped' WHEN c.power_output_clean_raw IS NULL THEN 'unmeasured' ELSE 'running' END AS state
    FROM cleaned c JOIN turbines t USING (turbine_id) JOIN turbine_models m USING (model_code) JOIN fit f USING (model_code)
    WHERE t.site_code IS NOT NULL AND f.cubic_coef IS NOT NULL
      AND c.event_date BETWEEN t.commissioned_on AND coalesce(t.decommissioned_on, DATE '9999-01-01')
)
SELECT site_code, month, sum(e) AS expected_mwh,
       coalesce(sum(p) FILTER (WHERE state = 'running'), 0) AS produced_mwh,
       coalesce(sum(e) FILTER (WHERE state = 'stopped'), 0) AS stopped_mwh,
       coalesce(sum(e) FILTER (WHERE state = 'unmeasured'), 0) AS unmeasured_mwh,
       coalesce(sum(e - p) FILTER (WHERE state = 'running'), 0) AS underperformance_mwh
FROM offered GROUP BY ALL
"""
)

SITE_DAYS_SQL = f"""
SELECT t.site_code, CAST(timezone('UTC', r.timestamp) AS DATE) AS day, r.turbine_id, r.power_output
FROM ({DEDUPE_READINGS_SQL}) r JOIN turbines t USING (turbine_id) WHERE t.site_code IS NOT NULL
"""
