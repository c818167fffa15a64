"""Reference SQL (DuckDB dialect) for the exact model jobs."""

from anemo.plans.cleaning_sql import CLEANING_STEPS_SQL

CURVE_STEPS_SQL = """,
samples AS (
    SELECT t.model_code, c.wind_speed_clean_raw AS v, c.power_output_clean_raw AS p
    FROM cleaned c JOIN turbines t ON t.turbine_id = c.turbine_id JOIN turbine_models m ON m.model_code = t.model_code
    WHERE c.wind_speed_clean_raw IS NOT NULL AND c.power_output_clean_raw IS NOT NULL
      AND c.wind_speed_clean_raw >= m.cut_in_speed_ms AND c.wind_speed_clean_raw < m.rated_speed_ms
),
fit AS (
    SELECT model_code, CAST(count(*) AS BIGINT) AS samples,
        CASE WHEN min(v) < max(v) THEN regr_intercept(p, v * v * v) END AS intercept_mw,
        CASE WHEN min(v) < max(v) THEN regr_slope(p, v * v * v) END AS cubic_coef,
        CASE WHEN min(v) < max(v) AND min(p) < max(p) THEN power(corr(v * v * v, p), 2) END AS r_squared
    FROM samples GROUP BY model_code
)
"""

POWER_CURVE_FIT_SQL = "WITH " + CLEANING_STEPS_SQL + CURVE_STEPS_SQL + "SELECT * FROM fit"

EXPECTED_POWER_SHORTFALL_SQL = (
    "WITH "
    + CLEANING_STEPS_SQL
    + CURVE_STEPS_SQL
    + """,
e AS (
    SELECT c.turbine_id, c.event_date, c.power_output_clean,
        CASE WHEN c.wind_speed_clean IS NULL OR c.wind_speed_clean < m.cut_in_speed_ms
                  OR c.wind_speed_clean >= m.cut_out_speed_ms THEN 0.0
             WHEN c.wind_speed_clean >= m.rated_speed_ms THEN m.rated_power_mw
             ELSE least(greatest(f.intercept_mw + f.cubic_coef * power(c.wind_speed_clean, 3), 0.0), m.rated_power_mw)
        END AS exp_p
    FROM cleaned c JOIN turbines t ON t.turbine_id = c.turbine_id
    JOIN turbine_models m ON m.model_code = t.model_code
    JOIN fit f ON f.model_code = t.model_code AND f.intercept_mw IS NOT NULL AND f.cubic_coef IS NOT NULL
)
SELECT turbine_id, event_date, sum(exp_p) AS expected_mwh, sum(power_output_clean) AS actual_mwh,
       sum(exp_p) - sum(power_output_clean) AS shortfall_mwh,
       CASE WHEN sum(exp_p) <> 0 THEN sum(power_output_clean) / sum(exp_p) END AS performance_ratio
FROM e GROUP BY turbine_id, event_date
"""
)
