"""Reference SQL (DuckDB dialect) for the CSV landing jobs."""

CSV_PARSE_STEPS_SQL = r"""
l AS (SELECT source_file, line_no, line, landed_at, regexp_replace(line, '\r$', '') AS t FROM reading_lines),
d AS (SELECT *, string_split(t, ',') AS f FROM l WHERE line_no > 1 AND t <> ''),
g AS (
    SELECT *,
        regexp_replace(f[1], '^"(.*)"$', '\1') AS f0,
        regexp_replace(f[2], '^"(.*)"$', '\1') AS f1,
        regexp_replace(trim(f[3]), '^"(.*)"$', '\1') AS f2,
        regexp_replace(f[4], '^"(.*)"$', '\1') AS f3,
        regexp_replace(trim(f[5]), '^"(.*)"$', '\1') AS f4,
        regexp_replace(f[3], '^"(.*)"$', '\1') AS r2,
        regexp_replace(f[5], '^"(.*)"$', '\1') AS r4
    FROM d
),
parsed AS (
    SELECT source_file, line_no, line, landed_at, len(f) AS n_fields, f0, f1, r2, f3, r4,
        CASE WHEN regexp_full_match(f0, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(f0, '%Y-%m-%d %H:%M:%S') END AS timestamp,
        CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS turbine_id,
        CASE WHEN regexp_full_match(f2, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  OR f2 IN ('NaN', 'Infinity', '+Infinity', '-Infinity', 'Inf', '+Inf', '-Inf')
             THEN TRY_CAST(f2 AS DOUBLE) END AS wind_speed,
        CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS wind_direction,
        CASE WHEN regexp_full_match(f4, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  OR f4 IN ('NaN', 'Infinity', '+Infinity', '-Infinity', 'Inf', '+Inf', '-Inf')
             THEN TRY_CAST(f4 AS DOUBLE) END AS power_output
    FROM g
)
"""

CSV_LANDING_INGEST_SQL = (
    "WITH "
    + CSV_PARSE_STEPS_SQL
    + """
SELECT source_file, line_no, timestamp, turbine_id, wind_speed, wind_direction, power_output FROM parsed
"""
)

QUARANTINE_ROWS_SQL = (
    "WITH "
    + CSV_PARSE_STEPS_SQL
    + """,
r AS (
    SELECT source_file, line_no, line,
        CASE WHEN n_fields <> 5
                  OR (coalesce(f0, '') <> '' AND timestamp IS NULL)
                  OR (coalesce(f1, '') <> '' AND turbine_id IS NULL)
                  OR (coalesce(r2, '') <> '' AND wind_speed IS NULL)
                  OR (coalesce(f3, '') <> '' AND wind_direction IS NULL)
                  OR (coalesce(r4, '') <> '' AND power_output IS NULL) THEN 'malformed'
             WHEN coalesce(f0, '') = '' OR coalesce(f1, '') = '' THEN 'null_key'
             WHEN substr(f0, 15, 5) <> '00:00' THEN 'off_grid' END AS reason
    FROM parsed
)
SELECT * FROM r WHERE reason IS NOT NULL
"""
)
