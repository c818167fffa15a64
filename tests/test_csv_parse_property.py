"""The CSV line parser agrees with its reference SQL on random, often malformed, lines."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from anemo.plans import landing, landing_sql
from tests.compare import assert_matches_sql

# Made-up cell spellings, clean and dirty, for each of the five fields.
TIMES = ["2024-02-15 00:00:00", "2024-02-15 01:30:00", "2024-02-15T02:00:00", "2024-02-15 03:00:00.000",
         "2024-2-5 1:00:00", "2024-02-30 00:00:00", "", "abc", '"2024-02-15 04:00:00"']
IDS = ["15000001", "T15000001", "", "-3", "7.0", '"42"', "99999999999999999999"]
DECIMALS = ["7.5", " 7.5", "-1.00", "NaN", "Infinity", "-Infinity", "abc", "n/a", "-", "", "1e3", ".5", '"2.25"']
DIRECTIONS = ["90", "90.0", "-1", "360", "", "x", '"180"']
EXTRA = ["", ",extra", ",,"]

lines = st.lists(
    st.one_of(
        st.builds(
            lambda t, i, s, d, p, e, cr: f"{t},{i},{s},{d},{p}{e}" + ("\r" if cr else ""),
            st.sampled_from(TIMES), st.sampled_from(IDS), st.sampled_from(DECIMALS),
            st.sampled_from(DIRECTIONS), st.sampled_from(DECIMALS), st.sampled_from(EXTRA), st.booleans(),
        ),
        st.builds(lambda t, i: f"{t},{i}", st.sampled_from(TIMES), st.sampled_from(IDS)),
        st.sampled_from(["", "\r", "#### note", " "]),
    ),
    min_size=1,
    max_size=30,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines)
def test_parse_and_quarantine_match_sql(spark, body):
    folder = tempfile.mkdtemp(prefix="anemo-lines-")
    landed = dt.datetime(2024, 2, 16)
    rows = [("file:///made/up.csv", 1, "timestamp,turbine_id,wind_speed,wind_direction,power_output", landed)]
    rows += [("file:///made/up.csv", i + 2, line, landed) for i, line in enumerate(body)]
    spark.createDataFrame(rows, "source_file string, line_no long, line string, landed_at timestamp").write.parquet(
        os.path.join(folder, "reading_lines.parquet")
    )
    assert_matches_sql(landing.csv_landing_ingest(spark, folder), landing_sql.CSV_LANDING_INGEST_SQL, folder)
    assert_matches_sql(landing.quarantine_rows(spark, folder), landing_sql.QUARANTINE_ROWS_SQL, folder)
