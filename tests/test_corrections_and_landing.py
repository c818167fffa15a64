"""Keyed edits and CSV landing jobs agree with their reference SQL."""

from __future__ import annotations

import os

import pytest

from anemo.operators import lineage
from anemo.plans import corrections, corrections_sql, landing, landing_sql
from tests.compare import assert_matches_sql

CASES = [
    ("apply_keyed_edits", corrections.apply_keyed_edits, corrections_sql.APPLY_KEYED_EDITS_SQL),
    ("edit_rejections", corrections.edit_rejections, corrections_sql.EDIT_REJECTIONS_SQL),
    ("corrected_daily_summary", corrections.corrected_daily_summary, corrections_sql.CORRECTED_DAILY_SUMMARY_SQL),
    ("csv_landing_ingest", landing.csv_landing_ingest, landing_sql.CSV_LANDING_INGEST_SQL),
    ("quarantine_rows", landing.quarantine_rows, landing_sql.QUARANTINE_ROWS_SQL),
]
IDS = [c[0] for c in CASES]


@pytest.mark.parametrize("name,job,sql", CASES, ids=IDS)
def test_matches_sql_tiny(spark, sf_tiny, name, job, sql):
    assert_matches_sql(job(spark, sf_tiny), sql, sf_tiny)


@pytest.mark.parametrize("name,job,sql", CASES, ids=IDS)
def test_matches_sql_odd(spark, odd_dir, name, job, sql):
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd tables")
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_every_data_line_is_stored_once(spark, scratch_dir):
    """The lines are made up: two usable ones, one of each kind that is not, a header and an empty line."""
    texts = [
        "timestamp,turbine_id,wind_speed,wind_direction,power_output",
        "2024-03-01 00:00:00,1,11.5,200,2.5",
        "2024-03-01 01:00:00,1,,,",
        "2024-03-01 02:00:00,1,fast,200,2.5",
        "2024-03-01 03:00:00,,11.5,200,2.5",
        "2024-03-01 04:30:00,1,11.5,200,2.5",
        "",
    ]
    rows = [("a.csv", k + 1, text) for k, text in enumerate(texts)]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    readings, quarantine = landing.write_split(lines, f"{scratch_dir}/lines")
    assert sorted((r.line_no, r.turbine_id, r.power_output) for r in readings.collect()) == [(2, 1, 2.5), (3, 1, None)]
    assert {r.line_no: r.reason for r in quarantine.collect()} == {4: "malformed", 5: "null_key", 6: "off_grid"}


def test_stored_intermediates_can_be_dropped(spark):
    lineage.drop_materialized(spark)
    stored = [lineage.materialize(spark.range(k)) for k in (1, 2, 3)]
    folders = [os.path.dirname(frame.inputFiles()[0]).removeprefix("file:") for frame in stored]
    assert all(map(os.path.isdir, folders))
    assert lineage.drop_materialized(spark) == 3 and not any(map(os.path.exists, folders))
    assert lineage.drop_materialized(spark) == 0
