"""Reading real CSV files with the fixed schema keeps rows whose cells do not parse."""

from __future__ import annotations

import os
import time

from anemo.sources import csv_lines
from anemo.streaming import csv_files


def test_read_csv_files_binds_by_position_and_records_the_file(spark, scratch_dir):
    path = os.path.join(scratch_dir, "grp1")
    os.makedirs(path)
    # Made-up landed file: a renamed header, a decimal in the integer column,
    # text in a number column, a 'T' separator and a short row.
    with open(os.path.join(path, "readings_20220301.csv"), "w") as fh:
        fh.write(
            "ts,turbine,speed,dir,power\n"
            "2022-03-01 00:00:00,1,abc,90.0,1.5\n"
            "2022-03-01T01:00:00,1,5.0,90,1.5\n"
            "2022-03-01 02:00:00,2,7.5,180\n"
            "2022-03-01 03:00:00,2,NaN,181,Infinity\n"
        )
    rows = csv_lines.read_csv_files(spark, os.path.join(path, "*.csv")).collect()
    assert len(rows) == 4
    assert all(r.source_file.endswith("grp1/readings_20220301.csv") for r in rows)
    first = [r for r in rows if r.timestamp is not None and r.timestamp.hour == 0][0]
    assert first.wind_speed is None and first.wind_direction is None and first.power_output == 1.5
    assert sum(r.timestamp is None for r in rows) == 1
    short = [r for r in rows if r.turbine_id == 2 and r.wind_direction == 180][0]
    assert short.power_output is None


def test_a_restarted_stream_reads_a_file_with_an_old_time(spark, scratch_dir):
    landing, out, checkpoint = (os.path.join(scratch_dir, name) for name in ("landing", "out", "checkpoint"))
    for turbine, age_days in ((1, 0), (2, 400)):
        folder = os.path.join(landing, f"group{turbine}")
        os.makedirs(folder)
        file = os.path.join(folder, "readings.csv")
        with open(file, "w") as fh:  # made-up readings
            fh.write(f"timestamp,turbine_id,wind_speed,wind_direction,power_output\n2022-03-01 00:00:00,{turbine},5.0,90,1.5\n")
        landed = time.time() - age_days * 86400
        os.utime(file, (landed, landed))
        rows = csv_files.run_csv_ingest(spark, landing, out, checkpoint).collect()
        assert sorted((r.turbine_id, r.line_no) for r in rows) == [(k, 2) for k in range(1, turbine + 1)]
    assert all(r.source_file.endswith(f"group{r.turbine_id}/readings.csv") for r in rows)


def test_many_small_files_take_one_micro_batch(spark, scratch_dir):
    landing, out, checkpoint = (os.path.join(scratch_dir, name) for name in ("landing", "out", "checkpoint"))
    os.makedirs(landing)
    for k in range(60):
        with open(os.path.join(landing, f"{k}.csv"), "w") as file:  # made-up readings
            file.write(f"timestamp,turbine_id,wind_speed,wind_direction,power_output\n2024-03-01 00:00:00,{k},5.0,90,1.5\n")
    lookups = spark.conf.get(csv_files.LOOKUP_TASKS)
    found = csv_files.run_csv_ingest(spark, landing, out, checkpoint)
    assert sorted(row.turbine_id for row in found.collect()) == list(range(60))
    assert [name for name in os.listdir(os.path.join(checkpoint, "commits")) if name.isdigit()] == ["0"]
    assert spark.conf.get(csv_files.LOOKUP_TASKS) == lookups
