"""Diagnostics, comparisons and the daily load on small made-up rows, against plain versions of their rules."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from anemo.plans import comparisons, forecast
from anemo.plans.cleaning import daily_turbine_summary
from anemo.plans.daily_load import landed_files, load_lines
from anemo.plans.diagnostics import imputation_errors, largest_shifts, misaligned_sensors

T0 = dt.datetime(2024, 5, 1)


def test_imputation_leaves_out_only_the_tested_value(spark):
    days = {1: [3.0, 1.0, 1.0, 7.0], 2: [5.0], 3: [2.0, 2.0]}
    rows = [(1, T0.date() + dt.timedelta(days=d), "power_output", x) for d, xs in days.items() for x in [*xs, None]]
    rows.append((2, T0.date(), "power_output", 4.0))  # nothing else to fill it from
    everything = [x for xs in days.values() for x in xs]
    errors = []
    for xs in days.values():
        for k, x in enumerate(xs):
            others = sorted(xs[:k] + xs[k + 1 :])
            if not others:
                others = sorted(everything)
                others.remove(x)
            errors.append(others[math.ceil(len(others) / 2) - 1] - x)
    got = imputation_errors(spark.createDataFrame(rows, "turbine_id long, event_date date, measure string, value double")).collect()
    assert len(got) == 1 and got[0]["tested_slots"] == 7 and got[0]["turbine_median_fills"] == 1
    assert got[0]["mean_error"] == pytest.approx(sum(errors) / 7)
    assert got[0]["mean_abs_error"] == pytest.approx(sum(map(abs, errors)) / 7)


def test_misalignment_equals_all_pairs(spark):
    rng = random.Random(5)
    rows = [(t, "S", T0 + dt.timedelta(hours=h), rng.choice([None, rng.random() * 9]), rng.choice([None, rng.randrange(360)])) for t in range(4) for h in range(5)]
    rows.append((9, "alone", T0, 3.0, 10))
    schema = "turbine_id long, site_code string, timestamp timestamp, wind_speed_clean_raw double, wind_direction_clean_raw int"
    got = {r["turbine_id"]: r for r in misaligned_sensors(spark.createDataFrame(rows, schema)).collect()}
    for t in range(4):
        pairs = [(a, b) for a in rows for b in rows if a[0] == t != b[0] and a[1:3] == b[1:3]]
        speeds = [a[3] - b[3] for a, b in pairs if None not in (a[3], b[3])]
        turns = [math.radians(a[4] - b[4]) for a, b in pairs if None not in (a[4], b[4])]
        assert (got[t]["speed_pairs"], got[t]["direction_pairs"]) == (len(speeds), len(turns))
        assert got[t]["speed_bias_ms"] == pytest.approx(sum(speeds) / len(speeds))
        x, y = sum(map(math.cos, turns)) / len(turns), sum(map(math.sin, turns)) / len(turns)
        assert got[t]["direction_agreement"] == pytest.approx(math.hypot(x, y))
        assert got[t]["direction_offset_deg"] == pytest.approx(math.degrees(math.atan2(y, x)))
    assert tuple(got[9])[2:] == (0, None, 0, None, None)


def test_shift_is_found_where_the_ratio_changes(spark):
    days = [(t, T0.date() + dt.timedelta(days=d), (0.5 if d >= 9 and t == 1 else 1.0) * (d + 1), float(d + 1)) for t in (1, 2) for d in range(20)]
    days += [(3, T0.date(), 1.0, 1.0)]
    got = {r[0]: tuple(r)[1:] for r in largest_shifts(spark.createDataFrame(days, "turbine_id long, event_date date, actual_mwh double, expected_mwh double")).collect()}
    assert got[1] == (T0.date() + dt.timedelta(days=9), 1.0, 0.5, -0.5, 1.0)
    assert got[2] == (T0.date() + dt.timedelta(days=7), 1.0, 1.0, 0.0, None)
    assert 3 not in got


def test_default_settings_agree_with_the_summary(spark, sf_tiny):
    swept = {(r[0], r[1]): r for r in comparisons.anomaly_settings_sweep(spark, sf_tiny).collect()}
    flagged = daily_turbine_summary(spark, sf_tiny).where("is_anomaly").count()
    assert len(swept) == 12
    assert swept[1.5, 2.0]["low_anomalies"] + swept[1.5, 2.0]["high_anomalies"] == flagged


def test_forecast_uses_nothing_newer_than_a_day(spark):
    rows = [("S", T0 + dt.timedelta(hours=h), float(h % 24)) for h in range(24 * 10)]
    later = [(s, t, 99.0 if k >= 216 else p) for k, (s, t, p) in enumerate(rows)]
    one, two = (forecast.week_mean_forecast(spark.createDataFrame(x, "site_code string, timestamp timestamp, actual_mw double")) for x in (rows, later))
    one, two = ({r["timestamp"]: r["forecast_mw"] for r in x.collect()} for x in (one, two))
    assert one == two and len(one) == 7 * 24 and None not in one.values()


def test_files_load_once(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    lines = [f"2024-05-01 {h:02d}:00:00,{t},5.0,90,1.5" for t in (1, 2) for h in range(24)]
    for name, held in (("a.csv", lines), ("b.csv", [lines[0], "2024-05-01 00:30:00,1,5.0,90,1.5", "broken,1,2,3,4"])):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            file.write("\n".join(["timestamp,turbine_id,wind_speed,wind_direction,power_output", *held]) + "\n")
        os.utime(os.path.join(folder, name), (1714608000 + (name == "b.csv"),) * 2)
    load = lambda: load_lines(spark, landed_files(spark, f"{folder}/*.csv"), f"{scratch_dir}/store", database="load_test").collect()
    first = load()
    assert [tuple(r)[1:] for r in first] == [(2, 51, 2, 1, 48, 1)]
    assert load() == first
    assert spark.read.parquet(f"{scratch_dir}/store/readings").count() == 48
    assert sorted(r[0] for r in spark.read.parquet(f"{scratch_dir}/store/quarantine").select("reason").collect()) == ["malformed", "off_grid"]
    assert spark.table("load_test.cleaned_turbine_readings").count() == 48


def test_log_counts_the_readings_of_its_own_files(spark, scratch_dir):
    """Two files that land on one day are loaded one after the other."""
    folder, logs = os.path.join(scratch_dir, "landing"), []
    os.makedirs(folder)
    for turbine, name in ((1, "a.csv"), (2, "b.csv")):
        lines = [f"2024-05-01 {h:02d}:00:00,{turbine},5.0,90,1.5" for h in range(24)]
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            file.write("\n".join(["timestamp,turbine_id,wind_speed,wind_direction,power_output", *lines]) + "\n")
        os.utime(os.path.join(folder, name), (1714608000 + turbine,) * 2)
        log = load_lines(spark, landed_files(spark, f"{folder}/{name}"), f"{scratch_dir}/store", database="log_test").collect()
        logs.append([(row.duplicate_readings, row.new_readings) for row in log])
    assert logs == [[(0, 24)], [(0, 24)]]


def test_daily_load_parses_each_line_once(spark, scratch_dir):
    read = spark.sparkContext.accumulator(0)

    def count(line: str) -> str:
        read.add(1)
        return line

    # Readings made up for the test, one of them without a turbine.
    texts = ["timestamp,turbine_id,wind_speed,wind_direction,power_output", "2024-03-01 00:00:00,1,5.0,10,1.0", "2024-03-01 01:00:00,,5.0,10,1.0"]
    landed = dt.datetime(2024, 3, 2)
    lines = spark.createDataFrame([("a.csv", k, text, landed) for k, text in enumerate(texts, 1)], "source_file string, line_no long, line string, landed_at timestamp")
    counted = lines.withColumn("line", F.udf(count, "string").asNondeterministic()("line"))
    (row,) = load_lines(spark, counted, f"{scratch_dir}/store", database="once_test").collect()
    assert (row.data_lines, row.quarantined_lines, row.new_readings) == (2, 1, 1)
    assert read.value == len(texts)
