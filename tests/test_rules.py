"""Small hand-built cases for every cleaning and scoring rule."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from anemo.operators import edits, outliers, timeline
from anemo.operators.anomaly import score_against_peers
from anemo.plans.cleaning import clean_readings, summarise
from anemo.sources import csv_lines
from anemo.sources.tables import READINGS_SCHEMA

T0 = dt.datetime(2022, 3, 1)
ARRIVED = dt.datetime(2022, 4, 1)


def readings(spark, rows):
    """rows: (hour offset, turbine, speed, direction, power) -> a readings frame."""
    data = [
        (T0 + dt.timedelta(hours=h) if h is not None else None, t, s, d, p, "file1", ARRIVED)
        for h, t, s, d, p in rows
    ]
    return spark.createDataFrame(data, READINGS_SCHEMA)


def by_key(df, *cols):
    return {(r["turbine_id"], r["timestamp"]): r for r in df.select("turbine_id", "timestamp", *cols).collect()}


def test_missing_hour_is_flagged_and_filled(spark):
    run = clean_readings(
        readings(
            spark,
            [(0, 1, 10.0, 100, 2.0), (1, 1, 11.0, 110, 2.2), (2, 1, 12.0, 120, 2.4), (0, 2, 10.0, 100, 2.0), (2, 2, 12.0, 120, 2.4)],
        )
    )
    rows = by_key(run.cleaned, "is_missing_record", "wind_speed_clean", "wind_direction_clean", "power_output_clean")
    assert len(rows) == 6
    gap = rows[(2, T0 + dt.timedelta(hours=1))]
    assert gap["is_missing_record"] and sum(r["is_missing_record"] for r in rows.values()) == 1
    assert (gap["wind_speed_clean"], gap["wind_direction_clean"], gap["power_output_clean"]) == (10.0, 100, 2.0)
    pct = {r["turbine_id"]: r["completeness_pct"] for r in summarise(run).collect()}
    assert pct == {1: 100.0, 2: 66.67}


def test_dirty_readings_are_flagged_and_imputed(spark):
    rows = []
    for i in range(12):
        if i == 5:
            rows.append((i, 1, 100.0, 95, 50.0))
        elif i == 6:
            rows.append((i, 1, None, 999, None))
        else:
            rows.append((i, 1, 10.0 + i % 3, 90 + i, 2.0 + 0.2 * (i % 3)))
    run = clean_readings(readings(spark, rows))
    got = by_key(
        run.full,
        "wind_speed_outlier",
        "power_output_outlier",
        "wind_direction_outlier",
        "wind_speed_imputed",
        "power_output_imputed",
        "wind_direction_imputed",
        "wind_speed_clean",
        "wind_direction_clean",
        "power_output_clean",
    )
    h5, h6 = got[(1, T0 + dt.timedelta(hours=5))], got[(1, T0 + dt.timedelta(hours=6))]
    assert h5["wind_speed_outlier"] and h5["power_output_outlier"] and not h5["wind_direction_outlier"]
    assert h5["wind_speed_imputed"] and h5["power_output_imputed"]
    assert h6["wind_direction_outlier"] and h6["wind_speed_imputed"] and h6["power_output_imputed"] and h6["wind_direction_imputed"]
    for h in (h5, h6):
        assert h["wind_speed_clean"] == 11.0 and h["wind_direction_clean"] == 95
        assert math.isclose(h["power_output_clean"], 2.2)
    flagged = sum(r["wind_speed_outlier"] + r["power_output_outlier"] + r["wind_direction_outlier"] for r in got.values())
    assert flagged == 3
    s = summarise(run).first()
    assert math.isclose(s["min_power_output_mw"], 2.0) and math.isclose(s["max_power_output_mw"], 2.4)
    assert math.isclose(s["avg_power_output_mw"], 2.2) and math.isclose(s["stddev_power_output_mw"], 0.147710, abs_tol=1e-6)


def _summary_rows(spark, means):
    data = [Row(event_date=dt.date(2022, 3, 1), turbine_id=i + 1, avg_power_output_mw=m) for i, m in enumerate(means)]
    return spark.createDataFrame(data, "event_date date, turbine_id long, avg_power_output_mw double")


def test_fleet_anomaly_flags_only_the_low_turbine(spark):
    scored = {r.turbine_id: r for r in score_against_peers(_summary_rows(spark, [10.0] * 14 + [0.0]), ["event_date"]).collect()}
    assert [t for t, r in scored.items() if r.is_anomaly] == [15]
    r15, r1 = scored[15], scored[1]
    assert math.isclose(r15.fleet_mean_power_mw, 9.333333, abs_tol=1e-6)
    assert math.isclose(r15.fleet_stddev_power_mw, 2.581989, abs_tol=1e-6)
    assert math.isclose(r15.anomaly_lower_bound_mw, 4.169356, abs_tol=1e-6)
    assert math.isclose(r15.anomaly_upper_bound_mw, 14.497311, abs_tol=1e-6)
    assert math.isclose(r15.z_score, -3.614784, abs_tol=1e-6) and math.isclose(r1.z_score, 0.258199, abs_tol=1e-6)


@pytest.mark.parametrize(
    "means,z_last,flag_last",
    [([10.0] * 4 + [0.0], -1.788854, False), ([10.0] * 5 + [0.0], -2.041241, True)],
)
def test_small_fleets(spark, means, z_last, flag_last):
    rows = score_against_peers(_summary_rows(spark, means), ["event_date"]).orderBy("turbine_id").collect()
    assert math.isclose(rows[-1].z_score, z_last, abs_tol=1e-6) and rows[-1].is_anomaly is flag_last


def test_constant_fleet_and_null_means(spark):
    one = score_against_peers(_summary_rows(spark, [3.0]), ["event_date"]).first()
    assert one.z_score == 0.0 and one.is_anomaly is False
    equal = score_against_peers(_summary_rows(spark, [2.2] * 7), ["event_date"]).collect()
    assert all(r.z_score == 0.0 and r.is_anomaly is False for r in equal)
    mixed = score_against_peers(_summary_rows(spark, [1.0, 2.0, None]), ["event_date"]).orderBy("turbine_id").collect()
    assert mixed[2].z_score is None and mixed[2].is_anomaly is None


def test_five_faults(spark):
    day = dt.datetime(2022, 3, 5)
    data = [
        (day + dt.timedelta(hours=h), t, 8.0 + h % 4, 10 * h, 1.0 + 0.1 * (h % 5), "f", ARRIVED)
        for t in range(1, 6)
        for h in range(24)
    ]
    clean = spark.createDataFrame(data, READINGS_SCHEMA)
    # Made-up fault drill: one edit per fault.
    fault_rows = [
        (1, 1, day + dt.timedelta(hours=12), "drop", None, None),
        (2, 2, day + dt.timedelta(hours=13), "null", "power_output", None),
        (3, 3, day + dt.timedelta(hours=14), "set", "wind_speed", 100.0),
        (4, 4, day + dt.timedelta(hours=15), "set", "power_output", -5.0),
        (5, 5, day + dt.timedelta(hours=16), "set", "wind_direction", 999.0),
    ]
    fault_df = spark.createDataFrame(
        [(e, t, ts, a, c, v, ARRIVED, None) for e, t, ts, a, c, v in fault_rows],
        "edit_id long, turbine_id long, timestamp timestamp, action string, column_name string, value double, "
        "issued_at timestamp, reason string",
    )
    run = clean_readings(edits.apply_keyed_edits(clean, fault_df).drop("edited"))
    got = by_key(
        run.full,
        "is_missing_record",
        "wind_speed_imputed",
        "power_output_imputed",
        "wind_direction_imputed",
        "wind_speed_outlier",
        "power_output_outlier",
        "wind_direction_outlier",
        "wind_direction_clean",
    )
    r1 = got[(1, day + dt.timedelta(hours=12))]
    assert r1["is_missing_record"] and r1["wind_speed_imputed"] and r1["power_output_imputed"] and r1["wind_direction_imputed"]
    r2 = got[(2, day + dt.timedelta(hours=13))]
    assert r2["power_output_imputed"] and not r2["power_output_outlier"]
    r3 = got[(3, day + dt.timedelta(hours=14))]
    assert r3["wind_speed_outlier"] and r3["wind_speed_imputed"]
    r4 = got[(4, day + dt.timedelta(hours=15))]
    assert r4["power_output_outlier"] and r4["power_output_imputed"]
    r5 = got[(5, day + dt.timedelta(hours=16))]
    assert r5["wind_direction_outlier"] and r5["wind_direction_clean"] == 150
    pct = {r["turbine_id"]: r["completeness_pct"] for r in summarise(run).collect()}
    assert pct[1] == 95.83 and pct[2] == 100.0


def test_csv_cells_that_do_not_parse_become_null(spark):
    lines = spark.createDataFrame(
        [
            ("f", 1, "timestamp,turbine_id,wind_speed,wind_direction,power_output"),
            ("f", 2, "2022-03-01 00:00:00,1,abc,90.0,1.5"),
            ("f", 3, "2022-03-01T02:00:00,1,5.0,90,1.5"),
            ("f", 4, "2022-03-01 03:00:00,1, 7.5,90,NaN\r"),
            ("f", 5, ""),
        ],
        "source_file string, line_no long, line string",
    )
    rows = {r.line_no: r for r in csv_lines.parse_reading_lines(lines).collect()}
    assert set(rows) == {2, 3, 4}
    assert rows[2].wind_speed is None and rows[2].wind_direction is None and rows[2].power_output == 1.5
    assert rows[3].timestamp is None
    assert rows[4].wind_speed == 7.5 and math.isnan(rows[4].power_output)
    kept = timeline.require_keys(csv_lines.parse_reading_lines(lines))
    assert sorted(r.line_no for r in kept.collect()) == [2, 4]


def test_dedupe_survivor_does_not_depend_on_partitioning(spark):
    base = [(T0, 1, 5.0, 10, 2.0, "b", ARRIVED), (T0, 1, 5.0, 10, 3.0, "a", ARRIVED), (T0, 1, None, 10, 1.0, "a", ARRIVED)]
    results = set()
    for n in (1, 2, 3):
        df = spark.createDataFrame(base * 3, READINGS_SCHEMA).repartition(n)
        results.add(tuple(timeline.dedupe_readings(df).first()))
    assert len(results) == 1
    (only,) = results
    assert only[5] == "a" and only[4] == 3.0


def test_off_grid_readings_and_empty_input(spark):
    df = spark.createDataFrame(
        [(T0, 1, 1.0, 1, 1.0, "f", ARRIVED), (T0 + dt.timedelta(minutes=30), 1, 1.0, 1, 1.0, "f", ARRIVED),
         (T0 + dt.timedelta(hours=1), 1, None, None, None, "f", ARRIVED)],
        READINGS_SCHEMA,
    )
    run = clean_readings(df)
    slots = run.slots.collect()
    assert len(slots) == 2 and not any(r.is_missing_record for r in slots)
    empty = clean_readings(spark.createDataFrame([], READINGS_SCHEMA))
    assert empty.cleaned.count() == 0 and summarise(empty).count() == 0


def test_quartile_rules(spark):
    def flags(values):
        df = spark.createDataFrame([(1, i, float(v)) for i, v in enumerate(values)], "k long, i long, v double")
        out = outliers.flag_iqr_outliers(df, "k", ["v"]).orderBy("i").collect()
        return [r.v_outlier for r in out]

    assert flags([10, 10, 11, 12, 12, 12, 12, 15]) == [False] * 8
    assert flags([10, 10, 11, 12, 12, 12, 12, 15.01])[-1] is True
    assert flags([5, 5, 5, 5, 6]) == [False] * 4 + [True]
    assert flags([1, 2, 3, 4, float("nan")]) == [False] * 4 + [True]
    directions = spark.createDataFrame([(-1,), (0,), (359,), (360,)], "d int")
    assert [r.d_outlier for r in outliers.flag_out_of_range(directions, "d").collect()] == [True, False, False, True]
    med = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4)], "x double")
    from anemo.functions.quantiles import exact_quantile

    assert med.agg(exact_quantile("x", 0.5)).first()[0] == 2.0


def test_direction_fill_prefers_previous(spark):
    rows = [(h, 1, 5.0, d, 1.0) for h, d in enumerate([None, 10, None, None, 350])]
    run = clean_readings(readings(spark, rows))
    got = [r.wind_direction_clean for r in run.full.orderBy("timestamp").collect()]
    assert got == [10, 10, 10, 10, 350]


def test_absent_day_and_turbine_without_power(spark):
    rows = [(h, 1, 5.0, 10, 1.0 + h % 2) for h in range(24)] + [(h, 1, 5.0, 10, 1.0 + h % 2) for h in range(48, 72)]
    rows += [(h, 2, 5.0, 10, None) for h in range(72)]
    run = clean_readings(readings(spark, rows))
    day2 = run.full.where((F.col("turbine_id") == 1) & (F.col("event_date") == dt.date(2022, 3, 2))).collect()
    assert len(day2) == 24 and all(r.power_output_fill_level == "turbine_median" for r in day2)
    summary = {(r.turbine_id, r.event_date): r for r in summarise(run).collect()}
    assert summary[(1, dt.date(2022, 3, 2))].completeness_pct == 0.0
    t2 = run.full.where(F.col("turbine_id") == 2).collect()
    assert all(r.power_output_clean is None and r.power_output_imputed is False for r in t2)


def test_single_slot_day(spark):
    rows = [(h, 1, 5.0, 10, 1.0) for h in range(0, 25)]
    summary = {r.event_date: r for r in summarise(clean_readings(readings(spark, rows))).collect()}
    last = summary[dt.date(2022, 3, 2)]
    assert last.expected_reading_count == 1 and last.stddev_power_output_mw is None


def test_stuck_sensor_run_is_reported(spark, scratch_dir):
    import os

    from anemo.plans import quality
    from anemo.sources.tables import READINGS_SCHEMA as SCHEMA

    rows = [(T0 + dt.timedelta(hours=h), 1, 7.0 if 3 <= h < 11 else 20.0 + h, 10 * h, 0.0, "f", ARRIVED) for h in range(20)]
    folder = os.path.join(scratch_dir, "tables")
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "turbine_readings.parquet"))
    runs = quality.stuck_sensor_runs(spark, folder).collect()
    assert [(r.measure, r.value, r.hours) for r in runs] == [("wind_speed", 7.0, 8)]
    assert runs[0].run_start == T0 + dt.timedelta(hours=3)


def test_pinned_bounds_and_snapping(spark):
    from anemo.operators.timeline import GridBounds

    stray = spark.createDataFrame(
        [
            (dt.datetime(1970, 1, 1), 1, 1.0, 1, 1.0, "f", ARRIVED),
            (T0, 1, 2.0, 2, 2.0, "f", ARRIVED),
            (T0 + dt.timedelta(minutes=70), 1, 3.0, 3, 3.0, "f", ARRIVED),
            (T0 + dt.timedelta(hours=2), 1, 4.0, 4, 4.0, "f", ARRIVED),
        ],
        READINGS_SCHEMA,
    )
    pinned = GridBounds(T0.replace(tzinfo=dt.timezone.utc), (T0 + dt.timedelta(hours=2)).replace(tzinfo=dt.timezone.utc))
    run = clean_readings(stray, bounds=pinned)
    assert run.slots.count() == 3 and run.slots.where("is_missing_record").count() == 1
    snapped = clean_readings(stray, bounds=pinned, snap_to_step=True)
    assert snapped.slots.where("is_missing_record").count() == 0
