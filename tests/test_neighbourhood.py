"""Comparisons with other turbines and surrounding hours: against reference SQL, and on small made-up rows against plain loops."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from anemo.operators.neighbours import latest_of_others
from anemo.operators.overlaps import overlapping_runs
from anemo.operators.spikes import find_spikes, middle_distance
from anemo.plans import neighbourhood as N
from anemo.plans import neighbourhood_sql as S
from tests.compare import assert_matches_sql

CASES = {
    "latest_neighbour_reading": S.LATEST_NEIGHBOUR_READING_SQL,
    "shared_outages": S.SHARED_OUTAGES_SQL,
    "sensor_spikes": S.SENSOR_SPIKES_SQL,
}
T0 = dt.datetime(2024, 5, 1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    assert_matches_sql(getattr(N, name)(spark, data_dir), CASES[name], data_dir)


def test_latest_of_others_equals_a_search_of_all_rows(spark):
    """Drifting clocks, many rows at one time, one very busy entity and limits met exactly."""
    draw = random.Random(3)
    keys = {(draw.choice("ab"), draw.randint(1, 4), draw.choice([0, 600, 3600, 3601, 7200]) + 3600 * draw.randint(0, 12)) for _ in range(150)}
    keys |= {("a", 7, 60 * k) for k in range(900)}
    rows = [(site, entity, T0 + dt.timedelta(seconds=at), draw.choice([None, 1.0, 2.0])) for site, entity, at in keys]
    frame = spark.createDataFrame(rows, "site string, entity long, at timestamp, value double")
    got = {tuple(row)[:3]: tuple(row)[4:] for row in latest_of_others(frame, "site", "entity", "at", ["value"], 7200, "other_").collect()}
    assert len(got) == len(rows)
    for site, entity, at, _ in rows:
        near = [(-other[2].timestamp(), other[1], other) for other in rows if other[0] == site and other[1] != entity and dt.timedelta(0) <= at - other[2] <= dt.timedelta(hours=2)]
        expected = min(near)[2][1:] if near else (None, None, None)
        assert got[site, entity, at] == expected


def test_overlaps_equal_those_of_all_pairs(spark):
    draw, rows = random.Random(4), []
    for entity in range(60):
        step = draw.randint(0, 10)
        while step < 60:
            last = step + draw.choice([0, 0, 1, 5, 30])
            rows.append((entity % 3 and "x" or "y", entity, step, last))
            step = last + draw.randint(2, 12)
    frame = spark.createDataFrame(rows, "site string, entity long, first long, last long")
    for site, entity, first, last, overlapping, most in overlapping_runs(frame, "site", "entity", "first", "last").collect():
        same = [row for row in rows if row[0] == site]
        assert overlapping == len({row[1] for row in same if row[2] <= last and first <= row[3]} - {entity})
        assert most == max(sum(row[2] <= step <= row[3] for row in same) for step in range(first, last + 1))


def test_middle_distance_equals_a_sorted_one():
    draw = random.Random(5)
    for _ in range(2000):
        ordered = sorted(draw.choice([1.0, 2.0, draw.random() * 9]) for _ in range(draw.randint(1, 12)))
        middle = ordered[(len(ordered) + 1) // 2 - 1]
        assert middle_distance(ordered, middle) == sorted(abs(x - middle) for x in ordered)[(len(ordered) + 1) // 2 - 1]


def test_spikes_of_a_busy_key_do_not_depend_on_blocks(spark):
    draw = random.Random(6)
    rows = [(7, T0 + dt.timedelta(minutes=k), 50.0 if k % 97 == 0 else draw.random()) for k in range(3000)]
    frame = spark.createDataFrame(rows, "id long, at timestamp, value double")
    short, long = (sorted(map(tuple, find_spikes(frame, ["id"], "at", 3600, 7.0, block).collect())) for block in (3600, 10**7))
    assert short == long and {row[1] for row in long} == {row[1] for row in rows if row[2] == 50.0}
