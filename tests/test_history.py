"""Changes over time: against reference SQL, and on small made-up rows against plain searches."""

from __future__ import annotations

import dataclasses
import datetime as dt
import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from anemo.operators.changes import changed_rows, differing_parts
from anemo.operators.regimes import best_cuts, steady_regimes
from anemo.plans import history as H
from anemo.plans import history_sql as S
from anemo.plans import quality
from anemo.plans.cleaning import clean_tables
from anemo.sources import tables
from tests.compare import assert_matches_sql, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_matches_sql(H.correction_changes(spark, data_dir), S.CORRECTION_CHANGES_SQL, data_dir)
    assert_matches_sql(H.site_energy_losses(spark, data_dir), S.SITE_ENERGY_LOSSES_SQL, data_dir, rel=1e-6, abs_=1e-6)


def test_changes_of_equal_and_repeated_rows(spark):
    day = dt.date(2024, 5, 1)
    schema = "day date, id long, value double"
    before = spark.createDataFrame([(day, 1, math.nan), (day, 2, None), (day, 3, 1.0), (day, 3, 1.0), (None, 4, 0.0)], schema)
    after = spark.createDataFrame([(day, 1, math.nan), (day, 2, None), (day, 3, 1.0), (day, 5, 2.0), (None, 4, 7.0)], schema)
    assert changed_rows(before, before, "day", "id").count() == 0
    expected = [("after", None, 4, 7.0), ("after", day, 5, 2.0), ("before", None, 4, 0.0), ("before", day, 3, 1.0)]
    assert sorted(map(tuple, changed_rows(before, after, "day", "id").collect()), key=str) == sorted(expected, key=str)


def test_only_changed_entity_days_are_compared_row_by_row(spark):
    """One entity in a hundred changes, but on every day and in every group of entities."""
    before = spark.range(20_000).selectExpr("date_add(date'2024-05-01', int(id % 4)) as day", "id div 4 as id", "1.0D as value")
    after = before.withColumn("value", F.when(F.col("id") % 100 == 0, 2.0).otherwise(F.col("value")))
    assert differing_parts(before, after, "day", "id").count() == 4 * 50
    assert changed_rows(before, after, "day", "id").count() == 2 * 4 * 50


def error_of(days: list[tuple[float, float]]) -> float:
    ratio = sum(a * e for a, e in days) / sum(e * e for _, e in days)
    return sum((a - ratio * e) ** 2 for a, e in days)


def test_regimes_equal_the_best_of_all_cuts():
    draw = random.Random(2)
    for _ in range(60):
        least, n = draw.choice([2, 3, 4]), draw.randint(1, 13)
        levels = [draw.choice([0.3, 0.6, 1.0]) for _ in range(4)]
        days = [(levels[k // 4] * (k % 5 + 1) + draw.gauss(0, 0.05), k % 5 + 1.0) for k in range(n)]
        fee = 0.2 * error_of(days)
        options = []
        for count in range(n // least if n >= 2 * least else 1):
            for inner in itertools.combinations(range(1, n), count):
                bounds = [0, *inner, n]
                if count == 0 or min(np.diff(bounds)) >= least:
                    options.append((sum(error_of(days[a:b]) for a, b in zip(bounds, bounds[1:])) + fee * (count + 1), bounds[:-1]))
        assert best_cuts(*np.array(days).T, least, 0.2) == min(options)[1]


def test_regimes_date_a_derating_and_its_repair(spark):
    """One turbine loses half its output for ten days; one runs without error; one has few days, out of order."""
    first = dt.date(2024, 5, 1)
    rows = [(1, first + dt.timedelta(days=k), (0.5 if 10 <= k < 20 else 1.0) * (k % 3 + 1) + 0.01 * (k % 2), k % 3 + 1.0) for k in range(30)]
    rows += [(2, first + dt.timedelta(days=k), 0.7 * (k + 1), k + 1.0) for k in range(30)]
    rows += [(3, first + dt.timedelta(days=k), float(k), 1.0) for k in (5, 0, 9)]
    found = steady_regimes(spark.createDataFrame(rows, "id long, day date, a double, e double"), "id", "day", "a", "e").collect()
    starts = lambda key: [((row.regime_start - first).days, (row.regime_end - first).days, row.days) for row in sorted(found) if row.id == key]
    assert (starts(1), starts(2), starts(3)) == ([(0, 9, 10), (10, 19, 10), (20, 29, 10)], [(0, 29, 30)], [(0, 9, 3)])
    assert [row.ratio_change is None for row in sorted(found) if row.id == 1] == [True, False, False]


def test_periods_from_digests_stay_within_their_error(spark, sf_tiny):
    """Also ten days that are no calendar period, answered from the same digests."""
    digests = H.site_day_digests(spark, sf_tiny)
    exact: dict = {}
    for site, day, turbine, power in duckdb_rows(S.SITE_DAYS_SQL, sf_tiny)[1]:
        for period, start in (("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1))):
            turbines, values = exact.setdefault((site, period, start), ([], []))
            turbines.append(turbine)
            if isinstance(power, float) and math.isfinite(power) and power >= 0:
                values.append(power)
    rows = H.period_overview(digests).collect()
    assert {tuple(row[:3]) for row in rows} == set(exact)
    for row in rows:
        turbines, values = exact[tuple(row[:3])]
        assert (row.readings, row.power_values) == (len(turbines), len(values))
        assert abs(row.turbines - len(set(turbines))) <= 0.05 * len(set(turbines))
        for share, value in zip((0.05, 0.5, 0.95), row[6:]):
            rank, below = math.ceil(share * len(values)), sum(x < value for x in values)
            assert below + 1 - 0.01 * len(values) <= rank <= below + values.count(value) + 0.01 * len(values)
    ten = H.merge_digests(digests.where("day between date'2024-02-20' and date'2024-02-29'"), ["site_code"], {"median": 0.5})
    assert ten.agg(F.sum("rows")).first()[0] == digests.where("day between date'2024-02-20' and date'2024-02-29'").agg(F.sum("rows")).first()[0]


def test_reconciliation_notices_a_lost_reading(spark, sf_tiny):
    raw, run = tables.readings(spark, sf_tiny), clean_tables(spark, sf_tiny)
    assert quality.reconcile(raw, run).first().balanced
    lost = run.deduped.agg(F.min(F.struct("turbine_id", "timestamp")).alias("k")).first().k
    fewer = run.deduped.where((F.col("turbine_id") != lost.turbine_id) | (F.col("timestamp") != F.lit(lost.timestamp)))
    assert not quality.reconcile(raw, dataclasses.replace(run, deduped=fewer)).first().balanced
