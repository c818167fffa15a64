"""Physical-plan shape of the main chain, and results that must not depend on input layout."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from anemo.plans import cleaning
from anemo.plans.cleaning import clean_readings, summarise
from anemo.sources import tables
from tests.compare import spark_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_summary_plan_stays_in_the_jvm_and_shuffles_little(spark, sf_tiny):
    from anemo.operators.summary import daily_summary

    df = daily_summary(clean_readings(tables.readings(spark, sf_tiny)).full)
    df.collect()
    plan = _plan(df)
    assert "Python" not in plan and "ArrowEval" not in plan
    # no per-row frame running to the end of the partition
    assert not re.search(r"currentrow\$\(\), unboundedfollowing", plan)
    exchanges = set(re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan))
    # dedupe on (turbine, time), the reporting turbines, one shuffle by turbine
    assert len(exchanges) <= 3, plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scored_summary_reads_the_stored_daily_rows(spark, sf_tiny):
    df = cleaning.daily_turbine_summary(spark, sf_tiny)
    df.collect()
    plan = _plan(df)
    # the chain ran once, into the stored daily rows; scoring shuffles only by day
    assert "SortAggregate" not in plan and "Window" not in plan, plan


def test_scan_prunes_columns_and_pushes_key_filters(spark, sf_tiny):
    df = cleaning.require_keys(spark, sf_tiny).select("turbine_id", "timestamp")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(timestamp), IsNotNull(turbine_id)]" in plan or (
        "IsNotNull(timestamp)" in plan and "IsNotNull(turbine_id)" in plan
    )
    assert "wind_speed" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_duplicated_and_repartitioned_input_gives_the_same_summary(spark, sf_tiny):
    raw = tables.readings(spark, sf_tiny)
    base = sorted(spark_rows(summarise(clean_readings(raw)))[1], key=repr)
    doubled = raw.unionByName(raw).repartition(7, "source_file")
    again = sorted(spark_rows(summarise(clean_readings(doubled)))[1], key=repr)
    assert base == again


def test_grid_size_is_turbines_times_hours(spark, sf_tiny):
    run = clean_readings(tables.readings(spark, sf_tiny))
    turbines = run.deduped.select("turbine_id").distinct().count()
    assert run.slots.count() == turbines * run.bounds.slots


def test_valid_values_are_never_changed(spark, sf_tiny):
    full = clean_readings(tables.readings(spark, sf_tiny)).full
    changed = full.where(
        (F.col("wind_speed_clean_raw").isNotNull() & (F.col("wind_speed_clean") != F.col("wind_speed_clean_raw")))
        | (F.col("power_output_clean_raw").isNotNull() & (F.col("power_output_clean") != F.col("power_output_clean_raw")))
        | (
            F.col("wind_direction_clean_raw").isNotNull()
            & (F.col("wind_direction_clean") != F.col("wind_direction_clean_raw"))
        )
    )
    assert changed.count() == 0
