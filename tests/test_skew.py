"""Hot keys and heavy ties: the skew-safe operators stay exact and combine map-side."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from anemo.operators import timeline
from anemo.operators.ranking import rank_within_groups, top_k_per_group
from anemo.plans import quality
from anemo.plans.cleaning import clean_readings
from anemo.sources import tables
from anemo.sources.tables import READINGS_SCHEMA

T0 = dt.datetime(2024, 1, 1)


def _hot_readings(spark, n: int = 3000):
    """A third of the rows re-send one key with differing values; the rest are ordinary."""
    rng = random.Random(5)
    rows = []
    for i in range(n // 3):
        rows.append((T0, 7, float(i % 17), i % 360, rng.random(), f"f{i % 5}", T0 + dt.timedelta(seconds=i % 50)))
    for i in range(2 * n // 3):
        rows.append((T0 + dt.timedelta(hours=i % 48), 100 + i % 40, 5.0, 10, 1.0, "g", T0 + dt.timedelta(days=1)))
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def test_dedupe_limits_a_hot_key_before_the_shuffle(spark):
    df = _hot_readings(spark).repartition(6)
    out = timeline.dedupe_readings(df)
    plan = out._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan[plan.index("Exchange") :]
    assert "WindowGroupLimit" in before_shuffle and "Partial" in before_shuffle, plan
    hot = out.where("turbine_id = 7").collect()
    assert len(hot) == 1
    brute = (
        df.where("turbine_id = 7")
        .orderBy("received_at", "source_file", F.col("wind_speed").asc_nulls_last(),
                 F.col("wind_direction").asc_nulls_last(), F.col("power_output").asc_nulls_last())
        .first()
    )
    assert tuple(hot[0]) == tuple(brute)
    assert out.count() == df.select("turbine_id", "timestamp").distinct().count()


def test_bucketed_rank_with_heavy_ties(spark):
    rng = random.Random(9)
    rows = [(d, t, 0.0 if t % 3 == 0 else round(rng.random(), 2)) for d in range(3) for t in range(600)]
    df = spark.createDataFrame(rows, "day int, t int, v double")
    got = {(r.day, r.t): (r.rank, r.n) for r in rank_within_groups(df, ["day"], "v", True, "rank", "n", buckets=16).collect()}
    w = Window.partitionBy("day").orderBy(F.col("v").desc())
    brute = {
        (r.day, r.t): (r.rank, r.n)
        for r in df.select("day", "t", F.rank().over(w).alias("rank"), F.count(F.lit(1)).over(Window.partitionBy("day")).alias("n")).collect()
    }
    assert got == brute


def test_salted_top_k_with_one_dominant_group(spark):
    rng = random.Random(2)
    rows = [("big", i, rng.randint(1, 50)) for i in range(2000)] + [("small", i, rng.randint(1, 50)) for i in range(2)]
    df = spark.createDataFrame(rows, "site string, id int, hours int")
    order = [F.col("hours").desc(), F.col("id").asc()]
    got = sorted((r.site, r.rank, r.id) for r in top_k_per_group(df, ["site"], order, 3, ["id"], buckets=8).collect())
    brute = sorted(
        (site, rank + 1, i)
        for site in ("big", "small")
        for rank, (_, i) in enumerate(sorted(((-h, i) for s, i, h in rows if s == site))[:3])
    )
    assert got == brute


def test_cleaning_tasks_grow_with_the_slots(spark, monkeypatch):
    monkeypatch.setattr(timeline, "SLOTS_PER_TASK", 500)
    rows = [(T0 + dt.timedelta(hours=99 * k), e, 5.0, 10, 1.0, "f", T0) for e in range(100) for k in range(2)]
    run = clean_readings(spark.createDataFrame(rows, READINGS_SCHEMA))
    sizes = run.full.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert sizes.sum() == 100 * 100
    assert len(sizes) > 10 and sizes.max() <= 2000


def test_copies_go_before_the_shuffle_only_where_an_entity_has_very_many(spark, monkeypatch):
    df = _hot_readings(spark)

    def slots():
        found = clean_readings(df).slots
        plan = found._jdf.queryExecution().executedPlan().toString()
        return plan[plan.index("REPARTITION_BY_NUM") :], sorted(found.collect(), key=str)

    before_shuffle, rows = slots()
    assert "Sort" not in before_shuffle and "Window" not in before_shuffle
    monkeypatch.setattr(timeline, "COPIES_PER_TASK", 500)
    before_shuffle, again = slots()
    assert "WindowGroupLimit" in before_shuffle
    assert rows == again


def test_no_task_sorts_what_it_scans_where_an_entity_has_very_many_copies(spark, monkeypatch):
    monkeypatch.setattr(timeline, "COPIES_PER_TASK", 500)
    plan = clean_readings(_hot_readings(spark)).slots._jdf.queryExecution().executedPlan().toString().splitlines()
    scans = [k for k, line in enumerate(plan) if "Scan " in line]
    assert len(scans) >= 3
    for k in scans:
        shuffle = next(i for i in range(k, -1, -1) if "Exchange" in plan[i] or "Union" in plan[i])
        assert not [line for line in plan[shuffle:k] if "Sort" in line or "Window" in line]


def test_stuck_runs_sort_each_slot_once(spark, sf_tiny):
    plan = quality.stuck_sensor_runs(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    # parents come first: measures are unpivoted after the windows, not before
    assert plan.index("Generate") < plan.index("Window")


def test_a_task_reads_a_bounded_part_of_a_large_file(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(tables, "SPLIT_BYTES", 20_000, raising=False)
    rows = _hot_readings(spark).coalesce(1)
    rows.write.option("parquet.block.size", 10_000).option("parquet.page.size", 1_000).parquet(f"{scratch_dir}/turbine_readings.parquet")
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = tables.readings(spark, scratch_dir)
    assert found.rdd.getNumPartitions() > 1
    assert sorted(found.collect(), key=str) == sorted(rows.collect(), key=str)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == setting
