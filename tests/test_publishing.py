"""Publishing and incremental refresh write what they compute, and reruns change nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from anemo.plans import publishing, publishing_sql
from tests.compare import assert_matches_sql, spark_rows


def test_publish_tables_matches_sql(spark, sf_tiny):
    assert_matches_sql(publishing.publish_tables(spark, sf_tiny), publishing_sql.PUBLISH_TABLES_SQL, sf_tiny)


def test_publish_twice_is_idempotent(spark, sf_tiny):
    first = sorted(spark_rows(publishing.publish_tables(spark, sf_tiny))[1])
    summary_once = sorted(spark_rows(spark.table("wind_turbine.daily_turbine_summary"))[1])
    second = sorted(spark_rows(publishing.publish_tables(spark, sf_tiny))[1])
    summary_twice = sorted(spark_rows(spark.table("wind_turbine.daily_turbine_summary"))[1])
    assert first == second
    assert summary_once == summary_twice


def test_fleet_cleaning_run_matches_sql(spark, sf_tiny):
    assert_matches_sql(publishing.fleet_cleaning_run(spark, sf_tiny), publishing_sql.FLEET_CLEANING_RUN_SQL, sf_tiny)


def test_fleet_cleaning_run_odd(spark, odd_dir):
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd tables")
    assert_matches_sql(publishing.fleet_cleaning_run(spark, odd_dir), publishing_sql.FLEET_CLEANING_RUN_SQL, odd_dir)


def test_incremental_refresh_equals_batch_dedupe(spark, sf_tiny):
    assert_matches_sql(publishing.incremental_refresh(spark, sf_tiny), publishing_sql.INCREMENTAL_REFRESH_SQL, sf_tiny)


def test_reapplying_a_batch_changes_nothing(spark, sf_tiny, scratch_dir):
    from anemo.sources import tables

    raw = tables.readings(spark, sf_tiny)
    path = os.path.join(scratch_dir, "raw")
    first_day = raw.agg(F.min(F.to_date("received_at"))).first()[0]
    batch = raw.where(F.to_date("received_at") == F.lit(first_day))
    publishing.upsert_batch(spark, path, batch)
    once = sorted(spark_rows(spark.read.parquet(path))[1])
    publishing.upsert_batch(spark, path, batch)
    twice = sorted(spark_rows(spark.read.parquet(path))[1])
    assert once == twice and len(once) > 0


def test_publish_after_the_catalog_forgot_the_tables(spark, sf_tiny):
    """A new session with an in-memory catalog sees the old files but not the tables."""
    first = sorted(spark_rows(publishing.publish_tables(spark, sf_tiny))[1])
    spark.sql("DROP TABLE IF EXISTS wind_turbine.cleaned_turbine_readings")
    spark.sql("DROP TABLE IF EXISTS wind_turbine.daily_turbine_summary")
    again = sorted(spark_rows(publishing.publish_tables(spark, sf_tiny))[1])
    assert first == again
