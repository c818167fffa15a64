"""Jobs for keyed corrections and fault drills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from anemo.operators import edits as edit_ops
from anemo.plans.cleaning import clean_readings, summarise
from anemo.sources import tables


def apply_keyed_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings after applying the table of keyed edits, with an ``edited`` flag."""
    return edit_ops.apply_keyed_edits(tables.readings(spark, data_dir), tables.reading_edits(spark, data_dir))


def edit_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits that are invalid or match no reading."""
    return edit_ops.edit_rejections(tables.reading_edits(spark, data_dir), tables.readings(spark, data_dir))


def corrected_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary with fleet anomaly scores, computed on edited readings."""
    edited = apply_keyed_edits(spark, data_dir).drop("edited")
    return summarise(clean_readings(edited))
