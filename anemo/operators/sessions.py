"""Reporting sessions: stretches of readings separated by silences longer than a gap.

Readings are first reduced per (entity, time bucket) with the bucket as long as
the gap: first time, last time and count, a map-side combined aggregate. Inside
one bucket consecutive readings are never more than a gap apart, so a session
can only break between buckets. The per-entity window then runs over bucket
rows, which are bounded by the time span divided by the gap, however many
readings one entity sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anemo.functions.time import MICROS_PER_SECOND, micros


def bucket_summaries(df: DataFrame, entity: str, time: str, gap_seconds: int, within: list[str] | None = None) -> DataFrame:
    """Per (entity, bucket): ``first``, ``last`` and ``readings``; buckets are ``gap_seconds`` long.

    ``within`` names columns that ``df`` is partitioned by beside ``entity``, which saves a
    shuffle. A bucket may then have a row for each of their values, to be merged.
    """
    bucket = F.floor(micros(time) / F.lit(gap_seconds * MICROS_PER_SECOND)).cast("long")
    return df.groupBy(entity, *(within or []), bucket.alias("bucket")).agg(
        F.min(time).alias("first"), F.max(time).alias("last"), F.count(F.lit(1)).alias("readings")
    ).drop(*(within or []))


def merge_bucket_summaries(parts: DataFrame, entity: str) -> DataFrame:
    """Combine partial bucket summaries (for example from several micro-batches)."""
    return parts.groupBy(entity, "bucket").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("readings").cast("long").alias("readings")
    )


def sessions_from_buckets(buckets: DataFrame, entity: str, gap_seconds: int) -> DataFrame:
    """Sessions: a new one starts at the first bucket and after a silence longer than the gap.

    A silence of exactly the gap continues the session. Returns ``entity``,
    ``session_start``, ``last_reading``, ``session_end`` (last reading plus the
    gap) and ``readings``.
    """
    w = Window.partitionBy(entity).orderBy("bucket")
    prev_last = F.lag("last").over(w)
    gap = F.lit(gap_seconds * MICROS_PER_SECOND)
    starts = F.when(prev_last.isNull() | ((micros("first") - micros(prev_last)) > gap), 1).otherwise(0)
    numbered = buckets.withColumn("_start", starts).withColumn(
        "_session", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    out = numbered.groupBy(entity, "_session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("last_reading"),
        F.sum("readings").cast("long").alias("readings"),
    )
    end = F.timestamp_micros(micros("last_reading") + gap)
    return out.select(entity, "session_start", "last_reading", end.alias("session_end"), "readings")


def reporting_sessions(df: DataFrame, entity: str = "turbine_id", time: str = "timestamp", gap_seconds: int = 3 * 3600) -> DataFrame:
    """Sessions of each entity's readings (batch form)."""
    return sessions_from_buckets(bucket_summaries(df, entity, time, gap_seconds), entity, gap_seconds)
