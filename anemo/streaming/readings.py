"""Streaming jobs over readings that land as files, and their final results.

``readings_ledger`` wires the micro-batch outputs; the ``*_result`` functions
merge the per-batch partials into the final answer of each stream.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.operators.anomaly import anomaly_columns, peer_baseline
from anemo.operators.sessions import merge_bucket_summaries, sessions_from_buckets
from anemo.streaming.ledger import (
    BATCH_COL,
    SESSION_GAP_SECONDS,
    ReadingsLedger,
    audit_partials,
    daily_partials,
    hourly_partials,
    session_partials,
)

# Fleet anomaly threshold in standard deviations of the turbines' daily means.
ALERT_THRESHOLD = 2.0


def _merged_daily(parts: DataFrame) -> DataFrame:
    return parts.groupBy("turbine_id", "window_date").agg(
        F.sum("readings").cast("long").alias("readings"),
        F.sum("valid").cast("long").alias("valid_power"),
        F.min("min_power").alias("min_power_mw"),
        F.max("max_power").alias("max_power_mw"),
        (F.sum("power") / F.sum("valid")).alias("mean_power_mw"),
    )


def score_days(daily: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Score each turbine-day mean against the fleet's means of the same day."""
    base = peer_baseline(daily, ["window_date"], "mean_power_mw", "fleet_mean_power_mw", "fleet_stddev_power_mw", None, None)
    scored = daily.join(base, "window_date", "inner")
    a = anomaly_columns(F.col("mean_power_mw"), F.col("fleet_mean_power_mw"), F.col("fleet_stddev_power_mw"), threshold)
    return scored.select(
        F.col("window_date").alias("event_date"),
        "turbine_id",
        "readings",
        "valid_power",
        "mean_power_mw",
        "fleet_mean_power_mw",
        "fleet_stddev_power_mw",
        a["z"].alias("z_score"),
        a["flag"].alias("is_anomaly"),
        a["deviation"].alias("deviation"),
    )


def alert_scores(spark: SparkSession, ledger: ReadingsLedger, batch_id: int, kept: DataFrame) -> DataFrame:
    """Current scores of every turbine on the days this batch touched."""
    days = [r[0] for r in kept.select("event_date").distinct().collect()]
    parts = ledger.partials(spark, "daily")
    if parts is None or not days:
        return score_days(_merged_daily(daily_partials(kept, kept).withColumn(BATCH_COL, F.lit(batch_id)))).where(F.lit(False))
    touched = parts.where(F.col("window_date").isin(days) & (F.col(BATCH_COL) <= batch_id))
    return score_days(_merged_daily(touched))


def progress_partials(batch: DataFrame, kept: DataFrame) -> DataFrame:
    """The latest arrival time seen in the batch (drives the lateness watermark)."""
    return batch.agg(F.max("received_at").alias("max_received_at"))


def watermark(spark: SparkSession, ledger: ReadingsLedger):
    """Latest arrival processed minus the lateness bound: no kept reading can be older."""
    parts = ledger.partials(spark, "progress")
    if parts is None:
        return None
    latest = parts.agg(F.max("max_received_at")).first()[0]
    if latest is None:
        return None
    return latest - dt.timedelta(hours=ledger.lateness_hours)


def readings_ledger(root: str) -> ReadingsLedger:
    """The readings stream with every partial output used by the streaming jobs."""
    ledger = ReadingsLedger(root)
    ledger.outputs = {
        "hourly": hourly_partials,
        "daily": daily_partials,
        "sessions": session_partials,
        "audit": audit_partials(ledger),
        "progress": progress_partials,
    }
    ledger.followers = {"alerts": alert_scores}
    return ledger


def run_readings_stream(
    spark: SparkSession, source_path: str, root: str, max_files_per_trigger: int = 8
) -> ReadingsLedger:
    """Consume every file landed so far (restartable: progress lives under ``root``)."""
    ledger = readings_ledger(root)
    query = ledger.start(spark, source_path, os.path.join(root, "_checkpoint"), max_files_per_trigger)
    query.awaitTermination()
    return ledger


def ingested_result(spark: SparkSession, ledger: ReadingsLedger) -> DataFrame:
    """The deduplicated raw table: one row per kept key with its event date."""
    return ledger.raw_table(spark)


def hourly_fleet_output_result(spark: SparkSession, ledger: ReadingsLedger, final_only: bool = False) -> DataFrame:
    """Per clock hour: kept readings, distinct turbines, total and mean valid power.

    With ``final_only`` only windows that ended before the lateness watermark
    are returned: no reading still to come can change them. Once the input is
    exhausted every window is final.
    """
    parts = ledger.partials(spark, "hourly")
    out = parts.groupBy("window_start").agg(
        F.sum("readings").cast("long").alias("readings"),
        F.count_distinct("turbine_id").alias("turbines"),
        F.when(F.sum("valid") > 0, F.sum("power")).alias("total_power_mw"),
        (F.sum("power") / F.sum("valid")).alias("mean_power_mw"),
    )
    if final_only:
        mark = watermark(spark, ledger)
        end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
        out = out.where(end <= F.lit(mark)) if mark is not None else out.where(F.lit(False))
    return out


def daily_turbine_stats_result(spark: SparkSession, ledger: ReadingsLedger) -> DataFrame:
    """Per turbine and UTC day: readings and valid-power statistics."""
    merged = _merged_daily(ledger.partials(spark, "daily"))
    return merged.select(
        "turbine_id", "window_date", "readings", "valid_power", "min_power_mw", "max_power_mw", "mean_power_mw"
    )


def reporting_sessions_result(spark: SparkSession, ledger: ReadingsLedger) -> DataFrame:
    """Reporting sessions per turbine from the merged bucket partials."""
    buckets = merge_bucket_summaries(ledger.partials(spark, "sessions"), "turbine_id")
    return sessions_from_buckets(buckets, "turbine_id", SESSION_GAP_SECONDS)


def late_data_audit_result(spark: SparkSession, ledger: ReadingsLedger) -> DataFrame:
    """Per arrival day: rows and their outcomes, which add up to the rows."""
    parts = ledger.partials(spark, "audit")
    return parts.groupBy("arrival_date").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("rows", "kept", "null_key", "late", "duplicate")]
    )


def anomaly_alerts_result(spark: SparkSession, ledger: ReadingsLedger) -> DataFrame:
    """Anomalous turbine-days as last scored: each day's scores from the latest batch that touched it."""
    scores = ledger.partials(spark, "alerts")
    latest = scores.groupBy("event_date").agg(F.max(BATCH_COL).alias("_latest"))
    current = scores.join(latest, "event_date").where(F.col(BATCH_COL) == F.col("_latest"))
    return current.where(F.col("is_anomaly")).select(
        "event_date",
        "turbine_id",
        "readings",
        "valid_power",
        "mean_power_mw",
        "fleet_mean_power_mw",
        "fleet_stddev_power_mw",
        "z_score",
        "deviation",
        F.col(BATCH_COL).alias("raised_in_batch"),
    )
