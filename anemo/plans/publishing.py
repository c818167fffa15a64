"""Publishing the cleaned and summary tables, and maintaining the raw table incrementally.

* ``publish`` replaces two day-partitioned catalog tables whole, so a rerun is
  idempotent and days absent from the new input disappear. The summary is
  computed from the cleaned table as written, which cuts the lineage and
  guarantees the two tables agree (dedupe ties would otherwise be re-resolved
  when the summary recomputed them).
* ``upsert_batch`` adds a batch's new keys to a table partitioned by day. A
  stored row always stays, so a batch only appends files to the days it
  touches; re-applying it, or resuming it after a stop, finds its keys stored
  and writes nothing twice.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.functions.time import utc_date
from anemo.operators import timeline
from anemo.operators.lineage import materialize, shared_dir
from anemo.operators.anomaly import score_against_peers
from anemo.operators.summary import daily_summary
from anemo.operators.spec import ANOMALY_THRESHOLD, IQR_MULTIPLIER
from anemo.plans.cleaning import SUMMARY_COLUMNS, clean_readings
from anemo.sources import csv_lines, tables

DATABASE = "wind_turbine"
CLEANED_TABLE = "cleaned_turbine_readings"
SUMMARY_TABLE = "daily_turbine_summary"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _database_location(spark: SparkSession, database: str) -> str:
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def _write_by_day(df: DataFrame, table: str, path: str, day: str = "event_date") -> None:
    """Replace ``table`` whole with ``df``, stored at ``path`` and partitioned by ``day``.

    The table is registered over an explicit path inside the database's
    location, so a rerun from a new session (whose catalog may not remember the
    table while its files remain) replaces the data instead of failing. Static
    overwrite is forced, so days absent from ``df`` disappear whatever the
    session's partition-overwrite mode is.
    """
    # Rebalance on the day so each task writes few days and no task gets a whole
    # large day; adaptive execution splits big partitions.
    (
        df.hint("rebalance", day)
        .write.mode("overwrite")
        .format("parquet")
        .option("partitionOverwriteMode", "static")
        .option("path", path)
        .partitionBy(day)
        .saveAsTable(table)
    )


def publish(
    spark: SparkSession,
    cleaned: DataFrame,
    days: int,
    database: str = DATABASE,
    threshold: float = ANOMALY_THRESHOLD,
) -> tuple[str, str]:
    """Write the cleaned table, derive the summary from it, write that; return both table names.

    ``days`` bounds the number of calendar days in ``cleaned`` (the grid's day
    count), which sizes the broadcast of the per-day fleet baseline.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    location = _database_location(spark, database)
    cleaned_name = f"{_quote(database)}.{_quote(CLEANED_TABLE)}"
    summary_name = f"{_quote(database)}.{_quote(SUMMARY_TABLE)}"
    _write_by_day(cleaned, cleaned_name, f"{location}/{CLEANED_TABLE}")
    written = spark.table(cleaned_name)
    summary = daily_summary(written)
    scored = score_against_peers(summary, ["event_date"], k=threshold, baseline_rows=days)
    _write_by_day(scored.select(*SUMMARY_COLUMNS), summary_name, f"{location}/{SUMMARY_TABLE}")
    return cleaned_name, summary_name


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned readings and the daily summary; report rows per table and day."""
    run = clean_readings(tables.readings(spark, data_dir))
    cleaned_name, summary_name = publish(spark, run.cleaned, run.bounds.days)
    parts = [
        spark.table(name).groupBy("event_date").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(short).alias("table_name"), "event_date", "row_count"
        )
        for name, short in ((cleaned_name, CLEANED_TABLE), (summary_name, SUMMARY_TABLE))
    ]
    # Stored, so that a later run that replaces the tables leaves this report as it is.
    return materialize(parts[0].unionByName(parts[1]))


LANDING_ORDER = ["landed_at", "source_file", "line_no"]


def fleet_cleaning_run(
    spark: SparkSession,
    data_dir: str,
    database: str = DATABASE,
    threshold: float = ANOMALY_THRESHOLD,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Ingest landed CSV lines, clean them, publish both tables and return the published summary.

    Of lines with the same turbine and time the earliest landed one counts, then file, then line.
    """
    parsed = csv_lines.parse_reading_lines(tables.reading_lines(spark, data_dir), keep=["landed_at"])
    deduped = timeline.dedupe_readings(timeline.require_keys(parsed), order_by=LANDING_ORDER)
    run = clean_readings(parsed, iqr_multiplier=iqr_multiplier, deduped=deduped)
    _, summary_name = publish(spark, run.cleaned, run.bounds.days, database, threshold)
    return materialize(spark.table(summary_name).select(*SUMMARY_COLUMNS))


def read_stored(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The Parquet table at a path, or None where nothing has been written yet."""
    try:
        return spark.read.parquet(table_path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def upsert_batch(
    spark: SparkSession,
    table_path: str,
    batch: DataFrame,
    keys: list[str] | None = None,
    order_by: list[str] | None = None,
    day: str = "event_date",
) -> int:
    """Add the batch's first row per new key to a day-partitioned Parquet table; return days touched."""
    keys = keys or ["turbine_id", "timestamp"]
    keyed = timeline.require_keys(batch, keys)
    best = timeline.dedupe_readings(keyed, keys, order_by).withColumn(day, utc_date("timestamp"))
    # The days a batch touches, listed from its keyed rows (a small distinct,
    # without running the dedupe twice).
    touched = [r[0] for r in keyed.select(utc_date("timestamp").alias(day)).distinct().collect()]
    if not touched:
        return 0
    stored, new = read_stored(spark, table_path), best
    if stored is not None:
        new = best.join(stored.where(F.col(day).isin(touched)).select(*keys), keys, "left_anti")
    new.hint("rebalance", day).write.mode("append").partitionBy(day).parquet(table_path)
    return len(touched)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the readings as daily landing batches (by arrival day) into a fresh raw table."""
    raw = tables.readings(spark, data_dir)
    table_path = f"{shared_dir(spark)}/incremental_refresh/{uuid.uuid4().hex}"
    arrival_day = utc_date("received_at")
    days = sorted(r[0] for r in raw.select(arrival_day.alias("d")).distinct().collect())
    written = 0
    for d in days:
        # A range on the stored column, so that each batch reads only its own part of the table.
        begin, end = (F.to_timestamp(F.lit(f"{x} 00:00:00+00:00")) for x in (d, d + dt.timedelta(days=1)))
        written += upsert_batch(spark, table_path, raw.where((F.col("received_at") >= begin) & (F.col("received_at") < end)))
    if not written:
        return raw.limit(0).withColumn("event_date", utc_date("timestamp"))
    return spark.read.parquet(table_path).select(*raw.columns, "event_date")

