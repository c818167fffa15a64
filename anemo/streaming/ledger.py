"""Exactly-once micro-batch outputs for streaming readings.

Each micro-batch of landed readings is turned into a set of outputs (the kept
raw rows and small partial aggregates). Every output is written by dynamic
partition overwrite with the micro-batch id as a partition column, so a batch
that Spark replays after a failure rewrites exactly its own partitions: no
loss, no double counting. Whether a key is new is decided only against
batches with a smaller id, so a replay computes the same rows as the first
attempt. Final results are aggregates over all batches' partials, read at
query time, so windows need no watermark to be complete.

Rules for the readings stream:

* rows with a null key are dropped;
* a row is late, and dropped, when it lands more than ``lateness_hours`` after
  its event time;
* each key keeps its first arrival (earliest arrival time, then smallest source
  file, then smallest measures, nulls last); files are consumed in landing
  order, so a stored row always wins over a later batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.functions.numeric import is_valid_non_negative
from anemo.functions.time import MICROS_PER_HOUR, floor_to_step, micros, utc_date
from anemo.operators import timeline
from anemo.operators.sessions import bucket_summaries
from anemo.operators.spec import TURBINE
from anemo.sources.tables import READINGS_SCHEMA

BATCH_COL = "batch_id"
DAY_COL = "event_date"
# Readings landing more than this many hours after their event time are dropped.
LATENESS_HOURS = 72
# Raw rows that one task writes when a batch is too large for one round of tasks.
ROWS_PER_WRITE = 1_000_000
# Rows of a batch that one task sorts to find first arrivals.
ROWS_PER_SORT = 250_000
# Silence, in seconds, that ends a reporting session.
SESSION_GAP_SECONDS = 3 * 3600


def _overwrite(df: DataFrame, path: str, partitions: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at ``path`` (a local path or any URI), or None when nothing is there yet."""
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


@dataclass
class ReadingsLedger:
    """Folder layout of one streaming readings pipeline."""

    root: str
    lateness_hours: int = LATENESS_HOURS
    outputs: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = field(default_factory=dict)
    # Outputs computed after the partials of a batch are written; they may read
    # the partials of this and all earlier batches.
    followers: dict[str, Callable[[SparkSession, "ReadingsLedger", int, DataFrame], DataFrame]] = field(
        default_factory=dict
    )

    @property
    def raw_path(self) -> str:
        return os.path.join(self.root, "raw")

    def output_path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def classify(self, batch: DataFrame) -> DataFrame:
        """Add ``_outcome``: 'null_key', 'late' or null (a candidate for keeping)."""
        late = (micros("received_at") - micros("timestamp")) > F.lit(self.lateness_hours * MICROS_PER_HOUR)
        outcome = F.when(F.col("timestamp").isNull() | F.col("turbine_id").isNull(), "null_key").when(late, "late")
        return batch.withColumn("_outcome", outcome)

    def kept_rows(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> DataFrame:
        """Rows of this batch kept for the raw table: first arrival of keys not stored earlier.

        They are shuffled once, by turbine and day, together with the keys stored for the
        same days. The partial outputs group by turbine within a day and need no other shuffle.
        """
        candidates = self.classify(batch).where(F.col("_outcome").isNull()).drop("_outcome").withColumn(DAY_COL, utc_date("timestamp"))
        days = {day: rows for day, rows in candidates.groupBy(DAY_COL).count().collect()}
        rows, stored = candidates.withColumn("_new", F.lit(True)), _read_or_none(spark, self.raw_path)
        if stored is not None:
            earlier = stored.where(F.col(DAY_COL).isin(list(days)) & (F.col(BATCH_COL) < batch_id))
            rows = rows.unionByName(earlier.select("turbine_id", "timestamp", DAY_COL, F.lit(False).alias("_new")), allowMissingColumns=True)
        tasks = max(spark.sparkContext.defaultParallelism, sum(days.values()) // ROWS_PER_SORT)
        dealt = rows.repartition(tasks, "turbine_id", DAY_COL)
        # A stored row comes first, so its key is not new.
        first = timeline.dedupe_readings(dealt, ["turbine_id", DAY_COL, "timestamp"], ["_new", *TURBINE.dedupe_order])
        return first.where("_new").drop("_new")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` function: write this batch's raw rows and partial outputs."""
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            kept = self.kept_rows(spark, batch, batch_id).withColumn(BATCH_COL, F.lit(batch_id)).persist()
            # Each task writes a file for every day it holds, so there are only as many as the rows need.
            tasks = max(spark.sparkContext.defaultParallelism, kept.count() // ROWS_PER_WRITE)
            for name, build in self.outputs.items():
                part = build(batch, kept).withColumn(BATCH_COL, F.lit(batch_id))
                _overwrite(part.coalesce(tasks), self.output_path(name), [BATCH_COL])
            for name, build in self.followers.items():
                part = build(spark, self, batch_id, kept).withColumn(BATCH_COL, F.lit(batch_id))
                _overwrite(part, self.output_path(name), [BATCH_COL])
            # Comes last: Spark forgets cached rows that were computed from a folder once it writes there.
            _overwrite(kept.coalesce(tasks), self.raw_path, [DAY_COL, BATCH_COL])
            kept.unpersist()
        finally:
            batch.unpersist()

    def start(
        self,
        spark: SparkSession,
        source_path: str,
        checkpoint_path: str,
        max_files_per_trigger: int = 1,
        available_now: bool = True,
        max_file_age: str = "36500d",
    ):
        """Start the stream over Parquet files landing in ``source_path``.

        Files are consumed oldest first; ``max_file_age`` is how much older than
        the newest file seen a landing file may be and still be picked up.
        """
        stream = (
            spark.readStream.schema(READINGS_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("maxFileAge", max_file_age)
            .parquet(source_path)
        )
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint_path)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def raw_table(self, spark: SparkSession) -> DataFrame:
        """The deduplicated raw table as stored (all readings columns plus the event date)."""
        return spark.read.parquet(self.raw_path).select(*READINGS_SCHEMA.fieldNames(), DAY_COL)

    def partials(self, spark: SparkSession, name: str) -> DataFrame | None:
        return _read_or_none(spark, self.output_path(name))


# Partial outputs: each takes (the whole micro-batch, its kept rows) and returns
# small per-batch aggregates that merge by summing, min or max.


def hourly_partials(batch: DataFrame, kept: DataFrame) -> DataFrame:
    """Per (clock hour, turbine): readings, valid power count and sum."""
    valid = F.when(is_valid_non_negative("power_output"), F.col("power_output"))
    hours = kept.groupBy("turbine_id", DAY_COL, floor_to_step("timestamp", 3600).alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.count(valid).alias("valid"), F.sum(valid).alias("power")
    )
    return hours.select("window_start", "turbine_id", "readings", "valid", "power")


def daily_partials(batch: DataFrame, kept: DataFrame) -> DataFrame:
    """Per (turbine, UTC day): readings, valid power count, sum, min and max."""
    valid = F.when(is_valid_non_negative("power_output"), F.col("power_output"))
    days = kept.groupBy("turbine_id", DAY_COL).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(valid).alias("valid"),
        F.sum(valid).alias("power"),
        F.min(valid).alias("min_power"),
        F.max(valid).alias("max_power"),
    )
    return days.withColumnRenamed(DAY_COL, "window_date")


def session_partials(batch: DataFrame, kept: DataFrame) -> DataFrame:
    """Per (turbine, gap-long bucket): first and last reading time and readings."""
    return bucket_summaries(kept, "turbine_id", "timestamp", SESSION_GAP_SECONDS, within=[DAY_COL])


def audit_partials(ledger: ReadingsLedger) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Per arrival day: rows, kept, null-key, late and duplicate counts of the batch."""

    def build(batch: DataFrame, kept: DataFrame) -> DataFrame:
        arrival = utc_date("received_at").alias("arrival_date")
        outcomes = ledger.classify(batch).groupBy(arrival).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_outcome") == "null_key").alias("null_key"),
            F.count_if(F.col("_outcome") == "late").alias("late"),
        )
        kept_counts = kept.groupBy(arrival).agg(F.count(F.lit(1)).alias("kept"))
        out = outcomes.join(kept_counts, "arrival_date", "left").fillna(0, ["kept"])
        duplicate = F.col("rows") - F.col("null_key") - F.col("late") - F.col("kept")
        return out.select("arrival_date", "rows", "kept", "null_key", "late", duplicate.alias("duplicate"))

    return build
