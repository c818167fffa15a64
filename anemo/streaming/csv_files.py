"""Streaming ingest of CSV files as they land.

The file source records every file it has consumed in the checkpoint, so each
landed file is parsed once, and the Parquet file sink commits each micro-batch
atomically through its metadata log, so a restart neither skips nor repeats a
file. A file is read whole (``wholetext``) to number its lines; landed files are
small (one group of turbines for one day), and each one is a single row until
its lines are exploded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.sources import csv_lines

CSV_STREAM_COLUMNS = [
    "source_file",
    "line_no",
    "timestamp",
    "turbine_id",
    "wind_speed",
    "wind_direction",
    "power_output",
    "landed_at",
]

#: Setting that limits the tasks with which Spark looks up files.
LOOKUP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def landed_lines(files: DataFrame, addresses: DataFrame | None = None) -> DataFrame:
    """One row per line of each file: source_file, line_no (1-based), line, landed_at.

    A plain file is named by its own URI and landed when it was last modified. With
    ``addresses`` (file_key, source_file), files are named
    ``<file_key>_<landing time in microseconds>.csv``, which tells both.
    """
    if addresses is None:
        source, landed = F.col("_metadata.file_path"), F.col("_metadata.file_modification_time")
    else:
        named = F.split("_metadata.file_name", "[_.]")
        keyed = files.select("value", named[0].cast("long").alias("file_key"), F.timestamp_micros(named[1].cast("long")).alias("_landed"))
        files = keyed.join(addresses, "file_key")
        source, landed = F.col("source_file"), F.col("_landed")
    lines = F.posexplode(F.split(F.col("value"), "\n", -1)).alias("_pos", "line")
    numbered = files.select(source.alias("source_file"), landed.alias("landed_at"), lines)
    return numbered.select("source_file", (F.col("_pos") + 1).cast("long").alias("line_no"), "line", "landed_at")


def start_csv_ingest(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    addresses: DataFrame | None = None,
    max_files_per_trigger: int = 10_000,
    available_now: bool = True,
    max_file_age: str = "36500d",
):
    """Start the stream: landed CSV files to typed readings in a Parquet folder.

    ``max_file_age`` is how much older than the newest file seen a landing file
    may be and still be picked up (Spark's default is seven days). Each micro-batch
    costs a second or more whatever it reads, so one takes up to
    ``max_files_per_trigger`` of the small files.
    """
    files = (
        spark.readStream.format("text")
        .option("recursiveFileLookup", True)
        .option("wholetext", True)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", max_file_age)
        .load(landing_dir)
    )
    lines = landed_lines(files, addresses)
    typed = csv_lines.parse_reading_lines(lines, keep=["landed_at"]).select(*CSV_STREAM_COLUMNS)
    writer = typed.writeStream.format("parquet").option("path", output_dir).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_csv_ingest(
    spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, addresses: DataFrame | None = None
) -> DataFrame:
    """Consume every file landed so far and return everything ingested until now.

    Spark looks up the files of each micro-batch with a task for every file; as many
    tasks as cores do it in a fraction of the time.
    """
    lookups = spark.conf.get(LOOKUP_TASKS)
    spark.conf.set(LOOKUP_TASKS, str(spark.sparkContext.defaultParallelism))
    try:
        start_csv_ingest(spark, landing_dir, output_dir, checkpoint_dir, addresses).awaitTermination()
    finally:
        spark.conf.set(LOOKUP_TASKS, lookups)
    return spark.read.parquet(output_dir).select(*CSV_STREAM_COLUMNS)
