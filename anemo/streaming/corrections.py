"""Raw readings that stay corrected while readings and edits arrive as two streams.

Edits may come long before or after the reading they change, so neither stream waits
for the other. Each is written once, by its own checkpoint, and the corrected table
joins what both have brought so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from anemo.operators.edits import apply_keyed_edits
from anemo.sources.tables import READING_EDITS_SCHEMA
from anemo.streaming.ledger import ReadingsLedger


def run_edits_stream(spark: SparkSession, source_path: str, root: str, max_files_per_trigger: int = 8) -> None:
    """Take in every file of edits landed so far; call again to go on. Progress and edits lie under ``root``."""
    options = {"maxFilesPerTrigger": max_files_per_trigger, "maxFileAge": "36500d"}
    stream = spark.readStream.schema(READING_EDITS_SCHEMA).options(**options).parquet(source_path)
    writer = stream.writeStream.format("parquet").option("path", f"{root}/edits").option("checkpointLocation", f"{root}/_checkpoint")
    writer.outputMode("append").trigger(availableNow=True).start().awaitTermination()


def corrected_readings(spark: SparkSession, ledger: ReadingsLedger, edits_root: str) -> DataFrame:
    """Every kept reading after all edits so far, without dropped ones, and whether a cell was ``edited``."""
    edits = spark.read.schema(READING_EDITS_SCHEMA).parquet(f"{edits_root}/edits")
    return apply_keyed_edits(ledger.raw_table(spark), edits)
