"""Jobs over the CSV landing zone (one row per text line of a landed file)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from anemo.operators.lineage import shared_dir
from anemo.sources import csv_lines, tables


def csv_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings parsed from landed CSV lines, with their file and line number."""
    return csv_lines.parse_reading_lines(tables.reading_lines(spark, data_dir))


def write_split(lines: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write usable readings to ``folder``/readings and all other data lines to ``folder``/quarantine; read both back."""
    written = []
    for rows, name in zip(csv_lines.quarantine_split(lines), ("readings", "quarantine")):
        rows.write.parquet(f"{folder}/{name}")
        written.append(lines.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}"))
    return written[0], written[1]


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed data lines that cannot be used as they are, each with one reason.

    They are stored apart from the valid readings, in a new folder of each run.
    """
    folder = f"{shared_dir(spark)}/landed_lines/{uuid.uuid4().hex}"
    return write_split(tables.reading_lines(spark, data_dir), folder)[1]
