"""Readers for the fleet's Parquet tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Schemas are declared, never inferred, so a reader fails early on a drifted
column type and Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("turbine_id", T.LongType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("wind_direction", T.IntegerType()),
        T.StructField("power_output", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

READING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

READING_EDITS_SCHEMA = T.StructType(
    [
        T.StructField("edit_id", T.LongType()),
        T.StructField("turbine_id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("issued_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)

TURBINES_SCHEMA = T.StructType(
    [
        T.StructField("turbine_id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("model_code", T.StringType()),
        T.StructField("source_group", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("commissioned_on", T.DateType()),
        T.StructField("decommissioned_on", T.DateType()),
        T.StructField("serial_no", T.StringType()),
    ]
)

TURBINE_MODELS_SCHEMA = T.StructType(
    [
        T.StructField("model_code", T.StringType()),
        T.StructField("rated_power_mw", T.DoubleType()),
        T.StructField("rotor_diameter_m", T.DoubleType()),
        T.StructField("hub_height_m", T.DoubleType()),
        T.StructField("cut_in_speed_ms", T.DoubleType()),
        T.StructField("rated_speed_ms", T.DoubleType()),
        T.StructField("cut_out_speed_ms", T.DoubleType()),
    ]
)

SITES_SCHEMA = T.StructType(
    [
        T.StructField("site_code", T.StringType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("offshore", T.BooleanType()),
    ]
)

#: Most bytes of a file that one task reads of the readings, or one row group if that is larger. A reading takes
#: about 8 bytes in a file and over 100 in memory, where a shuffle into many parts collects all rows of a task.
SPLIT_BYTES = 16 * 1024 * 1024

SCHEMAS = {
    "turbine_readings": READINGS_SCHEMA,
    "reading_lines": READING_LINES_SCHEMA,
    "reading_edits": READING_EDITS_SCHEMA,
    "turbines": TURBINES_SCHEMA,
    "turbine_models": TURBINE_MODELS_SCHEMA,
    "sites": SITES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw readings, in tasks that take at most ``SPLIT_BYTES`` of a file.

    Spark takes this limit from the session that opens a table. A session of its own
    opens it here and hands it over as a view, so the caller's settings stay as they are.
    """
    opener = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            opener.conf.set(key, value)
    opener.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_BYTES)
    view = f"readings_{uuid.uuid4().hex}"
    read_table(opener, data_dir, "turbine_readings").createGlobalTempView(view)
    opened = spark.table(f"global_temp.{view}")
    spark.catalog.dropGlobalTempView(view)
    return opened


def reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_lines")


def reading_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_edits")


def turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "turbines")


def turbine_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "turbine_models")


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sites")
