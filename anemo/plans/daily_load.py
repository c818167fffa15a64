"""The production run from landed CSV files to published tables.

Every run takes the lines that have landed, one day's or a backlog. Lines that
cannot be used go to a quarantine table with their reason, new readings to the
raw table (partitioned by event date; only days with new readings are written),
and the published tables are made from the raw table. What is stored already is
recognised, so loading the same lines again changes nothing.

    python -m anemo.plans.daily_load '/landing/*/*.csv' /warehouse/raw --database wind_turbine
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.functions.time import utc_date
from anemo.operators.lineage import drop_materialized, materialize, shared_dir
from anemo.operators.spec import ANOMALY_THRESHOLD, IQR_MULTIPLIER
from anemo.plans.cleaning import clean_readings
from anemo.plans.publishing import DATABASE, LANDING_ORDER, publish, read_stored, upsert_batch
from anemo.sources import csv_lines, tables


def landed_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Lines of the CSV files that match ``pattern``: source_file, line_no, line, landed_at (the file's time)."""
    files = spark.read.text(pattern, wholetext=True).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.posexplode(F.split("value", "\n")).alias("_place", "line"),
    )
    return files.select("source_file", (F.col("_place") + 1).cast("long").alias("line_no"), "line", "landed_at")


def load_lines(
    spark: SparkSession,
    lines: DataFrame,
    folder: str,
    database: str = DATABASE,
    threshold: float = ANOMALY_THRESHOLD,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Load landed lines into the tables below ``folder``, publish, and report what each landing day brought.

    Columns: landed_date, files, data_lines, quarantined_lines, duplicate_readings,
    new_readings, event_days. Of readings with the same turbine and time the
    earliest landed one is new, then by file and line; the others are duplicates.
    """
    raw_path, quarantine_path = f"{folder}/readings", f"{folder}/quarantine"
    # Parsing costs far more than the rest, and five steps need its result, so it is stored.
    is_data = ((F.col("line_no") > 1) & (F.col("_text") != "")).alias("_is_data")
    tagged = csv_lines.split_fields(lines).withColumn("reason", csv_lines.quarantine_reason())
    bad_line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    tagged = materialize(tagged.select(*csv_lines.typed_columns(), *LANDING_ORDER, bad_line, "reason", is_data))
    data = tagged.where("_is_data")

    bad = data.where("reason is not null").select(*LANDING_ORDER, "line", "reason")
    known = read_stored(spark, quarantine_path)
    if known is not None:
        bad = bad.join(known, LANDING_ORDER, "left_anti")
    bad.write.mode("append").parquet(quarantine_path)

    usable = data.where("reason is null").drop("line", "reason", "_is_data")
    upsert_batch(spark, raw_path, usable, order_by=LANDING_ORDER)
    stored = read_stored(spark, raw_path)
    if stored is None:
        stored = usable.limit(0).withColumn("event_date", utc_date("timestamp"))
    readings = stored.drop("event_date")
    run = clean_readings(readings, iqr_multiplier=iqr_multiplier, deduped=readings)
    publish(spark, run.cleaned, run.bounds.days, database, threshold)

    day = utc_date("landed_at").alias("landed_date")
    landed = tagged.groupBy(day).agg(
        F.count_distinct("source_file").alias("files"),
        F.count_if("_is_data").alias("data_lines"),
        F.count_if(F.col("_is_data") & F.col("reason").isNotNull()).alias("quarantined_lines"),
        F.count_if(F.col("_is_data") & F.col("reason").isNull()).alias("_usable"),
    )
    loaded = stored.join(usable.select("source_file", "line_no"), ["source_file", "line_no"], "left_semi")
    new = loaded.groupBy(day).agg(F.count(F.lit(1)).alias("_new"), F.count_distinct("event_date").alias("_days"))
    fresh = F.coalesce("_new", F.lit(0))
    report = landed.join(new, "landed_date", "left").select(
        "landed_date",
        "files",
        "data_lines",
        "quarantined_lines",
        (F.col("_usable") - fresh).alias("duplicate_readings"),
        fresh.alias("new_readings"),
        F.coalesce("_days", F.lit(0)).alias("event_days"),
    )
    return materialize(report)


def csv_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed CSV lines into new tables and report what each landing day brought."""
    folder = f"{shared_dir(spark)}/csv_daily_load/{uuid.uuid4().hex}"
    return load_lines(spark, tables.reading_lines(spark, data_dir), folder)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Load landed CSV files and publish the cleaned tables.")
    parser.add_argument("input", help="path or pattern of the CSV files")
    parser.add_argument("folder", help="folder of the raw and quarantine tables; kept between runs")
    parser.add_argument("--database", default=DATABASE)
    parser.add_argument("--threshold", type=float, default=ANOMALY_THRESHOLD, help="anomaly limit in fleet standard deviations")
    parser.add_argument("--iqr-multiplier", type=float, default=IQR_MULTIPLIER)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("anemo-daily-load").getOrCreate()
    load_lines(spark, landed_files(spark, args.input), args.folder, args.database, args.threshold, args.iqr_multiplier).show(100, False)
    drop_materialized(spark)


if __name__ == "__main__":
    main()
