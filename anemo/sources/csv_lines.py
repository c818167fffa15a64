"""Parsing landed CSV text with a fixed five-column schema.

Landed files are held as one row per text line (file, line number, text), so
parsing is a per-row projection built from Spark string functions: no file
listing, no schema inference, and it runs wherever the lines are. Fields bind
by position whatever the header says; a cell that does not parse becomes null
and its row is kept. ``read_csv_files`` reads real files with Spark's CSV
reader under the same schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column order of a landed reading line.
CSV_FIELDS = ["timestamp", "turbine_id", "wind_speed", "wind_direction", "power_output"]
# Text form of event times: two-digit fields and a space, in UTC.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Non-finite spellings accepted for decimal fields.
SPECIAL_DECIMALS = ["NaN", "Infinity", "+Infinity", "-Infinity", "Inf", "+Inf", "-Inf"]

CSV_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("turbine_id", T.LongType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("wind_direction", T.IntegerType()),
        T.StructField("power_output", T.DoubleType()),
    ]
)


def _unquote(c: Column) -> Column:
    return F.regexp_replace(c, r'^"(.*)"$', "$1")


def parse_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as UTC; anything else (or an impossible date) is null."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return F.when(text.rlike(TIMESTAMP_PATTERN), parsed)


def parse_integer(text: Column, type_name: str) -> Column:
    """A plain (optionally signed) integer that fits ``type_name``, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def parse_decimal(text: Column) -> Column:
    """A decimal number (surrounding spaces allowed), NaN or an infinity, else null."""
    t = _unquote(F.trim(text))
    ok = t.rlike(DECIMAL_PATTERN) | t.isin(*SPECIAL_DECIMALS)
    return F.when(ok, t.try_cast("double"))


def split_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_text`` (line without a trailing carriage return) and ``_fields``."""
    text = F.regexp_replace(F.col(line_col), "\r$", "")
    return lines.withColumn("_text", text).withColumn("_fields", F.split(F.col("_text"), ",", -1))


def data_lines(lines: DataFrame, line_no_col: str = "line_no", line_col: str = "line") -> DataFrame:
    """Lines that carry data: not the header (line 1) and not empty."""
    return split_fields(lines, line_col).where((F.col(line_no_col) > 1) & (F.col("_text") != ""))


def _field(i: int) -> Column:
    return _unquote(F.get(F.col("_fields"), i))


def typed_columns() -> list[Column]:
    """The five typed reading columns from ``_fields``."""
    return [
        parse_timestamp(_field(0)).alias("timestamp"),
        parse_integer(_field(1), "bigint").alias("turbine_id"),
        parse_decimal(F.get(F.col("_fields"), 2)).alias("wind_speed"),
        parse_integer(_field(3), "int").alias("wind_direction"),
        parse_decimal(F.get(F.col("_fields"), 4)).alias("power_output"),
    ]


def parse_reading_lines(
    lines: DataFrame,
    keep: list[str] | None = None,
    file_col: str = "source_file",
    line_no_col: str = "line_no",
    line_col: str = "line",
) -> DataFrame:
    """Typed readings, one per data line, with the file and line they came from."""
    keep = keep or []
    parsed = data_lines(lines, line_no_col, line_col)
    return parsed.select(F.col(file_col), F.col(line_no_col), *typed_columns(), *[F.col(c) for c in keep])


def quarantine_reason() -> Column:
    """Why a data line cannot be used as it is, or null when it can.

    First that applies: 'malformed' (not exactly five fields, or a non-empty
    field that does not parse), 'null_key' (empty time or turbine), 'off_grid'
    (time not on the hour). Range checks are left to cleaning.
    """
    raw = [_field(i) for i in range(5)]
    typed = typed_columns()
    failed = F.lit(False)
    for text, value in zip(raw, typed):
        failed = failed | (F.coalesce(text, F.lit("")) != "") & value.isNull()
    malformed = (F.size("_fields") != 5) | failed
    null_key = (F.coalesce(raw[0], F.lit("")) == "") | (F.coalesce(raw[1], F.lit("")) == "")
    off_grid = F.substring(raw[0], 15, 5) != "00:00"
    return F.when(malformed, "malformed").when(null_key, "null_key").when(off_grid, "off_grid")


def quarantine_split(
    lines: DataFrame, file_col: str = "source_file", line_no_col: str = "line_no", line_col: str = "line"
) -> tuple[DataFrame, DataFrame]:
    """Split data lines into (typed usable readings, quarantined lines with a reason)."""
    tagged = data_lines(lines, line_no_col, line_col).withColumn("reason", quarantine_reason())
    usable = tagged.where(F.col("reason").isNull()).select(F.col(file_col), F.col(line_no_col), *typed_columns())
    quarantined = tagged.where(F.col("reason").isNotNull()).select(file_col, line_no_col, line_col, "reason")
    return usable, quarantined


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read landed CSV files (a path or glob) with the fixed schema and record each row's file.

    Spark's permissive CSV mode keeps a row whose cell does not parse, with that
    cell null; ``_metadata.file_path`` names the file without blocking filter
    pushdown the way ``input_file_name()`` does.
    """
    df = (
        spark.read.option("header", True)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("timeZone", "UTC")
        .option("mode", "PERMISSIVE")
        .schema(CSV_SCHEMA)
        .csv(path)
    )
    return df.select("*", F.col("_metadata.file_path").alias("source_file"))
