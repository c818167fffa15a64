"""Readers for the text tables of a data folder, and the word pattern that the operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"

#: One or more separators, for Spark's regular expressions and for Python's.
GAP = r"[\x20\x09-\x0D]+"


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` (documents, pages, benchmark, labels) of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text as an array; null and blank texts give an empty array.

    Splitting at single blanks avoids a regular expression, which takes twice as long.
    """
    blank = F.coalesce(text, F.lit(""))
    for space in SPACES[1:]:
        blank = F.replace(blank, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(blank, " "), "")


def word_count(text: Column) -> Column:
    """How many words a text has, as a long."""
    return F.size(words_of(text)).cast("long")
