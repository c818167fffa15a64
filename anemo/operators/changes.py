"""The rows in which two versions of a table differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemo.operators.joins import maybe_broadcast, row_bound
from anemo.operators.lineage import materialize

#: Most differing parts, a number of 8 bytes each, that every executor gets a list of.
LISTED_PARTS = 8_000_000


def differing_parts(before: DataFrame, after: DataFrame, day: str, entity: str) -> DataFrame:
    """Numbers (``part_of``) of the entity-days whose rows differ, found by checksums that don't depend on the order of rows."""

    def sums(version: DataFrame, sign: int) -> DataFrame:
        code = F.xxhash64(*before.columns).cast("decimal(38,0)")
        sums = (F.sum(code) * sign).alias("_sum"), (F.count(F.lit(1)) * sign).alias("_rows")
        return version.groupBy(part_of(day, entity).alias("_part")).agg(*sums)

    both = sums(before, 1).unionByName(sums(after, -1)).groupBy("_part").agg(F.sum("_sum").alias("_sum"), F.sum("_rows").alias("_rows"))
    return both.where("_sum <> 0 or _rows <> 0").select("_part")


def part_of(day: str, entity: str) -> Column:
    """The number of an entity-day. Two that share one are compared together, which changes nothing but the work."""
    return F.xxhash64(entity, day)


def changed_rows(before: DataFrame, after: DataFrame, day: str, entity: str) -> DataFrame:
    """Every row of either version that the other lacks, with ``version`` ('before' or 'after') as its first column.

    Rows are compared in all columns, null equal to null and NaN to NaN; of a row that
    one version holds more often, the surplus is returned. The versions are first
    compared by checksums of each entity and day, which don't depend on the order of
    rows, and only entity-days that differ are compared row by row, so changes spread
    over all days and entities don't bring in the rest of the table. Both versions are
    read twice, so pass stored tables with the same columns.
    """
    columns = before.columns
    differing = materialize(differing_parts(before, after, day, entity))
    differing = maybe_broadcast(differing, row_bound(differing), LISTED_PARTS)

    def candidates(version: DataFrame, sign: int) -> DataFrame:
        chosen = version.join(differing, part_of(day, entity) == F.col("_part"), "left_semi")
        return chosen.select(*columns, F.lit(sign).alias("_sign"))

    surplus = candidates(before, 1).unionByName(candidates(after, -1)).groupBy(*columns).agg(F.sum("_sign").alias("_n")).where("_n <> 0")
    version = F.when(F.col("_n") > 0, "before").otherwise("after").alias("version")
    copies = F.explode(F.sequence(F.lit(1), F.abs("_n"))).alias("_copy")
    return surplus.select(version, *columns, copies).drop("_copy")
