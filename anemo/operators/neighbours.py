"""As-of joins within a group: the latest row of another entity beside each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anemo.functions.time import MICROS_PER_SECOND, micros
from anemo.operators.lineage import materialize


def latest_of_others(rows: DataFrame, group: str, entity: str, time: str, values: list[str], within_seconds: int, prefix: str) -> DataFrame:
    """Add to each row the latest row of another entity of its ``group``, as columns named ``prefix`` and a name.

    The other row is not later than the row itself and at most ``within_seconds``
    earlier, both limits included; of several at one time the smallest ``entity``
    counts. Without one the added columns are null. An entity has at most one row at
    a time, and no key is null. ``rows`` is read twice, so pass a stored table.

    Only two rows can be the latest for anyone at a time of a group: that of the
    smallest entity and, for this entity itself, the latest of any other. They are
    found among the first two entities of each time, merged in blocks of
    ``within_seconds``. A block starts with the last two entities of the block
    before, so neither a busy entity nor a large group makes a large task.
    """
    width = within_seconds * MICROS_PER_SECOND
    at_once = Window.partitionBy(group, time).orderBy(entity)
    places = rows.select(group, time, entity, *values).withColumn("_place", F.row_number().over(at_once)).where("_place <= 2")
    places = materialize(places.withColumn("_block", F.floor(micros(time) / F.lit(width))))

    last = places.groupBy(group, "_block", entity).agg(F.max(F.struct(time, *values)).alias("_last"))
    latest_first = Window.partitionBy(group, "_block").orderBy(F.desc(f"_last.{time}"), entity)
    carried = last.withColumn("_n", F.row_number().over(latest_first)).where("_n <= 2")
    carried = carried.select(group, f"_last.{time}", entity, *(f"_last.{value}" for value in values), F.lit(0).alias("_place"), (F.col("_block") + 1).alias("_block"))

    # In this order the row before a stretch of one entity is the latest of any other.
    in_time = Window.partitionBy(group, "_block").orderBy(F.asc(time), F.desc(entity))
    row = F.struct(F.col(entity).alias("id"), F.col(time).alias("timestamp"), *values)
    merged = places.unionByName(carried).withColumn("_before", F.lag(row).over(in_time))
    merged = merged.withColumn("_other", F.last(F.when(F.col("_before.id") != F.col(entity), F.col("_before")), ignorenulls=True).over(in_time))
    candidates = merged.where("_place = 1").select(group, time, row.alias("_first"), "_other")

    chosen = F.when(F.col("_first.id") != F.col(entity), F.col("_first")).otherwise(F.col("_other"))
    near = micros(chosen["timestamp"]) >= micros(time) - F.lit(width)
    joined = rows.join(candidates, [group, time]).withColumn("_chosen", F.when(near, chosen))
    added = [F.col(f"_chosen.{name}").alias(f"{prefix}{name}") for name in ("id", "timestamp", *values)]
    return joined.select(*rows.columns, *added)
