"""Sharding by jump consistent hashing.

A key walks through ever larger shard counts and jumps to the newest shard with
exactly the probability that keeps all shards equal. Only the key and the shard
count decide, so there is no ring table to keep, and one more shard takes rows
only into itself: the fraction 1 / (shards + 1), the least that must move.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Jumps that a key may need. The mean is the logarithm of the shard count (14 for a million
#: shards), and the chance of more than this many is below 1e-40.
MOST_JUMPS = 100

#: Rows that are numbered together in one sort.
ROWS_PER_RUN = 5000


def jump_shard(key: list[Column], shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of a key. Null keys are a key of their own."""

    def next_shard(at: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(*key, at), 33) + 1) / F.lit(float(1 << 31))
        landing = F.floor((at + 1) / draw)
        return F.when(landing < shards, landing).otherwise(at)

    steps = F.sequence(F.lit(1), F.lit(max(1, min(shards - 1, MOST_JUMPS))))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda at, _: next_shard(at)).cast("int")


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one more shard) and ``slot`` (gapless from 0 in each shard).

    Rows of a shard are numbered in runs of a few thousand and shifted by the size
    of the runs before, so no task sorts a whole shard. Rows that repeat a key land
    in one shard and get slots of their own. An empty table gives an empty result.
    Columns of ``docs`` with the added names are replaced.
    """
    keys = [F.col(key)]
    runs = max(8, math.ceil(docs.count() / shards / ROWS_PER_RUN))
    spread = F.xxhash64(F.lit("slot"), *keys)
    placed = docs.withColumns(
        {
            "shard": jump_shard(keys, shards),
            "grown_shard": jump_shard(keys, shards + 1),
            "_run": F.pmod(spread, F.lit(runs)).cast("int"),
        }
    )
    earlier = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("shard", "_run").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select("shard", "_run", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("shard", "_run").orderBy(spread, key)
    numbered = placed.withColumn("_row", F.row_number().over(inside) - 1)
    slot = (F.col("_before") + F.col("_row")).cast("long")
    return numbered.join(offsets, ["shard", "_run"]).withColumn("slot", slot).drop("_run", "_row", "_before")


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Per document its size (UTF-8 bytes plus 16), checksum, shard, slot and shard after growth by one.

    A null text counts as an empty one.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(body) + 16).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    columns = ["doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"]
    return assign_shards(rows, shards).select(*columns)
