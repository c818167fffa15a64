"""From raw documents to training shards.

``STAGES`` lists the steps in order. Each takes the documents that the step
before kept, and its result is written as Parquet and read again for the next.
``run`` does this for the documents of a data folder and returns the last result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from anemo.llm import quality_rules
from anemo.llm.decontaminate import drop_leaks
from anemo.llm.mixing import mix_documents
from anemo.llm.sharding import assign_shards
from anemo.llm.simhash import drop_near_duplicates
from anemo.llm.tables import read_text_table
from anemo.operators.lineage import drop_materialized, materialize, stored_copies

SHARDS = 40


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return quality_rules.keep_good(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return drop_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return drop_leaks(docs, read_text_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document comes as often as its source's target weight asks for."""
    return mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each row gets its shard and its slot in it."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", keep_unleaked),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``.

    Intermediate results go to the cluster's shared folder and are deleted at the end.
    """
    docs, before = read_text_table(spark, sf_dir, "documents"), stored_copies()
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    drop_materialized(spark, since=before, keep_last=1)
    return docs
