"""Connected components of a graph given as edges, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.operators.lineage import materialize


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For edges (a, b) of long node ids: each node with the smallest node it can reach, as (node, root).

    Each pass hangs every node's neighbours on the smallest of them, first the
    larger neighbours, then the smaller ones, until only stars around each
    component's smallest node are left; the passes grow with the logarithm of the
    largest component. A minimum per node is aggregated before it is shuffled,
    so a node with very many neighbours does no harm. Nodes without an edge to
    another node are absent.
    """
    down = lambda x, y: (F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
    links = edges.where("a <> b").select(*down(F.col("a"), F.col("b"))).distinct()
    links, before = materialize(links), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        moved = larger.join(least, "a").where("b <> m").select(*down(F.col("b"), F.col("m")))
        links = materialize(moved.union(least.select("a", F.col("m").alias("b"))).distinct())
