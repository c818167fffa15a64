"""Ranking and top-k within groups that may be arbitrarily large or skewed.

A window partitioned by a group puts the whole group in one task. When a group
grows with the data (every turbine of a day, every outage of a large site),
these operators split the work instead:

* ``rank_within_groups`` cuts each group into value buckets at approximate
  quantiles, ranks rows inside their bucket and adds the rows of all better
  buckets. A task holds one bucket of one group; the offsets table has one row
  per (group, bucket).
* ``top_k_per_group`` keeps the top ``k`` per (group, salt bucket) first and
  then the top ``k`` per group among at most ``k * buckets`` candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anemo.operators.joins import join_small
from anemo.operators.lineage import materialize


def rank_within_groups(
    df: DataFrame,
    group: list[str],
    value: str,
    descending: bool = True,
    rank_col: str = "rank",
    size_col: str = "group_size",
    buckets: int = 64,
    groups_bound: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` (1 + rows of the group with a strictly better value) and ``size_col``.

    Rows whose ``value`` is null are not ranked and are dropped. Ties share a
    rank and leave gaps, like SQL ``RANK``. Each group is cut into about
    ``buckets`` value ranges at approximate quantiles (a mergeable aggregate);
    a value's bucket is the number of cut points better than it, so equal
    values always share a bucket. Rows are ranked inside their (group, bucket)
    and shifted by the rows of better buckets. ``groups_bound`` is a proven
    upper bound on the number of groups, used to decide the broadcast of the
    small cut-point and offset tables.
    """
    ranked_rows = df.where(F.col(value).isNotNull())
    probs = [i / buckets for i in range(1, buckets)]
    # Stored, because both branches below have to see the same approximate cut points.
    cuts = materialize(ranked_rows.groupBy(*group).agg(F.percentile_approx(value, probs, 10_000).alias("_cuts")))
    with_cuts = join_small(ranked_rows, cuts, group, "inner", known_rows=groups_bound)
    better = (lambda c: c > F.col(value)) if descending else (lambda c: c < F.col(value))
    bucketed = with_cuts.withColumn("_bucket", F.size(F.filter("_cuts", better))).drop("_cuts")
    counts = bucketed.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    by_group = Window.partitionBy(*group)
    earlier = by_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group,
        "_bucket",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(by_group).alias(size_col),
    )
    order_value = F.col(value).desc() if descending else F.col(value).asc()
    local = Window.partitionBy(*group, "_bucket").orderBy(order_value)
    ranked = bucketed.withColumn("_local_rank", F.rank().over(local))
    bound = None if groups_bound is None else groups_bound * buckets
    out = join_small(ranked, offsets, [*group, "_bucket"], "inner", known_rows=bound)
    return out.withColumn(rank_col, (F.col("_offset") + F.col("_local_rank")).cast("long")).drop(
        "_bucket", "_offset", "_local_rank"
    )


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    salt_from: list[str],
    rank_col: str = "rank",
    buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a total order), numbered 1..k.

    ``salt_from`` names columns hashed into ``buckets`` salt values, so a huge
    group is first reduced in ``buckets`` separate tasks.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_from), F.lit(buckets)))
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    candidates = salted.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") <= k).drop("_rn", "_salt")
    final = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
