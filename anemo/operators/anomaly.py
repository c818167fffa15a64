"""Peer baselines and anomaly scoring.

The baseline is a grouped aggregate per peer group (for the whole fleet: per
day) joined back to the scored rows. A peer-group window would put every
entity of a day in one task; the aggregate combines map-side instead, and the
joined-back baseline has one row per group, which is broadcast only when its
size is proven (for the fleet: the days in the grid range).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemo.operators.joins import join_small
from anemo.operators.spec import ANOMALY_THRESHOLD


def peer_baseline(
    df: DataFrame,
    peers: list[str],
    value: str = "avg_power_output_mw",
    mean_col: str = "fleet_mean_power_mw",
    stddev_col: str = "fleet_stddev_power_mw",
    rows_col: str | None = "turbines",
    present_col: str | None = "reporting_turbines",
) -> DataFrame:
    """Per peer group: unweighted mean and sample stddev of the non-null values.

    The stddev is set to exactly 0.0 when all values are equal, so merged
    partial moments cannot leave a tiny positive spread for a constant group.
    """
    aggs = [
        F.avg(value).alias(mean_col),
        F.stddev_samp(value).alias("_sd"),
        F.min(value).alias("_lo"),
        F.max(value).alias("_hi"),
    ]
    if rows_col:
        aggs.append(F.count(F.lit(1)).alias(rows_col))
    if present_col:
        aggs.append(F.count(value).alias(present_col))
    out = df.groupBy(*peers).agg(*aggs)
    sd = F.when(F.col("_sd").isNotNull() & (F.col("_lo") == F.col("_hi")), F.lit(0.0)).otherwise(F.col("_sd"))
    cols = [*peers]
    if rows_col:
        cols.append(rows_col)
    if present_col:
        cols.append(present_col)
    return out.select(*cols, mean_col, sd.alias(stddev_col))


def anomaly_columns(
    x: Column,
    m: Column,
    s: Column,
    k: float = ANOMALY_THRESHOLD,
) -> dict[str, Column]:
    """Bounds, z-score, two-sided strict flag and deviation side for value ``x``.

    | s        | x       | z          | flag                          |
    | positive | present | (x - m)/s  | x strictly outside m -/+ k*s  |
    | positive | null    | null       | null                          |
    | zero     | any     | 0.0        | false                         |
    | null     | any     | 0.0        | false                         |
    """
    lower = m - F.lit(k) * s
    upper = m + F.lit(k) * s
    positive = s.isNotNull() & (s > 0)
    z = F.when(positive, (x - m) / s).otherwise(F.lit(0.0))
    flag = F.when(~positive, F.lit(False)).when(x.isNotNull(), (x < lower) | (x > upper))
    deviation = F.when(positive & (x > upper), F.lit("high")).when(positive & (x < lower), F.lit("low"))
    return {"lower": lower, "upper": upper, "z": z, "flag": flag, "deviation": deviation}


def score_against_peers(
    df: DataFrame,
    peers: list[str],
    value: str = "avg_power_output_mw",
    k: float = ANOMALY_THRESHOLD,
    mean_col: str = "fleet_mean_power_mw",
    stddev_col: str = "fleet_stddev_power_mw",
    baseline_rows: int | None = None,
    with_deviation: bool = False,
    extra_baseline_cols: bool = False,
) -> DataFrame:
    """Add baseline mean and stddev, bounds, ``z_score`` and ``is_anomaly`` to each row.

    Each row is part of its own peer group. ``baseline_rows`` is a proven upper
    bound on the number of peer groups; without it the baseline is joined by
    shuffle. Rows whose peer key is null have no group and are dropped.
    """
    base = peer_baseline(
        df,
        peers,
        value,
        mean_col,
        stddev_col,
        rows_col="_peer_rows" if extra_baseline_cols else None,
        present_col="_peer_present" if extra_baseline_cols else None,
    )
    # Every row's group has a baseline row, so an inner join keeps all rows; it
    # also lets Catalyst infer the same null filter on both sides, so the shared
    # input is computed once and its shuffle reused.
    out = join_small(df, base, peers, "inner", known_rows=baseline_rows)
    a = anomaly_columns(F.col(value), F.col(mean_col), F.col(stddev_col), k)
    out = (
        out.withColumn("anomaly_lower_bound_mw", a["lower"])
        .withColumn("anomaly_upper_bound_mw", a["upper"])
        .withColumn("z_score", a["z"])
        .withColumn("is_anomaly", a["flag"])
    )
    if with_deviation:
        out = out.withColumn("deviation", a["deviation"])
    return out


def anomaly_report(summary: DataFrame, limit: int = 100) -> DataFrame:
    """The first ``limit`` anomalous entity-days by day and entity (a top-k, not a full sort)."""
    return (
        summary.where(F.col("is_anomaly"))
        .select(
            "event_date",
            "turbine_id",
            "avg_power_output_mw",
            "fleet_mean_power_mw",
            "z_score",
            "completeness_pct",
        )
        .orderBy("event_date", "turbine_id")
        .limit(limit)
    )
