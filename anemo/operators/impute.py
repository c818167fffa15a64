"""Imputation of masked or missing values.

Both fills run as window aggregates over an entity partitioning, so on the
slot table (already partitioned by entity) they add no shuffle, and the
entity-day and entity windows share one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def impute_median_cascade(
    df: DataFrame,
    entity: str,
    day: str,
    cols: list[str],
    source_suffix: str = "_clean_raw",
    with_level: bool = True,
) -> DataFrame:
    """Fill each ``<col><source_suffix>`` with the entity-day median, else the entity median.

    Adds ``<col>_clean``, ``<col>_imputed`` (the source was null and the result is
    not) and optionally ``<col>_fill_level`` ('value', 'day_median',
    'turbine_median' or null). Medians are exact discrete medians (rank
    ``ceil(n/2)``) of the non-null source values, so filled values never feed them.
    """
    w_day = Window.partitionBy(entity, day)
    w_all = Window.partitionBy(entity)

    def median(c: str):
        return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{c}{source_suffix}`)")

    # All entity-wide medians first, then all entity-day medians, so the frame is
    # re-sorted once (for the day windows) rather than once per column.
    out = df
    for c in cols:
        out = out.withColumn(f"_{c}_all_med", median(c).over(w_all))
    for c in cols:
        out = out.withColumn(f"_{c}_day_med", median(c).over(w_day))
    for c in cols:
        src = f"{c}{source_suffix}"
        clean = F.coalesce(F.col(src), F.col(f"_{c}_day_med"), F.col(f"_{c}_all_med"))
        out = out.withColumn(f"{c}_clean", clean)
        out = out.withColumn(f"{c}_imputed", F.col(src).isNull() & F.col(f"{c}_clean").isNotNull())
        if with_level:
            level = (
                F.when(F.col(src).isNotNull(), F.lit("value"))
                .when(F.col(f"_{c}_day_med").isNotNull(), F.lit("day_median"))
                .when(F.col(f"_{c}_all_med").isNotNull(), F.lit("turbine_median"))
            )
            out = out.withColumn(f"{c}_fill_level", level)
        out = out.drop(f"_{c}_day_med", f"_{c}_all_med")
    return out


def impute_neighbour_fill(
    df: DataFrame,
    entity: str,
    time: str,
    col: str,
    source_suffix: str = "_clean_raw",
    source_col: str | None = "fill_source",
) -> DataFrame:
    """Fill ``<col><source_suffix>`` with the entity's previous valid value, else its next.

    The previous value wins however far back it lies, so the next value only
    matters before the entity's first valid value, where it equals that first
    value. One ascending running frame plus one whole-partition ``first`` do the
    job; there is no frame ending at ``unboundedFollowing`` per row and no second
    (descending) sort.
    """
    src = f"{col}{source_suffix}"
    ordered = Window.partitionBy(entity).orderBy(time)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev = F.last(src, ignorenulls=True).over(running)
    first_valid = F.first(src, ignorenulls=True).over(whole)
    out = df.withColumn("_prev", prev).withColumn("_next", first_valid)
    out = out.withColumn(f"{col}_clean", F.coalesce(F.col(src), F.col("_prev"), F.col("_next")))
    out = out.withColumn(f"{col}_imputed", F.col(src).isNull() & F.col(f"{col}_clean").isNotNull())
    if source_col:
        out = out.withColumn(
            source_col,
            F.when(F.col(src).isNotNull(), F.lit("value"))
            .when(F.col("_prev").isNotNull(), F.lit("previous"))
            .when(F.col("_next").isNotNull(), F.lit("next")),
        )
    return out.drop("_prev", "_next")
