"""Outlier fences, flags and masking.

Two forms of the per-entity IQR fence exist:

* ``iqr_fences`` is grouped. It aggregates with a mergeable quantile sketch, so
  it is safe on an entity's whole raw history however skewed (a hot entity is
  combined map-side). Its rank error is at most ``n / accuracy``.
* ``flag_iqr_outliers`` works over an entity window on grid slots, which are
  bounded by the number of expected times, and uses exact discrete quartiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anemo.functions.numeric import is_finite
from anemo.functions.quantiles import approx_quantile
from anemo.operators.spec import DIRECTION_RANGE, IQR_MULTIPLIER


def iqr_fences(
    df: DataFrame,
    by: str,
    cols: dict[str, str],
    k: float = IQR_MULTIPLIER,
    accuracy: int = 100_000,
) -> DataFrame:
    """Per-group n, Q1, Q3 and fences of the finite values of each column.

    ``cols`` maps a value column to the prefix of its output columns
    (``<prefix>_n``, ``_q1``, ``_q3``, ``_lower_fence``, ``_upper_fence``).
    Quartiles are observed values at rank ``ceil(p*n)`` up to the sketch error
    of ``n / accuracy`` ranks. The default is ten times tighter than a
    1-in-10,000 tolerance, which keeps groups of up to ten thousand values exact
    in practice while the sketch stays mergeable and bounded in size.
    """
    aggs: list[Column] = []
    for c, prefix in cols.items():
        finite = F.when(is_finite(c), F.col(c))
        aggs.append(F.count(finite).alias(f"{prefix}_n"))
        aggs.append(approx_quantile(finite, [0.25, 0.75], accuracy).alias(f"_{prefix}_q"))
    out = df.groupBy(by).agg(*aggs)
    sel: list[Column] = [F.col(by)]
    for prefix in cols.values():
        q1 = F.col(f"_{prefix}_q")[0]
        q3 = F.col(f"_{prefix}_q")[1]
        iqr = q3 - q1
        sel += [
            F.col(f"{prefix}_n"),
            q1.alias(f"{prefix}_q1"),
            q3.alias(f"{prefix}_q3"),
            (q1 - F.lit(k) * iqr).alias(f"{prefix}_lower_fence"),
            (q3 + F.lit(k) * iqr).alias(f"{prefix}_upper_fence"),
        ]
    return out.select(*sel)


def iqr_outlier(value: Column, lower: Column, upper: Column) -> Column:
    """Outlier test: non-null and non-finite, negative, or strictly outside the fences."""
    return F.coalesce(
        value.isNotNull()
        & (~is_finite(value) | (value < 0) | (value < lower) | (value > upper)),
        F.lit(False),
    )


def out_of_range(value: Column, lo: float, hi: float) -> Column:
    """Non-null and outside the half-open range ``[lo, hi)``."""
    return F.coalesce(value.isNotNull() & ((value < lo) | (value >= hi)), F.lit(False))


def flag_iqr_outliers(
    df: DataFrame,
    by: str,
    cols: list[str],
    k: float = IQR_MULTIPLIER,
    suffix: str = "_outlier",
) -> DataFrame:
    """Add ``<col><suffix>`` flags using exact per-``by`` quartiles of finite values.

    Quartiles are computed over a partition-only window, so on a frame already
    partitioned by ``by`` this adds no shuffle. With IQR 0 every finite value
    other than the quartile is flagged.
    """
    w = Window.partitionBy(by)
    out = df
    for c in cols:
        finite = f"_{c}_finite"
        out = out.withColumn(finite, F.when(is_finite(c), F.col(c)))
        q1 = F.expr(f"percentile_disc(0.25) WITHIN GROUP (ORDER BY `{finite}`)").over(w)
        q3 = F.expr(f"percentile_disc(0.75) WITHIN GROUP (ORDER BY `{finite}`)").over(w)
        out = out.withColumn(f"_{c}_q1", q1).withColumn(f"_{c}_q3", q3)
        iqr = F.col(f"_{c}_q3") - F.col(f"_{c}_q1")
        lower = F.col(f"_{c}_q1") - F.lit(k) * iqr
        upper = F.col(f"_{c}_q3") + F.lit(k) * iqr
        out = out.withColumn(f"{c}{suffix}", iqr_outlier(F.col(c), lower, upper)).drop(
            finite, f"_{c}_q1", f"_{c}_q3"
        )
    return out


def flag_out_of_range(
    df: DataFrame, col: str, lo: float = DIRECTION_RANGE[0], hi: float = DIRECTION_RANGE[1], suffix: str = "_outlier"
) -> DataFrame:
    """Add ``<col><suffix>``: the value lies outside ``[lo, hi)``."""
    return df.withColumn(f"{col}{suffix}", out_of_range(F.col(col), lo, hi))


def mask_outliers(df: DataFrame, cols: list[str], flag_suffix: str = "_outlier", suffix: str = "_clean_raw") -> DataFrame:
    """Add ``<col><suffix>``: the raw value, or null where it was flagged."""
    out = df
    for c in cols:
        out = out.withColumn(f"{c}{suffix}", F.when(~F.col(f"{c}{flag_suffix}"), F.col(c)))
    return out
