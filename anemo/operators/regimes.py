"""Cutting a history into stretches of steady ratio between two measures."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Errors below this share of the summed squares are rounding.
ROUNDING = 1e-12


def best_cuts(actual: np.ndarray, expected: np.ndarray, least: int, price: float) -> list[int]:
    """Where the regimes begin, for the cut with the smallest squared error plus ``price`` * single-regime error for each.

    Goes through the ends of regimes and keeps, for each, the best cut up to there. A
    beginning that is worse than a cut made since then can't become best again and is
    left out. Ties go to fewer regimes, then to earlier beginnings.
    """
    sums = np.cumsum(np.vstack([[0.0, 0.0, 0.0], np.column_stack([actual**2, actual * expected, expected**2])]), axis=0)
    n, tiny = len(actual), ROUNDING * max(sums[-1, 0], 1e-300)

    def errors(starts: np.ndarray, end: int) -> np.ndarray:
        aa, ae, ee = (sums[end] - sums[starts]).T
        error = aa - ae**2 / ee
        return np.where(error > tiny, error, 0.0)

    fee = price * errors(np.array([0]), n)[0]
    if fee == 0 or n < 2 * least:
        return [0]
    total, cuts = np.full(n + 1, np.inf), [[] for _ in range(n + 1)]
    total[0], out_from = -0.0, np.full(n + 1, n + 1)
    for end in range(least, n + 1):
        starts = np.arange(end - least + 1)
        starts = starts[np.isfinite(total[starts]) & (out_from[starts] > end)]
        costs = total[starts] + errors(starts, end) + fee
        tied = starts[costs <= costs.min() + tiny]
        total[end] = costs.min()
        cuts[end] = min(([*cuts[start], int(start)] for start in tied), key=lambda cut: (len(cut), cut))
        worse = starts[costs - fee > total[end] + tiny]
        out_from[worse] = np.minimum(out_from[worse], end + least)
    return cuts[n]


def steady_regimes(days: DataFrame, entity: str, day: str, actual: str, expected: str, least: int = 7, price: float = 0.2) -> DataFrame:
    """Per entity and regime: regime_start, regime_end, days, ratio of ``actual`` to ``expected``, and ratio_change.

    ``days`` has one row per entity and day without nulls and with ``expected`` above 0.
    If there are several regimes, each has at least ``least`` days. One task holds the
    days of an entity, which grow with time but not with the fleet.
    """
    kinds = {field.name: field.dataType.simpleString() for field in days.schema}
    schema = f"`{entity}` {kinds[entity]}, regime_start {kinds[day]}, regime_end {kinds[day]}, days long, ratio double, ratio_change double"

    def cut(history: pa.Table) -> pa.Table:
        history = history.sort_by(day)
        a, e = history[actual].to_numpy(), history[expected].to_numpy()
        starts = np.array(best_cuts(a, e, least, price))
        ends = np.append(starts[1:], len(a)) - 1
        ratio = np.add.reduceat(a * e, starts) / np.add.reduceat(e * e, starts)
        change = [None, *np.diff(ratio).tolist()]
        columns = [history[entity].take(pa.array(starts)), history[day].take(pa.array(starts)), history[day].take(pa.array(ends))]
        names = [entity, "regime_start", "regime_end", "days", "ratio", "ratio_change"]
        return pa.table([*columns, pa.array(ends - starts + 1), pa.array(ratio), pa.array(change, pa.float64())], names=names)

    return days.select(entity, day, F.col(actual).cast("double"), F.col(expected).cast("double")).groupBy(entity).applyInArrow(cut, schema)
