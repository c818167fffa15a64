"""Values that stand out from those of the hours around them."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.functions.time import MICROS_PER_SECOND, micros

#: Median deviations of normally distributed values in one standard deviation.
NORMAL = 1.4826


def middle_distance(ordered: list[float], middle: float) -> float:
    """The lower median of the distances of sorted values to ``middle``, found by halving instead of sorting."""
    rank, above = (len(ordered) + 1) // 2, bisect_left(ordered, middle)
    low, high = max(0, rank - (len(ordered) - above)), min(rank, above)
    while low < high:  # how many of the nearest values lie below the middle
        below = (low + high) // 2
        if middle - ordered[above - 1 - below] < ordered[above + rank - below - 1] - middle:
            low = below + 1
        else:
            high = below
    left = middle - ordered[above - low] if low else 0.0
    return max(left, ordered[above + rank - low - 1] - middle if rank > low else 0.0)


def sliding_medians(time: np.ndarray, value: np.ndarray, reach: int) -> Iterator[tuple[int, float, float]]:
    """For each value, by time: how many lie within ``reach``, their lower median, and the lower median distance from it.

    The values in reach stay sorted from one step to the next.
    """
    ordered: list[float] = []
    starts, ends = np.searchsorted(time, time - reach, "left").tolist(), np.searchsorted(time, time + reach, "right").tolist()
    values, start, end = value.tolist(), 0, 0
    for next_start, next_end in zip(starts, ends):
        for k in range(end, next_end):
            insort(ordered, values[k])
        for k in range(start, next_start):
            del ordered[bisect_left(ordered, values[k])]
        start, end = next_start, next_end
        middle = ordered[(len(ordered) + 1) // 2 - 1]
        yield len(ordered), middle, middle_distance(ordered, middle)


def find_spikes(values: DataFrame, keys: list[str], time: str, reach_seconds: int, deviations: float, block_seconds: int = 86_400) -> DataFrame:
    """Rows whose ``value`` is more than ``deviations`` standard deviations from the median of the time around it.

    Around a value lie those with the same ``keys`` at most ``reach_seconds`` earlier or
    later, the value itself included. Their spread is the median distance from their
    median, scaled to a standard deviation; without spread nothing stands out. Returns the
    row with window_values, window_median and window_deviation. Keys, times and values
    must not be null. The rows of a key are cut into blocks of time, each with a copy of
    what lies in reach on both sides, so a busy key is spread over tasks.
    """
    reach, block = reach_seconds * MICROS_PER_SECOND, block_seconds * MICROS_PER_SECOND
    at = micros(time)
    blocks = F.sequence(F.floor((at - reach) / block), F.floor((at + reach) / block))
    spread = values.select(*keys, time, "value", at.alias("_at"), F.explode(blocks).alias("_block"))
    dealt = spread.repartition(*keys, "_block").sortWithinPartitions(*keys, "_block", "_at")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in values.select(*keys, time, "value").schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            edges = _edges(held, keys)
            if len(edges) > 2:  # the last block may go on in the next batch
                yield from spikes_of(held.slice(0, edges[-2]), edges[:-1])
                held = held.slice(edges[-2])
        if held is not None:
            yield from spikes_of(held, _edges(held, keys))

    def spikes_of(table: pa.Table, edges: list[int]) -> Iterator[pa.RecordBatch]:
        times, value, blocks = (table[name].to_numpy() for name in ("_at", "value", "_block"))
        found, windows = [], []
        for start, end in zip(edges[:-1], edges[1:]):
            own = (times[start:end] // block == blocks[start]).tolist()
            for k, (n, middle, distance) in enumerate(sliding_medians(times[start:end], value[start:end], reach)):
                if own[k] and distance > 0 and abs(value[start + k] - middle) > deviations * NORMAL * distance:
                    found.append(start + k)
                    windows.append((n, middle, distance))
        if found:
            rows = table.drop(["_at", "_block"]).take(pa.array(found))
            for name, column in zip(("window_values", "window_median", "window_deviation"), zip(*windows)):
                rows = rows.append_column(name, pa.array(column))
            yield from rows.to_batches()

    return dealt.mapInArrow(scan, f"{fields}, window_values long, window_median double, window_deviation double")


def _edges(table: pa.Table, keys: list[str]) -> list[int]:
    """Where the rows of each key and block begin, and the end."""
    new = np.zeros(max(len(table) - 1, 0), bool)
    for name in (*keys, "_block"):
        column = table[name].to_numpy()
        new |= column[1:] != column[:-1]
    return [0, *(np.flatnonzero(new) + 1).tolist(), len(table)]
