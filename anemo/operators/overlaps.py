"""Overlaps between the runs of many entities, counted without forming pairs of runs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_overlaps(first: np.ndarray, last: np.ndarray, runs: np.ndarray, pauses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each span of steps: how many entities have a run that meets it, and the most that have one at the same step.

    ``runs`` counts the runs from ``first`` to ``last``. ``pauses`` counts, for the same
    spans, pairs of neighbouring runs of one entity of which the earlier ends at
    ``first`` and the later begins at ``last``. An entity with several runs in a span
    has one such pair less than runs inside it, so it counts once.
    """
    steps = np.unique(np.concatenate([first, last]))
    low, high = np.searchsorted(steps, first), np.searchsorted(steps, last)
    begun = np.cumsum(np.bincount(low, runs, len(steps)))
    ended_before = np.cumsum(np.bincount(high + 1, runs, len(steps) + 1))[:-1]
    met = begun[high] - ended_before[low]

    order = np.argsort(high, kind="stable")
    bounds = np.searchsorted(high[order], np.arange(len(steps) + 1))
    starts, inside = np.zeros(len(steps)), np.zeros(len(first))
    for step in range(len(steps)):  # pauses that end by this step, counted by where they start
        here = order[bounds[step] : bounds[step + 1]]
        np.add.at(starts, low[here], pauses[here])
        inside[here] = starts[::-1].cumsum()[::-1][low[here]]

    # Between two listed steps no run begins, so the highest count is that of a listed step.
    levels, most = [begun - ended_before], np.zeros(len(first))
    for power in range(int(np.log2(len(steps))) + 1):
        half = 2**power
        here = (high - low + 1) // half == 1
        most[here] = np.maximum(levels[power][low[here]], levels[power][high[here] + 1 - half])
        levels.append(np.maximum(levels[power][:-half], levels[power][half:]))
    return (met - inside).astype(np.int64), most.astype(np.int64)


def overlapping_runs(runs: DataFrame, group: str, entity: str, first: str, last: str) -> DataFrame:
    """Add to each run ``overlapping``, the other entities of its group with a run that shares a step, and ``most_at_once``.

    ``first`` and ``last`` are whole step numbers; the runs of an entity don't overlap.
    ``most_at_once`` is the largest number of entities, its own included, that have a
    run at one and the same step of the run. Equal runs are counted before they meet
    in one task, so a task grows with the steps of the time range, not with the
    entities of a group. ``runs`` is read twice, so pass a stored table.
    """
    following = F.lead(first).over(Window.partitionBy(group, entity).orderBy(first))
    both = F.array(
        F.struct(F.col(first).alias("_first"), F.col(last).alias("_last"), F.lit(1).alias("_run"), F.lit(0).alias("_pause")),
        F.struct(F.col(last).alias("_first"), F.col("_next").alias("_last"), F.lit(0).alias("_run"), F.lit(1).alias("_pause")),
    )
    spans = runs.withColumn("_next", following).select(group, F.explode(both).alias("_span")).select(group, "_span.*").where("_last is not null")
    counted = spans.groupBy(group, "_first", "_last").agg(F.sum("_run").alias("_runs"), F.sum("_pause").alias("_pauses"))

    def count(part: pa.Table) -> pa.Table:
        met, most = count_overlaps(*(part[name].to_numpy() for name in ("_first", "_last", "_runs", "_pauses")))
        added = part.append_column("overlapping", pa.array(met - 1)).append_column("most_at_once", pa.array(most))
        return added.drop(["_runs", "_pauses"])

    kinds = {field.name: field.dataType.simpleString() for field in counted.schema}
    schema = f"`{group}` {kinds[group]}, _first {kinds['_first']}, _last {kinds['_last']}, overlapping long, most_at_once long"
    found = counted.groupBy(group).applyInArrow(count, schema)
    same = [runs[group] == found[group], runs[first] == found["_first"], runs[last] == found["_last"]]
    return runs.join(found, same).select(*(runs[name] for name in runs.columns), "overlapping", "most_at_once")
