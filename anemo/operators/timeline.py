"""Keys, deduplication and the expected timeline.

Scale notes
-----------
* ``dedupe_readings`` keeps row number one of each key. Spark applies that limit
  before the shuffle too, so a key re-sent thousands of times (a hot logger)
  costs one row per map task, not one row per copy.
* The grid bounds are two scalars, fetched with one tiny global aggregate and
  inlined as literals, so the grid needs no cross join and no broadcast.
* ``fill_gaps`` keeps only readings that sit on a grid hour before it shuffles
  by entity, so every entity task holds at most ``2 * hours`` rows however
  dense the entity's raw stream is. Expected times are generated after that
  shuffle, from one marker row per entity. Everything downstream that needs an
  entity's whole timeline (fences, medians, direction fill, daily summary)
  reuses that single partitioning. So does deduplication. Only an entity with so many
  rows that one task could not take them in loses its copies before that, in tasks of
  its own; no task sorts what it scans, however large its file is.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anemo.functions.time import MICROS_PER_SECOND, micros
from anemo.operators.spec import TURBINE

#: Slots that one task cleans. Its memory follows from this, not from the size of the fleet:
#: sizes in bytes say little here, as most slots are generated after the shuffle.
SLOTS_PER_TASK = 250_000
#: Rows of one entity, copies included, that a task takes in before they are deduplicated.
COPIES_PER_TASK = 2_000_000


def require_keys(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keep rows whose key columns are all present; everything else is untouched."""
    keys = keys or TURBINE.keys
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def dedupe_readings(
    df: DataFrame,
    keys: list[str] | None = None,
    order_by: list[str] | None = None,
) -> DataFrame:
    """One row per key: the first by ``order_by`` (ascending, nulls last).

    Remaining ties are broken by every other column, so the survivor never
    depends on input order or partitioning. Only the key is compared: copies
    that disagree on measures still collapse to one row.
    """
    keys = keys or TURBINE.keys
    order_by = order_by if order_by is not None else TURBINE.dedupe_order
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    first = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in [*order_by, *rest]])
    return df.withColumn("_copy", F.row_number().over(first)).where("_copy = 1").drop("_copy")


@dataclass(frozen=True)
class GridBounds:
    """Inclusive range of an expected timeline: ``start + k * step`` while not after ``end``."""

    start: dt.datetime | None
    end: dt.datetime | None
    step_seconds: int = 3600
    #: How many entities share the timeline, and the rows of each that has over ``COPIES_PER_TASK``, where it was measured.
    entities: int | None = field(default=None, compare=False)
    crowded: dict = field(default_factory=dict, compare=False)

    @property
    def empty(self) -> bool:
        return self.start is None

    @property
    def step_micros(self) -> int:
        return self.step_seconds * MICROS_PER_SECOND

    @property
    def start_micros(self) -> int:
        return 0 if self.empty else _to_micros(self.start)

    @property
    def slots(self) -> int:
        """Steps per entity."""
        if self.empty:
            return 0
        return (_to_micros(self.end) - self.start_micros) // self.step_micros + 1

    @property
    def days(self) -> int:
        """Upper bound on the calendar days the range touches."""
        if self.empty:
            return 0
        return (_to_micros(self.end) - self.start_micros) // (86_400 * MICROS_PER_SECOND) + 2


def _to_micros(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    delta = t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def time_bounds(df: DataFrame, time: str = "timestamp", step_seconds: int = 3600, entity: str | None = None) -> GridBounds:
    """Global min and max of ``time`` as a ``GridBounds`` (one tiny aggregate job).

    Epoch microseconds are fetched rather than timestamps so that the result does
    not depend on the Python or session time zone. With ``entity`` the same job
    also counts the entities and lists those with over ``COPIES_PER_TASK`` rows.
    """
    span = [F.min(micros(time)).alias("lo"), F.max(micros(time)).alias("hi")]
    if entity is None:
        row = df.agg(*span, F.lit(None).alias("entities"), F.array().alias("crowded")).first()
    else:
        each = df.groupBy(entity).agg(*span, F.count(F.lit(1)).alias("n"))
        crowded = F.collect_list(F.when(F.col("n") > COPIES_PER_TASK, F.struct(F.col(entity), F.col("n"))))
        row = each.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.count(entity).alias("entities"), crowded.alias("crowded")).first()
    if row is None or row["lo"] is None:
        return GridBounds(None, None, step_seconds)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    lo = epoch + dt.timedelta(microseconds=row["lo"])
    hi = epoch + dt.timedelta(microseconds=row["hi"])
    return GridBounds(lo, hi, step_seconds, row["entities"], {name: n for name, n in row["crowded"]})


def _slot_timestamp(bounds: GridBounds, k: Column) -> Column:
    return F.timestamp_micros(F.lit(bounds.start_micros) + k.cast("long") * F.lit(bounds.step_micros))


def is_grid_time(ts: Column, bounds: GridBounds) -> Column:
    """True when ``ts`` is one of the expected times of ``bounds``."""
    if bounds.empty:
        return F.lit(False)
    offset = micros(ts) - F.lit(bounds.start_micros)
    return (offset >= 0) & (offset <= F.lit(bounds.slots - 1) * F.lit(bounds.step_micros)) & (
        F.pmod(offset, F.lit(bounds.step_micros)) == 0
    )


def expected_grid(
    entities: DataFrame, bounds: GridBounds, entity: str = "turbine_id", time: str = "timestamp"
) -> DataFrame:
    """Every entity of ``entities`` times every expected time of ``bounds``.

    Each entity row is expanded in place with ``explode(sequence(...))``, so the
    grid is generated where the entity rows already are, without a cross join.
    """
    if bounds.empty:
        return entities.select(entity, F.lit(None).cast("timestamp").alias(time)).where(F.lit(False))
    k = F.explode(F.sequence(F.lit(0), F.lit(bounds.slots - 1))).alias("_k")
    return entities.select(entity, k).select(entity, _slot_timestamp(bounds, F.col("_k")).alias(time))


def entities_of(df: DataFrame, entity: str = "turbine_id") -> DataFrame:
    """Distinct non-null entities (a grouped, map-side combined distinct)."""
    return df.where(F.col(entity).isNotNull()).select(entity).distinct()


def slot_tasks(bounds: GridBounds, least: int = 1) -> int:
    """Tasks for all slots of the entities of ``bounds``: ``SLOTS_PER_TASK`` each, but ``least`` tasks."""
    return max(least, -(-(bounds.entities or 0) * bounds.slots // SLOTS_PER_TASK))


def _first_copies(rows: DataFrame, keys: list[str], first_by: list[str], crowded: dict) -> DataFrame:
    """``rows`` with one row per key of the ``crowded`` entities; those of others stay as they are.

    Copies of these entities are first dealt out evenly, so that each task sorts a
    bounded number of them, and leaves one row per key to the next shuffle.
    """
    if not crowded:
        return rows
    many = F.col(keys[0]).isin(*crowded)
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-sum(crowded.values()) // SLOTS_PER_TASK))
    dealt = rows.where(many).repartition(tasks, *keys, *first_by)
    return rows.where(~many).unionByName(dedupe_readings(dealt, keys, first_by))


def fill_gaps(
    readings: DataFrame,
    bounds: GridBounds,
    entity: str = "turbine_id",
    time: str = "timestamp",
    missing_flag: str = "is_missing_record",
    entities: DataFrame | None = None,
    first_by: list[str] | None = None,
) -> DataFrame:
    """Align readings to the grid; one row per (entity, expected time).

    ``readings`` must hold one row per key, unless ``first_by`` gives the order in which
    the first copy counts, as in ``dedupe_readings``: copies are then dropped after the
    shuffle by entity, which saves a shuffle, and before it only for the entities that
    ``bounds`` names as crowded. Other columns of ``readings`` are carried through and are null on slots where
    no reading arrived; ``missing_flag`` marks those slots. Readings off the grid
    do not appear. ``entities`` may name the entities when they can be listed more
    cheaply than from ``readings``. The output is hash-partitioned by ``entity``, into
    as many parts as keep each near ``SLOTS_PER_TASK`` when ``bounds`` knows the entities.
    """
    payload = [c for c in readings.columns if c not in (entity, time)]
    on_grid = readings.where(F.col(time).isNotNull() & is_grid_time(F.col(time), bounds))
    if first_by is not None:
        on_grid = _first_copies(on_grid, [entity, time], first_by, bounds.crowded)
    markers = entities_of(readings, entity) if entities is None else entities.select(entity)
    parts = [] if bounds.entities is None else [slot_tasks(bounds, readings.sparkSession.sparkContext.defaultParallelism)]
    rows = on_grid.select(entity, time, *payload).unionByName(markers, allowMissingColumns=True).repartition(*parts, entity)
    if first_by is not None:
        rows = dedupe_readings(rows, [entity, time], first_by)
    # Only markers have no time.
    rows = rows.withColumn("_present", F.when(F.col(time).isNotNull(), True))
    steps = F.array().cast("array<int>") if bounds.empty else F.sequence(F.lit(0), F.lit(bounds.slots - 1))
    expected = F.transform(steps, lambda k: _slot_timestamp(bounds, k))
    times = F.explode(F.when(F.col("_present"), F.array(time)).otherwise(expected))
    # A slot has one reading at most, so each maximum is that reading's value. Columns that
    # no later step uses fall out of the shuffle, which they would not inside a struct.
    values = [F.max(c).alias(c) for c in payload]
    slots = rows.withColumn(time, times).groupBy(entity, time).agg(*values, F.max("_present").alias("_present"))
    return slots.select(entity, time, *payload, F.col("_present").isNull().alias(missing_flag))


def off_grid_readings(
    deduped: DataFrame,
    bounds: GridBounds,
    time: str = "timestamp",
    offset_col: str = "offset_seconds",
) -> DataFrame:
    """Deduplicated readings whose time is not an expected time, with the seconds
    since the nearest earlier expected time."""
    if bounds.empty:
        return deduped.withColumn(offset_col, F.lit(None).cast("long")).where(F.lit(False))
    offset = micros(time) - F.lit(bounds.start_micros)
    seconds = F.floor(F.pmod(offset, F.lit(bounds.step_micros)) / F.lit(MICROS_PER_SECOND)).cast("long")
    return deduped.where(~is_grid_time(F.col(time), bounds)).withColumn(offset_col, seconds)
