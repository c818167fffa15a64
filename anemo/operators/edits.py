"""Keyed corrections: drop a reading, clear a cell or overwrite a cell.

Edits are reduced before they meet the readings: drops to distinct keys, cell
edits to the winning edit per (key, column) and then to one row per key. The
reduced edits are broadcast when their count allows, so the readings are not
shuffled at all; otherwise both sides are joined by shuffle on the full key,
which spreads a busy turbine over its many timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.operators.joins import BROADCAST_ROW_LIMIT, maybe_broadcast, row_bound

# Cells an edit may target and the actions it may take.
EDITABLE_COLUMNS = ["wind_speed", "power_output", "wind_direction"]
EDIT_ACTIONS = ["drop", "null", "set"]


def normalise_edits(edits: DataFrame) -> DataFrame:
    """Add ``_action``, ``_column`` (trimmed, lower case) and ``_valid``."""
    action = F.lower(F.trim(F.col("action")))
    column = F.lower(F.trim(F.col("column_name")))
    valid = (action == "drop") | (
        action.isin("null", "set") & column.isin(*EDITABLE_COLUMNS) & ((action == "null") | F.col("value").isNotNull())
    )
    return edits.withColumn("_action", action).withColumn("_column", column).withColumn(
        "_valid", F.coalesce(valid, F.lit(False))
    )


def apply_keyed_edits(
    readings: DataFrame,
    edits: DataFrame,
    keys: list[str] | None = None,
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
    edited_col: str = "edited",
) -> DataFrame:
    """Apply valid edits to every row with exactly their key; the latest edit of a cell wins.

    Latest means the largest ``issued_at``, then the largest ``edit_id``.
    Repeated rows stay repeated; rows with null keys and unmatched edits are
    left alone. Adds ``edited_col``: some cell edit applied to the row.
    """
    keys = keys or ["turbine_id", "timestamp"]
    valid = normalise_edits(edits).where("_valid")
    edit_rows = row_bound(edits)
    drops = valid.where(F.col("_action") == "drop").select(*keys).distinct()
    winning = valid.where(F.col("_action").isin("null", "set")).groupBy(*keys, "_column").agg(
        F.max(F.struct("issued_at", "edit_id", "_action", "value")).alias("_w")
    )
    per_key = winning.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_column") == c, F.col("_w"))).alias(f"_e_{c}") for c in EDITABLE_COLUMNS]
    )
    kept = readings.join(maybe_broadcast(drops, edit_rows, max_broadcast_rows), keys, "left_anti")
    out = kept.join(maybe_broadcast(per_key, edit_rows, max_broadcast_rows), keys, "left")
    types = dict(readings.dtypes)
    edited = F.lit(False)
    for c in EDITABLE_COLUMNS:
        e = F.col(f"_e_{c}")
        new_value = e["value"].try_cast(types[c]) if types[c] != "double" else e["value"]
        out = out.withColumn(
            c, F.when(e.isNull(), F.col(c)).when(e["_action"] == "null", F.lit(None)).otherwise(new_value)
        )
        edited = edited | e.isNotNull()
    return out.withColumn(edited_col, edited).select(*readings.columns, edited_col)


def edit_rejections(
    edits: DataFrame,
    readings: DataFrame,
    keys: list[str] | None = None,
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Edits that cannot take effect: 'invalid', or 'no_match' when no reading has their key."""
    keys = keys or ["turbine_id", "timestamp"]
    norm = normalise_edits(edits)
    edit_keys = norm.where("_valid").select(*keys).distinct()
    # Keys that exist among the readings, found by probing the readings with the
    # (small) set of edit keys rather than collecting all reading keys.
    matched = (
        readings.select(*keys)
        .join(maybe_broadcast(edit_keys, row_bound(edits), max_broadcast_rows), keys, "left_semi")
        .distinct()
        .withColumn("_matched", F.lit(True))
    )
    joined = norm.join(matched, keys, "left")
    reason = F.when(~F.col("_valid"), "invalid").when(F.col("_matched").isNull(), "no_match")
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "edit_id", "turbine_id", "timestamp", "action", "reason"
    )
