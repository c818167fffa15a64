"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Each source has a budget of words. Whole epochs of the source come first; the
rest of the budget is filled with the documents of the smallest exponential
keys, where a document's rate is its quality weight, so better documents are
likelier to get the extra repeat. Sorting by key and summing sizes up to the
budget amounts to one cut per source, and only the narrow run of keys around
that cut is sorted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anemo.llm.tables import word_count
from anemo.operators.lineage import materialize

#: Rows that share a run of keys, on average; one run per source is sorted.
ROWS_PER_RUN = 5000


def quality_weight(text: Column) -> Column:
    """Weight between 0.05 and 1 that falls with the share of symbols in a text; 1 for null or empty texts."""
    symbols = F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>!]")), F.lit(0))
    return F.greatest(F.lit(0.05), 1 - 5 * symbols / F.greatest(F.length(text), F.lit(1)))


def sampling_key(weight: Column, identity: list[Column], seed: int = 0) -> Column:
    """Exponential key with rate ``weight``, drawn from a hash of ``identity``, so reruns agree."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*identity, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / weight


def source_key(source: Column) -> Column:
    """A key that joins null sources too."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def share_out(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to rows of (key, weight, source_size), one row for each source.

    All targets together are ``share`` times all sizes, in proportion to weight; a
    target stops at ``most`` times its source's size and the excess is shared
    again among the others. Sources are taken in the order in which they reach
    that limit, so the level of the others follows from running sums, without
    iteration.
    """
    order = Window.orderBy(F.col("_cap") / F.col("weight"), "key")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    running = sources.withColumn("_cap", most * F.col("source_size")).withColumns(
        {
            "_total": share * F.sum("source_size").over(everything),
            "_weights": F.sum("weight").over(everything),
            "_capped": F.coalesce(F.sum("_cap").over(before), F.lit(0.0)),
            "_capped_weights": F.coalesce(F.sum("weight").over(before), F.lit(0.0)),
            "_place": F.row_number().over(order),
        }
    )
    level = (F.col("_total") - F.col("_capped")) / (F.col("_weights") - F.col("_capped_weights"))
    free = F.when(F.col("_cap") > level * F.col("weight"), F.struct(F.col("_place"), level.alias("level")))
    level_found = running.withColumn("_level", F.min(free).over(everything)["level"])
    shared = F.coalesce(F.col("_level") * F.col("weight"), F.col("_cap"))
    return level_found.withColumn("target", F.least(F.col("_cap"), shared)).select("key", "source_size", "target")


def find_cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each source's target ``epochs`` (whole repeats), ``cut`` and ``cut_share``.

    ``sized`` has one row per document with key (its source's), draw and size.
    Documents whose draw lies below the cut are taken once more, those at the cut
    in the given share. ``cut`` is null where whole epochs use up the budget.
    """
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plans = targets.withColumn("epochs", epochs.cast("long"))
    plans = plans.withColumn("_rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")))
    runs = max(8, math.ceil(sized.count() / ROWS_PER_RUN))
    keyed = sized.withColumn("_run", F.floor(runs * (1 - F.exp(-F.col("draw")))))
    sums = keyed.groupBy("key", "_run").agg(F.sum("size").alias("_words"))
    by_source = Window.partitionBy("key")
    earlier = by_source.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    summed = sums.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    ends = summed.join(plans.select("key", "_rest"), "key").where(
        (F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_words") >= F.col("_rest"))
    )
    near = keyed.join(ends.drop("_words"), ["key", "_run"])
    ties = near.groupBy("key", "draw").agg(F.sum("size").alias("_size"), F.max(F.col("_rest") - F.col("_before")).alias("_left"))
    upto = by_source.orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_left") - F.coalesce(F.sum("_size").over(upto), F.lit(0))
    cuts = ties.withColumn("_left", left).where((F.col("_left") > 0) & (F.col("_size") >= F.col("_left")))
    cuts = cuts.select("key", F.col("draw").alias("cut"), (F.col("_left") / F.col("_size")).alias("cut_share"))
    return plans.drop("_rest").join(cuts, "key", "left")


def take(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add source_size, target, ``copies`` (times the mix holds the document) and ``taken`` (its words in the mix).

    ``docs`` has key, draw and size. A document in which a budget ends counts as
    one more copy, of which the mix takes the words that the budget still holds.
    """
    part = F.when(F.col("draw") < F.col("cut"), 1.0).when(F.col("draw") == F.col("cut"), F.col("cut_share")).otherwise(0.0)
    joined = docs.join(cuts, "key").withColumn("_part", part)
    return joined.withColumns(
        {
            "copies": (F.col("epochs") + F.ceil("_part")).cast("int"),
            "taken": (F.col("epochs") * F.col("size") + F.round(F.col("size") * F.col("_part"))).cast("long"),
        }
    ).drop("_part", "epochs", "cut", "cut_share")


def _sized(docs: DataFrame, draw: Column) -> DataFrame:
    return docs.select("doc_id", source_key(F.col("source")).alias("key"), draw.alias("draw"), word_count(F.col("text")).alias("size"))


def _draw(*identity: Column | str) -> Column:
    return sampling_key(quality_weight(F.col("text")), [F.col("doc_id"), *identity])


def _plan(sized: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Targets and cuts of all sources; by name (null last) they weigh ``weights``, repeating."""
    sources = sized.groupBy("key").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("key") == "", "key")) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))))
    return find_cuts(sized, share_out(sources.withColumn("weight", weight), share, most))


def mix_sizes(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Per document how many words the mix takes: doc_id, size, source_size, target, taken, copies.

    Null texts have no words; documents with a null source form a source of their
    own. Rows that repeat a doc_id and source get the same share. An empty table
    gives an empty result.
    """
    sized = materialize(_sized(docs, _draw()))
    taken = take(sized, materialize(_plan(sized, weights, share, most)))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "copies")


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mixed corpus: every document as often as the mix holds it, with the columns of ``docs``.

    Texts are not shuffled: each row is compared with its source's cut. The document
    in which a source's budget ends comes whole, and so do the rows equal to it in id and
    text. Rows that only share their id, or have none, are drawn apart.
    """
    draw = _draw(F.xxhash64("text"))
    sized = materialize(_sized(docs, draw).drop("doc_id"))
    cuts = materialize(_plan(sized, weights, share, most))
    cuts = cuts.select(F.col("key").alias("_source"), F.col("cut").alias("_cut"), F.col("epochs").alias("_epochs"))
    extra = F.coalesce((F.col("_draw") <= F.col("_cut")).cast("int"), F.lit(0))
    drawn = docs.withColumns({"_key": source_key(F.col("source")), "_draw": draw})
    repeated = drawn.join(cuts, F.col("_key") == F.col("_source"))
    copies = F.explode(F.array_repeat(F.lit(0), (F.col("_epochs") + extra).cast("int")))
    return repeated.withColumn("_copy", copies).select(*docs.columns)
