"""Near-duplicate documents by SimHash, with bit-sliced comparison.

A text's fingerprint has 64 bits; bit i is set if it is set in over half of the
hashes of the text's shingles. Texts whose fingerprints differ in a few bits are
near copies.

Fingerprints within the radius agree on at least one combination of whole bit
blocks, so only fingerprints that share such a combination are compared. Inside
a bucket they are stored vertically: one bit plane holds the same bit of many
fingerprints. A comparison adds 64 lanes of difference bits at once with
carry-save counters, and a row of lanes is left as soon as all exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.llm.components import smallest_reachable
from anemo.operators.lineage import materialize

#: Average bucket size up to which wider, fewer bit blocks are used.
BUCKET_ROWS = 1000

#: A bucket with more rows is compared in pieces of this many rows, each pair of pieces for itself.
PIECE_ROWS = 2048

#: Rows of small buckets that are compared together.
BLOCK_ROWS = 192


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the word shingles of a text as a signed 64-bit integer; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, (ends[width - 1 :] - 1).tolist())], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprint(docs: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    """Add ``fingerprint`` as a long, replacing a column of that name."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle) for x in texts], dtype="int64")

    return docs.withColumn("fingerprint", fingerprints(text))


def within_radius(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All index pairs (i, j) with i < j whose 64-bit fingerprints differ in at most ``radius`` bits."""
    n = len(prints)
    lanes = -(-n // 64) * 64
    bits = np.zeros((64, lanes), np.uint8)
    bits[:, :n] = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little").T
    planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    flips = np.zeros((n, 64), np.uint64) - bits[:, :n].T  # all ones where the row's own bit is set
    size = radius.bit_length()
    rows = np.arange(n)
    counters = [np.zeros((n, lanes // 64), np.uint64) for _ in range(size)]
    over = np.zeros((n, lanes // 64), np.uint64)
    for bit in range(64):
        carry = planes[bit][None, :] ^ flips[rows, bit][:, None]
        for counter in counters:
            spill = counter & carry
            counter ^= carry
            carry = spill
        over |= carry
        if bit % 8 == 7 and bit >= 15:
            alive = ~(over == np.uint64(0xFFFFFFFFFFFFFFFF)).all(axis=1)
            if not alive.all():
                rows, over, counters = rows[alive], over[alive], [x[alive] for x in counters]
            if not len(rows):
                break
    larger, equal = over, ~over
    for place in reversed(range(size)):
        if not radius >> place & 1:
            larger = larger | equal & counters[place]
            equal = equal & ~counters[place]
        else:
            equal = equal & counters[place]
    near = np.unpackbits((~larger).astype("<u8").view(np.uint8).reshape(len(rows), -1), axis=1, bitorder="little")[:, :n]
    i, j = np.nonzero(near)
    i = rows[i]
    return i[i < j], j[i < j]


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For pairs i < j of range(n): the smallest index that each index is linked to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        for ends in (i, j, root[i], root[j]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _linked(buckets: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links of rows sorted by bucket; each row is linked to the first row it reaches in its block."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        nodes = rows["node"].to_numpy()
        i, j = within_radius(rows["fingerprint"].to_numpy().view(np.uint64), radius)
        root = _roots(len(nodes), i, j)
        linked = root != np.arange(len(nodes))
        return pd.DataFrame({"a": nodes[linked], "b": nodes[root[linked]]})

    held: pd.DataFrame | None = None
    for batch in buckets:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if held.empty:
            continue
        code = held["bucket"].to_numpy()
        first = np.flatnonzero(np.concatenate(([True], code[1:] != code[:-1])))
        begin = 0
        for at in first:  # the last bucket may go on in the next batch
            if at - begin >= BLOCK_ROWS or at == first[-1] and at > begin:
                yield compare(held.iloc[begin:at])
                begin = at
        held = held.iloc[begin:]
    if held is not None and len(held) > 1:
        yield compare(held)


def near_links(groups: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all rows (node, fingerprint) within ``radius`` bits, few per row.

    The 64 bits are cut into blocks, ``radius`` of which may differ; each row goes
    to one bucket for every way to choose the others. The number of blocks grows
    with the table, so buckets stay small. Buckets that are large nonetheless are
    cut into pieces, and every pair of pieces is compared by itself.
    """
    n = groups.count()
    blocks = radius + 1
    while n >> (64 * (blocks - radius) // blocks) > BUCKET_ROWS:
        blocks += 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    mask_of = lambda chosen: sum((1 << edges[k + 1]) - (1 << edges[k]) for k in chosen)
    masks = [mask_of(chosen) for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    buckets = F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)])
    rows = groups.select("node", "fingerprint", F.explode(buckets).alias("bucket"))
    heavy = rows.groupBy("bucket").count().where(F.col("count") > PIECE_ROWS)
    pieces = F.ceil(F.col("count") / PIECE_ROWS)
    own = F.pmod(F.xxhash64("fingerprint"), pieces)
    pair = lambda k: F.xxhash64("bucket", F.least(own, k), F.greatest(own, k))
    split = F.when(F.col("count").isNull(), F.array("bucket")).otherwise(F.transform(F.sequence(F.lit(0), pieces - 1), pair))
    dealt = rows.join(heavy, "bucket", "left").select("node", "fingerprint", F.explode(split).alias("bucket"))
    dealt = dealt.repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInPandas(lambda batches: _linked(batches, radius), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Per document: doc_id, ``fingerprint`` (16 hex digits) and ``component_id``.

    component_id is the smallest doc_id reachable over fingerprints that differ in
    at most ``radius`` bits, the document itself included. Null and blank texts
    have fingerprint zero and are linked like any other. Exact copies are one node,
    so a huge group of copies is never expanded into pairs. Rows with a null
    doc_id take the component of their fingerprint, or null if nothing else has it.
    """
    printed = materialize(add_fingerprint(docs.select("doc_id", "text"), shingle).drop("text"))
    groups = materialize(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    labelled = materialize(_components(groups, radius).select("fingerprint", "component_id"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return printed.join(labelled, "fingerprint").select("doc_id", digits, "component_id")


def _components(groups: DataFrame, radius: int) -> DataFrame:
    """Add ``component_id``, the smallest node that each row (node, fingerprint) reaches."""
    roots = smallest_reachable(near_links(groups.where("node is not null"), radius))
    return groups.join(roots, "node", "left").withColumn("component_id", F.coalesce("root", "node")).drop("root")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Exactly one row of each group of near copies stays: one with the smallest doc_id. Columns stay as they are.

    Rows are told apart by a key of their own, so they may repeat a doc_id or have
    none; a row with a null doc_id stays if no row of its group has one.
    """
    keyed = materialize(docs.withColumn("_row", F.monotonically_increasing_id()))
    printed = materialize(add_fingerprint(keyed.select("_row", "doc_id", "text"), shingle).drop("text"))
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    groups = materialize(printed.groupBy("fingerprint").agg(F.min("_row").alias("node"), F.min(first).alias("first")))
    kept = _components(groups, radius).groupBy("component_id").agg(F.min("first").alias("first")).select("first._row")
    return keyed.join(kept, "_row", "left_semi").select(*docs.columns)
