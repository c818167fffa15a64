"""Runs of words that repeat themselves, found as maximal pairs.

Two equal stretches of a text form a maximal pair if neither the words before them
nor those after them are equal. If they overlap or touch, both together repeat
themselves: they are a run, whose period is their distance, and it cannot be extended.

The suffixes of a text are sorted, which groups equal stretches into a tree of
intervals, the longest at the bottom. Going up, each interval keeps the places of its
stretches in text order, each in the class of the word before it. Where two intervals
meet, neighbours of different classes are the maximal pairs. Only neighbours can be
runs: with a third place between two that overlap, the period would be smaller.
"""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anemo.llm.words import run_hashes

#: Bytes of texts whose suffixes are sorted together.
TOGETHER = 1 << 20

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def repeated_starts(words: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """Places whose next ``width`` words come again in their text, and the ``width`` places after each."""
    codes = run_hashes((words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), width)
    codes = codes + text[: len(codes)].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    order = np.argsort(codes)
    equal = codes[order[1:]] == codes[order[:-1]]
    marked = np.zeros(len(words) + width, bool)
    for k in range(width + 1):
        marked[order[1:][equal] + k] = marked[order[:-1][equal] + k] = True
    return np.flatnonzero(marked[: len(words)])


def _heads(new: np.ndarray) -> np.ndarray:
    """For each element the index of the last one marked as ``new``, itself included."""
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def sort_suffixes(words: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places that share at least ``width`` words with another of their text, sorted by the words from there on.

    Also returns how many words each place shares with the one before. ``words`` ends
    every text with a number of its own. Places are sorted by their next ``width``
    words first, then by twice as many in each pass.
    """
    places = repeated_starts(words, text, width)
    padded = np.append(words, np.full(width, -1))
    keys = [padded[places + k] for k in reversed(range(width))] + [text[places]]
    order = np.lexsort(keys)
    places, new = places[order], np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    new[:1] = True
    rank = np.full(len(words) + 1, -1, np.int32)
    rank[places] = _heads(new)
    passes, unsorted = [(width, rank)], np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(unsorted):
        reach, rank = passes[-1]
        first, second = rank[places[unsorted]], rank[places[unsorted] + reach]
        order = np.lexsort((second, first))
        places[unsorted], first, second = places[unsorted[order]], first[order], second[order]
        new = np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))
        rank = rank.copy()
        rank[places[unsorted]] = unsorted[_heads(new)]
        passes.append((2 * reach, rank))
        unsorted = unsorted[~(new & np.append(new[1:], True))]
    one, other = places[:-1].copy(), places[1:].copy()
    for reach, rank in reversed(passes):
        step = reach * (rank[one] == rank[other])
        one, other = one + step, other + step
    same = np.ones(len(one), bool)
    for _ in range(width - 1):
        same &= padded[one] == padded[other]
        one, other = one + same, other + same
    shared = np.append(0, other - places[1:])[: len(places)]
    kept = (shared >= width) | np.append(shared[1:] >= width, False)[: len(places)]
    return places[kept], shared[kept]


def maximal_pairs(places: list[int], shared: list[int], before: list[int], width: int) -> Iterator[tuple[int, int, int]]:
    """Start, length and period of every run, from sorted suffixes and the word before each place.

    Intervals that share fewer than ``width`` words are not joined.
    """
    waiting: list[tuple[int, list[int]]] = []
    for k in range(len(places) + 1):
        depth = shared[k] if k < len(places) else 0
        held = [places[k - 1]] if k else []
        while waiting and waiting[-1][0] >= max(depth, width):
            common, other = waiting.pop()
            few, many = (held, other) if len(held) < len(other) else (other, held)
            yield from _neighbours(few, many, common, before)
            if len(few) == 1:
                many.insert(bisect(many, few[0]), few[0])
            else:
                many += few
                many.sort()
            held = many
        if depth >= width:
            waiting.append((depth, held))


def _neighbours(few: list[int], many: list[int], common: int, before: list[int]) -> Iterator[tuple[int, int, int]]:
    """Runs formed by a place of each interval with none in between."""
    for k, place in enumerate(few):
        at = bisect(many, place)
        if at and place - many[at - 1] <= common and before[place] != before[many[at - 1]]:
            if not k or few[k - 1] < many[at - 1]:
                yield many[at - 1], common + place - many[at - 1], place - many[at - 1]
        if at < len(many) and many[at] - place <= common and before[place] != before[many[at]]:
            if k + 1 == len(few) or few[k + 1] > many[at]:
                yield place, common + many[at] - place, many[at] - place


def runs_of(texts: list[list[bytes]], min_words: int) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, period) of each text, given as words, by start and period."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    coded = [list(map(numbers.__getitem__, words)) for words in texts]
    for k, words in enumerate(coded):
        words.append(len(numbers) + k)
    sizes = np.array([len(words) for words in coded])
    words, text, first = np.fromiter(chain.from_iterable(coded), np.int64, sizes.sum()), np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes
    width = (min_words + 1) // 2
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    places, shared = sort_suffixes(words, text, width)
    if len(places):
        before = np.append(-1, words[:-1]).tolist()
        for start, length, period in maximal_pairs(places.tolist(), shared.tolist(), before, width):
            if length >= min_words:
                found[text[start]].append((start - int(first[text[start]]), length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by blanks, with only the first period of each run."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join(compress(words, kept.tolist()))


def find_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Every run of each text, and the text without its repetitions.

    A run is a stretch of at least ``min_words`` words that repeats its first ``period``
    words at least twice and that no word before or after continues. Words are
    separated by ASCII white space. Returns doc_id, runs (start, length and period in
    words, by start and period; empty if none) and collapsed_text, where each run is cut
    to its first period and words are joined by single blanks. A null or blank text has
    no runs and an empty collapsed text. Each row is taken on its own; columns other
    than doc_id and text are left out.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("runs", RUNS), T.StructField("collapsed_text", T.BinaryType())])
    kinds = pa.list_(pa.struct([(name, pa.int64()) for name in RUNS.elementType.names]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, held, size = 0, [], 0
            for k, text in enumerate(batch.column("text"), 1):
                held.append((text.as_py() or b"").split())
                size += len(held[-1]) + len(text.as_py() or b"")
                if size >= TOGETHER or k == len(batch):
                    runs = runs_of(held, min_words)
                    cut = pa.array(map(collapse, held, runs), pa.binary())
                    named = [[dict(zip(RUNS.elementType.names, run)) for run in each] for each in runs]
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, k - start), pa.array(named, kinds), cut], names=schema.names)
                    start, held, size = k, [], 0

    found = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(search, schema)
    return found.withColumn("collapsed_text", F.col("collapsed_text").cast("string"))
