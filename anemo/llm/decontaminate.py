"""Benchmark passages in documents, also slightly edited ones, by CGK embedding and bit sampling.

The embedding walks over a passage and, at each step, writes the word under the
cursor and moves on or stays as a random bit of that word decides. Two passages
a few edits apart fall back into step soon, so their walks differ in few
places: edit distance becomes Hamming distance. Sampling a few places of several
walks then finds similar passages by equal samples. As many samples are drawn as
the target recall asks for. Each match is verified by its exact edit distance.

Windows of a benchmark item's size are placed wherever the text repeats one of
the item's blocks. An item within the allowed edits always keeps a whole block,
so no window that could match is passed over. Short items are looked up whole, the shortest as lines of their own.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.llm.words import PLAIN, plain_words, run_hashes, text_codes

#: Words that an item's blocks have; items keep one whole block within the allowed edits.
BLOCK = 3

#: Items with fewer words are found only without edits; an edit makes another question of them.
LEAST_WORDS = 8

#: Items with fewer words count only where they are a whole line; in running text they are common phrases.
LEAST_INLINE = 4

#: Share of an item's words that may be inserted, deleted or replaced.
EDITS = 0.2

#: Benchmark items that are compared in one pass over the documents.
ITEMS_PER_PASS = 20_000

#: Random walks over each window, and places that one sample compares.
WALKS = 4
SAMPLED = 2

#: Symbols that are held while windows are embedded, and words of texts that are searched together.
SYMBOLS_PER_WALK = 1 << 20
WORDS_PER_SEARCH = 1 << 20


#: Letters of scripts without blanks between words: Thai, Lao, Myanmar, Khmer, kana, Chinese characters.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")

#: Punctuation of these scripts.
MARKS = re.compile("[\u3000-\u3004\u3008-\u3020\u3030\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")


def spaced(text: str | None) -> str | None:
    """The text with each letter of a script without blanks as a word of its own."""
    if text is None or text.isascii() or not UNSPACED.search(text):
        return text
    return UNSPACED.sub(r" \g<0> ", MARKS.sub(" ", text))


class Items:
    """Benchmark items with their blocks and the samples of their walks."""

    def __init__(self, rows: list[tuple[int, str | None]], edits: float = EDITS, recall: float = 0.99, seed: int = 7) -> None:
        coded = list(zip([key for key, _ in rows], text_codes([spaced(text) for _, text in rows], PLAIN)))
        found = [(key, words) for key, words in coded if len(words) >= LEAST_WORDS]
        #: For each number of words below LEAST_WORDS: the sorted hashes of the items with so many, and their keys.
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in range(LEAST_INLINE, LEAST_WORDS):
            whole = sorted((run_hashes(words, size)[0], key) for key, words in coded if len(words) == size)
            if whole:
                self.short[size] = np.array([x[0] for x in whole], np.uint64), np.array([x[1] for x in whole], np.int64)
        #: The keys of the shortest items by their words.
        self.lines: dict[tuple[bytes, ...], list[int]] = {}
        for key, text in rows:
            words = plain_words(spaced(text))
            if 0 < len(words) < LEAST_INLINE:
                self.lines.setdefault(tuple(words), []).append(key)
        self.keys = np.array([key for key, _ in found], np.int64)
        self.words = [words for _, words in found]
        self.sizes = np.array([len(words) for words in self.words], np.int64)
        self.edits = np.floor(self.sizes * edits).astype(np.int64)
        #: After so many edits about half of a walk differs; so many samples reach the target recall.
        self.samples = math.ceil(math.log(1 - recall) / math.log(1 - 0.5**SAMPLED) / WALKS) + 1
        random = np.random.default_rng(seed)
        self.steps = 3 * int(self.sizes.max(initial=1))
        self.together = max(1, SYMBOLS_PER_WALK // self.steps)
        self.bits = random.integers(0, 1 << 63, (WALKS, self.steps), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.chosen = random.random((WALKS, self.samples, SAMPLED))
        blocks = []
        for k, words in enumerate(self.words):
            runs, parts = run_hashes(words, BLOCK), int(self.edits[k]) + 1
            for at in {len(words) * part // parts for part in range(parts)}:
                if at < len(runs):
                    blocks.append((runs[at], k, at))
        blocks.sort()
        self.block_hashes = np.array([x[0] for x in blocks], np.uint64)
        self.block_items = np.array([x[1] for x in blocks], np.int64)
        self.block_places = np.array([x[2] for x in blocks], np.int64)
        self.table = np.zeros(1 << 20, bool)
        self.table[self.block_hashes >> np.uint64(44)] = True
        joined = np.concatenate([*self.words, np.zeros(1, np.uint64)])
        starts = np.cumsum(self.sizes) - self.sizes
        everyone = np.arange(len(self.words))
        parts = [everyone[at : at + self.together] for at in range(0, len(everyone), self.together)]
        marks = [self.walk(joined, starts[k], k, starts[k] + self.sizes[k]) for k in parts]
        self.marks = np.concatenate(marks) if marks else np.empty(0, np.uint64)

    def walk(self, words: np.ndarray, starts: np.ndarray, items: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Samples of the walks over windows of ``words``, one row per window; past its end a window has blanks."""
        out = np.zeros((len(starts), WALKS, self.samples, SAMPLED), np.uint64)
        lengths = 3 * self.sizes[items]
        for walk in range(WALKS):
            places = (self.chosen[walk][None] * lengths[:, None, None]).astype(np.int64)
            symbols = np.zeros((len(starts), self.steps), np.uint64)
            at = starts.copy()
            for step in range(int(lengths.max(initial=0))):
                inside = at < ends
                symbol = np.where(inside, words[np.minimum(at, len(words) - 1)], np.uint64(0))
                symbols[:, step] = symbol
                at += ((symbol * self.bits[walk, step]) >> np.uint64(63)).astype(np.int64) * inside
            out[:, walk] = np.take_along_axis(symbols, places.reshape(len(starts), -1), axis=1).reshape(places.shape)
        return out

    def windows(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items and first words of the windows that share a block with their item, each once."""
        runs = run_hashes(words, BLOCK)
        hits = np.flatnonzero(self.table[runs >> np.uint64(44)])
        low, high = (np.searchsorted(self.block_hashes, runs[hits], side) for side in ("left", "right"))
        counts = high - low
        blocks = np.repeat(low, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        begins = np.repeat(hits, counts) - self.block_places[blocks]
        span = len(words) + 1 + int(self.sizes.max(initial=0))
        items, begins = np.divmod(np.unique(self.block_items[blocks] * span + begins + self.sizes.max(initial=0)), span)
        return items, begins - self.sizes.max(initial=0)

    def whole(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, tuple[int, int, int, int]]]:
        """Short items that stand in the texts word by word: text and leak, the first place for each item."""
        for size, (hashes, keys) in self.short.items():
            runs = run_hashes(words, size)
            places = np.flatnonzero(np.isin(runs, hashes))
            owners = np.searchsorted(bounds, places, "right") - 1
            order = np.lexsort((places, runs[places], owners))
            places, owners = places[order], owners[order]
            codes = runs[places]
            first = np.ones(len(places), bool)
            first[1:] = (codes[1:] != codes[:-1]) | (owners[1:] != owners[:-1])
            places, owners, codes = places[first], owners[first], codes[first]
            low, high = (np.searchsorted(hashes, codes, side) for side in ("left", "right"))
            for place, owner, a, b in zip(places.tolist(), owners.tolist(), low.tolist(), high.tolist()):
                for key in keys[a:b].tolist():
                    yield owner, (key, place - int(bounds[owner]), size, 0)

    def whole_lines(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """The shortest items that are a line of the text, each with its first place."""
        found: dict[int, tuple[int, int, int, int]] = {}
        place = 0
        for line in (spaced(text) or "").split("\n"):
            words = plain_words(line)
            for key in self.lines.get(tuple(words), []) if len(words) < LEAST_INLINE else []:
                found.setdefault(key, (key, place, len(words), 0))
            place += len(words)
        return list(found.values())

    def find(self, texts: list[np.ndarray]) -> list[list[tuple[int, int, int, int]]]:
        """Leaks in each text as (item_id, first word, words, edits), the closest place for each item.

        The texts are laid end to end with a blank between them, so that all their
        windows are embedded together.
        """
        lengths = np.array([len(x) + 1 for x in texts], np.int64)
        bounds = np.concatenate(([0], np.cumsum(lengths)))
        blank = np.zeros(1, np.uint64)
        words = np.concatenate([part for text in texts for part in (text, blank)] or [blank])
        best: list[dict[int, tuple[int, int, int]]] = [{} for _ in texts]
        items, begins = self.windows(words) if len(self.words) else (np.empty(0, np.int64),) * 2
        for at in range(0, len(items), self.together):
            some, begin = items[at : at + self.together], begins[at : at + self.together]
            middle = np.clip(begin + self.sizes[some] // 2, 0, len(words) - 1)
            owners = np.searchsorted(bounds, middle, "right") - 1
            starts, ends = np.maximum(begin, bounds[owners]), np.minimum(begin + self.sizes[some], bounds[owners + 1] - 1)
            alike = (self.walk(words, starts, some, ends) == self.marks[some]).all(axis=3).any(axis=(1, 2))
            for item, owner, start, end in zip(*(x[alike].tolist() for x in (some, owners, starts, ends))):
                known, slack = best[owner].get(item), int(self.edits[item])
                if known and known[0] == 0:
                    continue
                first = max(int(bounds[owner]), start - slack)
                region = words[first : min(end + slack, int(bounds[owner + 1]) - 1)]
                edits, offset, size = closest(self.words[item], region)
                if edits <= slack and (known is None or edits < known[0]):
                    best[owner][item] = (edits, first + offset - int(bounds[owner]), size)
        leaks = [[(int(self.keys[i]), begin, size, edits) for i, (edits, begin, size) in sorted(x.items())] for x in best]
        for owner, leak in self.whole(words, bounds):
            leaks[owner].append(leak)
        return leaks


def closest(item: np.ndarray, region: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits from ``item`` to any run of ``region``, with that run's start and length."""
    n = len(region)
    cost, start = np.zeros(n + 1, np.int64), np.arange(n + 1)
    place = np.arange(n + 1)
    for k, word in enumerate(item.tolist()):
        swap = cost[:-1] + (region != word)
        drop = cost[1:] + 1
        new = np.concatenate(([k + 1], np.minimum(swap, drop)))
        begin = np.concatenate(([0], np.where(swap <= drop, start[:-1], start[1:])))
        ranked = (new - place) * (n + 1) + place  # an insertion extends the cheapest run to its left
        source = np.minimum.accumulate(ranked) % (n + 1)
        cost, start = new[source] + place - source, begin[source]
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), end - int(start[end])


def find_leaks(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS, recall: float = 0.99) -> DataFrame:
    """Benchmark items that documents hold: doc_id, item_id, first_word, n_words and edits.

    A document holds an item if some run of its words turns into the item's words
    with at most the share ``edits`` of them inserted, deleted or replaced.
    Items of fewer than ``LEAST_WORDS`` words must stand in it unchanged, and those of
    fewer than ``LEAST_INLINE`` words must be a whole line, so that an item such as
    "the" is not found in every text. In scripts
    without blanks between words, such as Chinese or Thai, each character is a word.
    Punctuation and the case of A-Z do not count. There is one row for each
    document and item, with the closest place; equal documents are found alike.
    Null and empty items and null texts match nothing. The benchmark
    is taken in passes of bounded size, each of which reads all documents.
    """
    schema = "array<struct<item_id: long, first_word: long, n_words: long, edits: long>>"

    def one_pass(known: Items) -> DataFrame:
        @F.pandas_udf(schema)
        def leaks(texts: pd.Series) -> pd.Series:
            return pd.Series([_as_rows(leaks) for leaks in _search(texts, known)], dtype=object)

        return docs.select("doc_id", F.explode(leaks("text")).alias("leak")).select("doc_id", "leak.*")

    return reduce(DataFrame.union, map(one_pass, _item_passes(benchmark, edits, recall)))


def _item_passes(benchmark: DataFrame, edits: float, recall: float) -> Iterator[Items]:
    """The benchmark in parts of bounded size; at least one, which may be empty."""
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    passes = max(1, math.ceil(items.count() / ITEMS_PER_PASS))
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()
        yield Items([tuple(row) for row in rows], edits, recall)


def _search(texts: pd.Series, known: Items) -> Iterator[list[tuple[int, int, int, int]]]:
    found = _search_words(texts, known)
    return (leaks + known.whole_lines(text) for text, leaks in zip(texts, found)) if known.lines else found


def _search_words(texts: pd.Series, known: Items) -> Iterator[list[tuple[int, int, int, int]]]:
    held, size = [], 0
    for words in text_codes(map(spaced, texts), PLAIN):
        held.append(words)
        size += len(words)
        if size >= WORDS_PER_SEARCH:
            yield from known.find(held)
            held, size = [], 0
    yield from known.find(held)


def _as_rows(leaks: list[tuple[int, int, int, int]]) -> list[dict[str, int]]:
    return [dict(zip(("item_id", "first_word", "n_words", "edits"), leak)) for leak in leaks]


def drop_leaks(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS, recall: float = 0.99) -> DataFrame:
    """The documents without those that hold a benchmark item; their columns stay as they are.

    Each row is judged by its own text, whatever its doc_id.
    """

    def without(rows: DataFrame, known: Items) -> DataFrame:
        @F.pandas_udf("boolean")
        def clean(texts: pd.Series) -> pd.Series:
            return pd.Series([not leaks for leaks in _search(texts, known)], dtype=bool)

        return rows.where(clean("text"))

    return reduce(without, _item_passes(benchmark, edits, recall), docs)
