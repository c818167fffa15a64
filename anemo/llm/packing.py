"""Packing documents into training sequences by vector best-fit.

A sequence has several capacities: tokens, documents and the cost of attention,
which grows with the square of each document's length. A document goes to the open
sequence that it fills best under all of them: the one with the smallest weighted
norm of what is left afterwards.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from anemo.operators.lineage import materialize

#: Pieces that one task packs together. Each group leaves at most a few sequences part empty.
PIECES_PER_GROUP = 20_000

#: Characters of text that are split into words at once.
WINDOW = 1 << 19

#: Words whose ids a worker remembers, and the characters of the longest.
KNOWN_WORDS = 1 << 19
KNOWN_CHARS = 64

#: Marks that never share a token with a letter before them. An apostrophe may, and the rest stand in special tokens.
CLOSING = """.,;:!?"()[]{}*#$%&+-=/\\_~^@`"""


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold. ``attention`` is the sum of squared document lengths."""

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None

    def capacities(self) -> np.ndarray:
        """Tokens, documents and attention cost; what is not limited gets the most that the tokens allow."""
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], np.float64)

    def longest(self) -> int:
        """Tokens of the longest piece that fits into an empty sequence."""
        return min(self.tokens, math.isqrt(self.attention or self.tokens**2))


class WordIds:
    """Token ids of texts, for tokenizers that drop white space and the case of letters. Words that come again are looked up.

    Ids are packed as little-endian unsigned 32-bit numbers.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def pack(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each whole text; a null text is an empty one."""
        done: list[bytes] = []
        for held in _windows(texts):
            for (_, last), packed in zip(held, self._pack_windows([part for part, _ in held])):
                done.append(packed)
                if last:
                    yield b"".join(done)
                    done = []

    def _pack_windows(self, parts: list[str]) -> list[bytes]:
        split = [_lower(part).replace("\n", " ").split(" ") for part in parts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = set(filterfalse(self.known.__contains__, chain.from_iterable(split)))
        self._learn(new)
        packed = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > KNOWN_CHARS:
                self.known.pop(word.rstrip(CLOSING), None)
                self.known.pop(word, None)
        return packed

    def _learn(self, new: set[str]) -> None:
        """Ids of new words. Closing marks are taken off first, so most of what is left is known or letters alone."""
        closed = {word: core for word in new if (core := word.rstrip(CLOSING)) != word and core[-1:].lower().isalpha()}
        cores = new.difference(closed)
        cores.update(core for core in closed.values() if core not in self.known)
        letters = list(filter(str.isalpha, cores))
        self._encode_letters(letters)
        marks = {word[len(core) :] for word, core in closed.items()}
        others = list(cores.difference(letters) | marks)
        for core, encoded in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[core] = np.array(encoded.ids, "<u4").tobytes()
        for word, core in closed.items():
            self.known[word] = self.known[core] + self.known[word[len(core) :]]

    def _encode_letters(self, words: list[str]) -> None:
        """Words of letters alone are encoded as one text and cut where the tokens end a word."""
        if not words:
            return
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        stops = np.flatnonzero(self.ends[ids]) + 1
        if len(stops) != len(words):  # a letter whose lower case is two characters, or a vocabulary without word ends
            for word, encoded in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
                self.known[word] = np.array(encoded.ids, "<u4").tobytes()
            return
        packed, start = ids.tobytes(), 0
        for word, stop in zip(words, (stops * 4).tolist()):
            self.known[word] = packed[start:stop]
            start = stop


def _windows(texts: Iterable[str | None]) -> Iterator[list[tuple[str, bool]]]:
    """The texts in lists of about ``WINDOW`` characters. Longer ones are cut at blanks; a text's last part is marked."""
    held, size = [], 0
    for text in texts:
        text, start = text or "", 0
        while start >= 0:
            end = text.find(" ", start + WINDOW)
            held.append((text[start:end] if end >= 0 else text[start:], end < 0))
            size += len(held[-1][0])
            start = end
            if size >= WINDOW:
                yield held
                held, size = [], 0
    yield held


def _lower(text: str) -> str:
    """The text in lower case, unless that could make a special token or a Σ, which has two lower cases in Python."""
    return text if "<|" in text or "Σ" in text else text.lower()


def token_pieces(docs: DataFrame, tokenizer_file: str, longest: int, end_id: int, keep_ids: bool = False) -> DataFrame:
    """The documents as token ids, cut into pieces of at most ``longest`` tokens.

    Every document ends with ``end_id``, so a null or empty text is one piece of one
    token. Only documents that are too long are cut; their last piece may be shorter.
    Returns doc_id, piece (from 0), start, length, ids_crc32 and, with ``keep_ids``,
    the ids as little-endian unsigned 32-bit numbers. Other columns are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    kinds = {"piece": T.IntegerType(), "start": T.LongType(), "length": T.LongType(), "ids_crc32": T.LongType(), "ids": T.BinaryType()}
    fields = [docs.schema["doc_id"], *(T.StructField(name, kind) for name, kind in kinds.items() if keep_ids or name != "ids")]
    schema = T.StructType(fields)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end, width = WordIds(definition.value), np.array([end_id], "<u4").tobytes(), 4 * longest
        arrow = to_arrow_schema(schema)
        for batch in batches:
            whose, rows = [], []
            for k, packed in enumerate(ids.pack(map(pa.StringScalar.as_py, batch.column("text")))):
                packed += end
                for piece, at in enumerate(range(0, len(packed), width)):
                    part = packed[at : at + width]
                    whose.append(k)
                    rows.append((piece, at // 4, len(part) // 4, zlib.crc32(part), part if keep_ids else None))
            columns = [pa.array(values, arrow.field(name).type) for name, values in zip(arrow.names[1:], zip(*rows))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(whose)), *columns], names=arrow.names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, limits: Limits) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; long pieces are placed first.

    Every limit is scaled to 1 and weighed by how scarce it is: what all pieces ask of
    it, in sequences. A piece opens a new sequence only if no open one can take it.
    """
    caps = limits.capacities()
    asks = np.stack([lengths, np.ones(len(lengths)), lengths.astype(np.float64) ** 2]) / caps[:, None]
    weights = asks.sum(axis=1) / max(asks.sum(), 1e-300)
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left = np.zeros((3, len(lengths)))
    used, names = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    n_open, n_all, least = 0, 0, asks.min(axis=1, initial=1) - 1e-12
    for k in np.argsort(-lengths, kind="stable"):
        ask = asks[:, k]
        rest = left[:, :n_open] - ask[:, None]
        misfit = np.where((rest > -1e-12).all(axis=0), weights @ (rest * rest), np.inf)
        at = int(misfit.argmin()) if n_open else 0
        if not n_open or misfit[at] == np.inf:
            at, n_open = n_open, n_open + 1
            left[:, at], used[at], names[at] = 1.0, 0, n_all
            n_all += 1
        number[k], offset[k] = names[at], used[at]
        used[at] += lengths[k]
        left[:, at] -= ask
        if (left[:, at] < least).any():  # no piece fits any more: the last open sequence takes its place
            n_open -= 1
            left[:, at], used[at], names[at] = left[:, n_open], used[n_open], names[n_open]
    return number, offset


def assign_sequences(pieces: DataFrame, limits: Limits) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (gapless from 0) to rows with a ``length`` of at most ``limits.longest()``.

    The rows are stored once and dealt evenly into groups of some ten thousand, each
    packed in one task, so neither a repeated document nor a repeated id loads one task.
    """
    stored = materialize(pieces.withColumn("_row", F.monotonically_increasing_id()))
    groups = max(1, math.ceil(stored.count() / PIECES_PER_GROUP))
    dealt = stored.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    added = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by("_row")
        number, offset = best_fit(group["length"].to_numpy(), limits)
        names = pa.array(group["_group"].to_numpy() * 2**32 + number)
        return group.drop(["_row", "_group"]).append_column("sequence_id", names).append_column("offset", pa.array(offset))

    return dealt.groupBy("_group").applyInArrow(pack, T.StructType([*pieces.schema.fields, *added]))


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, limits: Limits = Limits(), keep_ids: bool = False) -> DataFrame:
    """Pack all documents into as few sequences as vector best-fit finds.

    ``tokenizer_file`` is a JSON file of the tokenizers library that drops white space and case.
    Returns the pieces of ``token_pieces`` with ``sequence_id`` and ``offset``. Rows that
    repeat an id or have none are packed like any other; an empty table gives an empty
    result.
    """
    return assign_sequences(token_pieces(docs, tokenizer_file, limits.longest(), end_id, keep_ids), limits)


def join_sequences(packed: DataFrame) -> DataFrame:
    """One row for each sequence with its ids, from the result of ``pack_documents`` with ``keep_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids", "doc_id")))
    rows = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return rows.select("sequence_id", joined.alias("ids"), F.col("parts.offset").alias("offsets"), F.col("parts.doc_id").alias("doc_ids"))
