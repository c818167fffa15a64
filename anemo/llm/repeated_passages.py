"""Passages that repeat across documents, found with a sparse suffix array.

A full suffix array keeps a suffix for every word. Here only suffixes at
minimisers stay: of every 26 words in a row, the one whose following words have
the smallest hash. Two texts that share a passage choose the same words in it,
so their suffixes begin alike and are neighbours once suffixes are sorted by
their first words. Around neighbours that agree the match is then extended left
and right to its full length: all passages of the asked length that include the
suffix are compared as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anemo.llm.words import run_hashes, text_codes
from anemo.operators.lineage import materialize

#: Words that decide whether a suffix is kept.
MARK = 8

#: Rows that are handed to Spark together.
ROWS_TOGETHER = 1 << 18


def minimisers(words: np.ndarray, length: int) -> np.ndarray:
    """For each passage of ``length`` words, by its start: where its kept suffix begins.

    That is in the first half of the passage, so the other half is a beginning that
    all copies of the suffix share.
    """
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.int64)
    marks = np.lib.stride_tricks.sliding_window_view(run_hashes(words, MARK), length // 2 + 1)[:count]
    return np.arange(count) + marks.argmin(axis=1)


def find_in_texts(docs: DataFrame, find: Callable[..., tuple[np.ndarray, np.ndarray]], place: str) -> DataFrame:
    """What ``find`` gives for the words of each text, one row each: doc_id, ``code`` and the column ``place``.

    ``docs`` has doc_id and text; further columns are passed on to ``find``.
    """

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            held, size = [], 0
            further = [frame[name] for name in frame.columns[2:]]
            for doc_id, words, *own in zip(frame["doc_id"], text_codes(frame["text"]), *further):
                codes, places = find(words, *own)
                held.append((np.full(len(codes), doc_id), codes.view(np.int64), places))
                size += len(codes)
                if size >= ROWS_TOGETHER:
                    yield as_frame(held)
                    held, size = [], 0
            if size:
                yield as_frame(held)

    def as_frame(held: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("doc_id", "code", place), map(np.concatenate, zip(*held)))))

    return docs.mapInPandas(rows, f"doc_id long, code long, {place} int")


def kept_suffixes(docs: DataFrame, length: int) -> DataFrame:
    """The kept suffixes as doc_id, ``code`` (a hash of the suffix's first words) and place."""

    def suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = np.unique(minimisers(words, length))
        return run_hashes(words, length - length // 2)[places], places

    return find_in_texts(docs.select("doc_id", "text"), suffixes, "place")


def passages_around(docs: DataFrame, suffixes: DataFrame, length: int) -> DataFrame:
    """All passages of ``length`` words that include one of the suffixes: doc_id, ``code`` and first_word."""

    def passages(words: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        firsts = np.flatnonzero(np.isin(minimisers(words, length), places))
        return run_hashes(words, length)[firsts], firsts

    places = suffixes.groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    return find_in_texts(docs.select("doc_id", "text").join(places, "doc_id"), passages, "first_word")


def in_several_documents(rows: DataFrame) -> DataFrame:
    """Codes that occur in more than one document, with the smallest doc_id that has them.

    They are stored, so that a join with them starts from two plain shuffles: only then
    does Spark split the rows of a very common code over several tasks.
    """
    ends = rows.groupBy("code").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("_last"))
    return materialize(ends.where("first_doc_id <> _last").drop("_last"))


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Stretches of a document made of passages of ``length`` words that also stand in another document.

    Columns: doc_id, first_word, n_words and first_doc_id, the smallest doc_id that
    has a part of the stretch; where that is the document itself, the others are
    its copies. Words are parted by white space; the case of A-Z does not count.
    Repeats inside one document do not count. Null and short texts and rows
    without a doc_id give nothing; rows that repeat a doc_id count as one document.
    """
    named = docs.select("doc_id", "text").where("doc_id is not null")
    suffixes = materialize(kept_suffixes(named, length))
    shared = materialize(suffixes.join(in_several_documents(suffixes), "code", "left_semi").select("doc_id", "place"))
    passages = materialize(passages_around(named, shared, length))
    repeated = passages.join(in_several_documents(passages), "code")
    by_document = Window.partitionBy("doc_id").orderBy("first_word")
    apart = F.col("first_word") > F.lag("first_word", 1, -length).over(by_document) + length
    stretches = repeated.withColumn("_apart", apart.cast("int")).withColumn("_stretch", F.sum("_apart").over(by_document))
    words = (F.max("first_word") - F.min("first_word") + length).cast("long").alias("n_words")
    found = stretches.groupBy("doc_id", "_stretch").agg(
        F.min("first_word").cast("long").alias("first_word"), words, F.min("first_doc_id").alias("first_doc_id")
    )
    return found.drop("_stretch")
