"""Token counts of whole texts with a public tokenizer, in Arrow batches that return lengths only."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Characters of text that are counted together. The tokenizer holds several hundred bytes for each new piece.
CALL_CHARS = 1 << 18

#: Pieces whose lengths a worker remembers, and the characters of the longest.
KNOWN_PIECES = 1 << 19
KNOWN_CHARS = 256

#: A single blank before a letter always begins a token, or none where blanks are dropped,
#: so the counts on both sides of it add up. Long texts are cut here, mostly into words.
SAFE_CUT = re.compile(r"(?<=\S)(?= [^\W\d_])")


def batch_lengths(tokenizer: Tokenizer, texts: list[str | None], known: dict[str, int]) -> list[int]:
    """Tokens of each text; a null text is an empty one. ``known`` keeps the lengths of pieces between calls.

    Most pieces are words that come again and again, so only new ones are encoded.
    They go to the tokenizer in batches, and only their lengths are kept.
    """
    lengths: list[int] = []
    for batch in by_size(texts):
        split = [SAFE_CUT.split(text) for text in batch]
        if len(known) > KNOWN_PIECES:
            known.clear()
        new = list(set(chain.from_iterable(split)).difference(known))
        if new:
            known.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        lengths += [sum(map(known.__getitem__, parts)) for parts in split]
        for piece in new:
            if len(piece) > KNOWN_CHARS:
                del known[piece]
    return lengths


def by_size(texts: list[str | None]) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``CALL_CHARS`` characters."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= CALL_CHARS:
            yield held
            held, size = [], 0
    yield held


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens and ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer_file`` is a JSON file of the tokenizers library. The driver reads it
    once and sends it to the executors; a vocabulary has a few megabytes. No
    begin or end tokens are added, and nothing is truncated. Null and empty texts
    have no bytes and no tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = Tokenizer.from_str(definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known: dict[str, int] = {}
        for texts in batches:
            yield pd.Series(batch_lengths(tokenizer, texts.tolist(), known), dtype="int64")

    body = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select("doc_id", F.octet_length(body).cast("long").alias("n_bytes"), lengths("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
