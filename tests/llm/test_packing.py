"""Packing against the tokenizer library and the limits it has to keep. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from anemo.llm import packing
from anemo.llm.packing import Limits, WordIds, best_fit, join_sequences, pack_documents


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_of_words_equal_those_of_whole_texts(tokenizer_file, monkeypatch):
    """Marks, capitals, accents and special strings in all mixtures, with texts cut into small parts."""
    monkeypatch.setattr(packing, "WINDOW", 6)
    draw = random.Random(3)
    parts = ["a", "Be", "É", "é", "ΑΣ", "İ", "'s", "'", "I'LL", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", ".", "?!", ",", " ", "\n", "\t"]
    parts += ["\xa0", "\x1c", "1", "²", "中文", "###", "$", "(", "ß", "-", "_"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(5000)]
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    whole = [encoded.ids for encoded in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in WordIds(definition).pack(texts)] == whole


def test_long_words_are_not_remembered(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        ids = WordIds(file.read())
    long = "sea" * 1000
    assert len(set(ids.pack([f"book {long}, {long}", f"book {long}, {long}"]))) == 1
    assert "book" in ids.known and max(map(len, ids.known)) <= packing.KNOWN_CHARS


@pytest.mark.parametrize("limits", [Limits(100), Limits(100, documents=3), Limits(100, attention=2500)])
def test_best_fit_keeps_every_limit(limits):
    draw = np.random.default_rng(2)
    lengths = draw.integers(1, limits.longest() + 1, 3000)
    number, offset = best_fit(lengths, limits)
    used, rows, cost = (np.bincount(number, weights) for weights in (lengths, np.ones(3000), lengths**2.0))
    assert used.max() <= limits.tokens and rows.max() <= (limits.documents or 100) and cost.max() <= (limits.attention or 10_000)
    for sequence in range(0, number.max() + 1, 40):
        inside = np.flatnonzero(number == sequence)
        inside = inside[np.argsort(offset[inside])]
        assert offset[inside].tolist() == (np.cumsum(lengths[inside]) - lengths[inside]).tolist()
    if limits == Limits(100):
        assert number.max() + 1 <= 1.01 * lengths.sum() / 100 + 1


def test_packed_sequences_hold_every_document_once(spark, tokenizer_file, monkeypatch):
    """Null, empty, repeated and very long texts, rows without an id, and columns named like the result's."""
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 300)
    draw = random.Random(4)
    texts = [" ".join(draw.choices(["sea", "book", "and", "Unlikely,", "été"], k=draw.randint(1, 60))) for _ in range(150)]
    rows = [(k, text, k) for k, text in enumerate(texts)] + [(900, None, 0), (901, "", 0), (None, "a b", 0), (3, texts[3], 0), (902, "sea " * 30_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int")
    packed = pack_documents(docs, tokenizer_file, end_id=1, limits=Limits(64), keep_ids=True).cache()
    library = Tokenizer.from_file(tokenizer_file)
    expected = []
    for doc_id, text, _ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 64)):
            part = np.array(ids[start : start + 64], "<u4").tobytes()
            expected.append((doc_id, piece, start, len(part) // 4, zlib.crc32(part)))
    got = packed.select("doc_id", "piece", "start", "length", "ids_crc32").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    sequences = {row.sequence_id: row for row in join_sequences(packed).collect()}
    assert len(sequences) <= sum(row[3] for row in expected) / 64 + 4
    for row in packed.collect():
        ids = sequences[row.sequence_id].ids
        assert len(ids) <= 256 and bytes(ids[4 * row.offset :][: 4 * row.length]) == bytes(row.ids)
    assert sum(len(row.ids) for row in sequences.values()) == 4 * sum(row[3] for row in expected)
    assert pack_documents(docs.limit(0), tokenizer_file, end_id=1).count() == 0
