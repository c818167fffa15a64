"""Ranked search against scores worked out for every document. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from anemo.llm import ranked_search
from anemo.llm.ranked_search import ImpactLists, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "text string, doc_id long, rank int, score string, query int"


def terms_of(text: str | None) -> list[str]:
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def scored(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    """Every document's score for every query, by the definition."""
    counts = [(doc_id, Counter(terms_of(text))) for text, doc_id in docs]
    n, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    out = []
    for item_id, text in queries:
        found = []
        for doc_id, c in counts:
            size = 10 + 90 * sum(c.values()) * n // max(total, 1)
            weight = lambda term: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1)))
            score = sum(weight(term) * (10**9 * c[term] // (1000 * c[term] + 8 * size)) for term in set(terms_of(text)) if c[term])
            if score:
                found.append((-score, doc_id is None, doc_id or 0))
        best = sorted(found)[:k]
        out += [(item_id, place, None if missing else doc_id, -score) for place, (score, missing, doc_id) in enumerate(best, 1)]
    return sorted(out, key=str)


def test_search_equals_scores_of_all_documents(spark, monkeypatch):
    """Ties, repeated and missing ids, blank and very long texts, small blocks, and columns named like the result's."""
    monkeypatch.setattr(ranked_search, "BLOCK_ENTRIES", 200)
    draw = random.Random(7)
    words = [*"abcdefghij", "Él", "日本", "x9", "THE"]
    docs = [(" ".join(draw.choices(words, range(1, 15), k=draw.randint(1, 40))), k) for k in range(150)]
    docs += [(docs[3][0], 900), (docs[3][0], 900), (docs[4][0], None), (None, 901), ("", 902), ("?! -", 903), ("a b " * 50_000, 904)]
    queries = [(1, "A, b; c"), (2, "él 日本"), (2, "the the x9"), (3, None), (4, ""), (5, "unknown"), (None, "j i"), (6, " ".join(words))]
    frame = spark.createDataFrame([(text, doc_id, 0, "", 0) for text, doc_id in docs], DOCS).repartition(3)
    items = spark.createDataFrame(queries, "item_id int, text string")
    for k in (1, 10, 500):
        assert sorted(map(tuple, search(frame, items, k).collect()), key=str) == scored(docs, queries, k)
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", 8)
    assert sorted(map(tuple, search(frame, items, 3).collect()), key=str) == scored(docs, queries, 3)


def test_empty_tables_give_no_rows(spark):
    docs, items = spark.createDataFrame([("a", 1, 0, "", 0)], DOCS), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0


def test_reading_stops_before_the_lists_end():
    """With one document far ahead and every list naming it early, most entries are never read."""
    n = 100_000
    doc, impact = np.tile(np.arange(n), 2), np.tile(np.append(1000, np.ones(n - 1, np.int64)), 2)
    lists = ImpactLists(doc, np.repeat([0, 1], n), impact, n, 2)
    lists.doc[1000:n] = lists.doc[n + 1000 :] = n  # reading any of these would fail
    assert [part.tolist() for part in lists.best(np.array([0, 1]), 1, 0)] == [[0], [2000]]
