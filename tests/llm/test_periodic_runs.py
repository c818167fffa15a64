"""Periodic runs against a search of every period. All texts are made up for the tests."""

from __future__ import annotations

import random

from anemo.llm.periodic_runs import find_runs, runs_of


def all_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """Every stretch that some period repeats, tried one period after the other; the smallest period counts."""
    found = {}
    for period in range(len(words) // 2, 0, -1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= max(period, least - period):
                found[start, end - start + period] = period
            start = max(end, start) + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(draw: random.Random) -> list[bytes]:
    words: list[bytes] = []
    for _ in range(draw.randint(0, 8)):
        letters = draw.choice([b"ab", b"abc", b"abcdefgh"])
        words += [bytes([draw.choice(letters)]) for _ in range(draw.randint(1, 9))] * draw.randint(1, 6)
    return words


def test_runs_equal_those_of_every_period():
    draw = random.Random(5)
    for _ in range(600):
        least, texts = draw.choice([2, 3, 5, 12]), [repetitive(draw) for _ in range(3)]
        texts.append(texts[0])
        assert runs_of(texts, least) == [all_runs(words, least) for words in texts]


def test_long_texts_of_few_words():
    assert runs_of([[b"a"] * 300_000, [b"a", b"b", b"c"] * 70_000 + [b"d"]], 12) == [[(0, 300_000, 1)], [(0, 210_000, 3)]]


def test_runs_and_collapsed_texts_of_a_table(spark):
    """Null, blank and repeated rows, and columns named like the result's."""
    twice = "one two\tthree\nfour  five six " * 2
    rows = [(1, twice + "end", "x"), (1, twice + "end", "x"), (2, None, "x"), (None, " \n ", "x"), (3, "No no " + "né " * 12, "x"), (4, "a b c", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(((row.doc_id, [tuple(run) for run in row.runs], row.collapsed_text) for row in find_runs(docs).collect()), key=str)
    first = (1, [(0, 12, 6)], "one two three four five six end")
    expected = [first, first, (2, [], ""), (None, [], ""), (3, [(2, 12, 1)], "No no né"), (4, [], "a b c")]
    assert found == sorted(expected, key=str)
    assert find_runs(docs.limit(0)).count() == 0
