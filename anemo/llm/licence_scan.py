"""Licence notices in texts, found through a positional index of rare words.

The index knows at which positions of which notices each word stands. A text is
looked up by the licence words that fewest notices share; every hit proposes
where a notice would begin. Proposals are compared word by word, and a notice
counts once its key phrase stands in the text and enough of its words are in place.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.llm.words import plain_words

#: Phrases whose places are counted, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Names of each licence. A name has to stand in the text word by word.
NAMES = {
    "mit": ("mit license", "mit licence"),
    "apache": ("apache license", "apache licence", "apache software license"),
    "gpl": ("general public license", "general public licence", "gnu gpl"),
    "lgpl": ("lesser general public license", "library general public license", "gnu lgpl"),
    "agpl": ("affero general public license", "gnu agpl"),
    "bsd": ("bsd license", "bsd licence", "bsd style license", "2 clause bsd", "3 clause bsd", "bsd 2 clause", "bsd 3 clause"),
    "mpl": ("mozilla public license", "mozilla public licence"),
    "epl": ("eclipse public license", "eclipse public licence"),
    "isc": ("isc license", "isc licence"),
    "zlib": ("zlib license", "zlib licence", "zlib libpng license"),
    "boost": ("boost software license",),
    "artistic": ("artistic license",),
    "unlicense": ("the unlicense", "unlicense org"),
    "cc0": ("cc0 1 0", "cc0 license", "creative commons zero", "creative commons cc0", "creativecommons org publicdomain zero"),
}

#: Identifiers after "SPDX-License-Identifier:", as words without version.
IDENTIFIERS = {
    "mit": "mit", "apache": "apache", "gpl": "gpl", "lgpl": "lgpl", "agpl": "agpl", "bsd": "bsd", "mpl": "mpl", "epl": "epl",
    "isc": "isc", "zlib": "zlib", "boost": "bsl", "artistic": "artistic", "unlicense": "unlicense", "cc0": "cc0",
}

#: The parts that a Creative Commons licence may add to "by", with their written-out names.
CC_PARTS = {"nc": "noncommercial", "sa": "sharealike", "nd": "noderivatives"}
CC_LICENCES = ("by", "by nc", "by sa", "by nd", "by nc sa", "by nc nd")

#: Texts and standard headers as (label, key phrase, text). Every word of the key phrase has to stand in place.
TEXTS = (
    (
        "mit",
        "permission is hereby granted free of charge",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction",
    ),
    (
        "mit",
        "permission is hereby granted free of charge",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions the above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the software",
    ),
    (
        "apache",
        "apache license",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with "
        "the license you may obtain a copy of the license at",
    ),
    (
        "gpl",
        "general public license",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
        "public license as published by the free software foundation",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms",
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met",
    ),
    ("mpl", "mozilla public license", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    (
        "isc",
        "with or without fee is hereby granted",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "zlib",
        "permission is granted to anyone to use this software",
        "in no event will the authors be held liable for any damages arising from the use of this software permission is "
        "granted to anyone to use this software for any purpose including commercial applications",
    ),
    (
        "boost",
        "permission is hereby granted free of charge to any person or organization",
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license",
    ),
    (
        "unlicense",
        "free and unencumbered software",
        "this is free and unencumbered software released into the public domain",
    ),
)


def known_notices() -> Iterator[tuple[str, str, str]]:
    """All texts, names and identifiers as (label, key phrase, text)."""
    yield from TEXTS
    for label, names in NAMES.items():
        yield from ((label, name, name) for name in names)
    for label, word in IDENTIFIERS.items():
        yield label, f"spdx license identifier {word}", f"spdx license identifier {word}"
    for licence in CC_LICENCES:
        label = "cc-" + licence.replace(" ", "-")
        written = " ".join(["creative commons attribution", *(CC_PARTS[part] for part in licence.split()[1:])])
        for name in (f"cc {licence}", f"creativecommons org licenses {licence}", written):
            yield label, name, name


#: Words that make another licence of a Creative Commons name that they follow.
CC_FURTHER = frozenset(" ".join([*CC_PARTS, *CC_PARTS.values(), "non noderivs share no"]).encode().split())


class NoticeIndex:
    """Word positions of all notices; words that few notices share are looked up first."""

    def __init__(self, notices: Iterable[tuple[str, str, str]] | None = None, phrases: dict[str, str] = PHRASES, rare: int = 4) -> None:
        self.notices = [(label, key.encode().split(), text.encode().split()) for label, key, text in notices or known_notices()]
        self.phrases = [(phrase.encode().split(), label) for phrase, label in phrases.items()]
        self.rare = rare
        self.places: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for k, (_, _, words) in enumerate(self.notices):
            for at, word in enumerate(words):
                self.places[word].append((k, at))
        self.idf = {word: math.log(len(self.notices) / len({k for k, _ in hits})) for word, hits in self.places.items()}
        #: The words of every key phrase by their rarest. A text without all of one's words holds no licence.
        self.needed: dict[bytes, list[frozenset[bytes]]] = defaultdict(list)
        for words in [key for _, key, _ in self.notices] + [words for words, _ in self.phrases]:
            self.needed[max(words, key=lambda w: (not w.isdigit(), self.idf.get(w, math.inf)))].append(frozenset(words))
        self.signs = frozenset(self.needed)

    def may_hold(self, words: list[bytes]) -> bool:
        """Whether all words of some key phrase are among these."""
        if self.signs.isdisjoint(words):
            return False
        present = frozenset(words)
        return any(key <= present for sign in self.signs & present for key in self.needed[sign])

    def phrase_places(self, words: list[bytes], where: dict[bytes, list[int]]) -> list[tuple[int, str]]:
        """Start and label of every place at which a phrase's words stand side by side."""
        return [
            (at, label)
            for phrase, label in self.phrases
            for at in where.get(phrase[0], ())
            if words[at : at + len(phrase)] == phrase
        ]

    def match(self, words: list[bytes], where: dict[bytes, list[int]]) -> dict[str, float]:
        """The best share of a notice's words found in place, for each label whose key phrase is there."""
        best: dict[str, float] = {}
        starts: dict[int, set[int]] = defaultdict(set)
        looked_up: dict[int, int] = defaultdict(int)
        for word in sorted(where, key=lambda w: (-self.idf[w], w)):
            for k in {k for k, _ in self.places[word]}:
                looked_up[k] += 1
            for k, place in self.places[word]:
                if looked_up[k] <= self.rare:
                    starts[k].update(at - place for at in where[word])
        for k, begins in starts.items():
            label, key, notice = self.notices[k]
            for begin in begins:
                end = begin + len(notice)
                if label.startswith("cc-") and end < len(words) and words[end] in CC_FURTHER:
                    continue
                inside = words[max(0, begin) : end]
                share = sum(a == b for a, b in zip(notice[max(0, -begin) :], inside)) / len(notice)
                if share > best.get(label, 0.0) and _holds(inside, key):
                    best[label] = share
        return best


def _holds(words: list[bytes], phrase: list[bytes]) -> bool:
    return any(words[at : at + len(phrase)] == phrase for at in range(len(words) - len(phrase) + 1))


def scan(text: str | None, index: NoticeIndex, least: float = 0.6) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of one text."""
    words = plain_words(text)
    if not index.may_hold(words):
        return len(words), 0, None, None, "", "", 0.0
    where: dict[bytes, list[int]] = defaultdict(list)
    for at, word in enumerate(words):
        if word in index.places:
            where[word].append(at)
    found = index.phrase_places(words, where)
    base = {label for _, label in found}
    shares = index.match(words, where)
    labels = base | {label for label, share in shares.items() if share >= least}
    starts = [at for at, _ in found]
    first, last = (min(starts), max(starts)) if starts else (None, None)
    score = max(shares.values(), default=0.0)
    return len(words), len(found), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score


def scan_licences(docs: DataFrame, index: NoticeIndex | None = None, least: float = 0.6) -> DataFrame:
    """Per document the licences it names and how fully their notices are there.

    Columns: doc_id; n_words; n_base, the places of the phrases in ``PHRASES``;
    first_word and last_word, the smallest and largest of them (null if none);
    base_labels, the phrases' labels; labels, with those of notices of which at
    least the share ``least`` stands in place; score, the largest such share.
    Null and empty texts have no words and no labels. Every row is kept.
    """
    index = index or NoticeIndex()
    schema = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    names = [column.split()[0] for column in schema.split(", ")]

    @F.pandas_udf(schema)
    def scanned(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([scan(text, index, least) for text in texts], columns=names)
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select("doc_id", scanned("text").alias("found")).select("doc_id", "found.*")
