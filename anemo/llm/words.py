"""Words of a text as numpy arrays of hashes, for operators that compare long runs of words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a blank.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Words without punctuation, A-Z in lower case, as UTF-8; none for a null text."""
    return (text or "").encode("utf-8", "replace").translate(PLAIN).split()


#: Lower-cases A-Z and turns ASCII white space into blanks; everything else stays in its word.
SPACED = bytes(c + 32 if 65 <= c <= 90 else 32 if 9 <= c <= 13 else c for c in range(256))

#: Base of the polynomial that hashes a word, and its inverse modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

#: Bytes of texts that are hashed together.
TOGETHER = 1 << 20


def _powers(base: int, count: int) -> np.ndarray:
    """1, base, base ** 2 and so on; kept between calls."""
    kept = _KEPT_POWERS.get(base)
    if kept is None or len(kept) < count:
        kept = np.full(max(count, 2 * TOGETHER), base, np.uint64)
        kept[0] = 1
        _KEPT_POWERS[base] = np.cumprod(kept, out=kept)
    return kept[:count]


_KEPT_POWERS: dict[int, np.ndarray] = {}


def _hash_together(texts: list[bytes], table: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    letters = np.frombuffer(b" " + b" ".join(texts).translate(table) + b" ", np.uint8)
    blank = letters == 32
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    sums = np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(letters)))
    codes = (sums[ends - 1] - sums[starts - 1]) * _powers(INVERSE, len(letters))[starts]
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    bounds = np.cumsum([1] + [len(text) + 1 for text in texts])
    sizes = np.diff(np.searchsorted(starts, bounds))
    tails = np.where(ends - starts > 1, letters[ends - 2], 0).astype(np.int64) << 8 | letters[ends - 1]
    return codes ^ (codes >> np.uint64(32)), sizes, tails


def hash_words(texts: Iterable[str | None], table: bytes = SPACED) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash the words of many texts at once, in parts of about a megabyte.

    Each part gives the 64-bit codes of all its words, the number of words of each
    text, and the last two bytes of each word. A word has the same code in every
    process. A null text has no words.
    """
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode("utf-8", "replace"))
        size += len(held[-1])
        if size >= TOGETHER:
            yield _hash_together(held, table)
            held, size = [], 0
    if held:
        yield _hash_together(held, table)


def text_codes(texts: Iterable[str | None], table: bytes = SPACED) -> Iterator[np.ndarray]:
    """The codes of the words of each text."""
    for codes, sizes, _ in hash_words(texts, table):
        yield from np.split(codes, np.cumsum(sizes)[:-1])


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words, by the run's start; empty for shorter texts.

    The run's polynomial is put together from runs of half its length, so the cost
    grows with the logarithm of the length.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    base, power = np.uint64(0x9E3779B97F4A7C15), 1
    out, done, run, width = np.zeros(len(hashes), np.uint64), 0, hashes, 1
    scale = lambda k: np.uint64(pow(int(base), k, 1 << 64))
    while True:
        if length & width:
            out = out[: len(run) - done] * scale(width) + run[done : done + len(out)] if done else run
            done += width
        if done == length:
            break
        run = run[:-width] * scale(width) + run[width:]
        width *= 2
    mixed = out[:n]
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
