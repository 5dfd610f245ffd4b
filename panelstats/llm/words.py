"""Hashing the words of many texts at once.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return. Texts are joined to one byte buffer and hashed
with whole-array operations, in blocks of bounded size. A longer text is cut
at white space, so a task's memory depends neither on how many texts arrive
together nor, but for the hashes themselves, on their length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

BLOCK_BYTES = 1 << 20
# The kind of every byte; a word ends where the kind changes, and kind 0 is white space.
WORDS = np.ones(256, dtype=np.uint8)
WORDS[[9, 10, 11, 12, 13, 32]] = 0
# The same, with runs of ASCII punctuation as words of their own.
WORDS_AND_MARKS = WORDS.copy()
WORDS_AND_MARKS[[c for c in range(33, 127) if not chr(c).isalnum()]] = 2

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_ORDER = np.random.default_rng(12).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLANK = re.compile(rb"[\t-\r ]")
_powers = np.ones((2, 1), dtype=np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base and of its inverse."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.ones((2, max(n, BLOCK_BYTES + 2)), dtype=np.uint64)
        steps[0, 1:], steps[1, 1:] = np.uint64(_BASE), np.uint64(_UNBASE)
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


def _hash_block(block: list[bytes], lower: bool, kinds: np.ndarray, beginning: int) -> tuple[np.ndarray, np.ndarray]:
    joined = b" ".join([b"", *block, b""])
    data = np.frombuffer(joined.lower() if lower else joined, dtype=np.uint8)
    kind = kinds[data]
    edges = np.flatnonzero(kind[1:] != kind[:-1]) + 1
    is_word = kind[edges[:-1]] != 0
    starts, ends = edges[:-1][is_word], edges[1:][is_word]
    up, down = powers(len(data))
    sums = np.cumsum(_BYTE_VALUES[data] * up[: len(data)], dtype=np.uint64)
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * down[starts])
    if beginning:
        # In UTF-8, the bytes from 128 to 191 continue a character.
        characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), [len(data)] * beginning)
        cuts = np.minimum(ends, characters[np.searchsorted(characters, starts) + beginning])
        hashes = np.stack([hashes, mix((sums[cuts - 1] - sums[starts - 1]) * down[starts])])
    firsts = np.cumsum([1, *(len(x) + 1 for x in block)])
    return hashes, np.searchsorted(starts, firsts)


def _parts(data: bytes) -> Iterator[bytes]:
    """A text in parts of about ``BLOCK_BYTES``, cut at white space."""
    start = 0
    while len(data) - start > BLOCK_BYTES and (blank := _BLANK.search(data, start + BLOCK_BYTES)):
        yield data[start : blank.start()]
        start = blank.start()
    yield data[start:]


def hashed_words(
    texts: Sequence[str | None], lower: bool = False, kinds: np.ndarray = WORDS, beginning: int = 0
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each block of texts: the index of its first text, the hashes of all
    its words in order, and where each text's words begin (one more entry than
    texts). A null text has no words. ``lower`` folds A-Z only. With ``beginning``,
    the hashes have a second row: those of each word's first so many characters."""
    first = 0
    raw: list[bytes] = []
    size = 0
    for i, text in enumerate(texts):
        data = b"" if text is None else text.encode()
        if raw and size + len(data) > BLOCK_BYTES:
            yield first, *_hash_block(raw, lower, kinds, beginning)
            first, raw, size = i, [], 0
        if len(data) > BLOCK_BYTES:
            # Too long to share a block, so ``raw`` is empty here.
            hashes = np.concatenate([_hash_block([part], lower, kinds, beginning)[0] for part in _parts(data)], axis=-1)
            yield i, hashes, np.array([0, hashes.shape[-1]])
            first = i + 1
            continue
        raw.append(data)
        size += len(data) + 1
    if raw:
        yield first, *_hash_block(raw, lower, kinds, beginning)


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive words."""
    n = len(words) - width + 1
    if n <= 0:
        return words[:0]
    total = words[:n] * _ORDER[0]
    for k in range(1, width):
        total += words[k : k + n] * _ORDER[k]
    return mix(total)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """The sorted distinct hashes of a text's ``width``-word windows. A shorter
    text has its whole word sequence as one shingle, a text without words none."""
    if 0 < len(words) < width:
        return windows(words, len(words)) ^ np.uint64(len(words))
    return np.unique(windows(words, width))
