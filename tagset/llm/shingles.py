"""Sets of hashed word n-grams, computed with NumPy inside Spark tasks."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Bytes hashed at a time, so that a very long text needs little memory.
_STEP = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=4)
def _powers(factor: int, length: int) -> np.ndarray:
    steps = np.full(length, factor, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _hashed_words(raw: bytes) -> np.ndarray:
    """A hash for each word, from differences of one running polynomial."""
    letters = np.frombuffer(raw, np.uint8)
    edge = np.ones(len(letters) + 2, np.int8)
    edge[1:-1] = _IS_SPACE[letters]
    edges = np.flatnonzero(np.diff(edge))
    starts, ends = edges[::2], edges[1::2]
    room = max(1 << 12, 1 << len(letters).bit_length())
    running = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(_BYTES[letters] * _powers(_FACTOR, room)[: len(letters)], out=running[1:])
    return mixed((running[ends] - running[starts]) * _powers(_INVERSE, room)[starts])


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word; ASCII letters count as lower-case ones."""
    raw, start, parts = text.encode().lower(), 0, []
    while start < len(raw):
        space = _SPACE.search(raw, start + _STEP)
        end = space.end() if space else len(raw)
        parts.append(_hashed_words(raw[start:end]))
        start = end
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def shingle_set(text: str, words: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words`` words.

    A shorter text is one shingle; one without words has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    length = min(words, len(hashes))
    count = len(hashes) - length + 1
    joined = hashes[:count]
    for place in range(1, length):
        joined = mixed(joined * np.uint64(_FACTOR) + hashes[place : count + place])
    return np.unique(joined)


def set_hash(elements: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash for each run of elements that begins at ``starts``."""
    return mixed(np.add.reduceat(mixed(elements + np.uint64(_FACTOR)), starts))
