"""Hashes of the words of many texts at once, for operators that compare word sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_random = np.random.default_rng(20240229)  # fixed, so that every task hashes alike
_BYTES = _random.integers(1, 1 << 63, 256, np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTES[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over all 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1), modulo 2**64."""
    while len(_powers[base]) < n:
        known = _powers[base]
        _powers[base] = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    return _powers[base][:n]


def portions(texts: Iterable[bytes], size: int = 1 << 20) -> Iterator[list[bytes]]:
    """Consecutive texts in lists of about ``size`` bytes, which bounds the memory of work on them."""
    held, total = [], 0
    for text in texts:
        held.append(text)
        total += len(text)
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of every word of the texts, the words' first bytes in the joined texts, and the texts' first words.

    Words lie between ASCII white space. The texts count as joined by one
    byte; the last array has one entry more than there are texts.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    word = ~_SPACE[data]
    starts = np.flatnonzero(word & ~np.concatenate([[False], word[:-1]]))
    ends = np.cumsum([0, *(len(text) + 1 for text in texts)])
    if not len(starts):
        return np.empty(0, np.uint64), starts, np.zeros(len(ends), np.int64)
    sums = np.add.reduceat(_BYTES[data] * powers(_BASE, len(data)), starts)
    return mix(sums * powers(_INVERSE, len(data))[starts]), starts, np.searchsorted(starts, ends)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words (or bytes, given as 64-bit numbers)."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers(_BASE, len(hashes)))])
    return mix((sums[length:] - sums[:-length]) * powers(_INVERSE, len(hashes))[:len(hashes) - length + 1])


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the words (or bytes) between each start and its end."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers(_BASE, len(hashes)))])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(hashes))[starts])
