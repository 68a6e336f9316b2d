"""Word shingles as sets of 64-bit hashes.

Words are runs of characters other than ASCII white space.
"""

from __future__ import annotations

import numpy as np
import xxhash

MAX_CACHED_WORDS = 100_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """Hash of each word, computed when first met; emptied when it outgrows its bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chain(columns: list[np.ndarray]) -> np.ndarray:
    """One hash per row of the given hash columns; order counts."""
    out = np.full(len(columns[0]), len(columns), np.uint64)
    for column in columns:
        out = mix(out * _MULTIPLIER + column)
    return out


def windows(words: list[bytes], size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; fewer words are one run."""
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    return chain([hashes[i : len(hashes) - size + 1 + i] for i in range(size)])


def shingle_set(text: str | None, words_each: int) -> np.ndarray:
    """Distinct shingles of a text, sorted.

    A text with fewer words than a shingle has is one shingle; without words the set is empty.
    """
    return np.unique(windows((text or "").encode().lower().split(), words_each))
