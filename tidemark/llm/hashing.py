"""64-bit hashes of words and of runs of words, as numpy arrays."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


class WordHashes(dict):
    """Hash of each word, remembered; the memory is emptied when it holds ``limit`` words."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        if len(word) <= 64:
            self[word] = value
        return value

    def array(self, words: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def scramble(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values: near inputs give unrelated outputs."""
    values = (values ^ (values >> _SHIFT)) * _MULTIPLIER
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> _SHIFT)


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive words; empty when there are fewer words."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    value = np.full(count, size, np.uint64)
    for offset in range(size):
        value = (value ^ hashes[offset:offset + count]) * _MULTIPLIER
        value ^= value >> _SHIFT
    return value
