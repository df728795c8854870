"""Words, hashes and shingle sets of a text, shared by the operators that read whole documents."""

from __future__ import annotations

import string

import numpy as np
import xxhash

_TO_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_ODD = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[bytes]:
    """The text's words: runs of anything but ASCII white space, with A-Z lower-cased; none for null."""
    return text.encode("utf-8", "surrogatepass").translate(_TO_LOWER).split() if text else []


class WordHashes(dict):
    """Remembers the 64-bit hash of each word it has met, up to ``most`` words at a time."""

    def __init__(self, most: int = 400_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, found: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that their order is that of a random hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's ``width``-word shingles.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    h = hashes.of(words(text))
    if len(h) == 0:
        return h
    take = min(width, len(h))
    rows = len(h) - take + 1
    total = np.full(rows, take, np.uint64)
    for i in range(take):
        total = total * _ODD + h[i:i + rows]
    return np.unique(mix(total))
