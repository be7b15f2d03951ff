"""Word sequences of texts as numpy arrays of 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, which is what `bytes.split()` yields.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# Odd multipliers, one for each place in a window of words.
PLACES = (np.random.default_rng(20240506).integers(1, 2**63, 64, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)


class WordHashes(dict):
    """Hash of each word seen lately; forgets all of them when it grows too large."""

    MOST = 300_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.MOST:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word)
        return value


def texts(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column."""
    return column.cast(pa.binary()).to_pylist()


def word_hashes(words: list[bytes], known: WordHashes) -> np.ndarray:
    """One hash for each word."""
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of `width` consecutive words; none if there are fewer."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = words[:n] * PLACES[0]
    for i in range(1, width):
        total += words[i : i + n] * PLACES[i]
    return mix(total)


def unpacked(column: pa.ChunkedArray | pa.Array, dtype: type) -> np.ndarray:
    """All arrays of a binary column, one behind the other."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
