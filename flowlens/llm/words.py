"""The words of many texts at once, as hashes worked out over whole byte arrays.

Words are runs of digits, letters and all characters beyond ASCII, with A-Z in
lower case. Running sums over the bytes give every word's hash without a loop
over words, and running sums over those give the hash of every run of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Document bytes hashed at once; a longer document is hashed alone.
CHUNK_BYTES = 250_000

#: Bytes of words as they are, A-Z in lower case, all others as 0.
WORD_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2 ** 64."""
    return tuple(np.concatenate([[np.uint64(1)], np.cumprod(np.full(count, b, np.uint64))]) for b in (BASE, INVERSE))


def _running(values: np.ndarray, table: tuple) -> np.ndarray:
    return np.concatenate([[np.uint64(0)], np.cumsum(values * table[0][:len(values)], dtype=np.uint64)])


def _spread(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


class Words:
    """The words of some texts, one after another, with their hashes."""

    def __init__(self, texts: list[bytes], table: tuple):
        self.bytes = WORD_BYTES[np.frombuffer(b" ".join([*texts, b""]), np.uint8)]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], self.bytes != 0, [False]])))
        self.starts, self.ends = edges[::2], edges[1::2]
        sums = _running(self.bytes.astype(np.uint64), table)
        self.hashes = _spread((sums[self.ends] - sums[self.starts]) * table[1][self.starts])
        self.first = np.searchsorted(self.starts, np.cumsum([0, *[len(t) + 1 for t in texts]]))
        self._table = table

    def windows(self, width: int) -> np.ndarray:
        """A hash for each run of ``width`` words, by its first word, across texts too."""
        if len(self.hashes) < width:
            return np.zeros(0, np.uint64)
        sums = _running(self.hashes, self._table)
        runs = sums[width:] - sums[:-width]
        return _spread(runs * self._table[1][:len(runs)] + np.uint64(width))

    def text(self, first: int, width: int) -> bytes:
        return b" ".join(self.bytes[a:b].tobytes() for a, b in zip(self.starts[first:first + width], self.ends[first:first + width]))


def chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Texts in lists of about ``CHUNK_BYTES``."""
    chunk, size = [], 0
    for text in texts:
        if chunk and size + len(text) > CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text) + 1
    if chunk:
        yield chunk
