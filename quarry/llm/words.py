"""Words of a batch of texts, found and hashed as whole NumPy arrays.

A word is a run of bytes other than the ASCII white space ``\\x20 \\x09-\\x0D``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

CHUNK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 5
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            upto = (ends[at - 1] if at else 0) + size
            stop = max(at + 1, int(np.searchsorted(ends, upto, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def powers(n: int, cache: dict = {}) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64, ``n`` of each at least."""
    if len(cache.get("up", ())) < max(n, 1):
        size = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            cache[name] = np.cumprod(steps, dtype=np.uint64)
    return cache["up"], cache["down"]


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``, from one running polynomial sum."""
    up, down = powers(len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    h = (total[end] - total[start]) * down[np.minimum(start, max(len(values) - 1, 0))]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Words:
    """The words of every text of one Arrow string column; a null text has none.

    ``start`` and ``end`` are byte positions in ``data``; the words of text ``i``
    are those from ``first[i]`` up to ``first[i + 1]``, its bytes those from
    ``offsets[i]`` up to ``offsets[i + 1]``. ``between`` marks the bytes that part words.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, between: np.ndarray = SPACE):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
        size = int(ends[-1] - ends[0])
        self.data = np.frombuffer(data, np.uint8, size, int(ends[0])) if size else np.zeros(0, np.uint8)
        self.data = LOWER[self.data] if lower else self.data
        self.offsets = ends - ends[0]
        self.inside = ~between[self.data]
        opens, closes = self.inside.copy(), self.inside.copy()
        opens[1:] &= ~self.inside[:-1]
        closes[:-1] &= ~self.inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < size)]
        opens[edges], closes[edges - 1] = self.inside[edges], self.inside[edges - 1]
        self.start, self.end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, self.offsets)

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, start: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of the given spans of bytes."""
        return span_hashes(_BYTE_CODES[self.data], self.start if start is None else start, self.end if end is None else end)

    def window_starts(self, n: int) -> np.ndarray:
        """The words that begin ``n`` consecutive words of one text."""
        at = np.arange(len(self.start))
        return at[at + n <= self.first[1:][self.text_of]]
