"""Words of many texts at once, straight from Arrow's buffers.

Inside a task, texts arrive as Arrow columns: one byte buffer and offsets.
``split_words`` finds every word of such a column and a 64-bit hash of each
with a handful of numpy passes, so no Python object is made for a word. Words
are compared by hash; two different words share one with a chance of 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

SPACES = b"\t\n\x0b\x0c\r "
# ASCII apart from letters and digits; everything beyond ASCII belongs to words.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_STRETCH = 1 << 17  # bytes hashed with one running sum
_BASE = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2**64
_SLICE_BYTES = 1 << 20


def byte_values(separators: bytes, lower: bool = True) -> np.ndarray:
    """What each byte adds to a word's hash: 0 for separators, A-Z as a-z if ``lower``."""
    values = np.arange(1, 257, dtype=np.uint16)
    if lower:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    steps = np.full(_STRETCH, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Words(NamedTuple):
    hashes: np.ndarray
    starts: np.ndarray  # first byte of each word in ``data``
    ends: np.ndarray  # byte after its last
    first: np.ndarray  # per text, and one more: index of its first word
    data: np.ndarray  # the texts' bytes
    bounds: np.ndarray  # per text, and one more: its first byte in ``data``

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


class Splitter:
    """Splits columns of texts into words; one object serves a whole task."""

    def __init__(self, separators: bytes = SPACES, lower: bool = True):
        self.values = byte_values(separators, lower)
        self.powers = _powers(_BASE)
        self.inverse = _powers(pow(_BASE, -1, 1 << 64))

    def split(self, texts: pa.Array) -> Words:
        data, bounds = text_bytes(texts)
        if not len(data):
            none = np.zeros(0, dtype=np.int64)
            return Words(none.astype(np.uint64), none, none, np.zeros(len(bounds), dtype=np.int64), data, bounds)
        values = self.values[data]
        inside = values != 0
        before = np.empty_like(inside)
        before[0], before[1:] = False, inside[:-1]
        before[bounds[:-1][bounds[:-1] < len(data)]] = False
        after = np.empty_like(inside)
        after[-1], after[:-1] = False, inside[1:]
        after[bounds[1:] - 1] = False
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        return Words(self._hash(values, starts, ends), starts, ends, np.searchsorted(starts, bounds), data, bounds)

    def hash_of(self, word: str) -> int:
        """The hash that ``split`` gives to ``word``."""
        return int(self.split(pa.array([word])).hashes[0])

    def _hash(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        # A word's hash is the polynomial of its bytes. Sums from the start of
        # a stretch give it for all words in it, wherever they stand.
        out = np.empty(len(starts), dtype=np.uint64)
        i = 0
        while i < len(starts):
            base = starts[i]
            j = int(np.searchsorted(ends, base + _STRETCH, side="right"))
            if j <= i:  # one word longer than a stretch
                out[i] = xxhash.xxh3_64_intdigest(values[base : ends[i]].tobytes())
                i += 1
                continue
            sums = np.zeros(ends[j - 1] - base + 1, dtype=np.uint64)
            np.cumsum(values[base : ends[j - 1]] * self.powers[: len(sums) - 1], out=sums[1:])
            s = starts[i:j] - base
            out[i:j] = (sums[ends[i:j] - base] - sums[s]) * self.inverse[s]
            i = j
        return mix(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of texts, and where each text begins; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = _SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds ``most`` bytes of text, or one longer text."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + most, side="right")) - 1)
            yield batch.slice(i, j - i)
            i = j


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring bounds; 0 where there are none."""
    total = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
