"""Vectorised access to the text column of Arrow batches inside Spark tasks.

Texts are handled as UTF-8 bytes: a word class that holds every non-ASCII
character is the same set of words on bytes as on characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def byte_table(outside: list[tuple[int, int]]) -> np.ndarray:
    """Lookup table over bytes, false in the given inclusive ranges."""
    table = np.ones(256, dtype=bool)
    for low, high in outside:
        table[low:high + 1] = False
    return table


def lower_table() -> np.ndarray:
    """Byte to byte: A-Z to a-z, everything else unchanged."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def text_slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = SLICE_BYTES):
    """Cut a batch into runs of whole rows of about ``max_bytes`` of text.

    Yields ``(first, last, data, offsets)``: rows ``first`` to ``last``
    (exclusive), their bytes, and where each row starts in them. A null text
    is empty. A row longer than ``max_bytes`` is a run of its own.
    """
    texts = batch.column(column)
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    n = len(texts)
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + n + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + max_bytes, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray):
    """Start and end of every maximal run of word bytes, and each row's first word.

    Runs never cross from one row into the next.
    """
    inside = is_word[data]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    before[edge] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    after[edge - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class SpanHasher:
    """64-bit polynomial hashes of many spans of one byte array.

    Prefix sums make the cost independent of the spans' lengths and overlaps.
    """

    def __init__(self):
        self.powers = np.zeros(0, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            n = max(n, SLICE_BYTES + 1)
            power = np.full(n, BASE, np.uint64)
            inverse = np.full(n, BASE_INVERSE, np.uint64)
            power[0] = inverse[0] = 1
            self.powers = np.multiply.accumulate(power)
            self.inverses = np.multiply.accumulate(inverse)

    def prefix(self, data: np.ndarray) -> np.ndarray:
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[:len(data)], out=sums[1:])
        return sums

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (sums[ends] - sums[starts]) * self.inverses[starts]

    def words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of disjoint ascending spans, in steps so that memory stays small."""
        out = np.zeros(len(starts), np.uint64)
        i = 0
        while i < len(starts):
            j = max(i + 1, int(np.searchsorted(ends, starts[i] + SLICE_BYTES, side="right")))
            low = starts[i]
            sums = self.prefix(data[low:ends[j - 1]])
            out[i:j] = mix(self.spans(sums, starts[i:j] - low, ends[i:j] - low))
            i = j
        return out
