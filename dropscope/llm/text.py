"""Whole texts as flat byte and word arrays, for work on Arrow batches inside Spark tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Null texts count as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer text is worked on alone.
SLICE_BYTES = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1B54A32D192ED03


def texts(column: pa.Array) -> pa.Array:
    """A text column without nulls and with 64-bit offsets."""
    column = column.cast(pa.large_string())
    return column.fill_null("") if column.null_count else column


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts (one more entry than texts)."""
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           rows: int | None = None) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches so that each piece holds about ``SLICE_BYTES`` of text; gives the piece and its texts.

    With ``rows``, no piece has more of them.
    """
    for batch in batches:
        if not len(batch):
            continue
        whole = texts(batch.column(column))
        _, bounds = byte_view(whole)
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, "right")) - 1)
            end = min(end, at + (rows or end))
            yield batch.slice(at, end - at), whole.slice(at, end - at)
            at = end


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for each span, modulo 2**64, wherever the span lies."""
    size = 1 << max(12, int(len(values)).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, size)[:len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * _powers(pow(base, -1, 1 << 64), size)[starts]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a random number."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """The words of several texts: byte spans, 64-bit hashes, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of all runs of ``n`` words that lie within one text."""
        sizes = np.diff(self.first)
        room = np.maximum(sizes - n + 1, 0)
        at = np.repeat(self.first[:-1] - np.concatenate([[0], np.cumsum(room)[:-1]]), room) + np.arange(room.sum())
        return at, self.spans(at, at + n)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the word sequences from ``starts`` up to ``ends``."""
        return mix(span_sums(self.hashes, starts, ends, _WORD_BASE))

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The index of the text that each word position belongs to."""
        return np.searchsorted(self.first, positions, "right") - 1


def split_words(column: pa.Array, lower: bool = False, separators: np.ndarray = _SPACE) -> Words:
    """Find and hash the words of every text; ``lower`` folds A-Z, ``separators`` marks bytes between words."""
    data, bounds = byte_view(column)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[1:-1][cuts]
    stops[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    values = (_LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1)
    return Words(starts, ends, mix(span_sums(values, starts, ends, _BYTE_BASE)), np.searchsorted(starts, bounds))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values
