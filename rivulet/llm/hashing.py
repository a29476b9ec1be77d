"""Hashes of many parts of a text at once, taken from its UTF-8 bytes in Arrow's buffers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=4)
def _power_table(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, base, dtype=np.uint64)))


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, from 0; tables are as long as a power of two, to be used again."""
    return _power_table(base, 1 << int(n).bit_length())[:n]


def part_hashes(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each part ``letters[start:end]``; ``letters`` holds a random number for each byte.

    Sums of the letters times powers of an odd number tell parts apart, and
    dividing by the power at its start makes a part's hash the same everywhere.
    """
    sums = np.append(np.uint64(0), np.cumsum(letters * _powers(_BASE, len(letters))))
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(letters) + 1)[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins, with the end; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of the batches with about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        _, ends = text_bytes(batch.column(column)) if batch.num_rows else (None, [0])
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(ends, ends[at] + size, side="right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop
