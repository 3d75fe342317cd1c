"""Words and their hashes for whole Arrow batches of texts.

Texts stay UTF-8 bytes in one buffer, so a batch costs a few NumPy passes and
no Python object per word. Word hashes come from prefix sums of a polynomial:
the hash of any byte range is one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# ASCII white space separates words; every other byte belongs to one.
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

# Letters, digits and all non-ASCII characters form words.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``; the table is kept and grows on demand."""
    if len(_powers[base]) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts (null: empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def row_slices(starts: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``limit`` bytes; a longer text is a range of its own."""
    row, rows = 0, len(starts) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + limit, "right")) - 1)
        yield row, min(end, rows)
        row = min(end, rows)


@dataclass
class Words:
    """Words of a run of texts: byte range and hash of each, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which :func:`range_hashes` takes the hash of any byte range."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts])


def find_words(data: np.ndarray, starts: np.ndarray, kind: np.ndarray) -> Words:
    """Words (runs of bytes in ``kind``) of the texts that start at ``starts``; A-Z count as a-z."""
    inside = kind[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    begin = np.flatnonzero(inside & ~(before & ~edge[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & ~(after & ~edge[1:])) + 1
    hashes = range_hashes(prefix_sums(LOWER[data]), begin, end)
    return Words(begin, end, hashes, np.searchsorted(begin, starts))


def batch_words(texts: pa.Array, kind: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, Words]]:
    """Row range, bytes, text starts and words of ``texts``, a bounded slice at a time."""
    data, starts = text_bytes(texts)
    for a, b in row_slices(starts):
        own = starts[a:b + 1] - starts[a]
        part = data[starts[a]:starts[b]]
        yield a, b, part, own, find_words(part, own, kind)


def runs_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive word hashes."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(count, n, np.uint64)
    for i in range(n):
        out = (out ^ hashes[i:i + count]) * np.uint64(BASE)
        out ^= out >> np.uint64(29)
    return out
