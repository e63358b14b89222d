"""Word and shingle hashes of whole Arrow text columns, computed with numpy on the raw bytes.

No Python string is created: a text column's UTF-8 buffer is hashed in slices
of a few megabytes, so memory stays bounded however long the column is (one
text is never cut).  Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def lower_table() -> np.ndarray:
    """Byte to byte, with A-Z lowered and everything else unchanged."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


_CODES = mix((lower_table().astype(np.uint64) + np.uint64(1)) * BASE)
_EXACT_CODES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * BASE)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES)
        for i, base in enumerate((BASE, INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


class Texts(NamedTuple):
    """Some consecutive texts: their rows in the batch, bytes, and byte offsets (one more than texts)."""

    rows: range
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word hashes with byte starts and ends, and for each text its first word (one more than texts)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a text column (null reads as empty) into runs of whole texts of about ``limit`` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(column):
        end = int(np.searchsorted(offsets, offsets[begin] + limit, "right")) - 1
        end = min(max(end, begin + 1), len(column))
        yield Texts(range(begin, end), data[offsets[begin]:offsets[end]], offsets[begin:end + 1] - offsets[begin])
        begin = end


def runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _EXACT_CODES) -> np.ndarray:
    """Hashes of byte runs; equal runs hash alike wherever they stand."""
    power, inverse = _power_tables(len(data))
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(codes[data] * power, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def words(texts: Texts, gaps: np.ndarray = SPACES, fold_case: bool = True) -> Words:
    """Hash every maximal run of bytes outside ``gaps``; A-Z count as a-z unless ``fold_case`` is off."""
    data, offsets = texts.data, texts.offsets
    n = len(data)
    if not n:
        empty = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), empty, empty, np.zeros(len(offsets), np.int64))
    inside = ~gaps[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    hashes = runs(data, starts, ends, _CODES if fold_case else _EXACT_CODES)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each text's first one (one more than texts).

    A text of fewer words has one shingle of all its words; one without words has none.
    """
    h, first = found.hashes, found.first
    n = len(h)
    if not n:
        return h, np.zeros(len(first), np.int64)
    last = np.repeat(first[1:], np.diff(first))
    at = np.arange(n)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        part = np.zeros(n, np.uint64)
        part[:n - k] = h[k:]
        part[at + k >= last] = 0
        total = total * BASE + part
    head = np.zeros(n, bool)
    head[first[:-1][np.diff(first) > 0]] = True
    valid = (at + size <= last) | head
    kept = np.concatenate(([0], np.cumsum(valid)))
    return mix(total[valid]), kept[first]


def characters(data: np.ndarray) -> np.ndarray:
    """For each byte offset, how many code points begin before it."""
    return np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))


def prefixes(texts: Texts, found: Words, length: int) -> np.ndarray:
    """Hash of the first ``length`` bytes of each word (A-Z as a-z); 0 for words that are not longer."""
    longer = found.ends - found.starts > length
    starts = found.starts[longer]
    total = np.full(len(starts), length, np.uint64)
    for k in range(length):
        total = total * BASE + _CODES[texts.data[starts + k]]
    out = np.zeros(len(longer), np.uint64)
    out[longer] = mix(total)
    return out
