"""Words and shingles of a column of texts as 64-bit hashes, computed with numpy.

Words are runs of bytes other than space and 0x09-0x0D; A-Z count as a-z.  A
word's hash is a polynomial over random per-byte values, taken from one running
sum over the bytes, so there is no Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
SLICE_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PLACE = _random.integers(1, 2**63, 64, dtype=np.uint64) | U(1)
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, dtype=np.uint64)] * 2


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the polynomial's base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) >= n:
        return _powers
    tables = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    if n <= 2 * SLICE_BYTES:
        _powers = tables
    return tables


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about SLICE_BYTES, or one text."""
    for batch in batches:
        lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        ends = np.cumsum(lengths)
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(row, stop - row)
            row = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts and ends in them (null: empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]: at[-1]], at - at[0]


def _words_of(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of the words in ``data``; none runs across a break."""
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    at = breaks[(breaks > 0) & (breaks < len(data))]
    first[at] = inside[at]
    last[at - 1] = inside[at - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts, ends


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut bytes after white space, every few MB."""
    start, step = 0, 2 * SLICE_BYTES
    while len(data) - start > step:
        stop = start + step
        while stop < len(data) and not (space := np.flatnonzero(_SPACE[data[stop: stop + step]])[:1]).size:
            stop = min(len(data), stop + step)
        if stop == len(data):
            break
        stop += int(space[0]) + 1
        yield start, stop
        start = stop
    yield start, len(data)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts in order; where each text's words begin and end
    in them; and each word's start and end among the texts' bytes."""
    data, at = text_bytes(texts)
    parts = []
    for start, stop in _pieces(data):
        h, s, e = _words_of(data[start:stop], at - start)
        parts.append((h, s + start, e + start))
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts))
    return hashes, np.searchsorted(starts, at), starts, ends


def shingles(words: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct runs of ``size`` words, sorted, and where
    each text's begin.  A text with fewer words has one: all of them."""
    counts = np.diff(at)
    values = np.zeros(len(words), dtype=np.uint64)
    for k in range(min(size, len(words))):
        values[: len(words) - k] += words[k:] * _PLACE[k]
    valid = np.ones(len(words), dtype=bool)
    for k in range(1, size):
        valid[at[1:][counts >= k] - k] = False
    short = np.flatnonzero((counts > 0) & (counts < size))
    if short.size:
        total = counts[short].astype(np.uint64) * _PLACE[63]
        for k in range(size - 1):
            more = counts[short] > k
            total[more] += words[at[short][more] + k] * _PLACE[k]
        values[at[short]] = total
        valid[at[short]] = True
    kept = np.concatenate([[0], np.cumsum(valid)])[at]
    return distinct(mix(values[valid]), kept)


def distinct(values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the values of each group and drop repeats."""
    bounds = at.tolist()
    for a, b in zip(bounds, bounds[1:]):
        values[a:b].sort()
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    new[at[:-1][at[:-1] < len(values)]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[at]
