"""Whole Arrow columns of text as byte arrays: word boundaries and 64-bit word hashes.

Text arrives as Arrow batches whose strings lie back to back in one UTF-8
buffer. The functions here work on that buffer with numpy, a few megabytes at
a time, so no Python object is made per word. Matches never cross documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
SLICE_ROWS = 1 << 16

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of words that end at white space only.
SPACED = ~WHITE_SPACE
#: Bytes of letters and digits; every byte of a non-ASCII character counts as a letter.
ALPHANUMERIC = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])

#: Byte values after lower-casing A-Z, plus one so that no byte counts as nothing.
_FOLDED = np.array([b + 33 if 65 <= b <= 90 else b + 1 for b in range(256)], np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of whole rows of about ``limit`` bytes.

    NULL counts as the empty text. ``offsets`` has one more entry than the
    run has rows, at most ``SLICE_ROWS``. A single text longer than the limit
    is a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    kind = np.int64 if wide else np.int32
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), first + SLICE_ROWS, len(column))
        yield first, whole[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = SPACED
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every maximal run of ``word_bytes`` that stays inside one row."""
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    inside = word_bytes[data]
    start, end = inside.copy(), np.zeros(len(data) + 1, bool)
    start[1:] &= ~inside[:-1]
    end[1:] = inside
    end[1:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    start[borders] = inside[borders]
    end[borders] = inside[borders - 1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end), np.searchsorted(offsets, starts, side="right") - 1


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, _INVERSE_BASE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running polynomial sums from which :func:`span_hash` takes the hash of any span."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0][:len(values)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end); equal contents give equal values wherever they lie."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start])


def hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z lower-cased."""
    return span_hash(prefix_sums(_FOLDED[data]), start, end)


def hash_beginnings(data: np.ndarray, start: np.ndarray, end: np.ndarray, sizes: tuple[int, ...]) -> np.ndarray:
    """Hashes of the first so many bytes of each word, one column for each size, with A-Z lower-cased."""
    sums = prefix_sums(_FOLDED[data])
    return np.stack([span_hash(sums, start, np.minimum(start + size, end)) for size in sizes], axis=1)


def per_row(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sum of ``values`` for each of ``n`` rows, as floats."""
    return np.bincount(rows, values, minlength=n)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Row and 64-bit hash of every distinct run of ``size`` words, by row and hash.

    A text of fewer words has its whole sequence as its only run, a text
    without words none.
    """
    start, end, row = find_words(data, offsets)
    words = hash_words(data, start, end)
    n = len(offsets) - 1
    count = np.bincount(row, minlength=n)
    first = np.cumsum(count) - count
    at = np.arange(max(len(words) - size + 1, 0))
    at = at[row[at] == row[at + size - 1]]
    short = np.flatnonzero((count > 0) & (count < size))
    sums = prefix_sums(words)
    found = np.concatenate([span_hash(sums, at, at + size), span_hash(sums, first[short], first[short] + count[short])])
    # A slice has fewer than 2**16 rows, and numpy sorts 16-bit numbers stably in linear time.
    rows = np.concatenate([row[at], short]).astype(np.uint16)
    order = np.argsort(found)
    order = order[np.argsort(rows[order], kind="stable")]
    found, rows = found[order], rows[order]
    new = np.append(True, (found[1:] != found[:-1]) | (rows[1:] != rows[:-1]))[:len(found)]
    return rows[new].astype(np.int64), found[new]
