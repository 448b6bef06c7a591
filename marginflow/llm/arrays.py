"""Whole-column text kernels: words, hashes and shingles of many documents at once.

Spark hands a task its rows as Arrow batches.  The functions here work on the
UTF-8 bytes of a batch as one numpy array with row offsets, so no Python loop
runs per document or per word.  Callers cut batches into slices of bounded
bytes with :func:`slices`, which bounds the size of every temporary array.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory() -> None:
    """Give freed memory back to the machine: a worker that waits for its next task keeps it otherwise."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


SLICE_BYTES = 2_000_000
#: Rows of a slice, so that a row number fits into ROW_BITS of a 64-bit key.
SLICE_ROWS = 4096
ROW_BITS = np.uint64(12)

_BASE = 0x9E3779B97F4A7C15
_ONE = np.uint64(1)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))
FOLDED_CODE = _BYTE_CODE[_FOLD]
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base modulo 2^64, and of its inverse."""
    if len(_powers["up"]) < n:
        size = max(n, 2 * SLICE_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and its row offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``size`` bytes of text each.

    A single longer text forms a part of its own, whole.
    """
    _, offsets = text_bytes(batch.column(column))
    at, n = 0, batch.num_rows
    while at < n:
        to = int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1
        to = min(max(to, at + 1), at + SLICE_ROWS, n)
        yield batch.slice(at, to - at)
        at = to


#: Bytes of letters: ASCII letters and everything beyond ASCII.
LETTERS = np.arange(256) >= 128
LETTERS[[*range(65, 91), *range(97, 123)]] = True


def words(data: np.ndarray, offsets: np.ndarray, members: np.ndarray = ~_IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every run of ``members`` (default: no ASCII white space)."""
    solid = members[data]
    bounds = offsets[1:-1]
    bounds = bounds[bounds < len(data)]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    opens[bounds] = solid[bounds]
    starts = np.flatnonzero(opens)
    # A word ends at the next white space, the next row or the next word's row start.
    closes = solid.copy()
    closes[:-1] &= ~solid[1:]
    ends_before = bounds[bounds > 0] - 1
    closes[ends_before] = solid[ends_before]
    ends = np.flatnonzero(closes) + 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    return starts, ends, rows


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans of ``codes`` that depend on content and length only."""
    up, down = powers(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every word, with A-Z read as a-z."""
    starts, ends, rows = words(data, offsets)
    return span_hashes(FOLDED_CODE[data], starts, ends), rows


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of every row: 52-bit hashes and row bounds.

    The shingles of row ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``, sorted.
    A row with fewer than ``size`` words has its whole word sequence as its
    only shingle; a row without words has none.
    """
    n = len(offsets) - 1
    hashes, rows = word_hashes(data, offsets)
    factors = mix(np.arange(7, 7 + size, dtype=np.uint64)) | _ONE
    counts = np.bincount(rows, minlength=n)
    first = np.cumsum(counts) - counts
    found, owner = np.empty(0, np.uint64), np.empty(0, np.int64)
    if len(hashes) >= size:
        m = len(hashes) - size + 1
        found = hashes[:m] * factors[0]
        for i in range(1, size):
            found += hashes[i : i + m] * factors[i]
        whole = rows[:m] == rows[size - 1 :]
        found, owner = found[whole], rows[:m][whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        single = counts[short].astype(np.uint64)
        for i in range(size - 1):
            has = counts[short] > i
            single[has] += hashes[first[short[has]] + i] * factors[i]
        found, owner = np.concatenate([found, single]), np.concatenate([owner, short])
    keys = (owner.astype(np.uint64) << (np.uint64(64) - ROW_BITS)) | (mix(found) >> ROW_BITS)
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    bounds = np.searchsorted(keys >> (np.uint64(64) - ROW_BITS), np.arange(n + 1, dtype=np.uint64))
    return keys & ((_ONE << (np.uint64(64) - ROW_BITS)) - _ONE), bounds


def column_shingle_sets(column: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """:func:`shingle_sets` of a column of any length, cut into slices inside."""
    sets, lengths = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    for batch in pa.table({"text": column}).to_batches():
        for part in slices(batch, "text"):
            hashes, bounds = shingle_sets(*text_bytes(part.column("text")), size)
            sets.append(hashes)
            lengths.append(np.diff(bounds))
    return np.concatenate(sets), np.cumsum(np.concatenate(lengths))


def per_row(function: np.ufunc, values: np.ndarray, bounds: np.ndarray, empty) -> np.ndarray:
    """Reduce ``values`` within each row; rows without values get ``empty``."""
    out = np.full(len(bounds) - 1, empty, values.dtype)
    filled = bounds[1:] > bounds[:-1]
    if filled.any():
        out[filled] = function.reduceat(values, bounds[:-1][filled])
    return out
