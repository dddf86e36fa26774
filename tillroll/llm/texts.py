"""Numpy views of whole text columns, for operators that hash bytes.

An Arrow string column is one byte buffer with row offsets, so a batch of
documents can be hashed in a few vector operations without a Python loop over
characters or words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes taken at once.  A longer text is taken alone, and what needs many times
# its size in memory goes over it piece by piece.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, data, offsets)`` for runs of rows of ``column``.

    ``data`` holds the UTF-8 bytes of the run, ``offsets`` one more entry than
    it has rows.  A null text is an empty one.
    """
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    buffers = column.buffers()
    size = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(buffers[1], size)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end
    pa.default_memory_pool().release_unused()  # a worker lives on, and other stages need the memory


def pieces(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut texts, also within long ones, so that every ``width`` bytes lie in a piece.

    Yields the first byte's place, the bytes and the offsets of all texts in
    them.  The last ``width`` - 1 bytes come again in the next piece.
    """
    for start in range(0, len(data), SLICE_BYTES):
        part = data[start:start + SLICE_BYTES + width - 1]
        yield start, part, np.clip(offsets - start, 0, len(part))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """``data`` with the letters A to Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def lower_latin(data: np.ndarray) -> np.ndarray:
    """``data`` with A to Z and the accented Latin-1 capitals in lower case."""
    out = lower_ascii(data)
    capitals = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    out[1:][capitals] += np.uint8(32)
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * SLICE_BYTES)
            self.up = _powers(_BASE, size)
            self.down = _powers(pow(_BASE, -1, 1 << 64), size)
        return self.up, self.down


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _Powers()


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _POWERS.get(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((lower_ascii(data).astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of every row and the first word of each row.

    Words are runs of bytes other than space and the controls 9 to 13, the
    letters A to Z in lower case.  The second array has one more entry than
    there are rows.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    first[edges] |= inside[edges]
    last[edges - 1] |= inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # as many words as fit in a piece, at least one
        end = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE_BYTES, "right")))
        hashes[at:end] = _hash_words(data[starts[at]:ends[end - 1]], starts[at:end] - starts[at], ends[at:end] - starts[at])
        at = end
    return hashes, np.searchsorted(starts, offsets)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """The distinct word n-gram hashes of every row, sorted.

    A row of fewer than ``size`` words has one n-gram, its whole sequence; a
    row without words has none.
    """
    hashes, first = words(data, offsets)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    grams = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        grams = grams * _WORD_BASE + padded[k:k + len(hashes)]
    grams = mix(grams)
    out = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - start >= size:
            out.append(np.unique(grams[start:end - size + 1]))
        elif end > start:
            whole = np.uint64(end - start)
            with np.errstate(over="ignore"):
                for word in hashes[start:end]:
                    whole = whole * _WORD_BASE + word
            out.append(mix(np.array([whole], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
