"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

Texts arrive as Arrow string columns, whose bytes lie in one buffer. Word boundaries
and hashes are computed over that buffer without a Python object per word. All word
classes used here are decided by single UTF-8 bytes, since every byte of a non-ASCII
character is 0x80 or above. A-Z hash like a-z.

Equal words always have equal hashes. Two different words share a hash with a chance
of about 2**-64 for each pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW_BYTES = 1 << 20  # bytes hashed at a time, so temporary arrays stay small


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask of the bytes within the inclusive ranges."""
    mask = np.zeros(256, bool)
    for low, high in ranges:
        mask[low : high + 1] = True
    return mask


ALNUM = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
NOT_NEWLINE = ~byte_set((0x0A, 0x0A))

_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[0x41:0x5B] = _CODES[0x61:0x7B]
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for reuse."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        size = max(n, WINDOW_BYTES + 4096)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _POWERS[base] = have
    return have[:n]


_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, at, data = column.buffers()
    if at is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(at, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def split(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every maximal run of ``inside`` bytes, and each row's first run."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    word = np.zeros(n + 1, bool)
    word[:n] = inside[data]
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    begins = word[:n].copy()
    begins[1:] &= ~word[: n - 1] | first[1:n]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(word[:n] & (~word[1:] | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run's bytes."""
    out = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        low = starts[a]
        b = max(a + 1, int(np.searchsorted(ends, low + WINDOW_BYTES, "right")))
        piece = data[low : ends[b - 1]]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_CODES[piece] * _powers(_BASE, len(piece)), out=sums[1:])
        s, e = starts[a:b] - low, ends[a:b] - low
        out[a:b] = (sums[e] - sums[s]) * _powers(_INVERSE, len(piece))[s]
        a = b
    return mix(out)


class SequenceHashes:
    """Hashes of all runs of consecutive values of one sequence, for any length of run."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, len(values)), out=self.sums[1:])

    def runs(self, n: int) -> np.ndarray:
        """The hash of the ``n`` values from each place on that has so many."""
        count = max(len(self.sums) - n, 0)
        return (self.sums[n:] - self.sums[:count]) * _powers(_INVERSE, count)


def word_hashes(column: pa.Array, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column, and the offsets of each row's words."""
    data, offsets = text_buffer(column)
    starts, ends, rows = split(data, offsets, inside)
    return hash_runs(data, starts, ends), rows


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """For each word, the row it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def slices(batch: pa.RecordBatch, name: str, most: int = 8 << 20):
    """Cut a batch so that a slice holds at most about ``most`` text bytes, or one row."""
    _, offsets = text_buffer(batch.column(batch.schema.get_field_index(name)))
    a = 0
    while a < batch.num_rows:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + most, "right")) - 1)
        yield batch.slice(a, b - a)
        a = b
