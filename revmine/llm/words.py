"""Array-at-a-time scanning of text: words, shingles and substring hashes.

Arrow hands a task its texts as one buffer of UTF-8 bytes. The functions here
work on that buffer with numpy, so there is no Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are scanned together; a longer text is scanned alone.
SLICE_BYTES = 1 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUE = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        factors = np.full(max(n, 4 * SLICE_BYTES // 3), base, np.uint64)
        factors[0] = 1
        table = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scatters 64-bit values so that every bit depends on every other."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Substrings:
    """Hashes of any substrings of a byte array: equal bytes, equal hash."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * _power_table(_BASE, len(data)), out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _power_table(_BASE_INVERSE, len(self.sums))[starts])

    def of_length(self, n: int) -> np.ndarray:
        """The hash of the ``n`` bytes from each position on."""
        count = len(self.sums) - n
        if count <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[n:] - self.sums[:count]) * _power_table(_BASE_INVERSE, count))


def buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes and the n + 1 offsets of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, pa.scalar("", column.type))
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8), at.astype(np.int64)


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows with about ``most`` bytes: first row, end row, bytes, offsets into them."""
    data, at = buffers(column)
    first, n = 0, len(at) - 1
    while first < n:
        end = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
        yield first, end, data[at[first]:at[end]], at[first:end + 1] - at[first]
        first = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def find_words(data: np.ndarray, at: np.ndarray, breaks: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each run of bytes that are not ``breaks``; none crosses a row."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~breaks[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edge = at[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    begins[edge] = inside[1:-1][edge]
    ends[edge - 1] = inside[1:-1][edge - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(at, starts, "right") - 1


def shingles(word_hash: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of ``n`` words; a row with fewer words gives its whole sequence as one."""
    factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    count = len(word_hash) - n + 1
    found, rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if count > 0:
        total = word_hash[:count] * factors[0]
        for k in range(1, n):
            total = total + word_hash[k:count + k] * factors[k]
        whole = row[:count] == row[n - 1:]
        found, rows = mix(total[whole]), row[:count][whole]
    first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]]) if len(row) else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[first, len(row)])
    for k in range(1, n):
        short = first[sizes == k]
        if len(short):
            total = np.full(len(short), k, np.uint64)
            for i in range(k):
                total = total + word_hash[short + i] * factors[i]
            found, rows = np.r_[found, mix(total)], np.r_[rows, row[short]]
    order = np.argsort(rows, kind="stable")
    return found[order], rows[order]
