"""Vectorised access to the words and bytes of Arrow text columns.

Operators that read whole texts in Python tasks share these helpers. A batch is cut
into blocks of whole documents with a bounded number of bytes, and a block is one
contiguous UTF-8 buffer with document offsets, so words and rolling hashes come from a
few numpy passes instead of a loop over characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that one block holds, unless a single document is longer.
BLOCK_BYTES = 1 << 20

SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True

#: Everything in ASCII but letters and digits, for words without punctuation.
NO_LETTERS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: A-Z as a-z, all else as it is.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


@dataclass
class TextBlock:
    """Whole documents as one byte buffer; document ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string or binary column into blocks; null texts count as empty ones."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    rows = len(column)
    if not rows:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + rows + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield TextBlock(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def word_spans(block: TextBlock, separators: np.ndarray = SEPARATORS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of the first word of each document.

    A word is a run of bytes other than ``separators``, by default space and 0x09-0x0D; words never
    cross documents.
    The last array has one more entry than the block has documents.
    """
    size = len(block.data)
    inside = np.zeros(size + 2, dtype=bool)
    inside[1:-1] = ~separators[block.data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    joints = block.offsets[1:-1]
    joints = joints[(joints > 0) & (joints < size)]
    joints = joints[inside[joints] & inside[joints + 1]]
    starts[joints] = True
    ends[joints] = True
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends), np.searchsorted(first, block.offsets)


class RollingHash:
    """64-bit polynomial hashes of any slice of a sequence, from one prefix sum.

    Hashes depend on the slice's values only, not on where it lies. ``seed`` picks an
    independent hash; two of them make a 128-bit key.
    """

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        self.table = rng.integers(0, 2**64, 256, dtype=np.uint64)
        self.base = int(rng.integers(0, 2**61)) * 8 + 5
        self.inverse = pow(self.base, -1, 2**64)
        self._up = np.ones(1, dtype=np.uint64)
        self._down = np.ones(1, dtype=np.uint64)

    def _powers(self, count: int) -> None:
        if len(self._up) < count:
            count = max(count, 2 * len(self._up))
            self._up = _geometric(self.base, count)
            self._down = _geometric(self.inverse, count)

    def prefix(self, values: np.ndarray) -> np.ndarray:
        """Prefix sums for :meth:`slices`; bytes go through a random table first."""
        terms = self.table[values] if values.dtype == np.uint8 else mix(values)
        self._powers(len(terms) + 1)
        sums = np.zeros(len(terms) + 1, dtype=np.uint64)
        np.multiply(terms, self._up[:len(terms)], out=terms)
        np.cumsum(terms, out=sums[1:])
        return sums

    def slices(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((prefix[ends] - prefix[starts]) * self._down[starts])

    def windows(self, prefix: np.ndarray, width: int) -> np.ndarray:
        """Hashes of all slices of ``width`` values, by start."""
        count = len(prefix) - width
        if count <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((prefix[width:] - prefix[:count]) * self._down[:count])


def _geometric(base: int, count: int) -> np.ndarray:
    out = np.ones(count, dtype=np.uint64)
    filled, step = 1, base
    while filled < count:
        more = min(filled, count - filled)
        out[filled:filled + more] = out[:more] * np.uint64(step)
        filled += more
        step = step * step % 2**64
    return out


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every bit depends on all others."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0x9FB21C651E98DF25)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the half-open ranges."""
    depth = np.bincount(starts, minlength=size + 1).astype(np.int64)
    depth -= np.bincount(ends, minlength=size + 1)
    return np.cumsum(depth[:size]) > 0
