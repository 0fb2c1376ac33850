"""Words, word hashes and shingles of many texts at once, as numpy arrays.

Arrow keeps a string column as one byte buffer, so word boundaries and hashes
of a whole slice of documents are a few vector operations.  Slices are cut by
bytes of text, which bounds the memory of a task; a text larger than the limit
is a slice of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

#: The bytes of white space that separate words: space and 0x09 to 0x0D.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: spreads every input bit over the whole word."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(n: int, inverse: bool) -> np.ndarray:
    """The first ``n`` powers (mod 2^64) of the hash base or of its inverse."""
    name = "inverse" if inverse else "base"
    table = _powers.get(name)
    if table is None or len(table) < n:
        base = pow(_BASE, -1, 2**64) if inverse else _BASE
        size = max(n, SLICE_BYTES + 1)
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 4 * SLICE_BYTES:
            _powers[name] = table
    return table[:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``: equal ranges give equal hashes wherever they stand."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(len(values), False), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(len(values) + 1, True)[starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's texts as one array of bytes, and where each begins and ends in it; null texts are empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def byte_range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return range_hashes(_BYTE_VALUES[data], starts, ends)


class Texts:
    """The texts of one slice: bytes, offsets and, for each word, its bounds, document and hash."""

    def __init__(self, column: pa.Array, separators: np.ndarray = WHITE_SPACE):
        self.data, self.offsets = text_bytes(column)
        inside = ~separators[self.data]
        first = np.zeros(len(self.data) + 1, bool)
        first[self.offsets] = True
        follows = np.empty(len(self.data), bool)
        follows[:1] = False
        follows[1:] = inside[:-1]
        precedes = np.empty(len(self.data), bool)
        precedes[-1:] = False
        precedes[:-1] = inside[1:]
        self.starts = np.flatnonzero(inside & (~follows | first[:-1]))
        self.ends = np.flatnonzero(inside & (~precedes | first[1:])) + 1
        #: Document d has the words word_offsets[d] to word_offsets[d + 1].
        self.word_offsets = np.searchsorted(self.starts, self.offsets)
        self.n_words = np.diff(self.word_offsets)

    @property
    def word_docs(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.n_words)), self.n_words)

    def byte_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return byte_range_hashes(self.data, starts, ends)

    def word_hashes(self) -> np.ndarray:
        return self.byte_hashes(self.starts, self.ends)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Per document, the number of set flags, one flag a byte."""
        return np.diff(np.searchsorted(np.flatnonzero(flags), self.offsets))

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all ``width``-word windows that lie in one document, and their documents."""
        n = np.maximum(self.n_words - width + 1, 0)
        docs = np.repeat(np.arange(len(n)), n)
        before = np.cumsum(n) - n
        return np.arange(len(docs)) - np.repeat(before - self.word_offsets[:-1], n), docs


def ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[start:start + length]`` of each range, one after the other."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


def window_hashes(word_hashes: np.ndarray, starts: np.ndarray, width: int | np.ndarray) -> np.ndarray:
    """A hash of the ``width`` words from each start."""
    return range_hashes(word_hashes, starts, starts + width)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches' rows again, in slices of at most ``most`` bytes of text or one row."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, done + most, side="right")))
            yield batch.slice(at, end - at)
            at = end
