"""NumPy building blocks for working on many texts at once inside a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one, with the output function of SplitMix64."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where runs of these sizes start when laid end to end, followed by where the last ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and size, laid end to end."""
    offsets = sizes_to_offsets(sizes)
    places = np.repeat(starts - offsets[:-1], sizes)
    places += np.arange(offsets[-1])
    return places


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs that weigh at most ``limit``; a heavier item is a run of its own."""
    offsets, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different lengths: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """The rows of an Arrow list array; a null list is an empty row."""
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)
        )

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> RaggedArray:
        """The bytes of Arrow strings; a null string is an empty row."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, bounds, data = strings.buffers()
        offsets = np.frombuffer(bounds, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def stacked(cls, parts: Sequence[RaggedArray]) -> RaggedArray:
        """The rows of all parts, one part after the other."""
        sizes = np.concatenate([part.sizes for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), sizes_to_offsets(sizes)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each row's item once for each of its values."""
        return np.repeat(per_row, self.sizes, axis=0)

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return self.spread(np.arange(len(self)))

    def holding(self, values: np.ndarray) -> RaggedArray:
        """The same rows with other values."""
        return RaggedArray(values, self.offsets)

    def lookup(self, table: np.ndarray) -> RaggedArray:
        """Replace each value by the entry of ``table`` that it points at."""
        return self.holding(np.take(table, self.values, axis=0))

    def take(self, rows: np.ndarray) -> RaggedArray:
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        return RaggedArray(
            self.values[ranges(self.offsets[rows], sizes)], sizes_to_offsets(sizes)
        )

    def expand(self, table: RaggedArray) -> RaggedArray:
        """Replace each value by all values of the row of ``table`` that it points at."""
        taken = table.take(self.values)
        return RaggedArray(taken.values, taken.offsets[self.offsets])

    def where(self, keep: np.ndarray) -> RaggedArray:
        return RaggedArray(self.values[keep], sizes_to_offsets(keep)[self.offsets])

    def reduce(self, operation: np.ufunc = np.add, empty: float = 0) -> np.ndarray:
        """Fold each row into one value; a row without values gives ``empty``."""
        folded = np.full((len(self), *self.values.shape[1:]), empty, self.values.dtype)
        filled = self.sizes > 0
        folded[filled] = operation.reduceat(self.values, self.offsets[:-1][filled])
        return folded

    def counted(self) -> tuple[RaggedArray, np.ndarray]:
        """Each row's distinct values in ascending order, and how often each occurred in it."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        first = np.ones(len(values) + 1, bool)
        np.not_equal(values[1:], values[:-1], out=first[1:-1])
        first[self.offsets] = True
        return self.holding(values).where(first[:-1]), np.diff(np.flatnonzero(first))

    def distinct(self) -> RaggedArray:
        return self.counted()[0]

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes(self) -> pa.Array:
        """Each row's values as one binary value."""
        buffers = [
            None,
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        buffers[1:] = map(pa.py_buffer, buffers[1:])
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more Arrow lists of equal length as the rows of a matrix."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as Arrow lists."""
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_lists()


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
