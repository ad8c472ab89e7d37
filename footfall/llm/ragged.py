"""Ragged arrays backed by flat NumPy arrays, with conversion to and from Arrow."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Ragged:
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(
        cls, column: pa.Array, dtype: np.typing.DTypeLike = np.uint8
    ) -> Ragged:
        """View a string or binary column without nulls as rows of ``dtype``."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array) -> Ragged:
        """View a numeric list column as a ragged array."""
        return cls.of_lengths(
            column.flatten().to_numpy(), column.value_lengths().to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return concat_ranges(0, self.lengths)

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Values must be integers or booleans."""
        sums = np.zeros(len(self), np.int64)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=np.int64
        )
        return sums

    def with_values(self, values: np.ndarray) -> Ragged:
        """Return a ragged array with the same offsets and new values."""
        return Ragged(values, self.offsets)

    def take(self, indices: np.ndarray) -> Ragged:
        """Select rows by index, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        return Ragged.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array, which Spark transfers much faster than lists."""
        values = np.ascontiguousarray(self.values)
        offsets = self.offsets.astype(np.int64) * values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shifts + np.arange(len(shifts))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of identical rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices, each weighing under ``limit`` excluding its last row."""
    offsets = run_offsets((np.cumsum(weights) - weights) // limit)
    return (slice(start, end) for start, end in pairwise(offsets.tolist()))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Batches:
    """Split batches to about ``max_bytes`` of ``column`` to bound the size of derived arrays."""
    for batch in batches:
        row_sizes = Ragged.of_bytes(batch[column]).lengths + 16
        yield from (batch[chunk] for chunk in slice_by_weight(row_sizes, max_bytes))


def rebatch_by_group(batches: Batches, keys: Sequence[str], max_bytes: int) -> Batches:
    """Rebatch input sorted by integer ``keys`` to about ``max_bytes`` without splitting groups."""
    buffered: list[pa.RecordBatch] = []
    buffered_bytes, last_key = 0, None
    for batch in filter(len, batches):
        key_columns = [batch[key].to_numpy() for key in keys]
        row_sizes = np.full(len(batch), 8 * batch.num_columns)
        for column in batch.columns:
            if pa.types.is_binary(column.type) or pa.types.is_string(column.type):
                row_sizes += Ragged.of_bytes(column).lengths
        groups = Ragged(row_sizes, run_offsets(*key_columns))
        for chunk in slice_by_weight(groups.sums(), max_bytes // 4):
            start, end = groups.offsets[chunk.start], groups.offsets[chunk.stop]
            if (
                buffered_bytes >= max_bytes
                and [column[start] for column in key_columns] != last_key
            ):
                yield pa.concat_batches(buffered)
                buffered, buffered_bytes = [], 0
            buffered.append(batch[start:end])
            buffered_bytes += row_sizes[start:end].sum()
            last_key = [column[end - 1] for column in key_columns]
    if buffered:
        yield pa.concat_batches(buffered)
