"""Ragged arrays: variable-length rows in one flat array, used for text and ids within a task."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and the rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_buffers(cls, buffers: Sequence[bytes], dtype: type = np.uint8) -> "Ragged":
        sizes = np.fromiter(map(len, buffers), np.int64, len(buffers))
        values = np.frombuffer(b"".join(buffers), dtype)
        return cls.of_lengths(values, sizes // values.itemsize)

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Ragged":
        """Build a zero-copy view of the strings' UTF-8 bytes. The input must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from Arrow lists, treating null lists as empty."""
        if isinstance(lists, pa.ChunkedArray):
            lists = lists.combine_chunks()
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(lists.flatten().to_numpy(zero_copy_only=False), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def take(self, rows: np.ndarray) -> "Ragged":
        starts = self.offsets[rows]
        indices = ragged_arange(starts, self.offsets[1:][rows] - starts)
        return indices.holding(self.values[indices.values])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def joined(self, bounds: np.ndarray) -> "Ragged":
        """Concatenate the rows between each pair of consecutive bounds into a single row."""
        return Ragged(self.values, self.offsets[bounds])

    def ending_in(self, value: int) -> "Ragged":
        values = np.insert(self.values, self.offsets[1:], value)
        return Ragged(values, self.offsets + np.arange(len(self.offsets)))

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's sorted distinct values and their counts within that row."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_start = run_start_mask(sorted_rows.values)
        is_start[self.offsets[:-1][self.lengths > 0]] = True
        return sorted_rows.where(is_start), np.diff(
            np.flatnonzero(is_start), append=len(is_start)
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Values may be vectors, and booleans are summed as 0 or 1."""
        dtype = np.result_type(self.values, np.int64)
        sums = np.zeros((len(self), *self.values.shape[1:]), dtype)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return sums

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def as_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of the lengths, with a leading 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_arange(starts: np.ndarray | int, lengths: np.ndarray) -> Ragged:
    """Return one row of consecutive integers for each start and length."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return Ragged(values, offsets)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def group_indices_by_label(labels: np.ndarray) -> tuple[np.ndarray, Ragged]:
    """Return the distinct labels and the indices where each occurs. Labels must be non-negative."""
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    sorted_labels = labels[order]
    starts = np.flatnonzero(run_start_mask(sorted_labels))
    return sorted_labels[starts], Ragged(order, np.append(starts, len(order)))
