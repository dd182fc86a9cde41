"""Ragged arrays backed by flat NumPy buffers, with zero-copy Arrow conversion."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


class Ragged(NamedTuple):
    """A ragged array. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``; rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: str = "u1") -> "Ragged":
        """View an Arrow string or binary array as rows of ``dtype``. It must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per row."""
        buffers = [
            None,
            *map(pa.py_buffer, (self.offsets * self.values.itemsize, self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.count, buffers).cast(
            pa.binary()
        )

    @property
    def count(self) -> int:
        """The number of rows."""
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(self.count), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over the rows as array views."""
        bounds = self.offsets.tolist()
        return (self.values[start:stop] for start, stop in zip(bounds, bounds[1:]))

    def prepend(self, value: int) -> "Ragged":
        """Return a copy with ``value`` prepended to each row."""
        return self._insert(self.offsets[:-1], value)

    def append(self, value: int) -> "Ragged":
        """Return a copy with ``value`` appended to each row."""
        return self._insert(self.offsets[1:], value)

    def _insert(self, indices: np.ndarray, value: int) -> "Ragged":
        new_offsets = self.offsets + np.arange(self.count + 1)
        return Ragged(np.insert(self.values, indices, value), new_offsets)
