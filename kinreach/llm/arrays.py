"""NumPy helpers for hashing and for ragged arrays stored as flat values plus offsets."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Lists(NamedTuple):
    """A ragged array in which list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def grouped(
        cls, values: np.ndarray, parent_indices: np.ndarray, num_lists: int
    ) -> "Lists":
        """Group values into ``num_lists`` lists by ``parent_indices``, which must be sorted in ascending order."""
        return cls(values, np.searchsorted(parent_indices, np.arange(num_lists + 1)))

    @classmethod
    def from_arrow(cls, column: pa.ChunkedArray) -> "Lists":
        list_array = column.combine_chunks()
        return cls(
            list_array.flatten().to_numpy(),
            sizes_to_offsets(list_array.value_lengths().to_numpy()),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        return sizes_to_parent_indices(self.sizes)

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting values as signed integers as Spark has no unsigned types."""
        return pa.ListArray.from_arrays(
            self.offsets, self.values.view(f"i{self.values.itemsize}")
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_to_bucket(hashes: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Map each unsigned 64-bit hash to one of ``num_buckets`` equal-width ranges."""
    return (hashes >> 32).view(np.int64) * num_buckets >> 32


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each list in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the index of the parent list for each flattened value, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of consecutive equal rows, followed by the end offset of the last run."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once, computed by sorting."""
    order = np.argsort(values)
    counts = np.diff(find_run_offsets(values[order]))
    mask = np.empty(len(values), bool)
    mask[order] = np.repeat(counts > 1, counts)
    return mask


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping half-open intervals. ``starts`` must be sorted in ascending order."""
    running_max_end = np.maximum.accumulate(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > running_max_end[:-1]
    return starts[is_new_span], running_max_end[np.roll(is_new_span, -1)]
