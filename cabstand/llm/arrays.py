"""NumPy helpers for ragged arrays and hash lookups."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_owners(
        cls, values: np.ndarray, row_indices: np.ndarray, n_rows: int
    ) -> "Ragged":
        """Build from each value's row index. ``row_indices`` must be in ascending order."""
        return cls(values, np.searchsorted(row_indices, np.arange(n_rows + 1)))

    @classmethod
    def from_arrow(cls, list_array: pa.ChunkedArray) -> "Ragged":
        list_array = list_array.combine_chunks()
        return cls.from_lengths(
            list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()
        )

    @classmethod
    def concatenate(cls, parts: Sequence["Ragged"]) -> "Ragged":
        values = np.concatenate([part.values for part in parts])
        return cls.from_lengths(
            values, np.concatenate([part.lengths for part in parts])
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        totals = np.zeros(
            len(self), np.float64 if self.values.dtype.kind == "f" else np.int64
        )
        nonempty = np.flatnonzero(self.lengths)
        totals[nonempty] = np.add.reduceat(
            self.values, self.offsets[nonempty], dtype=totals.dtype
        )
        return totals

    def to_arrow(self) -> pa.ListArray:
        """Convert to Arrow, reinterpreting uint64 as int64 because Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts, counts = find_runs(sorted_values)
    return sorted_values[starts], counts


class HashIndex:
    """A static index of uniformly distributed 64-bit hashes with expected O(1) lookups."""

    def __init__(self, keys: np.ndarray) -> None:
        order = np.argsort(keys)
        bucket_bits = max(12, (2 * len(keys)).bit_length())
        self._shift = np.uint64(64 - bucket_bits)
        # Append a sentinel so probing stops at the end of the keys.
        self._keys = np.append(keys[order], ~np.uint64(0))
        self._positions = np.append(order, -1).astype(np.int32)
        bucket_starts = np.arange(1 << bucket_bits, dtype=np.uint64) << self._shift
        self._first = np.searchsorted(self._keys, bucket_starts).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's position in the original keys, or -1 if not found."""
        probes = self._first[(hashes >> self._shift).view(np.int64)].astype(np.int64)
        pending = np.flatnonzero(self._keys[probes] < hashes)
        while len(pending):
            probes[pending] += 1
            pending = pending[self._keys[probes[pending]] < hashes[pending]]
        return np.where(self._keys[probes] == hashes, self._positions[probes], -1)
