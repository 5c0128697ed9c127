"""Vectorized numpy helpers that the operators apply to each batch."""

from typing import NamedTuple

import numpy as np

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash in which each output bit depends on all input bits."""
    values = values.view(np.uint64)
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64_view(data) -> np.ndarray:
    """Return a view whose element `i` is the little-endian 64-bit word starting at byte `i`."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_runs(
    values: np.ndarray, *other_columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values. A change in `other_columns` also ends a run."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    for column in other_columns:
        is_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def groups(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices for rows of non-negative integers, and the start of each sorted group of equal rows.

    Adjacent columns are bit-packed into a single sort key where their values fit.
    """
    keys, free_bits = [], -1
    for column in columns:
        bit_width = int(column.max(initial=0)).bit_length()
        if bit_width <= free_bits:
            keys[-1], free_bits = keys[-1] << bit_width | column, free_bits - bit_width
        else:
            keys, free_bits = [*keys, column], 63 - bit_width
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
    return order, find_runs(*(key[order] for key in keys))[0]


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct keys, followed by the per-key sums of each value array."""
    order = np.argsort(keys)
    keys = keys[order]
    starts, _ = find_runs(keys)
    return [
        keys[starts],
        *(np.add.reduceat(column[order], starts) for column in values),
    ]


def find_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search the non-empty `sorted_values` for each target. Return in-bounds positions and a match mask."""
    positions = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return positions, sorted_values[positions] == targets


class Ragged(NamedTuple):
    """Variable-length lists stored in one flat array: list `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> "Ragged":
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def without(self, drop_mask: np.ndarray) -> "Ragged":
        """Return a copy with the values removed where `drop_mask` is true."""
        return Ragged(
            self.values[~drop_mask],
            self.offsets - np.searchsorted(np.flatnonzero(drop_mask), self.offsets),
        )

    def reduce(self, operation: np.ufunc, dtype=None) -> np.ndarray:
        """Reduce each list with `operation`, returning 0 for empty lists."""
        non_empty = self.sizes > 0
        result = np.zeros(len(non_empty), dtype or self.values.dtype)
        result[non_empty] = operation.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=result.dtype
        )
        return result

    def distinct(self) -> "Ragged":
        """Return a copy with each list sorted and deduplicated."""
        values = self.values.copy()
        bounds = self.offsets.tolist()
        for start, end in zip(bounds, bounds[1:]):
            values[start:end].sort()
        is_duplicate = np.zeros(len(values) + 1, bool)
        is_duplicate[1:-1] = values[1:] == values[:-1]
        is_duplicate[self.offsets] = False
        return Ragged(values, self.offsets).without(is_duplicate[:-1])
