"""Compressed integer sequences that support vectorized lookups without decompression."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from libgauge.llm.arrays import sliding_uint64_view

# A value plus its bit offset (up to 7 bits) must fit in a single 64-bit read.
MAX_WIDTH = 56


@dataclass(frozen=True)
class PackedInts:
    """Bit-packed integers, each stored as a `width`-bit offset from the base value `least`."""

    bits: np.ndarray
    width: int
    least: int

    @classmethod
    def of(cls, values: np.ndarray) -> "PackedInts":
        base = int(values.min(initial=0))
        width = (int(values.max(initial=0)) - base).bit_length()
        value_bytes = (values.astype("<i8") - base).view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(
            value_bytes, axis=1, count=max(width, 1), bitorder="little"
        )[:, :width]
        return cls(np.pad(np.packbits(bits, bitorder="little"), (0, 8)), width, base)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        words = sliding_uint64_view(self.bits)[bit_offsets >> 3].view(np.int64)
        bit_offsets &= 7
        words >>= bit_offsets
        words &= (1 << self.width) - 1
        return words + self.least if self.least else words


class _SelectIndex:
    """Finds the n-th set bit of a bit vector using a position table stored in the smallest dtype that fits."""

    def __init__(self, bits: np.ndarray):
        is_set = np.unpackbits(bits, bitorder="little").view(bool)
        self.positions = np.flatnonzero(is_set).astype(np.min_scalar_type(len(is_set)))

    def __call__(self, ranks: np.ndarray) -> np.ndarray:
        return self.positions.take(ranks).astype(np.int64)


@dataclass(frozen=True)
class EliasFano:
    """Elias-Fano encoding of non-decreasing, non-negative integers, using about `2 + log2(mean gap)` bits per value.

    `low` stores the low bits of each value verbatim, and the remaining bits identify its bucket. `high` encodes the
    bucket sizes in unary: a 0 bit per bucket, followed by a 1 bit per value. Lookups are fastest in ascending order.
    """

    low: PackedInts
    high: PackedInts

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a sorted, non-empty array."""
        low_width = min(
            max((int(values[-1]) // len(values)).bit_length() - 1, 0), MAX_WIDTH
        )
        set_bit_positions = (values >> low_width) + np.arange(1, len(values) + 1)
        # A trailing empty bucket handles searches beyond the last populated bucket.
        high = np.zeros(set_bit_positions[-1] + 3, bool)
        high[set_bit_positions] = True
        # Append a sentinel with all low bits set to force the packed width to `low_width`.
        low = PackedInts.of(np.append(values, -1) & (1 << low_width) - 1)
        return cls(low, PackedInts(np.packbits(high, bitorder="little"), 1, 0))

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones(indices) - indices - 1) << self.low.width | self.low[indices]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        last_bucket = len(self._zeros.positions) - 2
        buckets = np.minimum(targets >> self.low.width, last_bucket)
        low_bits = targets & (1 << self.low.width) - 1
        lower_bound = self._zeros(buckets) - buckets
        bucket_end = self._zeros(buckets + 1) - buckets - 1

        active = np.flatnonzero(lower_bound < bucket_end)
        sizes = (bucket_end - lower_bound)[active]
        while len(active):
            start = lower_bound[active]
            half_sizes = sizes >> 1
            lower_bound[active] = start + (
                self.low[start + half_sizes] < low_bits[active]
            ) * (sizes - half_sizes)
            remaining = np.flatnonzero(half_sizes > 0)
            active = active[remaining]
            sizes = half_sizes[remaining]
        return lower_bound, (lower_bound < bucket_end) & (
            self.low[lower_bound] == low_bits
        )

    @cached_property
    def _ones(self) -> _SelectIndex:
        return _SelectIndex(self.high.bits)

    @cached_property
    def _zeros(self) -> _SelectIndex:
        return _SelectIndex(~self.high.bits)
