"""NumPy helpers for ragged arrays, represented as flat values plus the start offset of each row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each row."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row independently, so rounding error does not carry over between rows."""
    sums = np.zeros(len(offsets) - 1, values[:0].sum().dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(
        values, offsets[nonempty_rows], dtype=sums.dtype
    )
    return sums


def factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as dense zero-based codes, in order of first occurrence."""
    return pc.dictionary_encode(pa.array(keys)).indices.to_numpy().astype(np.int64)


def first_occurrence_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each dense code."""
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair, in place, in a fully path-compressed union-find forest."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class IntMap:
    """A hash table of non-negative integer keys and values, with vectorized lookups and inserts."""

    def __init__(self) -> None:
        self._allocate(10)

    def __len__(self) -> int:
        return self._size

    def get(self, keys: np.ndarray, default: int = -1) -> np.ndarray:
        slots = self._find(keys)
        return np.where(self._keys[slots] < 0, default, self._values[slots])

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. The keys must be distinct and not already in the table."""
        if 2 * (self._size + len(keys)) > len(self._keys):
            occupied = self._keys >= 0
            keys = np.append(self._keys[occupied], keys)
            values = np.append(self._values[occupied], values)
            self._allocate((3 * len(keys)).bit_length())
        self._size += len(keys)
        while len(keys):
            slots = self._find(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def _allocate(self, bits: int) -> None:
        self._bits, self._size = bits, 0
        self._keys, self._values = np.full(1 << bits, -1, np.int64), np.zeros(
            1 << bits, np.int32
        )

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the empty slot where it would be inserted."""
        slots = ((keys.view(np.uint64) * GOLDEN_GAMMA) >> (64 - self._bits)).view(
            np.int64
        )
        slot_keys = self._keys[slots]
        probing = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(probing):
            slots[probing] = next_slots = (slots[probing] + 1) & (len(self._keys) - 1)
            slot_keys = self._keys[next_slots]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys >= 0)]
        return slots
