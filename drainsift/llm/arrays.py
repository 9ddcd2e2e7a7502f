"""NumPy building blocks for the work inside tasks."""

import itertools
from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_UINT64_MASK = (1 << 64) - 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one, so that each bit depends on all others."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def mix64_scalar(value: int) -> int:
    """:func:`mix` for a single integer, taken modulo 2**64."""
    value &= _UINT64_MASK
    value = (value ^ value >> 30) * _MULTIPLIERS[0] & _UINT64_MASK
    value = (value ^ value >> 27) * _MULTIPLIERS[1] & _UINT64_MASK
    return value ^ value >> 31


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, followed by the total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, ..., start + length - 1`` of all ranges, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For pieces of these lengths laid end to end, the number of the piece at each place."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where each run of rows that are equal in all ``keys`` starts, followed by the number of rows."""
    fresh = np.ones(len(keys[0]) + 1, bool)
    fresh[1:-1] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        fresh[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(fresh)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut a sequence into ranges whose sizes, without that of their last item, add up to less than ``limit``."""
    return itertools.pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view of the eight bytes from each place of a byte array on, as little-endian numbers."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair of nodes. ``roots`` and the result name the smallest node of every node's set."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(jumped := roots[roots], roots):
            roots = jumped
    return roots


class VectorizedHashTable:
    """A hash table of distinct unsigned 64-bit keys that looks up whole arrays at once."""

    def __init__(self, keys: np.ndarray):
        self._bits = (4 * len(keys) + 1).bit_length()
        self._keys = np.append(keys, np.uint64(0))
        self._slots = np.full(1 << self._bits, -1, np.int32)
        waiting = np.arange(len(keys))
        slot = self._home(keys)
        while len(waiting):
            free = self._slots[slot] < 0
            self._slots[slot[free]] = waiting[free]
            lost = self._slots[slot] != waiting
            waiting = waiting[lost]
            slot = (slot[lost] + 1) % len(self._slots)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key among those the table was built from, or -1."""
        home = self._home(keys)
        found = self._slots.take(home).astype(np.int64)
        waiting = np.flatnonzero((found >= 0) & (self._keys.take(found) != keys))
        step = 0
        while len(waiting):
            step += 1
            found[waiting] = here = self._slots.take(home[waiting] + step, mode="wrap")
            waiting = waiting[(here >= 0) & (self._keys.take(here) != keys[waiting])]
        return found

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys * GOLDEN_GAMMA >> 64 - self._bits).view(np.int64)
