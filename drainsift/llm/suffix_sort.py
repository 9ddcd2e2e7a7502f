"""Sort and compare text suffixes by their fixed-length prefixes within a single task.

Every suffix has an *anchor* (a minimizer): the leftmost 16-byte substring of its prefix with the smallest hash.
Suffixes with equal prefixes share an anchor, as do most consecutive suffixes in a text. Consecutive suffixes that share
an anchor form a *run*, which is stored, shuffled and initially sorted as a single string.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from drainsift.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64_view,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)

ANCHOR_BYTES = 16

# A run covers `suffixes` consecutive suffixes from byte offset `start` of a document. `anchor` is relative to `start`.
RUN_DTYPE = np.dtype(
    [
        ("document", "<i8"),
        ("version", "<i4"),
        ("start", "<i4"),
        ("suffixes", "<i2"),
        ("anchor", "<i2"),
    ]
)

_SECOND_MULTIPLIER = 0xD6E8FEB86659FD93
_SUFFIXES_PER_BATCH = 1 << 19


def find_anchor_positions(data: np.ndarray, length: int) -> np.ndarray:
    """Return the anchor position of each suffix of ``data`` that is at least ``length`` bytes long."""
    words = sliding_uint64_view(data) * GOLDEN_GAMMA
    hashes = (words[:-8] ^ words[:-8] >> 29) + words[8:]
    hashes *= _SECOND_MULTIPLIER
    hashes.view("<u4")[::2] = np.arange(len(hashes), dtype=np.uint32)
    window_size = length - ANCHOR_BYTES + 1
    covered = 1
    while step := min(covered, window_size - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes.astype(np.int32)


def gather_slices(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a matrix with one ``width``-byte slice of ``data`` for each offset in ``starts``."""
    return sliding_window_view(data, width)[starts]


def multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort substrings of ``data``, each at least eight bytes, by size and then bytes (Bentley and Sedgewick, 1997).

    Returns the sort order and the offsets of each group of equal strings. Each partition is split three ways around a
    random pivot, and the equal part advances to its next eight bytes. All active partitions are processed in lockstep.
    """
    words = sliding_uint64_view(data).view(">u8")
    rng = np.random.default_rng(0)
    order = np.empty(len(starts), np.int64)
    is_boundary = np.zeros(len(starts) + 1, bool)
    indices, keys = np.arange(len(starts)), sizes.astype(np.uint64)
    # Per active partition: its size, its offset in the output, and the length of its known common prefix.
    counts = np.array([len(starts)])
    output_offsets = np.array([0])
    prefix_lengths = np.array([-8])
    while len(indices):
        partition_starts = lengths_to_offsets(counts)[:-1]
        pivots = np.repeat(
            keys.take(partition_starts + rng.integers(1 << 62) % counts), counts
        )
        parts = [
            np.flatnonzero(mask)
            for mask in (keys < pivots, keys == pivots, keys > pivots)
        ]
        num_less, num_equal, num_greater = (
            np.diff(np.searchsorted(part, partition_starts), append=len(part))
            for part in parts
        )
        permutation = np.concatenate(parts)
        indices, keys = indices.take(permutation), keys.take(permutation)
        counts = np.concatenate([num_less, num_equal, num_greater])
        prefix_lengths = np.concatenate(
            [prefix_lengths, prefix_lengths + 8, prefix_lengths]
        )
        output_offsets = np.concatenate(
            [
                output_offsets,
                output_offsets + num_less,
                output_offsets + num_less + num_equal,
            ]
        )

        equal_slice = slice(len(parts[0]), len(parts[0]) + len(parts[1]))
        depths = np.minimum(
            np.repeat(prefix_lengths[len(num_less) : 2 * len(num_less)], num_equal),
            sizes.take(indices[equal_slice]) - 8,
        )
        keys[equal_slice] = words[starts.take(indices[equal_slice]) + depths]

        non_empty = np.flatnonzero(counts)
        counts = counts.take(non_empty)
        output_offsets = output_offsets.take(non_empty)
        prefix_lengths = prefix_lengths.take(non_empty)
        is_sorted = (counts == 1) | (
            prefix_lengths >= sizes.take(indices.take(lengths_to_offsets(counts)[:-1]))
        )
        if is_sorted.any():
            emit_mask = np.repeat(is_sorted, counts)
            (
                order[concat_ranges(output_offsets[is_sorted], counts[is_sorted])],
                is_boundary[output_offsets[is_sorted]],
            ) = (indices[emit_mask], True)
            indices, keys = indices[~emit_mask], keys[~emit_mask]
            counts = counts[~is_sorted]
            output_offsets = output_offsets[~is_sorted]
            prefix_lengths = prefix_lengths[~is_sorted]
    is_boundary[-1] = True
    return order, np.flatnonzero(is_boundary)


def find_duplicate_suffixes(
    runs: np.ndarray, data: np.ndarray, length: int
) -> Iterator[np.ndarray]:
    """Yield the parts of ``runs`` whose suffixes share a ``length``-byte prefix with a suffix of a lower-id document.

    ``data`` is the runs' concatenated text. Duplicate runs are emitted whole; only the rest are split into suffixes.
    """
    doc_ids = runs["document"].copy()
    sizes = runs["suffixes"].astype(np.int64) + length - 1
    starts = lengths_to_offsets(sizes)[:-1]

    # Matching prefixes extend at least this many bytes to the left or right of their anchor.
    min_context = (length - ANCHOR_BYTES + 1) // 2

    def filter_candidates(indices: np.ndarray) -> np.ndarray:
        is_candidate = np.zeros(len(runs), bool)
        width = ANCHOR_BYTES + min_context
        for offsets in (runs["anchor"][indices] - min_context, runs["anchor"][indices]):
            in_bounds = (offsets >= 0) & (offsets + width <= sizes[indices])
            rows = indices[in_bounds]
            is_candidate[
                rows[
                    _find_cross_document_rows(
                        _prefilter_hashes(
                            data, starts[rows] + offsets[in_bounds], width
                        ),
                        doc_ids[rows],
                    )
                ]
            ] = True
        return np.flatnonzero(is_candidate)

    candidates = filter_candidates(np.arange(len(runs)))
    is_duplicate = _has_earlier_duplicate(
        data, starts[candidates], sizes[candidates], doc_ids[candidates]
    )
    yield runs[candidates[is_duplicate]]

    candidates = filter_candidates(candidates[~is_duplicate])
    counts = runs["suffixes"][candidates]
    run_idx = candidates[segment_ids(counts)]
    positions = concat_ranges(starts[candidates], counts)
    hashes = _prefilter_hashes(data, positions, length)
    num_batches = len(positions) // _SUFFIXES_PER_BATCH + 1
    for batch_idx in range(num_batches):
        selected = np.flatnonzero((hashes >> 32) % num_batches == batch_idx)
        selected = selected[
            _find_cross_document_rows(hashes[selected], doc_ids[run_idx[selected]])
        ]
        selected = selected[
            _has_earlier_duplicate(
                data,
                positions[selected],
                np.full(len(selected), length),
                doc_ids[run_idx[selected]],
            )
        ]
        duplicates = runs[run_idx[selected]]
        duplicates["start"] += positions[selected] - starts[run_idx[selected]]
        duplicates["suffixes"] = 1
        yield duplicates


def _prefilter_hashes(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Compute a cheap hash of each string's start, middle and end, used only to avoid sorting unique strings."""
    words = sliding_uint64_view(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (0, (width - 8) // 3, 2 * (width - 8) // 3, width - 8):
        hashes = (hashes ^ hashes >> 29 ^ words[starts + offset]) * GOLDEN_GAMMA
    return hashes


def _find_cross_document_rows(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the indices of rows whose key occurs in more than one document."""
    order = np.argsort(keys)
    group_offsets = run_offsets(keys.take(order))
    doc_ids = doc_ids.take(order)
    is_shared = np.minimum.reduceat(doc_ids, group_offsets[:-1]) < np.maximum.reduceat(
        doc_ids, group_offsets[:-1]
    )
    return order[np.repeat(is_shared, np.diff(group_offsets))]


def _has_earlier_duplicate(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the strings that have a duplicate in a document with a smaller id."""
    order, group_offsets = multikey_quicksort(data, starts, sizes)
    is_duplicate = np.zeros(len(order), bool)
    doc_ids = doc_ids.take(order)
    is_duplicate[order] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_offsets[:-1]), np.diff(group_offsets)
    )
    return is_duplicate
