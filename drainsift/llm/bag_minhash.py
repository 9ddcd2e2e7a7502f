"""Bags of word shingles and their BagMinHash signatures.

Follows Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018).
"""

from typing import NamedTuple

import numpy as np

from drainsift.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from drainsift.llm.texts import NormalisedTexts

_POINTS_PER_BATCH = 1 << 14


class Bags(NamedTuple):
    """A batch of multisets. Bag ``i`` holds the sorted ``elements[offsets[i]:offsets[i + 1]]``, with counts in ``weights``."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_shingles(cls, texts: NormalisedTexts, width: int) -> "Bags":
        """Build a bag of hashed ``width``-word shingles per text. A shorter text has one shingle, or none if it has no words."""
        word_counts = np.diff(texts.first_words)
        shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        starts = concat_ranges(texts.first_words[:-1], shingle_counts)
        offsets = lengths_to_offsets(shingle_counts)
        ends = starts + np.repeat(np.minimum(word_counts, width), shingle_counts)
        hashes = texts.hashes(
            texts.word_offsets.take(starts), texts.word_offsets.take(ends)
        )
        for shingles in np.split(hashes, offsets[1:-1]):
            shingles.sort()
        runs = run_offsets(hashes, segment_ids(shingle_counts))
        return cls(hashes[runs[:-1]], np.diff(runs), np.searchsorted(runs, offsets))

    def similarities(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the weighted Jaccard similarity of bag ``query`` to each candidate: sum(min weight) / sum(max weight).

        None of the bags may be empty.
        """
        query_slice = slice(self.offsets[query], self.offsets[query + 1])
        sizes = self.offsets[candidates + 1] - self.offsets[candidates]
        element_idx = concat_ranges(self.offsets[candidates], sizes)
        starts = lengths_to_offsets(sizes)[:-1]
        elements = self.elements.take(element_idx)
        weights = self.weights.take(element_idx)
        positions = np.searchsorted(self.elements[query_slice][:-1], elements)
        min_weights = np.minimum(weights, self.weights[query_slice].take(positions)) * (
            self.elements[query_slice].take(positions) == elements
        )
        intersection = np.add.reduceat(min_weights, starts)
        return intersection / (
            self.weights[query_slice].sum()
            + np.add.reduceat(weights, starts)
            - intersection
        )


def compute_signatures(bags: Bags, size: int, seed: int = 0) -> np.ndarray:
    """Compute a signature of ``size`` components per bag. Each collides with probability equal to the weighted Jaccard similarity.

    Each integer level of an element's weight has a Poisson process of rate 1, seeded by the element. Its points are
    assigned to random components, and a component's value is its earliest arrival time. Levels are grouped into the
    ranges (0, 1], (1, 2], (2, 4] and so on, with one process per range whose points are assigned a random level, so
    the cost is logarithmic in the weight. A process stops once it exceeds the maximum of its bag's signature.
    """
    depths = np.frexp(bags.weights - 1)[1] + 1
    element_idx = segment_ids(depths)
    depth = concat_ranges(0, depths)
    bag_idx = segment_ids(np.diff(bags.offsets)).take(element_idx)
    levels = (1 << depth) + 1 >> 1
    accept_prob = (bags.weights.take(element_idx) - (1 << depth >> 1)) / levels
    state = mix64(
        mix64(bags.elements + np.uint64(seed % (1 << 64))).take(element_idx)
        + depth.view(np.uint64)
    )
    time = np.zeros(len(state))

    signatures = np.full((len(bags.offsets) - 1, size), np.inf)
    while len(state):
        steps = np.arange(
            1, min(max(_POINTS_PER_BATCH // len(state), 1), size) + 1, dtype=np.uint64
        )
        states = state + steps[:, None] * GOLDEN_GAMMA
        draws = mix64(states)
        times = np.log(((draws >> 11) + 1).view(np.int64) * 2.0**-53) / -levels
        times[0] += time
        times = np.cumsum(times, axis=0) if len(steps) > 1 else times
        draws = mix64(draws)
        component = ((draws >> 32) * size >> 32).view(np.int64)
        accepted = (draws & (1 << 32) - 1).view(np.int64) * 2.0**-32 < accept_prob
        np.minimum.at(
            signatures.reshape(-1),
            (bag_idx * size + component).ravel(),
            np.where(accepted, times, np.inf).ravel(),
        )
        active = np.flatnonzero(times[-1] < signatures.max(axis=1).take(bag_idx))
        state = states[-1].take(active)
        time = times[-1].take(active)
        bag_idx = bag_idx.take(active)
        levels = levels.take(active)
        accept_prob = accept_prob.take(active)
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and hash each band together with its index."""
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for component in (
        signatures.view(np.uint64)
        .reshape(len(signatures), n_bands, -1)
        .transpose(2, 0, 1)
    ):
        keys = mix64(keys + component)
    return keys.view(np.int64)
