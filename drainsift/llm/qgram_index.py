"""Find approximate passage matches in texts: filter by the q-gram lemma, then verify by banded alignment.

A passage of ``m`` characters that occurs with ``k`` edits shares at least ``m + 1 - q * (k + 1)`` q-grams with the
text, all on ``k + 1`` neighbouring diagonals (Jokinen and Ukkonen, 1991; Rasmussen, Stoye and Myers, 2006).
"""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np

from drainsift.llm.arrays import (
    VectorizedHashTable,
    sliding_uint64_view,
    lengths_to_offsets,
    segment_ids,
    split_by_size,
    concat_ranges,
    run_offsets,
)
from drainsift.llm.texts import NormalisedTexts

_LONGEST_GRAM = 8
_STRIP = 8
_PLACES_AT_ONCE = 1 << 16
_HITS_AT_ONCE = 1 << 18
_REGIONS_AT_ONCE = 1 << 11


class PassageIndex:
    """A q-gram index over items, where every sliding window of ``passage_chars`` characters is a passage.

    A shorter item forms a single passage, and items below ``min_chars`` are skipped. A match allows ``edit_rate`` edits
    per character, rounded down and capped so that at least one q-gram stays intact. Items and texts are normalised
    before comparison.
    """

    def __init__(
        self, items: Sequence[str], edit_rate: float, passage_chars: int, min_chars: int
    ):
        normalised = NormalisedTexts(items)
        max_q = int(min(_LONGEST_GRAM, 0.8 / edit_rate)) if edit_rate else _LONGEST_GRAM
        # A full-length passage retains at least q of its q-grams, so a single shared word does not pass the filter.
        self._q = q = max(
            min(
                max_q,
                (passage_chars + 1) // (int(passage_chars * edit_rate + 1e-9) + 2),
            ),
            1,
        )
        sizes = np.diff(normalised.offsets) - 1
        indexed = np.flatnonzero(sizes >= max(min_chars, q))
        self._chars = normalised.chars
        self._starts = normalised.offsets[indexed]
        self._sizes = sizes[indexed]
        self._lengths = np.minimum(self._sizes, max(passage_chars, q))
        passage_counts = self._sizes - self._lengths + 1
        self.item = indexed.repeat(passage_counts)
        self.part = concat_ranges(0, passage_counts)
        self._first_passage = lengths_to_offsets(passage_counts)
        self._budgets = np.minimum(
            (self._lengths * edit_rate + 1e-9).astype(np.int64), self._lengths // q - 1
        )
        self._needed = self._lengths + 1 - q * (self._budgets + 1)
        self._reach = int((self._lengths + self._budgets).max(initial=0))
        self._span = _PLACES_AT_ONCE + self._reach
        self._place_bits = self._span.bit_length()
        self._diagonal_bits = (
            int(self._sizes.max(initial=0)) + 2 * self._span + _STRIP
        ).bit_length()

        item = segment_ids(self._sizes - q + 1)
        pos = concat_ranges(0, self._sizes - q + 1)
        grams = self._grams(normalised.chars)[self._starts[item] + pos]
        order = np.argsort(grams)
        runs = run_offsets(grams[order])
        self._table = VectorizedHashTable(grams[order[runs[:-1]]])
        self._first_hit = runs[:-1]
        self._hit_counts = np.diff(runs)
        # Each hit packs its item, diagonal and text position into one sortable integer, precomputed for position 0.
        self._hits = (
            (item << self._diagonal_bits) + self._sizes[item] - pos << self._place_bits
        )[order]

    def search(self, texts: Sequence[str]) -> np.ndarray:
        """Return sorted rows of text index, passage index, minimum edit distance and end of the first best match."""
        if not len(self.item):
            return np.zeros((0, 4), np.int64)
        normalised = NormalisedTexts(texts)
        gap = int(self._budgets.max()) + 1
        # The padding exceeds the edit budget, so no match can span two texts.
        chars = np.insert(normalised.chars, np.repeat(normalised.offsets, gap), 0)
        starts = range(0, len(chars), self._span - self._reach)
        region_batches = (
            batch for start in starts for batch in self._regions(chars, start)
        )
        alignments = [
            np.zeros((3, 0), np.int64),
            *(self._align(chars, *batch) for batch in region_batches),
        ]
        passage, edits, last_pos = np.hstack(alignments)

        text_idx = (
            np.searchsorted(
                lengths_to_offsets(np.diff(normalised.offsets) + gap) + gap,
                last_pos,
                "right",
            )
            - 1
        )
        last_pos = np.minimum(
            last_pos - (text_idx + 1) * gap, normalised.offsets[text_idx + 1] - 2
        )
        matches = np.column_stack(
            [text_idx, passage, edits, normalised.raw_places(text_idx, last_pos) + 1]
        )
        matches = matches[np.lexsort(matches.T[::-1])]
        return matches[run_offsets(matches[:, 0], matches[:, 1])[:-1]]

    def _grams(self, chars: np.ndarray) -> np.ndarray:
        """Return the q-gram at each position, hashed to one byte per character. Collisions only weaken the filter."""
        char_bytes = np.append(
            (chars ^ chars >> 8).astype(np.uint8), np.zeros(_LONGEST_GRAM - 1, np.uint8)
        )
        return sliding_uint64_view(char_bytes) & (1 << 8 * self._q) - 1

    def _regions(
        self, chars: np.ndarray, start: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of candidates for the chunk at ``start``: item, offset, and a strip of possible text starts."""
        gram_ids = self._table.find(self._grams(chars[start : start + self._span]))
        positions = np.flatnonzero(gram_ids >= 0)
        grams = gram_ids.take(positions)
        for low, high in split_by_size(self._hit_counts.take(grams), _HITS_AT_ONCE):
            high = np.searchsorted(positions, positions[high - 1] + self._reach)
            counts = self._hit_counts.take(grams[low:high])
            hits = self._hits.take(
                concat_ranges(self._first_hit.take(grams[low:high]), counts)
            )
            hits += np.repeat(
                positions[low:high] << self._place_bits | positions[low:high], counts
            )
            hits.sort()
            strips, first_offsets, counts = self._windows(hits, self._strips(hits))
            for batch in itertools.starmap(
                slice, split_by_size(counts, _REGIONS_AT_ONCE)
            ):
                item, diagonal = np.divmod(
                    strips[batch].repeat(counts[batch]), 1 << self._diagonal_bits
                )
                offset = concat_ranges(first_offsets[batch], counts[batch])
                yield item, offset, start + diagonal - self._sizes[item] + offset

    def _strips(self, hits: np.ndarray) -> np.ndarray:
        """Return the strips of diagonals containing the start of a band with enough hits across its whole item."""
        diagonals = hits >> self._place_bits
        lookahead = diagonals[self._needed.min() - 1 :]
        candidates = np.flatnonzero(
            lookahead - diagonals[: len(lookahead)] <= self._budgets.max()
        )
        item = diagonals[candidates] >> self._diagonal_bits
        last_hit = candidates + self._needed[item] - 1
        has_enough_hits = (last_hit < len(hits)) & (
            diagonals.take(last_hit, mode="clip") - diagonals[candidates]
            <= self._budgets[item]
        )
        return np.unique(diagonals[candidates[has_enough_hits]] // _STRIP * _STRIP)

    def _windows(self, hits: np.ndarray, strips: np.ndarray) -> np.ndarray:
        """Slide a passage-length window along each strip's bands and find the runs of offsets with enough hits.

        Returns the strip, the first offset and the number of offsets of each run, as three rows.
        """
        low, high = np.searchsorted(
            hits,
            np.stack([strips, strips + _STRIP + self._budgets.max()])
            << self._place_bits,
        )
        diagonal, pos = np.divmod(
            hits.take(concat_ranges(low, high - low)), 1 << self._place_bits
        )
        item, diagonal = np.divmod(diagonal, 1 << self._diagonal_bits)
        keys = np.unique(
            segment_ids(high - low) << 32 | pos - diagonal + self._sizes[item]
        )
        strip = strips[keys >> 32]
        pos = keys & (1 << 32) - 1
        item = strip >> self._diagonal_bits
        last_hit = np.arange(len(keys)) + self._needed[item] - 1
        slack = (
            self._lengths[item] - self._q - (keys.take(last_hit, mode="clip") - keys)
        )
        # Assign each offset to the first hit in its passage to avoid duplicates.
        first_offset = np.maximum(
            pos - np.minimum(slack, np.diff(keys, prepend=-1) - 1), 0
        )
        counts = (
            np.minimum(pos, self._sizes[item] - self._lengths[item]) - first_offset + 1
        )
        return np.stack([strip, first_offset, counts])[
            :, (last_hit < len(keys)) & (counts > 0)
        ]

    def _align(
        self,
        chars: np.ndarray,
        item: np.ndarray,
        offset: np.ndarray,
        text_start: np.ndarray,
    ) -> np.ndarray:
        """Run banded alignment on all regions at once, row by row, pruning those that exceed their edit budget.

        Returns the passage, the edit distance and the last position of each region's best match, as three rows.
        """
        passage = self._first_passage[item] + offset
        margin = int(self._budgets.max())
        band_start = text_start - margin
        band = np.arange(_STRIP + 2 * margin, dtype=np.int32)
        text = chars.take(
            band_start[:, None] + np.arange(self._reach + len(band)), mode="clip"
        )
        pattern = self._chars.take(
            (self._starts[item] + offset)[:, None] + np.arange(self._reach), mode="clip"
        )
        costs = np.zeros((len(item), len(band)), np.int32)
        matches = [np.zeros((3, 0), np.int64)]
        row = 0
        active = np.arange(len(item))
        lengths = self._lengths[item]
        budgets = self._budgets[item]
        while len(active):
            next_costs = costs + (
                text[active, row : row + len(band)] != pattern[active, row, None]
            )
            np.minimum(next_costs[:, :-1], costs[:, 1:] + 1, out=next_costs[:, :-1])
            costs = np.minimum.accumulate(next_costs - band, axis=1) + band
            row += 1
            min_costs = costs.min(axis=1)
            is_active = (min_costs <= budgets) & (lengths > row)
            if not is_active.all():
                is_match = (min_costs <= budgets) & ~is_active
                last_pos = (
                    band_start[active[is_match]]
                    + costs[is_match].argmin(axis=1)
                    + row
                    - 1
                )
                matches.append(
                    np.stack([passage[active[is_match]], min_costs[is_match], last_pos])
                )
                active = active[is_active]
                lengths = lengths[is_active]
                budgets = budgets[is_active]
                costs = costs[is_active]
        return np.hstack(matches)
