"""Check whether strings are within a Levenshtein distance (single-character insertions, deletions, substitutions)."""

import math
from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from drainsift.llm.arrays import lengths_to_offsets
from drainsift.llm.texts import to_code_points

# Up to this length, `pairs_within_edit_distance`, which is O(length * budget), is cheap even for near-duplicates.
BANDED_CHARS = 4096

_PROBE = 16
_DIRECT = 48
_LONG = 256
_FEW = 8
_BAND_BITS_AT_ONCE = 1 << 15
_STEPS = 32
# Each pair's count of zero-cost steps must fit in nine bits.
_MOST_STEPS = 128
_TRIMS_AT_ONCE = 1 << 12


def within_edit_distance(
    one: str, others: Sequence[str], budgets: np.ndarray
) -> np.ndarray:
    """Check whether each Levenshtein distance is within its budget. Near-duplicates take about linear time at any length."""
    within_budget = (
        np.array([abs(len(one) - len(other)) for other in others]) <= budgets
    )
    candidates = np.flatnonzero(within_budget).tolist()
    if len(one) > _LONG or len(candidates) < _FEW:
        candidates = [
            i for i in candidates if _distance_upper_bound(one, others[i]) > budgets[i]
        ]
    if len(candidates) == 1:
        left, right = _strip_common_affixes(one, others[candidates[0]])
        chars = to_code_points(left + right)
        chars = chars.astype(np.min_scalar_type(chars.max(initial=0)))
        starts = np.array([[0], [len(left)]])
        lengths = np.array([[len(left)], [len(right)]])
        within_budget[candidates] = pairs_within_edit_distance(
            chars, starts, lengths, budgets[candidates]
        )
    elif candidates:
        within_budget[candidates] = (
            levenshtein(one, [others[i] for i in candidates]) <= budgets[candidates]
        )
    return within_budget


def levenshtein(one: str, others: Sequence[str]) -> np.ndarray:
    """Compute the exact distance from ``one`` to each of ``others`` with Myers' bit-parallel algorithm (1999).

    All ``others`` are packed into one big integer, each followed by a guard bit that stops carries.
    """
    codes = to_code_points(" ".join([*others, ""]))
    offsets = lengths_to_offsets([len(other) + 1 for other in others])
    is_text = np.ones(len(codes), bool)
    is_text[offsets[1:] - 1] = False

    def pack_bits(bits: np.ndarray) -> int:
        return int.from_bytes(np.packbits(bits, bitorder="little"), "little")

    def count_bits_per_string(bits: int) -> np.ndarray:
        data = np.frombuffer(bits.to_bytes(len(codes) // 8 + 1, "little"), np.uint8)
        return np.add.reduceat(
            np.unpackbits(data, bitorder="little"), offsets[:-1], dtype=np.int64
        )

    text_mask = pack_bits(is_text)
    start_mask = pack_bits(np.roll(~is_text, 1))
    match_masks = {
        character: pack_bits(codes == ord(character)) & text_mask
        for character in set(one)
    }
    vert_pos, vert_neg = text_mask, 0
    for character in one:
        matches = match_masks[character] | vert_neg
        diag_zero = ((matches & vert_pos) + vert_pos ^ vert_pos) | matches
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | start_mask
        vert_pos = ((vert_pos & diag_zero) << 1 | ~(diag_zero | horiz_pos)) & text_mask
        vert_neg = horiz_pos & diag_zero & text_mask
    return len(one) + count_bits_per_string(vert_pos) - count_bits_per_string(vert_neg)


def pairs_within_edit_distance(
    chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray, budgets: np.ndarray
) -> np.ndarray:
    """Check whether each pair of substrings of ``chars`` is within its edit budget.

    ``starts`` and ``lengths`` have two rows and one column per pair. Only the diagonals reachable within the budget are
    computed (Hyyrö, 2003), and a pair exits early once it exceeds its budget, which unrelated texts do quickly.
    The common prefix and suffix of near-duplicates are skipped.
    """
    starts, lengths = (
        np.where(lengths[0] > lengths[1], values[::-1], values)
        for values in (starts, lengths)
    )
    budgets = budgets.astype(np.int64)
    within_budget = lengths[1] - lengths[0] <= budgets
    pairs = np.flatnonzero(within_budget)
    for batch in np.array_split(pairs, len(pairs) // _TRIMS_AT_ONCE + 1):
        prefix_lengths = _match_lengths(chars, starts[:, batch], lengths[0, batch], 1)
        starts[:, batch] += prefix_lengths
        lengths[:, batch] -= prefix_lengths
        lengths[:, batch] -= _match_lengths(
            chars, starts[:, batch] + lengths[:, batch] - 1, lengths[0, batch], -1
        )
    needs_check = within_budget & (lengths[1] > budgets)
    pairs = np.flatnonzero(needs_check)[np.argsort(-budgets[needs_check])]
    while len(pairs):
        width = max(8 * math.ceil((budgets[pairs[0]] + 2) / 8), 16)
        batch, pairs = np.split(pairs, [_BAND_BITS_AT_ONCE // width + 1])
        within_budget[batch] = _within_banded_distance(
            chars, starts[:, batch], lengths[:, batch], budgets[batch], width
        )
    return within_budget


def _match_lengths(
    chars: np.ndarray, starts: np.ndarray, limits: np.ndarray, direction: int
) -> np.ndarray:
    """Count each pair's consecutive matching characters from ``starts`` in the given ``direction``, up to its limit."""
    lengths = np.zeros_like(limits)
    pending = np.flatnonzero(limits)
    while len(pending):
        positions = (starts[:, pending] + direction * lengths[pending])[
            :, :, None
        ] + direction * np.arange(_STEPS)
        equal = np.equal(*chars.take(positions, mode="clip"))
        all_equal = equal.all(axis=1)
        lengths[pending] += np.where(all_equal, _STEPS, equal.argmin(axis=1))
        pending = pending[all_equal & (lengths[pending] < limits[pending])]
    return np.minimum(lengths, limits)


def _within_banded_distance(
    chars: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    budgets: np.ndarray,
    width: int,
) -> np.ndarray:
    """Run the banded edit distance check on all pairs at once, iterating over the second (longer) text of each.

    Each pair uses ``width`` bits of a big integer: one per diagonal, plus a guard bit that stops carries. Its target
    diagonal is the one on which both texts end. Every step with a non-zero delta on that diagonal costs one edit.
    """

    def read_window(side: int, positions: np.ndarray) -> np.ndarray:
        # Both texts are right-padded with zeros, and whatever precedes the shorter one is treated as a common prefix.
        return chars.take(starts[side, pending, None] + positions, mode="clip") * (
            positions < lengths[side, pending, None]
        )

    def split_by_pair(bits: int) -> np.ndarray:
        return np.frombuffer(
            bits.to_bytes(len(pending) * width // 8, "little"), np.uint8
        ).reshape(len(pending), -1)

    slack = budgets - (lengths[1] - lengths[0])
    diagonals = np.arange(width)
    target_diags = slack[:, None] // 2
    main_diags = target_diags + (lengths[1] - lengths[0])[:, None]
    masks = [
        diagonals == target_diags,
        (diagonals >= main_diags) & (diagonals < width - 1),
        diagonals < main_diags,
    ]
    state, pending, offset = (
        np.packbits(masks, axis=2, bitorder="little"),
        np.arange(len(budgets)),
        0,
    )
    while len(pending):
        # Pairs that have stayed within budget this long are likely to continue, so check for early exit less often.
        steps = min(max(offset // 2, _STEPS), _MOST_STEPS)
        shorter = sliding_window_view(
            read_window(0, offset - main_diags[pending] + np.arange(steps + width - 1)),
            width,
            axis=1,
        )
        equal = np.equal(
            shorter.swapaxes(0, 1),
            read_window(1, offset + np.arange(steps)).T[:, :, None],
            order="C",
        )
        target_mask, vert_pos, vert_neg = (
            int.from_bytes(part.tobytes(), "little") for part in state
        )
        band_mask = int.from_bytes(
            ((1 << width - 1) - 1).to_bytes(width // 8, "little") * len(pending),
            "little",
        )
        zero_cost_steps = 0
        for match_mask in np.packbits(
            equal.reshape(steps, -1), axis=1, bitorder="little"
        ):
            matches = int.from_bytes(match_mask.tobytes(), "little") | vert_neg
            diag_zero = (
                ((matches & vert_pos) + vert_pos ^ vert_pos) | matches
            ) & band_mask
            horiz_pos = vert_neg | (band_mask ^ (diag_zero | vert_pos))
            diag_shifted = diag_zero >> 1 & band_mask
            vert_pos = (vert_pos & diag_zero) | (band_mask ^ (diag_shifted | horiz_pos))
            vert_neg = diag_shifted & horiz_pos
            zero_cost_steps += diag_zero & target_mask
        counters = np.take_along_axis(
            split_by_pair(zero_cost_steps), target_diags[pending] // 8 + [0, 1], axis=1
        ).view("<u2")
        slack[pending] -= steps - (counters >> target_diags[pending] % 8).ravel()
        offset += steps
        undecided = (slack[pending] >= 0) & (lengths[1, pending] > offset)
        state, pending = (
            np.stack([state[0], split_by_pair(vert_pos), split_by_pair(vert_neg)])[
                :, undecided
            ],
            pending[undecided],
        )
    return slack >= 0


def _strip_common_affixes(one: str, other: str) -> tuple[str, str]:
    """Return both strings without their common prefix and suffix."""
    min_len = min(len(one), len(other))
    prefix_len = _common_affix_length(one[:min_len], other[:min_len], "big")
    remaining = min_len - prefix_len
    suffix_len = _common_affix_length(
        one[len(one) - remaining :], other[len(other) - remaining :], "little"
    )
    return (
        one[prefix_len : len(one) - suffix_len],
        other[prefix_len : len(other) - suffix_len],
    )


def _common_affix_length(left: str, right: str, order: str) -> int:
    """Return the length of the common prefix (``big``) or suffix (``little``) of two equal-length strings."""
    diff_bits = int.from_bytes(left.encode("utf-32-le"), order) ^ int.from_bytes(
        right.encode("utf-32-le"), order
    )
    return len(left) - (diff_bits.bit_length() + 31) // 32


def _distance_upper_bound(one: str, other: str) -> int:
    """Return the cost of one alignment, found by repeatedly splitting both strings at common substrings near the middle."""
    total, stack = 0, [(one, other)]
    while stack:
        one, other = _strip_common_affixes(*stack.pop())
        if anchor := min(len(one), len(other)) > _DIRECT and _find_common_substring(
            one, other
        ):
            stack += [
                (one[: anchor[0]], other[: anchor[1]]),
                (one[anchor[0] :], other[anchor[1] :]),
            ]
        else:
            total += max(len(one), len(other))
    return total


def _find_common_substring(one: str, other: str) -> tuple[int, int] | None:
    for start in range(len(one) // 2, len(one) - _PROBE, _PROBE // 2)[:32]:
        probe, expected = one[start : start + _PROBE], start * len(other) // len(one)
        if matches := [
            pos
            for pos in (
                other.find(probe, expected),
                other.rfind(probe, 0, expected + _PROBE),
            )
            if pos >= 0
        ]:
            return start, min(matches, key=lambda pos: abs(pos - expected))
    return None
