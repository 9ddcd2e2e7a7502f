"""SimHash text fingerprints and Hamming distance search based on the pigeonhole principle.

Follows Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainsift.llm.arrays import (
    mix64,
    split_by_size,
    concat_ranges,
    run_offsets,
    union_sets,
)
from drainsift.llm.frames import materialize
from drainsift.llm.linking import rebatch_by_key
from drainsift.llm.texts import SPACE, NormalisedTexts
from drainsift.operators.lookup import broadcast_if_small

BUCKET_ROWS = 1 << 21

_FIRST_IDEOGRAPH = 0x2E80
_SHORT_WORD_CHARS = 3
_GRAM_CHARS = 3
_FEATURE_HASH_BITS = 40
_FEATURES_PER_BATCH = 1 << 11
# Masks that map 64 random bits to two signed floats, of magnitude 2 up to 2**17 for short words and 2**33 for others.
_SCALES = np.array([0x87FFFFFF87FFFFFF, 0x8FFFFFFF8FFFFFFF], np.uint64)
_LEAST_SCALE = 0x4000000040000000
_HYPERPLANES = mix64(np.arange(1, 33, dtype=np.uint64)) | 1
_TABLE_SHIFT = 48
_SUB_BUCKET_ROWS = 64
_DENSE_BUCKET_THRESHOLD = 128
_MEMBER_DTYPE = np.dtype([("node", "<i8"), ("simhash", "<i8"), ("length", "<i4")])


def fingerprints(texts: NormalisedTexts) -> np.ndarray:
    """Compute each text's 64-bit SimHash. Each bit is the sign of a sum of random weights over its distinct words.

    The weights are heavy-tailed rather than 1 or -1 (see Li, Samorodnitsky and Hopcroft, "Sign Cauchy Projections",
    2013), so changing a few words flips far fewer bits. Short non-numeric words are down-weighted because they would
    make all texts in a language look similar. Each ideograph is treated as a separate word.
    """
    word_bounds = np.append(
        0,
        np.flatnonzero((texts.chars == SPACE) | (texts.chars >= _FIRST_IDEOGRAPH)) + 1,
    )
    first_chars = texts.chars.take(word_bounds[:-1])
    is_high_weight = (
        (np.diff(word_bounds) > _SHORT_WORD_CHARS + 1)
        | (first_chars <= ord("9"))
        | (first_chars >= _FIRST_IDEOGRAPH)
    )
    word_counts = np.diff(np.searchsorted(word_bounds, texts.offsets))
    return _compute_simhash_bits(
        texts.hashes(word_bounds[:-1], word_bounds[1:]), is_high_weight, word_counts
    )


def trigram_fingerprints(texts: NormalisedTexts, max_length: int) -> pa.Array:
    """Compute each text's character-trigram SimHash, or null for texts longer than ``max_length`` characters.

    Changing one digit affects a large fraction of a short text's words, but only three of its trigrams. Long texts
    share too many trigrams to be distinguished this way.
    """
    lengths = np.maximum(np.diff(texts.offsets) - 1, 0)
    counts = np.where(lengths <= max_length, lengths, 0)
    starts = concat_ranges(texts.offsets[:-1], counts)
    hashes = texts.hashes(
        starts, np.minimum(starts + _GRAM_CHARS, np.repeat(texts.offsets[1:], counts))
    )
    return pa.array(
        _compute_simhash_bits(hashes, np.ones(len(hashes), bool), counts),
        mask=lengths > max_length,
    )


def _compute_simhash_bits(
    hashes: np.ndarray, is_high_weight: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Sum the weights of each text's distinct feature hashes and pack the signs into a fingerprint.

    ``counts`` is the number of hashes per text.
    """
    text_prefixes = np.arange(len(counts) + 1, dtype=np.uint64) << _FEATURE_HASH_BITS
    keys = np.sort(
        np.repeat(text_prefixes[:-1], counts)
        | hashes >> 65 - _FEATURE_HASH_BITS << 1
        | is_high_weight
    )
    keys = keys.take(run_offsets(keys)[:-1])
    features = mix64(keys & (1 << _FEATURE_HASH_BITS) - 1)
    scales = _SCALES.take(keys.view(np.int64) & 1)
    offsets = np.searchsorted(keys, text_prefixes)

    # Sum each hyperplane's two floats as one complex number, so every loop runs along the feature axis.
    sums = np.zeros((len(counts), len(_HYPERPLANES)), np.complex64)
    non_empty = np.flatnonzero(np.diff(offsets))
    for start, end in split_by_size(np.diff(offsets)[non_empty], _FEATURES_PER_BATCH):
        text_indices = non_empty[start:end]
        span = slice(offsets[text_indices[0]], offsets[text_indices[-1] + 1])
        weights = _HYPERPLANES[:, None] * features[span]
        weights &= scales[span]
        weights |= _LEAST_SCALE
        sums[text_indices] = np.add.reduceat(
            weights.view(np.complex64), offsets[text_indices] - span.start, axis=1
        ).T
    return np.packbits(sums.view(np.float32) > 0, axis=1).view(np.int64).ravel()


def block_masks(bits: list[int], distance: int, target_buckets: float) -> list[int]:
    """Build masks over ``bits`` so that any two values within Hamming ``distance`` match under at least one mask.

    Bits are assigned round-robin to blocks. At most ``distance`` blocks can differ, so each mask omits one combination
    of that many blocks. Uses the fewest blocks that give each mask about ``target_buckets`` distinct values.
    """
    n_blocks = distance + 1
    while (
        2 ** (len(bits) * (n_blocks - distance) / n_blocks) < target_buckets
        and n_blocks < 2 * distance
    ):
        n_blocks += 1
    masks = [
        sum(1 << bit for bit in bits[block::n_blocks]) for block in range(n_blocks)
    ]
    return [
        sum(combination)
        for combination in itertools.combinations(masks, n_blocks - distance)
    ]


def find_hamming_groups(
    simhash_df: DataFrame,
    distance: int,
    length_ratio: float,
    max_bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return small candidate groups (``group``, ``node``, ``length``) such that any two matching nodes share a group.

    Nodes match if their ``simhash`` values differ in at most ``distance`` bits and the smaller ``length`` is at least
    ``length_ratio`` of the larger. Nodes are bucketed by equal blocks, then the pigeonhole principle is applied again
    to the remaining bits within each bucket. A bucket with more than ``max_bucket_rows`` rows is emitted directly as a
    group instead of being shuffled to one task.

    ``simhash_df`` should be materialised. A node with several fingerprints has one row per fingerprint.
    """
    masks = block_masks(
        list(range(64)), distance, 8 * simhash_df.count() / max_bucket_rows
    )
    bucket_exprs = [
        f"{table_id << _TABLE_SHIFT}L | shiftrightunsigned(xxhash64(simhash & {signed_mask}L), {64 - _TABLE_SHIFT})"
        for table_id, signed_mask in enumerate(
            np.array(masks, np.uint64).view(np.int64)
        )
    ]
    exploded_df = simhash_df.selectExpr(
        f"stack({len(bucket_exprs)}, {', '.join(bucket_exprs)}) AS bucket",
        "node",
        "length",
    )
    oversized_buckets_df = materialize(
        exploded_df.groupBy("bucket")
        .count()
        .filter(F.col("count") > max_bucket_rows)
        .drop("count"),
        "buckets",
    )
    bucketed_df = simhash_df.selectExpr(
        f"array({', '.join(bucket_exprs)}) AS buckets", *_MEMBER_DTYPE.names
    )
    packed_df = bucketed_df.mapInArrow(_pack_buckets, "bucket long, members binary")
    oversized_groups_df = None
    if not oversized_buckets_df.isEmpty():
        oversized_buckets_df = broadcast_if_small(oversized_buckets_df)
        oversized_groups_df = exploded_df.join(
            oversized_buckets_df, "bucket", "left_semi"
        ).selectExpr("~bucket", "node", "length")
        packed_df = packed_df.join(oversized_buckets_df, "bucket", "left_anti")
    search_fn = functools.partial(_search_buckets, masks, distance, length_ratio)
    sorted_df = packed_df.repartition("bucket").sortWithinPartitions("bucket")
    groups_df = sorted_df.mapInArrow(search_fn, "group long, node long, length int")
    return (
        groups_df
        if oversized_groups_df is None
        else groups_df.union(oversized_groups_df)
    ).distinct()


def _pack_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch's members into one binary value per bucket, as shuffle cost depends more on rows than bytes."""
    for batch in filter(len, batches):
        members = np.empty(len(batch), _MEMBER_DTYPE)
        buckets = batch["buckets"].flatten().to_numpy()
        for name in _MEMBER_DTYPE.names:
            members[name] = batch[name].to_numpy()
        order = np.argsort(buckets)
        bucket_bounds = run_offsets(buckets.take(order))
        offsets = (bucket_bounds * _MEMBER_DTYPE.itemsize).astype(np.int32)
        data = members.take(order // (len(buckets) // len(batch)))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.view(np.uint8))]
        packed = pa.Array.from_buffers(pa.binary(), len(bucket_bounds) - 1, buffers)
        yield pa.record_batch(
            {"bucket": buckets[order[bucket_bounds[:-1]]], "members": packed}
        )


def _search_buckets(
    masks: list[int],
    distance: int,
    length_ratio: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket"):
        for start, end in itertools.pairwise(
            run_offsets(batch["bucket"].to_numpy() >> _TABLE_SHIFT)
        ):
            blobs = batch["members"][start:end].to_numpy()
            members = np.frombuffer(b"".join(blobs), _MEMBER_DTYPE)
            buckets = (
                batch["bucket"][start:end]
                .to_numpy()
                .repeat([len(blob) // _MEMBER_DTYPE.itemsize for blob in blobs])
            )
            order = np.argsort(members["length"])
            nodes, simhashes, lengths = (
                members[name].take(order) for name in _MEMBER_DTYPE.names
            )
            window_ends = np.searchsorted(
                lengths, np.ceil(lengths / length_ratio), "right"
            )
            simhashes, mask, roots = (
                simhashes.view(np.uint64),
                masks[buckets[0] >> _TABLE_SHIFT],
                np.arange(len(members)),
            )
            remaining_bits = [bit for bit in range(64) if not mask >> bit & 1]
            for sub_mask in block_masks(
                remaining_bits,
                distance,
                np.diff(run_offsets(buckets)).max() / _SUB_BUCKET_ROWS,
            ):
                for pairs in _find_hamming_pairs(
                    simhashes, window_ends, mask | sub_mask, distance
                ):
                    roots = union_sets(roots, *pairs)
            grouped_rows = np.flatnonzero(np.bincount(roots)[roots] > 1)
            min_nodes = nodes.copy()
            np.minimum.at(min_nodes, roots[grouped_rows], nodes[grouped_rows])
            yield pa.record_batch(
                {"group": min_nodes[roots], "node": nodes, "length": lengths}
            ).take(grouped_rows)


def _find_hamming_pairs(
    simhashes: np.ndarray, window_ends: np.ndarray, mask: int, distance: int
) -> Iterator[np.ndarray]:
    """Yield index pairs that connect all matching rows whose fingerprints are equal under ``mask``.

    Consecutive rows in dense buckets are linked without checking their Hamming distance. Rows must be sorted by
    length, and ``window_ends`` holds, for each row, the index of the first row that is too long to match it.
    """
    indices = np.arange(len(simhashes))
    keys = np.sort((mix64(simhashes & mask) << 32).view(np.int64) | indices)
    order = keys & (1 << 32) - 1
    simhashes = simhashes.take(order)
    key_limits = keys - order + window_ends.take(order)
    keys, pairs, active_rows, step = (
        np.append(keys, np.iinfo(np.int64).max),
        [np.empty((2, 0), np.int64)],
        indices,
        1,
    )
    if len(
        dense_rows := np.flatnonzero(
            keys[_DENSE_BUCKET_THRESHOLD + 1 :] < key_limits[:-_DENSE_BUCKET_THRESHOLD]
        )
    ):
        last_candidates = np.zeros_like(indices)
        last_candidates[dense_rows] = np.searchsorted(keys, key_limits[dense_rows]) - 1
        linked_rows = np.flatnonzero(np.maximum.accumulate(last_candidates) > indices)
        pairs, active_rows = [np.stack([linked_rows, linked_rows + 1])], np.delete(
            indices, dense_rows
        )
    while len(
        active_rows := active_rows.compress(
            keys.take(active_rows + step) < key_limits.take(active_rows)
        )
    ):
        matches = active_rows[
            np.bitwise_count(
                simhashes.take(active_rows) ^ simhashes.take(active_rows + step)
            )
            <= distance
        ]
        if len(matches):
            if sum(chunk.shape[1] for chunk in pairs) > len(keys):
                yield order[np.hstack(pairs)]
                pairs = []
            pairs.append(np.stack([matches, matches + step]))
        step += 1
    yield order[np.hstack(pairs)]
