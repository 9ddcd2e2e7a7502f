"""Generate edit-similarity candidates for texts of any length using MinHash LSH over character n-grams.

Scattered typos change most words of a text, and therefore its SimHash, but leave many of its n-grams intact. Texts that
share a MinHash value go to the same bucket, where pairs that share two more are compared on their full sketches.

With millions of texts, many sketches match by chance, and these false positives would chain unrelated texts into huge
groups. Each text therefore also has an *outline*, a lossy encoding with a few bits per character. The edit distance of
two outlines is a lower bound on that of their texts, so a bucket can prune false positives without reading the texts
or losing true matches.

Each text belongs to about twenty buckets, and Spark's per-row overhead outweighs its per-byte cost. Sketches are
therefore stored in *blocks* and shuffled in *packed rows*, whose binary columns concatenate the values of many texts.
"""

import bisect
import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from drainsift.llm.arrays import (
    sliding_uint64_view,
    mix64,
    lengths_to_offsets,
    segment_ids,
    split_by_size,
    concat_ranges,
    run_offsets,
    union_sets,
)
from drainsift.llm.edit_distance import BANDED_CHARS, pairs_within_edit_distance
from drainsift.llm.frames import materialize
from drainsift.llm.linking import rebatch_by_key
from drainsift.llm.texts import NormalisedTexts, chunk_batches, to_string_list
from drainsift.session import get_parallelism

# N-gram size by the length of the shorter text in a pair. Unrelated long texts share too many short n-grams.
_GRAM_CHARS = {
    3: (1, 24),
    4: (25, 64),
    5: (65, 192),
    6: (193, 1024),
    7: (1025, 4096),
    8: (4097, math.inf),
}
# Number of equal-width zones per text. N-grams only match within the same zone; edits cannot shift most out of theirs.
_ZONES = {3: 1, 4: 2, 5: 4, 6: 6, 7: 7, 8: 7}
# Shorter texts need more bits per character to tell them apart.
_OUTLINE_BITS = {3: 4, 4: 3, 5: 2, 6: 1, 7: 1, 8: 1}
# Outlines use parity bits, which are roughly uniformly distributed in any script.
_PARITIES = (
    np.bitwise_xor.reduce(np.arange(256) >> np.arange(8)[:, None])
    .astype(np.uint8)
    .tobytes()
)
_THIRD = 32
_MULTIPLIERS = (
    mix64(np.arange(1, 3 * _THIRD + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_LETTER_BINS = 32
_MEMBER = np.dtype(
    [
        ("sketch", "u1", 3 * _THIRD),
        ("letters", "i1", _LETTER_BINS),
        ("node", "<i8"),
        ("length", "<i4"),
    ]
)
_TABLE_SHIFT, _GRAM_SHIFT = 32, 40
_MOST_WAVES = 14
_TEXTS_PER_WAVE = 1 << 16
_BLOCK_TEXTS = 32
_SLOTS_PER_TASK = 8
_SMALL_SLOT_BYTES = 1 << 20
_LARGE_SLOT_BYTES = 1 << 22
_TASK_BYTES = 1 << 25
_MEETINGS = 5
_CROWD = 256
_GRAMS_AT_ONCE = 1 << 16
_BYTES_AT_ONCE = 1 << 24
_MINIMA_BYTES_AT_ONCE = 1 << 21
_ROWS_AT_ONCE = 1 << 17
_KEYS_AT_ONCE = 1 << 17
_PAIRS_AT_ONCE = 1 << 13
_SKETCHES_AT_ONCE = 1 << 10
_DOUBTS_AT_ONCE = 1 << 20
_OUTLINE_CHARS_AT_ONCE = 1 << 22


def find_candidate_groups(
    texts: DataFrame, similarity: float, bucket_rows: int
) -> DataFrame:
    """Return groups (``group``, ``node``, ``length``) covering nearly all pairs whose ``text`` meets ``similarity``.

    Buckets are searched in multiple passes, each of which frees its shuffle files. A bucket with more than
    ``bucket_rows`` rows is never loaded whole: its rows that share two more hashes are grouped without further checks.
    Only the IDs of these few oversized buckets are collected to the driver. The result may contain duplicate rows.
    """
    schema = "texts int, fullest int, bytes long, minima binary, members binary, outlines binary, gram_chars int"
    blocks = texts.mapInArrow(functools.partial(_sketch_texts, similarity), schema)
    blocks = materialize(blocks, "gram-sketches", divided_by="gram_chars")
    totals = blocks.groupBy("gram_chars").agg(
        *(F.sum(name).alias(name) for name in ("texts", "fullest", "bytes"))
    )
    totals, oversized_buckets = sorted(totals.collect()), np.empty(0, np.int64)
    if skewed_gram_sizes := [
        total.gram_chars for total in totals if total.fullest > bucket_rows
    ]:
        minhashes = blocks.filter(F.col("gram_chars").isin(skewed_gram_sizes)).select(
            "gram_chars", "texts", "minima"
        )
        bucket_sizes = minhashes.mapInArrow(
            _count_buckets, "bucket long, rows long"
        ).groupBy("bucket")
        bucket_sizes = materialize(
            bucket_sizes.agg(F.sum("rows").alias("rows")).filter(
                F.col("rows") > bucket_rows
            ),
            "buckets",
        )
        oversized_buckets = bucket_sizes.toArrow()["bucket"].to_numpy()
    search = functools.partial(_search_buckets, similarity)
    num_tasks = get_parallelism(texts.sparkSession)
    groups = []
    num_cores = texts.sparkSession.sparkContext.defaultParallelism
    for low, high, pass_bytes in _plan_passes(similarity, totals):
        pass_blocks = blocks.filter(
            F.col("gram_chars").between(low >> _GRAM_SHIFT, high - 1 >> _GRAM_SHIFT)
        )
        # Several slots per task balance the load, but slots that are too small would leave packed rows nearly empty.
        num_slots = max(
            min(_SLOTS_PER_TASK * num_tasks, pass_bytes // _SMALL_SLOT_BYTES),
            pass_bytes // _LARGE_SLOT_BYTES,
            1,
        )
        # Starting a task and writing its files cost as much as searching several megabytes.
        num_partitions = max(num_cores, pass_bytes // _TASK_BYTES)
        pass_blocks = pass_blocks.coalesce(num_partitions)
        pack = functools.partial(_pack_buckets, low, high, oversized_buckets, num_slots)
        packed = pass_blocks.mapInArrow(
            pack, "slot long, buckets binary, members binary, outlines binary"
        )
        packed = packed.repartition(num_partitions, "slot").sortWithinPartitions("slot")
        groups.append(
            materialize(
                packed.mapInArrow(search, "group long, node long, length int"),
                "gram-groups",
            )
        )
    if len(oversized_buckets):
        unpack = functools.partial(_select_bucket_rows, oversized_buckets)
        rows = blocks.drop("outlines").mapInArrow(
            unpack, "bucket long, node long, length int, member binary"
        )
        first_hash = f"substring(member, {_THIRD + 1} + band, 1)"
        second_hash = f"substring(member, {2 * _THIRD + 1} + int((band + shiftright(bucket, {_TABLE_SHIFT})) % {_THIRD}), 1)"
        bands = f"transform(sequence(0, {_THIRD - 1}), band -> xxhash64(bucket, band, {first_hash}, {second_hash}))"
        groups.append(rows.selectExpr(f"explode({bands})", "node", "length"))
    return functools.reduce(DataFrame.union, groups)


def max_edit_distances(
    similarity: float, lengths: np.ndarray, other_lengths: np.ndarray
) -> np.ndarray:
    """Return the maximum edit distances at which texts of these lengths still meet ``similarity``."""
    return np.floor((1 - similarity) * np.maximum(lengths, other_lengths) + 1e-9)


def _expected_jaccard(similarity: float, gram_chars: int) -> float:
    """Estimate the n-gram Jaccard similarity of two texts with scattered edits, capped at 0.5."""
    intact_fraction = similarity**gram_chars
    return min(intact_fraction / (2 - intact_fraction), 0.5)


def _num_hash_tables(similarity: float, gram_chars: int) -> int:
    """Return the number of LSH tables, which is the number of buckets per text."""
    return min(math.ceil(_MEETINGS / _expected_jaccard(similarity, gram_chars)), _THIRD)


def _plan_passes(similarity: float, totals: list[Row]) -> list[tuple[int, int, int]]:
    """Split the bucket ID space into ``(low, high, bytes)`` ranges of roughly equal data size."""
    table_starts, table_bytes = [], []
    for total in totals:
        for table in range(_num_hash_tables(similarity, total.gram_chars)):
            table_starts.append(total.gram_chars << _GRAM_SHIFT | table << _TABLE_SHIFT)
            table_bytes.append(total.bytes)
    num_passes = min(
        sum(total.texts for total in totals) // _TEXTS_PER_WAVE + 1, _MOST_WAVES
    )
    offsets = lengths_to_offsets(table_bytes).tolist()
    pass_bytes = sum(table_bytes) // num_passes
    bounds = [0]
    for pass_idx in range(1, num_passes):
        idx = bisect.bisect_right(offsets, pass_idx * pass_bytes) - 1
        bounds.append(
            table_starts[idx]
            + (pass_idx * pass_bytes - offsets[idx] << _TABLE_SHIFT) // table_bytes[idx]
        )
    return [
        (low, high, pass_bytes)
        for low, high in itertools.pairwise(
            [*bounds, max(_GRAM_CHARS) + 1 << _GRAM_SHIFT]
        )
    ]


def _sketch_texts(
    similarity: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield blocks that sketch each text at its own n-gram size and at that of any shorter text it could match.

    The sum of ``fullest`` over the blocks of an n-gram size is an upper bound on the row count of any of its buckets.
    """
    for chunk in chunk_batches(batches, 1 << 20):
        texts = NormalisedTexts(to_string_list(chunk["text"]))
        nodes = chunk["node"].to_numpy()
        lengths = np.diff(texts.offsets) - 1
        codes = texts.chars.astype(np.uint8)
        bins = (np.arange(len(texts)) * _LETTER_BINS).repeat(lengths + 1)
        bins += codes & _LETTER_BINS - 1
        letter_counts = (
            np.bincount(bins, minlength=len(texts) * _LETTER_BINS)
            .reshape(-1, _LETTER_BINS)
            .astype(np.int8)
        )
        parities = sliding_uint64_view(
            np.frombuffer(codes.tobytes().translate(_PARITIES) + bytes(7), np.uint8)
        )
        for gram_chars, (min_length, max_length) in _GRAM_CHARS.items():
            indices = np.flatnonzero(
                (lengths >= min_length)
                & (lengths - max_edit_distances(similarity, lengths, 0) <= max_length)
            )
            if not len(indices):
                continue
            minhashes = _compute_minhashes(texts, indices, gram_chars)
            members = np.empty(len(indices), _MEMBER)
            members["sketch"], members["letters"] = (
                minhashes * _MULTIPLIERS[0] >> 24,
                letter_counts[indices],
            )
            members["node"], members["length"] = nodes[indices], lengths[indices]
            # MinHash values are skewed towards zero. Rehash them to spread them evenly over each table's range.
            minhashes = np.ascontiguousarray(
                minhashes[:, : _num_hash_tables(similarity, gram_chars)]
                * _MULTIPLIERS[1]
            )
            block_offsets = np.append(
                np.arange(0, len(indices), _BLOCK_TEXTS), len(indices)
            )
            outline_offsets = _sketch_offsets(lengths[indices], gram_chars)[
                block_offsets
            ]
            max_bucket_sizes = np.zeros(len(block_offsets) - 1, np.int32)
            max_bucket_sizes[0] = np.diff(
                run_offsets(np.sort(minhashes, axis=None))
            ).max()
            columns = {
                "texts": np.diff(block_offsets).astype(np.int32),
                "fullest": max_bucket_sizes,
                "bytes": np.diff(block_offsets * _MEMBER.itemsize + outline_offsets),
                "minima": _pack_binary(minhashes, block_offsets),
                "members": _pack_binary(members, block_offsets),
                "outlines": _pack_binary(
                    _outlines(
                        parities, texts.offsets[indices], lengths[indices], gram_chars
                    ),
                    outline_offsets,
                ),
                "gram_chars": np.full(len(max_bucket_sizes), gram_chars, np.int32),
            }
            yield pa.record_batch(columns)


def _sketch_offsets(lengths: np.ndarray, gram_chars: int) -> np.ndarray:
    """Return the byte offset of each text's outline, followed by the total size. Very long texts have no outline."""
    return lengths_to_offsets(
        np.where(
            lengths <= BANDED_CHARS, (lengths + 7) // 8 * _OUTLINE_BITS[gram_chars], 0
        )
    )


def _outlines(
    parities: np.ndarray, starts: np.ndarray, lengths: np.ndarray, gram_chars: int
) -> np.ndarray:
    """Pack the low parity bits of each text, using one byte per bit plane for every eight characters."""
    bits = _OUTLINE_BITS[gram_chars]
    counts = np.diff(_sketch_offsets(lengths, gram_chars)) // bits
    chars = parities[starts.repeat(counts) + 8 * concat_ranges(0, counts)].view(
        np.uint8
    )
    return np.stack(
        [np.packbits(chars & 1 << bit) for bit in range(bits)], axis=1
    ).ravel()


def _pack_binary(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Pack a contiguous array into an Arrow binary array, splitting it at the row offsets in ``cuts``."""
    offsets = (cuts * values[:1].nbytes).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.ravel().view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, buffers)


def _unpack_binary(column: pa.Array, dtype: np.dtype | type) -> np.ndarray:
    """Return a flat view of all values in a binary column. The inverse of :func:`_pack_binary`."""
    column = column.cast(pa.binary())
    _, offsets, data = column.buffers()
    start, end = np.frombuffer(offsets, np.int32, len(column) + 1, 4 * column.offset)[
        [0, -1]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end].view(dtype)


def _compute_minhashes(
    texts: NormalisedTexts, indices: np.ndarray, gram_chars: int
) -> np.ndarray:
    """Compute the MinHash signature of each text at ``indices``.

    N-grams wrap around the end of a text. Repeated n-grams are numbered so that typos do not dominate the signature of
    a repetitive text.
    """
    counts = np.diff(texts.offsets)[indices]
    packed_texts = _pack_binary(texts.chars, texts.offsets)
    minhashes = np.empty((len(_MULTIPLIERS), len(indices)), np.uint32)
    for low, high in split_by_size(counts, _GRAMS_AT_ONCE):
        offsets = lengths_to_offsets(counts[low:high])
        chars = np.append(
            _unpack_binary(packed_texts.take(indices[low:high]), np.uint32),
            np.zeros(gram_chars, np.uint32),
        )
        starts, (grams, scratch) = offsets[:-1], np.zeros((2, offsets[-1]), np.uint32)
        for multiplier in _MULTIPLIERS[:gram_chars]:
            grams ^= chars[: len(grams)]
            grams *= multiplier
            grams ^= np.right_shift(grams, 15, out=scratch)
            # Rotate each text left by moving its first character to the position vacated by the next text.
            chars[offsets[1:]] = chars[starts]
            chars = chars[1:]
        zone_sizes = np.diff(
            counts[low:high, None]
            * np.arange(_ZONES[gram_chars] + 1)
            // _ZONES[gram_chars]
        ).ravel()
        _disambiguate_repeated_grams(
            grams, np.arange(len(zone_sizes), dtype=np.uint32).repeat(zone_sizes)
        )
        grams *= np.tile(_MULTIPLIERS[: _ZONES[gram_chars]], high - low).repeat(
            zone_sizes
        )
        grams ^= np.right_shift(grams, 15, out=scratch)
        for row, multiplier in zip(minhashes[:, low:high], _MULTIPLIERS):
            np.minimum.reduceat(
                np.multiply(grams, multiplier, out=scratch), starts, out=row
            )
    return minhashes.T


def _disambiguate_repeated_grams(grams: np.ndarray, zone_ids: np.ndarray) -> None:
    """Make each zone's repeated n-grams distinct in place, possibly reordering the zone. ``zone_ids`` must be sorted."""
    keys = np.stack([grams, zone_ids], axis=1, dtype="<u4").view("<u8").ravel()
    keys.sort()
    grams[:] = keys
    repeats = np.flatnonzero(keys[1:] == keys[:-1]) + 1
    grams[repeats] += (
        concat_ranges(1, np.diff(run_offsets(keys[repeats]))).astype(np.uint32)
        * _MULTIPLIERS[-1]
    )


def _assign_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Yield an n-gram size, a batch of its blocks, and their bucket IDs (one row per text, one column per table)."""
    for chunk in chunk_batches(batches, _MINIMA_BYTES_AT_ONCE, "minima"):
        for start, end in itertools.pairwise(
            run_offsets(chunk["gram_chars"].to_numpy()).tolist()
        ):
            blocks = chunk[start:end]
            gram_chars = chunk["gram_chars"][start].as_py()
            minhashes = _unpack_binary(blocks["minima"], np.uint32).reshape(
                blocks["texts"].to_numpy().sum(), -1
            )
            yield gram_chars, blocks, gram_chars << _GRAM_SHIFT | np.arange(
                minhashes.shape[1]
            ) << _TABLE_SHIFT | minhashes


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, _, buckets in _assign_buckets(batches):
        yield pa.record_batch(
            list(np.unique(buckets, return_counts=True)), names=["bucket", "rows"]
        )


def _select_bucket_rows(
    wanted: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, blocks, buckets in _assign_buckets(batches):
        for table_buckets in buckets.T:
            mask = np.isin(table_buckets, wanted)
            members = _unpack_binary(blocks["members"], _MEMBER)[mask]
            columns = {
                "bucket": table_buckets[mask],
                "node": members["node"].copy(),
                "length": members["length"].copy(),
            }
            yield pa.record_batch(
                columns | {"member": _pack_binary(members, np.arange(len(members) + 1))}
            )


def _pack_buckets(
    low: int,
    high: int,
    overfull: np.ndarray,
    slots: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash-partition a bucket range into ``slots`` per n-gram size, and pack each batch's rows by slot."""
    for gram_chars, blocks, buckets in _assign_buckets(batches):
        indices = np.flatnonzero((buckets >= low) & (buckets < high))
        indices = indices[~np.isin(buckets.take(indices), overfull)]
        members = _unpack_binary(blocks["members"], _MEMBER)
        offsets = _sketch_offsets(members["length"], gram_chars)
        outlines = _pack_binary(_unpack_binary(blocks["outlines"], np.uint8), offsets)
        outline_bytes = np.diff(offsets)
        for start in range(0, len(indices), _ROWS_AT_ONCE):
            batch_indices = indices[start : start + _ROWS_AT_ONCE]
            slot_ids = (
                mix64(buckets.take(batch_indices).view(np.uint64)) % slots
            ).astype(np.min_scalar_type(slots))
            order = np.argsort(slot_ids, kind="stable")
            batch_indices = batch_indices.take(order)
            slot_offsets = run_offsets(slot_ids.take(order))
            text_indices = batch_indices // buckets.shape[1]
            columns = {
                "slot": gram_chars << _GRAM_SHIFT
                | slot_ids[order[slot_offsets[:-1]]].astype(np.int64),
                "buckets": _pack_binary(buckets.take(batch_indices), slot_offsets),
                "members": _pack_binary(members.take(text_indices), slot_offsets),
                "outlines": _pack_binary(
                    _unpack_binary(outlines.take(text_indices), np.uint8),
                    lengths_to_offsets(outline_bytes[text_indices])[slot_offsets],
                ),
            }
            yield pa.record_batch(columns)


def _search_buckets(
    similarity: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _coalesce_batches(rebatch_by_key(batches, "slot")):
        for start, end in itertools.pairwise(
            run_offsets(chunk["slot"].to_numpy() >> _GRAM_SHIFT).tolist()
        ):
            yield _Buckets(similarity, chunk[start:end]).groups()


def _coalesce_batches(pieces: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Concatenate small tables, because comparing outlines is only efficient in bulk."""
    buffer, buffered_bytes = [], 0
    for table in pieces:
        buffer.append(table)
        if (buffered_bytes := buffered_bytes + table.nbytes) >= _BYTES_AT_ONCE:
            yield pa.concat_tables(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


class _Buckets:
    """Complete LSH buckets of one n-gram size, with each bucket's rows sorted by length and a union-find over them."""

    def __init__(self, similarity: float, packed: pa.Table):
        buckets, members, outlines = (
            np.concatenate(
                [_unpack_binary(chunk, np.uint8) for chunk in packed[name].chunks]
            ).view(dtype)
            for name, dtype in (
                ("buckets", np.int64),
                ("members", _MEMBER),
                ("outlines", np.uint8),
            )
        )
        # Split the keys into 16-bit digits, which NumPy radix-sorts in linear time.
        keys = members["node"].copy(), members["length"].copy(), buckets
        order = np.lexsort(
            [digit for key in keys for digit in key.view("<u2").reshape(len(key), -1).T]
        )
        self._similarity = similarity
        self._buckets = buckets.take(order)
        self._roots = np.arange(len(order))
        sorted_members = members.take(order)
        gram_chars = int(buckets[0] >> _GRAM_SHIFT)
        self._sketches, self._letters, self._nodes, self._lengths = (
            sorted_members[name].copy() for name in _MEMBER.names
        )
        self._outlines = _pack_binary(
            outlines, _sketch_offsets(members["length"], gram_chars)
        ).take(order)
        self._needed = _min_matching_hashes(similarity, gram_chars)
        self._bits = _OUTLINE_BITS[gram_chars]

    def groups(self) -> pa.RecordBatch:
        """Return the rows of non-singleton components, each labelled with its component's smallest node ID."""
        pending_pairs, num_pending = [], 0
        for pairs in self._meetings():
            pairs, match_counts = self._alike(pairs)
            # Pairs that match on at least half of all hashes are not chance collisions, so skip the outline check.
            is_confident = 2 * match_counts >= len(_MULTIPLIERS)
            self._connect(pairs[:, is_confident])
            if not is_confident.all():
                pending_pairs.append(
                    pairs[0, ~is_confident] << 32 | pairs[1, ~is_confident]
                )
                num_pending += len(pending_pairs[-1])
            if num_pending > _DOUBTS_AT_ONCE:
                self._settle(pending_pairs)
                pending_pairs, num_pending = [], 0
        if pending_pairs:
            self._settle(pending_pairs)
        roots, nodes = self._roots, self._nodes
        grouped_rows = np.flatnonzero(np.bincount(roots)[roots] > 1)
        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, roots[grouped_rows], nodes[grouped_rows])
        return pa.record_batch(
            {"group": min_nodes[roots], "node": nodes, "length": self._lengths}
        ).take(grouped_rows)

    def _meetings(self) -> Iterator[np.ndarray]:
        """Yield same-bucket pairs of similar length that share two more hashes. Pairs on hot keys are pruned."""
        offsets = run_offsets(self._buckets)
        bucket_prefixes = segment_ids(np.diff(offsets)) << 32
        max_lengths = np.minimum(
            self._lengths / self._similarity + 1e-6, (1 << 32) - 1
        ).astype(np.int64)
        ends = np.searchsorted(
            bucket_prefixes | self._lengths, bucket_prefixes | max_lengths, "right"
        )
        bands = np.empty((len(ends), _THIRD), np.uint16)
        for start, end in itertools.pairwise(
            run_offsets(self._buckets >> _TABLE_SHIFT).tolist()
        ):
            # Each table pairs the middle third of the sketch with a different rotation of the last third.
            _, middle, last = np.hsplit(self._sketches[start:end], 3)
            table = int(self._buckets[start] >> _TABLE_SHIFT)
            bands[start:end] = middle.astype(np.uint16) << 8 | np.roll(
                last, -table, axis=1
            )
        # Search all bands of a few buckets together, while their sketches are still in the CPU cache.
        for low, high in split_by_size(np.diff(offsets), _KEYS_AT_ONCE // _THIRD):
            start, end = offsets[[low, high]].tolist()
            step = max(2 * _KEYS_AT_ONCE // (end - start), 1)
            for band in range(0, _THIRD, step):
                yield from self._equal_keys(
                    start,
                    bands[start:end, band : band + step].T,
                    ends[start:end] - start,
                )

    def _equal_keys(
        self, row_offset: int, bands: np.ndarray, ends: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Pair each row from ``row_offset`` on with the later rows that share a band key, up to its bound in ``ends``."""
        # Storing the row index in the low bits allows a plain sort, which is several times faster than argsort.
        index_bits = len(ends).bit_length()
        indices = np.arange(
            len(ends), dtype=np.uint32 if index_bits <= 16 else np.int64
        )
        keys = bands.astype(indices.dtype, order="C") << index_bits
        keys |= indices
        keys.sort()
        rows = np.bitwise_and(keys, (1 << index_bits) - 1, dtype=np.int64)
        limits = keys + (ends - indices).astype(indices.dtype).take(rows)
        has_match = np.zeros(keys.shape, bool)
        np.less(keys[:, 1:], limits[:, :-1], out=has_match[:, :-1])
        anchors = np.flatnonzero(has_match)
        rows = rows.ravel()
        rows += row_offset
        # Every match directly follows some anchor in sort order, so only those positions need to be searched.
        starts = anchors + 1
        band_prefixes = anchors // len(ends) << 16 + index_bits
        pair_counts = np.searchsorted(
            band_prefixes | keys.take(starts), band_prefixes | limits.take(anchors)
        ) - np.arange(len(anchors))
        if pair_counts.max(initial=0) > _CROWD:
            rows, starts, pair_counts = self._around_crowds(rows, anchors, pair_counts)
        for low, high in split_by_size(pair_counts, _PAIRS_AT_ONCE):
            yield rows.take(
                [
                    anchors[low:high].repeat(pair_counts[low:high]),
                    concat_ranges(starts[low:high], pair_counts[low:high]),
                ]
            )

    def _around_crowds(
        self, rows: np.ndarray, anchors: np.ndarray, pair_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Connect similar adjacent rows on hot keys, then skip pairs within the largest component of each run.

        Returns ``rows`` extended with the rows outside those components, and the start and count of each anchor's
        candidates in that array.
        """
        hot_anchors = anchors[
            np.maximum.accumulate(
                np.where(pair_counts > _CROWD, anchors + pair_counts, 0)
            )
            > anchors
        ]
        for chunk in np.array_split(
            hot_anchors, len(hot_anchors) // _PAIRS_AT_ONCE + 1
        ):
            self._connect(self._alike(rows.take([chunk, chunk + 1]))[0])
        labels = self._roots.take(rows)
        run_bounds = np.delete(np.arange(len(rows) + 1), anchors + 1)
        labels |= np.bincount(self._roots).take(labels) << 32
        is_outside = labels != np.maximum.reduceat(labels, run_bounds[:-1]).repeat(
            np.diff(run_bounds)
        )
        outside_cumsum = np.cumsum(is_outside)
        starts = np.where(
            is_outside[anchors], anchors + 1, len(rows) + outside_cumsum[anchors]
        )
        counts = np.where(
            is_outside[anchors],
            pair_counts,
            outside_cumsum[anchors + pair_counts] - outside_cumsum[anchors],
        )
        return np.append(rows, rows[is_outside]), starts, counts

    def _connect(self, pairs: np.ndarray) -> None:
        """Merge the components of each pair. Components never span buckets, so only the affected range is updated."""
        if pairs.size:
            start, end = np.searchsorted(
                self._buckets, self._buckets[[pairs.min(), pairs.max()]] + [0, 1]
            )
            self._roots[start:end] = start + union_sets(
                self._roots[start:end] - start, *pairs - start
            )

    def _apart(self, pairs: np.ndarray) -> np.ndarray:
        return pairs.compress(np.not_equal(*self._roots.take(pairs)), axis=1)

    def _alike(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the unconnected pairs that pass the sketch and letter-count filters, and their matching hash counts."""
        pairs = self._apart(pairs)
        match_counts = np.empty(pairs.shape[1], np.uint8)
        for start in range(0, len(match_counts), _SKETCHES_AT_ONCE):
            chunk = slice(start, start + _SKETCHES_AT_ONCE)
            match_counts[chunk] = np.einsum(
                "ij->i",
                np.equal(*self._sketches.take(pairs[:, chunk], axis=0)).view(np.uint8),
            )
        candidates = np.flatnonzero(match_counts >= self._needed)
        letter_counts, (shorter, longer) = (
            self._letters.take(pairs[:, candidates], axis=0),
            self._lengths[pairs[:, candidates]],
        )
        # An edit changes two letter counts, or one count and the length. Overflow can only underestimate the distance.
        l1_distances = (
            np.abs(np.subtract(*letter_counts).astype(np.int16)).sum(axis=1)
            + longer
            - shorter
        )
        candidates = candidates[
            l1_distances <= 2 * max_edit_distances(self._similarity, shorter, longer)
        ]
        return pairs[:, candidates], match_counts[candidates]

    def _settle(self, pending_pairs: list[np.ndarray]) -> None:
        """Connect the pending pairs (each packed into one integer) whose outlines are within the edit distance limit."""
        pending_pairs = np.stack(
            np.divmod(np.unique(np.concatenate(pending_pairs)), 1 << 32)
        )
        for low, high in split_by_size(
            self._lengths[pending_pairs[1]], _OUTLINE_CHARS_AT_ONCE
        ):
            pairs = self._apart(pending_pairs[:, low:high])
            is_candidate = self._lengths[pairs[1]] > BANDED_CHARS
            if not is_candidate.all():
                is_candidate[~is_candidate] = self._outlines_fit(
                    pairs[:, ~is_candidate]
                )
            self._connect(pairs[:, is_candidate])

    def _outlines_fit(self, pairs: np.ndarray) -> np.ndarray:
        rows, inverse = np.unique(pairs.ravel(), return_inverse=True)
        data = _unpack_binary(self._outlines.take(rows), np.uint8)
        chars = sum(
            np.unpackbits(data[bit :: self._bits]) << bit for bit in range(self._bits)
        )
        starts = 8 * lengths_to_offsets((self._lengths[rows] + 7) // 8)
        lengths = self._lengths[pairs]
        max_edits = max_edit_distances(self._similarity, *lengths)
        return pairs_within_edit_distance(
            chars, starts[inverse].reshape(2, -1), lengths, max_edits
        )


def _min_matching_hashes(similarity: float, gram_chars: int) -> float:
    """Return the match threshold: the three colliding hashes plus the expected other matches, minus three sigma."""
    jaccard = _expected_jaccard(similarity, gram_chars)
    num_remaining = len(_MULTIPLIERS) - 3
    return (
        3
        + num_remaining * jaccard
        - 3 * math.sqrt(num_remaining * jaccard * (1 - jaccard))
    )
