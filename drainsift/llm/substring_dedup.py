"""Remove substrings that already occur in an earlier document, using a distributed suffix sort.

This has the same goal as Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).
"""

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainsift.llm.arrays import lengths_to_offsets, segment_ids, run_offsets
from drainsift.llm.frames import DOCUMENT_KEY, join_as_struct, document_key, materialize
from drainsift.llm.suffix_buckets import SortPass, build_sort_keys
from drainsift.llm.suffix_sort import (
    ANCHOR_BYTES,
    find_anchor_positions,
    find_duplicate_suffixes,
)
from drainsift.llm.texts import chunk_batches
from drainsift.operators.ranking import with_row_number
from drainsift.session import get_parallelism

_SAMPLES_PER_BUCKET = 16
_MAX_BUCKETS_PER_PASS = 1 << 17
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
)


def deduplicate_substrings(
    docs: DataFrame,
    length: int = 50,
    bucket_suffixes: int = 1 << 21,
    min_passes: int = 3,
) -> DataFrame:
    """Return one row per document with its ``doc_id``, ``n_bytes``, removed ``spans`` and remaining bytes (``kept``).

    Texts are treated as UTF-8 bytes. A byte is removed if it is part of a ``length``-byte substring that also occurs in
    an input document with a smaller ``doc_id``. Spans are the maximal removed ranges, as half-open ``[start, end)``
    intervals. They may split a multi-byte character; use ``make_valid_utf8`` to convert ``kept`` back to text.

    Sampled splitters range-partition the suffixes into buckets of about ``bucket_suffixes``, and each bucket is sorted
    in one task by exact byte comparison. Buckets are processed in at least ``min_passes`` passes (at most one per
    bucket). Each pass scans the corpus and releases its shuffle files, so more passes need less scratch disk.

    Null text is treated as empty, and texts are never truncated. Texts with the same id are not deduplicated against
    each other, so duplicate rows get identical results. Rows with a null id are excluded from matching and keep their
    full text. Empty input returns no rows, and other columns are ignored.
    """
    if not ANCHOR_BYTES <= length <= 1000:
        raise ValueError(f"length must be from {ANCHOR_BYTES} to 1000 bytes")
    docs = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string").cast("binary").alias("text"),
    )
    texts = docs.filter(
        F.col("doc_id").isNotNull() & (F.length("text") >= length)
    ).select(*document_key(), "text")
    splitters = _sample_splitters(texts, length, bucket_suffixes)
    pass_spans = [
        materialize(_find_duplicate_spans(texts, sort_pass), "repeats")
        for sort_pass in _plan_passes(splitters, length, min_passes)
    ]
    spans_by_doc = (
        functools.reduce(DataFrame.union, pass_spans)
        .repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
    )
    docs_with_spans = join_as_struct(
        docs, spans_by_doc.agg(F.collect_set("span").alias("spans")), "found"
    )
    return docs_with_spans.select("doc_id", "text", "found.spans").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _sample_splitters(texts: DataFrame, length: int, bucket_suffixes: int) -> DataFrame:
    """Select evenly spaced splitters from a sorted suffix sample, each with a zero-based ``number`` and sort ``key``."""
    stride = max(bucket_suffixes // _SAMPLES_PER_BUCKET, 1)
    first = F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(stride)) + 1
    last = F.length("text") - length + 1
    positions = F.sequence(first, last, F.lit(stride))
    prefixes = F.transform(
        positions, lambda pos: F.substring("text", pos.cast("int"), length)
    )
    sample = texts.filter(first <= last).select(
        "document", F.explode(prefixes).alias("leading")
    )
    keys = materialize(
        sample.mapInArrow(functools.partial(_compute_sort_keys, length), "key binary"),
        "suffix-sample",
    )
    splitters = with_row_number(keys, ["key"], "place").filter(
        f"place % {_SAMPLES_PER_BUCKET} = 0"
    )
    return splitters.selectExpr(f"place DIV {_SAMPLES_PER_BUCKET} - 1 AS number", "key")


def _plan_passes(
    splitters: DataFrame, length: int, num_passes: int
) -> Iterator[SortPass]:
    """Divide the buckets evenly into passes, collecting only one pass's bounded set of splitters at a time."""
    num_buckets = splitters.count() + 1
    num_passes = min(
        max(num_passes, math.ceil(num_buckets / _MAX_BUCKETS_PER_PASS)), num_buckets
    )
    for start, end in itertools.pairwise(
        num_buckets * i // num_passes for i in range(num_passes + 1)
    ):
        keys = sorted(
            splitters.filter(F.col("number").between(start - 1, end - 1))
            .toArrow()["key"]
            .to_pylist()
        )
        key_matrix = np.frombuffer(b"".join(keys), np.uint8).reshape(
            len(keys), ANCHOR_BYTES + length + 8
        )
        first_bucket = min(start, 1)
        yield SortPass(
            key_matrix, range(first_bucket, first_bucket + end - start), length
        )


def _find_duplicate_spans(texts: DataFrame, sort_pass: SortPass) -> DataFrame:
    """Find the duplicate byte ranges in one pass's buckets. Each ``span`` packs its start and end into one long."""

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return sort_pass.deal(chunk_batches(_deduplicate_partition(batches), 1 << 20))

    def find_bucket_spans(bucket_table: pa.Table) -> pa.Table:
        runs, data = sort_pass.unpack(
            bucket_table["bucket"][0].as_py(), bucket_table["parcel"].to_pylist()
        )
        duplicates = np.concatenate(
            list(find_duplicate_suffixes(runs, data, sort_pass.length))
        )
        duplicates = duplicates[duplicates["start"] >= 0]
        duplicates = duplicates.take(
            np.lexsort((duplicates["version"], duplicates["document"]))
        )
        doc_offsets = run_offsets(duplicates["document"], duplicates["version"])
        starts = duplicates["start"].astype(np.int64)
        doc_idx, starts, ends = _merged(
            segment_ids(np.diff(doc_offsets)),
            starts,
            starts + duplicates["suffixes"] + sort_pass.length - 1,
        )
        return pa.table(
            {name: duplicates[name][doc_offsets[doc_idx]] for name in DOCUMENT_KEY}
            | {"span": starts << 32 | ends}
        )

    num_partitions = min(get_parallelism(texts.sparkSession), len(sort_pass.buckets))
    buckets = (
        texts.mapInArrow(partition_suffixes, "bucket int, parcel binary")
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
    )
    return buckets.applyInArrow(
        find_bucket_spans, "document long, version int, span long"
    )


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate a partition by document key, since splitters cannot separate the suffixes of identical rows."""
    seen = set()
    for batch in batches:
        row_by_key = {
            key: row
            for row, key in enumerate(
                zip(*(batch[name].to_pylist() for name in DOCUMENT_KEY))
            )
        }
        new_rows = [row for key, row in row_by_key.items() if key not in seen]
        seen.update(row_by_key)
        yield (
            batch
            if len(new_rows) == len(batch)
            else batch.take(pa.array(new_rows, pa.int64()))
        )


def _compute_sort_keys(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        data = np.frombuffer(b"".join(batch["leading"].to_pylist()), np.uint8)
        anchors = find_anchor_positions(data, length)[::length] % length
        keys = build_sort_keys(
            data.reshape(-1, length), anchors, batch["document"].to_numpy()
        )
        yield pa.record_batch({"key": keys.view(f"V{keys.itemsize}").tolist()})


def _merged(
    doc_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per document. Return sorted ``(doc_idx, starts, ends)`` arrays."""
    starts = np.sort(doc_idx << 32 | starts)
    ends = np.sort(doc_idx << 32 | ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return *np.divmod(starts[is_boundary[:-1]], 1 << 32), ends[is_boundary[1:]] % (
        1 << 32
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, 1 << 21):
        texts, packed_spans = chunk["text"].fill_null(b"").to_pylist(), chunk["spans"]
        sizes = np.array([len(text) for text in texts])
        doc_idx = segment_ids(packed_spans.value_lengths().fill_null(0).to_numpy())
        doc_idx, starts, ends = _merged(
            doc_idx, *np.divmod(packed_spans.flatten().to_numpy(), 1 << 32)
        )
        offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=len(texts)))
        for row in np.unique(doc_idx).tolist():
            span_slice = slice(offsets[row], offsets[row + 1])
            gaps = zip(
                [0, *ends[span_slice].tolist()], [*starts[span_slice].tolist(), None]
            )
            texts[row] = b"".join(texts[row][start:end] for start, end in gaps)
        spans = pa.StructArray.from_arrays(
            [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
        )
        spans = pa.ListArray.from_arrays(offsets, spans)
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "n_bytes": sizes, "spans": spans, "kept": texts}
        )
