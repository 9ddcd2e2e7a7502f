"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence."""

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainsift.llm.arrays import segment_ids, concat_ranges
from drainsift.llm.edit_distance import (
    BANDED_CHARS,
    pairs_within_edit_distance,
    within_edit_distance,
)
from drainsift.llm.frames import (
    DOCUMENT_KEY,
    join_as_struct,
    document_key,
    salted_join,
    materialize,
    materialize_with_cleanup,
    temp_column_name,
    join_texts,
)
from drainsift.llm.gram_sketch import max_edit_distances, find_candidate_groups
from drainsift.llm.linking import CELL_MEMBERS, BatchMatcher, cluster_candidates
from drainsift.llm.simhash import (
    BUCKET_ROWS,
    find_hamming_groups,
    fingerprints,
    trigram_fingerprints,
)
from drainsift.llm.texts import (
    NormalisedTexts,
    chunk_batches,
    to_string_list,
    sanitise_utf8,
)

SHORT_LINE_CHARS = 128

_LINE_KEY = ["digest", "simhash"]
_PLACE = [*DOCUMENT_KEY, "line_no"]
_PAIR_BINS = 256
_SPLIT_BYTES_AT_ONCE = 1 << 21


def deduplicate_document_lines(
    docs: DataFrame,
    similarity: float = 0.85,
    distance: int = 6,
    cell_members: int = CELL_MEMBERS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return all documents with duplicate lines removed from ``text``, plus ``n_lines`` and ``n_removed`` counts.

    Texts are split on line feeds, and lines are compared by their lowercased words. Two lines match if their edit
    similarity, one minus the Levenshtein distance divided by the longer length, is at least ``similarity``. In each
    connected component, only the first line of the smallest ``doc_id`` is kept, unchanged. Exact duplicates are counted
    before any shuffle and compared only once.

    Candidates are lines whose SimHashes differ in at most ``distance`` of 64 bits, and lines of any length whose
    character n-gram sketches are consistent with ``similarity``. SimHashes are computed over words, and also over
    trigrams for lines of up to :data:`SHORT_LINE_CHARS` characters. Every match is verified, but a few pairs near the
    threshold may be missed.

    Lines without words are always kept. Null and empty texts are unchanged and have zero lines; a text whose lines are
    all removed becomes empty. Long lines are compared in full. Null IDs sort last, and rows with the same ID and text
    get the same result. Empty input produces empty output. Other columns are preserved, but those that share a name
    with an output column are overwritten.
    """
    if not (0 < similarity <= 1 and 0 <= distance < 32):
        raise ValueError(
            "similarity must be above 0 and at most 1, and distance from 0 to 31"
        )
    find_duplicates = functools.partial(
        _find_duplicate_lines, docs, similarity, distance, cell_members, bucket_rows
    )
    return _remove_lines(
        docs, materialize_with_cleanup(find_duplicates, "removed-lines")
    )


def drop_duplicate_lines(docs: DataFrame, **options) -> DataFrame:
    """Apply :func:`deduplicate_document_lines`, keep only the input columns, and drop the documents it makes blank."""
    passthrough_col = temp_column_name()
    packed = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias(passthrough_col)
    )
    deduplicated = deduplicate_document_lines(packed, **options)
    columns = [
        F.col("text") if name == "text" else F.col(passthrough_col)[name].alias(name)
        for name in docs.columns
    ]
    return deduplicated.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    ).select(*columns)


def _find_duplicate_lines(
    docs: DataFrame,
    similarity: float,
    distance: int,
    cell_members: int,
    bucket_rows: int,
) -> DataFrame:
    """Return the document key and ``line_no`` of every line that is not the first in its duplicate group."""
    texts = docs.select(*document_key(), sanitise_utf8())
    schema = "document long, version int, line_no int, digest long, simhash long, spelling long, length int"
    occurrences = materialize(
        texts.mapInArrow(_fingerprint_lines, schema), "line-occurrences"
    )
    distinct_lines = occurrences.groupBy(*_LINE_KEY).agg(
        F.min(F.struct(*_PLACE)).alias("first"),
        F.count("*").alias("copies"),
        F.max("length").alias("length"),
        F.max("spelling").alias("spelling"),
    )
    lines = materialize(
        distinct_lines.withColumn("node", F.monotonically_increasing_id()), "lines"
    )

    repeated_lines = lines.filter("copies > 1").select(*_LINE_KEY, "first", "copies")
    exact_duplicates = salted_join(
        occurrences, repeated_lines, _LINE_KEY, "copies", _PLACE
    ).filter(F.struct(*_PLACE) != F.col("first"))
    simhashes = lines.selectExpr(
        "node", "stack(2, simhash, spelling) AS simhash", "length"
    ).filter("simhash IS NOT NULL")
    minhash_groups = find_candidate_groups(
        _lookup_line_texts(docs, lines.select("node", "first.*")),
        similarity,
        bucket_rows,
    )
    members = materialize(
        find_hamming_groups(simhashes, distance, similarity, bucket_rows)
        .union(minhash_groups)
        .distinct(),
        "line-candidates",
    )
    near_duplicates = _find_near_duplicate_lines(
        docs, lines, members, functools.partial(_make_matcher, similarity), cell_members
    )
    return exact_duplicates.select(*_PLACE).union(near_duplicates)


def _find_near_duplicate_lines(
    docs: DataFrame,
    lines: DataFrame,
    members: DataFrame,
    matcher: BatchMatcher,
    cell_members: int,
) -> DataFrame:
    """Return the first occurrence of each distinct line that shares a connected component with an earlier line."""
    candidates = lines.join(
        members.select("node").distinct().hint("shuffle_hash"), "node"
    )
    candidates = materialize(candidates.select("node", "first.*"), "candidate-lines")
    payloads = materialize(
        _lookup_line_texts(docs, candidates).dropDuplicates(["node"]), "line-texts"
    )
    components = cluster_candidates(
        members, payloads, matcher, cell_members, in_bulk=True
    )
    clustered = candidates.join(components, "node")
    earliest = clustered.groupBy("component").agg(
        F.min_by("node", F.struct(*_PLACE)).alias("node")
    )
    return clustered.join(earliest.select("node"), "node", "left_anti").select(*_PLACE)


def _lookup_line_texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Return the ``node`` and ``text`` of the lines at ``places``. Duplicate documents produce duplicate rows."""
    lookups = places.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.struct("node", "line_no")).alias("asks")
    )
    doc_lines = join_texts(lookups, docs).select(
        F.split("text", "\n").alias("lines"), "asks"
    )
    return doc_lines.select("lines", F.inline("asks")).selectExpr(
        "node", "lines[line_no] AS text"
    )


def _remove_lines(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Remove the lines at ``places`` from their documents by concatenating the slices between them."""
    removals_col = temp_column_name()
    lines_col = temp_column_name()
    removals = places.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set("line_no")).alias("removed")
    )
    joined = join_as_struct(docs, removals, removals_col).withColumn(
        lines_col, F.split(F.col("text").cast("string"), "\n")
    )
    removed = F.col(removals_col)["removed"]
    retained_slices = F.zip_with(
        F.array_prepend(removed, -1),
        F.array_append(removed, F.size(lines_col)),
        lambda prev_removed, next_removed: F.slice(
            lines_col, prev_removed + 2, next_removed - prev_removed - 1
        ),
    )
    output_columns = {
        "text": F.when(removed.isNull(), F.col("text")).otherwise(
            F.array_join(F.flatten(retained_slices), "\n")
        ),
        "n_lines": F.when(F.octet_length("text") > 0, F.size(lines_col))
        .otherwise(0)
        .cast("long"),
        "n_removed": F.when(removed.isNull(), 0)
        .otherwise(F.size(removed))
        .cast("long"),
    }
    return joined.withColumns(output_columns).drop(removals_col, lines_col)


def _fingerprint_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the location and fingerprints of every line containing a word, hashing identical lines once per chunk."""
    for chunk in chunk_batches(batches, _SPLIT_BYTES_AT_ONCE):
        doc_lines = pc.split_pattern(chunk["text"].fill_null(""), "\n")
        line_counts, lines = (
            pc.list_value_length(doc_lines).to_numpy(),
            doc_lines.flatten().dictionary_encode(),
        )
        distinct_batches = chunk_batches([pa.record_batch({"text": lines.dictionary})])
        hashes = pa.concat_batches(
            [_compute_line_fingerprints(batch["text"]) for batch in distinct_batches]
        ).take(lines.indices)
        columns = {
            name: chunk[name].take(segment_ids(line_counts)) for name in DOCUMENT_KEY
        }
        columns |= {"line_no": concat_ranges(0, line_counts).astype(np.int32)} | dict(
            zip(hashes.column_names, hashes.columns)
        )
        yield pa.record_batch(columns).filter(pc.greater(hashes["length"], 0))


def _compute_line_fingerprints(texts: pa.Array) -> pa.RecordBatch:
    lines = NormalisedTexts(to_string_list(texts))
    columns = {
        "digest": lines.hashes(lines.offsets[:-1], lines.offsets[1:]).view(np.int64),
        "simhash": fingerprints(lines),
        "spelling": trigram_fingerprints(lines, SHORT_LINE_CHARS),
        "length": np.diff(lines.offsets).astype(np.int32) - 1,
    }
    return pa.record_batch(columns)


def _make_matcher(
    similarity: float, rows: pa.Table
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    lines = NormalisedTexts(to_string_list(rows["text"]))
    get_line = functools.cache(lines.text)
    lengths = np.diff(lines.offsets) - 1
    chars = lines.chars.astype(np.min_scalar_type(lines.chars.max(initial=0)))
    bins = segment_ids(lengths + 1) * _PAIR_BINS + (
        np.roll(lines.chars, 1) * 37 + lines.chars & _PAIR_BINS - 1
    )
    bigram_counts = (
        np.bincount(bins, minlength=len(lines) * _PAIR_BINS)
        .astype(np.int16)
        .reshape(-1, _PAIR_BINS)
    )

    def match_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_edits = max_edit_distances(similarity, lengths[left], lengths[right])
        is_match = np.abs(lengths[left] - lengths[right]) <= max_edits
        # An edit removes at most two character bigrams and adds at most two. Overflow in the counts can only
        # underestimate the distance.
        l1_distances = np.abs(
            bigram_counts[left[is_match]] - bigram_counts[right[is_match]]
        ).sum(axis=1, dtype=np.int32)
        is_match[is_match] = l1_distances <= 4 * max_edits[is_match]
        use_banded = is_match & (
            np.maximum(lengths[left], lengths[right]) <= BANDED_CHARS
        )
        for idx in np.flatnonzero(is_match & ~use_banded).tolist():
            [is_match[idx]] = within_edit_distance(
                get_line(left[idx]), [get_line(right[idx])], max_edits[idx : idx + 1]
            )
        pairs = np.stack([left[use_banded], right[use_banded]])
        is_match[use_banded] = pairs_within_edit_distance(
            chars, lines.offsets[pairs], lengths[pairs], max_edits[use_banded]
        )
        return is_match

    return match_pairs
