"""Test substring deduplication against a brute-force index of substrings from earlier documents."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from drainsift.llm import substring_dedup
from drainsift.llm.substring_dedup import deduplicate_substrings
from drainsift.llm.suffix_sort import multikey_quicksort
from tests.llm.corpus import DOC_SCHEMA, prose, with_conflicting_columns, add_typos


def brute_force_dedup(rows, min_length):
    rows, first_doc_ids = [(doc_id, (text or "").encode()) for doc_id, text in rows], {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for offset in range(len(data) - min_length + 1):
            first_doc_ids.setdefault(data[offset : offset + min_length], doc_id)
    for doc_id, data in rows:
        is_duplicate = np.zeros(len(data), bool)
        for offset in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[offset : offset + min_length]] < doc_id
            ):
                is_duplicate[offset : offset + min_length] = True
        boundaries = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        yield doc_id, len(data), list(itertools.batched(boundaries, 2)), bytes(
            itertools.compress(data, ~is_duplicate)
        )


def assert_matches_brute_force(docs, rows, min_length=50, **options):
    actual = deduplicate_substrings(docs, min_length, **options).collect()
    actual = [
        (doc_id, size, list(map(tuple, spans)), bytes(retained))
        for doc_id, size, spans, retained in actual
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_dedup(rows, min_length), key=repr
    )


@given(
    st.lists(st.text("\0a", max_size=3).map(str.encode), max_size=40),
    st.integers(0, 20),
    st.integers(8, 20),
)
@settings(deadline=None)
def test_multikey_quicksort_orders_by_size_and_bytes(
    middles, prefix_length, suffix_length
):
    texts = [
        b"\xff" * prefix_length + middle + b"z" * suffix_length for middle in middles
    ]
    sizes = np.array([len(text) for text in texts], np.int64)
    order, run_offsets = multikey_quicksort(
        np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes, sizes
    )
    expected = sorted(texts, key=lambda text: (len(text), text))
    assert [texts[i] for i in order] == expected and sorted(order) == list(
        range(len(texts))
    )
    assert np.diff(run_offsets).tolist() == [
        len(list(group)) for _, group in itertools.groupby(expected)
    ]


@pytest.mark.parametrize(
    "length, bucket_suffixes", [(50, 1 << 21), (50, 600), (16, 3000), (33, 3000)]
)
def test_removes_only_substrings_seen_in_earlier_documents(
    spark, length, bucket_suffixes
):
    rng = random.Random(1)
    texts, shared_text = [prose(rng, 150) for _ in range(20)], prose(rng, 20)
    for _ in range(100):
        excerpts = [
            (source := rng.choice(texts))[rng.randrange(len(source)) :][
                : rng.randint(40, 300)
            ]
            for _ in range(3)
        ]
        texts.append(
            add_typos(rng, "".join(excerpts), 2)
            + rng.choice(["", shared_text, "=" * 90, "ab" * 40, "\0" * 55])
        )
    texts += [shared_text[:size] for size in range(40, 56)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_matches_brute_force(
        spark.createDataFrame(rows, DOC_SCHEMA),
        rows,
        length,
        bucket_suffixes=bucket_suffixes,
    )


def test_substring_shared_by_all_documents_does_not_skew_buckets(spark):
    docs = spark.range(3000).selectExpr(
        "id AS document", "0 AS version", "binary(repeat('x', 60)) AS text"
    )
    [pass_plan] = substring_dedup._plan_passes(
        substring_dedup._sample_splitters(docs, 50, 1600), 50, 1
    )
    packed_rows = pa.Table.from_batches(
        pass_plan.deal(docs.toArrow().to_batches())
    ).to_pylist()
    suffix_counts = [
        pass_plan.unpack(0, [row["parcel"]])[0]["suffixes"].sum() for row in packed_rows
    ]
    assert sum(suffix_counts) == 33_000 and max(suffix_counts) < 4000


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rng = random.Random(2)
    text_a = prose(rng, 30)
    text_b = prose(rng, 30)
    long_text = prose(rng, 50_000)
    rows = [
        (1, None),
        (2, ""),
        (3, text_a * 2),
        (3, text_a * 2),
        (3, text_a + text_b),
        (None, text_a),
        (4, text_a[:30]),
    ]
    rows += [
        (5, text_a[30:70]),
        (6, long_text),
        (2**63 - 1, add_typos(rng, long_text, 50) + text_b),
        (-(2**63), text_b),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOC_SCHEMA), "spans")
    assert_matches_brute_force(docs, rows, bucket_suffixes=50_000)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(spark.createDataFrame([], DOC_SCHEMA)).collect() == []
