"""Test weighted MinHash signatures, and check near-duplicate clusters against brute-force pairwise comparison."""

import collections
import random

import numpy as np
import pytest

from drainsift.llm import linking
from drainsift.llm.bag_minhash import Bags, compute_signatures
from drainsift.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from drainsift.llm.texts import NormalisedTexts
from tests.llm.corpus import (
    DOC_SCHEMA,
    MAX_ID,
    reference_connected_components,
    normal,
    prose,
    with_conflicting_columns,
    replace_words,
)


def shingles(text):
    words = normal(text).split()
    return collections.Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
    )


def similarity(left, right):
    return (left & right).total() / (left | right).total()


@pytest.mark.parametrize(
    "one, other",
    [
        ([1], [3]),
        ([5, 100, 7], [6, 33, 1000]),
        ([1] * 300, [2] * 100 + [1] * 200),
        ([9, 9], [9, 9]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    bags = Bags(
        np.tile(np.arange(len(one), dtype=np.uint64), 2),
        np.array(one + other),
        np.arange(3) * len(one),
    )
    match_rate = np.mean(
        [np.equal(*compute_signatures(bags, 500, seed)) for seed in range(20)]
    )
    assert match_rate == pytest.approx(
        sum(map(min, one, other)) / sum(map(max, one, other)), abs=0.015
    )


def test_signatures_and_similarities_are_independent_of_batching():
    rng = random.Random(1)
    texts = [
        "a",
        "a b c d e " * 40,
        "a b c d e " * 30 + "f",
        prose(rng, 30_000),
        prose(rng, 20),
    ]
    bags = Bags.of_shingles(NormalisedTexts(texts), 5)
    unbatched = [
        compute_signatures(Bags.of_shingles(NormalisedTexts([text]), 5), 125)[0]
        for text in texts
    ]
    assert np.array_equal(compute_signatures(bags, 125), unbatched)
    assert bags.similarities(1, np.arange(5)).tolist() == [
        similarity(shingles(texts[1]), shingles(t)) for t in texts
    ]


@pytest.mark.parametrize("cell_members", [4, 256])
def test_clusters_match_connected_components_of_similar_texts(spark, cell_members):
    rng = random.Random(2)
    texts = [prose(rng, rng.randint(80, 200)) for _ in range(25)]
    texts += [replace_words(rng, texts[0], 1) for _ in range(40)]
    for _ in range(90):
        texts.append(replace_words(rng, rng.choice(texts), rng.choice([0, 1, 2, 3, 5])))
    texts += ["a b c d e f " * 10, "a b c d e f " * 11, "a b c d e f " * 30]
    rng.shuffle(texts)
    roots = reference_connected_components(
        list(map(shingles, texts)), lambda left, right: similarity(left, right) >= 0.8
    )
    clusters_df = cluster_near_duplicates(
        spark.createDataFrame(enumerate(texts), DOC_SCHEMA), cell_members=cell_members
    )
    assert sorted(clusters_df.collect()) == [
        (i, root, roots.count(root), i == root) for i, root in enumerate(roots)
    ]


def test_templated_documents_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(4)
    original_fn = linking._facing_outsiders
    group_sizes = [0]
    template = prose(rng, 100)
    texts = [f"{template} {prose(rng, 16)}" for _ in range(3000)]
    texts += [f"{text} more" for text in texts[:5]]

    def record_group_sizes(members, *args):
        group_sizes.extend(
            row["count"] for row in members.groupBy("group").count().collect()
        )
        return original_fn(members, *args)

    monkeypatch.setattr(linking, "_facing_outsiders", record_group_sizes)
    clusters_df = cluster_near_duplicates(
        spark.createDataFrame(enumerate(texts), DOC_SCHEMA), cell_members=8
    )
    assert sorted(clusters_df.filter("NOT kept").collect()) == [
        (3000 + i, i, 2, False) for i in range(5)
    ]
    assert max(group_sizes) <= 34


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = random.Random(3)
    long_text = prose(rng, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Hi there"),
        (4, "Hi there"),
        (5, "hi, THERE"),
        (None, "hi there"),
    ]
    rows += [
        (6, long_text),
        (7, replace_words(rng, long_text, 500)),
        (8, long_text[:300_000]),
        (None, "alone"),
        (5, "same id"),
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, DOC_SCHEMA), "kept", "count"
    )


def test_assigns_clusters_to_edge_case_rows(odd_docs):
    assert cluster_near_duplicates(odd_docs).orderBy(
        "class_id", "doc_id"
    ).collect() == [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (None, 4, 4, False),
        (4, 4, 4, True),
        (4, 4, 4, True),
        (5, 4, 4, False),
        (5, 5, 1, True),
        (6, 6, 2, True),
        (7, 6, 2, False),
        (8, 8, 1, True),
        (None, MAX_ID, 1, True),
    ]


def test_keeps_one_row_per_cluster_and_preserves_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        1,
        3,
        4,
        5,
        6,
        8,
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(spark.createDataFrame([], DOC_SCHEMA)).collect() == []
