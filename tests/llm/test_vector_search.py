"""Test dual-tree search against a brute-force baseline."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from drainsift.llm.cover_tree import CoverTree, DualTreeSearch
from drainsift.llm.vector_search import (
    IndexStats,
    quantise,
    compute_strip_counts,
    top_inner_products,
)
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries:
        scored = [
            (-sum(map(math.prod, zip(query, vector))), ref_id)
            for ref_id, vector in vectors
            if ref_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )


def make_clustered_vectors(count, dimensions, spread):
    rng = np.random.default_rng(1)
    centres = rng.integers(-200, 200, (20, dimensions))
    return centres[rng.integers(0, 20, count)] + rng.integers(
        -spread, spread + 1, (count, dimensions)
    )


def test_cover_tree_satisfies_covering_nesting_and_separation_invariants():
    tree = CoverTree.build(
        np.arange(800)[:, None], make_clustered_vectors(800, 3, 30), leaf_points=1
    )
    assert sorted(tree.labels[:, 0]) == list(range(800))
    for radius, centre, start, size, first_child, child_count in zip(*tree[2:]):
        assert (
            np.linalg.norm(
                tree.points[start : start + size] - tree.points[centre], axis=1
            ).max()
            <= radius + 1e-9
        )
        if child_count:
            children = slice(first_child, first_child + child_count)
            assert (
                tree.centre[first_child] == centre and tree.size[children].sum() == size
            )
            pairs = itertools.combinations(tree.points[tree.centre[children]], 2)
            assert min(math.dist(*pair) for pair in pairs) > tree.radius[children].max()


@pytest.mark.parametrize(
    "dimensions, spread, scored_share", [(2, 0, 0.5), (4, 10, 0.5), (32, 300, 2)]
)
def test_search_is_exact_and_prunes_clustered_data(dimensions, spread, scored_share):
    points = make_clustered_vectors(6000, dimensions, spread)
    ids = np.arange(6000)[:, None]
    queries = CoverTree.build(ids[::20], points[::20], leaf_points=8)
    search = DualTreeSearch(queries, CoverTree.build(ids, points), 5)
    scores = np.where(queries.labels == ids.T, -(10**12), queries.points @ points.T)
    top_ids = np.argsort(-scores, kind="stable")[:, :5]
    assert np.array_equal(search.ids, top_ids) and np.array_equal(
        search.scores, np.take_along_axis(scores, top_ids, 1)
    )
    assert search.scored < scored_share * scores.size


def test_warm_started_search_is_exact_and_prunes_more():
    points = make_clustered_vectors(4000, 4, 10)
    ids = np.arange(4000)[:, None]
    points[2000:] //= 4
    queries = CoverTree.build(ids[:200], points[:200], leaf_points=8)
    first_tree, second_tree = (
        CoverTree.build(ids[half], points[half])
        for half in (slice(2000), slice(2000, None))
    )
    search = DualTreeSearch(
        queries, second_tree, 5, earlier=DualTreeSearch(queries, first_tree, 5)
    )
    assert np.array_equal(
        search.ids, DualTreeSearch(queries, CoverTree.build(ids, points), 5).ids
    )
    assert search.scored < DualTreeSearch(queries, second_tree, 5).scored / 2


@pytest.mark.parametrize(
    "extreme, width", [(127, 1), (-128, 1), (128, 2), (-(2**15) - 1, 4), (2**63 - 1, 8)]
)
def test_serialised_points_round_trip_with_smallest_dtype(extreme, width):
    tree = CoverTree.from_bytes(
        CoverTree.build(np.array([[1]]), np.array([[0, extreme]])).to_bytes()
    )
    assert tree.points.tolist() == [[0, extreme]] and tree.points.itemsize == width


def test_strip_counts_are_minimal_for_size_limit_and_task_count():
    assert compute_strip_counts(
        IndexStats(256, 2**20), IndexStats(12_800, 2**20), 2**26, tasks=6
    ) == (4, 200)
    assert compute_strip_counts(
        IndexStats(256, 2**20), IndexStats(12_800, 2**20), 2**26, tasks=5000
    ) == (20, 1000)
    assert compute_strip_counts(
        IndexStats(2, 2**27), IndexStats(3, 2**27), 2**26, tasks=5000
    ) == (2, 3)


@pytest.mark.parametrize(
    "limits", [{}, {"block_rows": 5}, {"block_rows": 25, "strip_bytes": 1}]
)
def test_blockwise_search_matches_brute_force(spark, limits):
    rows = list(enumerate((make_clustered_vectors(300, 3, 60) // 60).tolist()))
    vectors = spark.createDataFrame(rows, VECTOR_SCHEMA)
    actual = top_inner_products(vectors.filter("vec_id % 5 = 0"), vectors, 5, **limits)
    assert sorted(actual.collect()) == list(brute_force_top_k(rows[::5], rows, 5))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [2**31 + 1, 1, 5]),
        (5, [2**31 + 3, -7]),
        (2, [3]),
    ]
    rows = [*valid_rows, (None, [9, 9]), (6, None), (7, [9, None])]
    vectors = with_conflicting_columns(
        spark.createDataFrame(rows, VECTOR_SCHEMA), "score", "tree"
    )
    assert sorted(top_inner_products(vectors, vectors, 9, 2).collect()) == list(
        brute_force_top_k(valid_rows[:-1], valid_rows, 9)
    )
    empty_df = spark.createDataFrame([], VECTOR_SCHEMA)
    assert (
        top_inner_products(empty_df, vectors, 5).collect()
        == top_inner_products(vectors, empty_df, 5).collect()
        == []
    )


def test_quantise_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.001, 1e30],),
        ([math.nan],),
        ([-math.inf, 1.0],),
        ([None],),
        (None,),
    ]
    actual = (
        spark.createDataFrame(rows, "v array<float>")
        .select(quantise(F.col("v"), 256))
        .collect()
    )
    assert [row[0] for row in actual] == [[128, -1, 2**63 - 1], None, None, None, None]
