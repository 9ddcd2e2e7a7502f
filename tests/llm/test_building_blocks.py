"""Tests for array helpers, text normalisation, salted joins and candidate clustering."""

import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from drainsift.llm import linking
from drainsift.llm.arrays import VectorizedHashTable, mix64, mix64_scalar, union_sets
from drainsift.llm.frames import salted_join, materialize, materialize_with_cleanup
from drainsift.llm.linking import cluster_candidates, rebatch_by_key
from drainsift.llm.texts import NormalisedTexts
from tests.llm.corpus import reference_connected_components, normal

KEYS = st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1), unique=True)


@given(KEYS, KEYS)
@settings(deadline=None)
def test_hash_table_finds_exactly_the_inserted_keys(keys, lookup_keys):
    indices = VectorizedHashTable(np.array(keys, np.uint64)).find(
        np.array(lookup_keys + keys, np.uint64)
    )
    assert indices.tolist() == [
        keys.index(key) if key in keys else -1 for key in lookup_keys + keys
    ]
    assert mix64(np.array(keys, np.uint64)).tolist() == [
        mix64_scalar(key) for key in keys
    ]


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
@settings(deadline=None)
def test_union_sets_labels_components_by_smallest_node(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    expected = reference_connected_components(
        list(range(20)), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert union_sets(np.arange(20), left, right).tolist() == expected


@given(st.lists(st.text("aB Ü7,\n\0’", max_size=12)))
@settings(deadline=None)
def test_normalised_texts_and_hashes_are_independent_of_batching(texts):
    batch = NormalisedTexts(texts)
    assert [batch.text(index) for index in range(len(texts))] == list(
        map(normal, texts)
    )
    unbatched_hashes = [
        (single := NormalisedTexts([text])).hashes(
            single.offsets[:1], single.offsets[1:]
        )[0]
        for text in texts
    ]
    assert (
        batch.hashes(batch.offsets[:-1], batch.offsets[1:]).tolist() == unbatched_hashes
    )


def test_rebatch_by_key_never_splits_a_key_across_batches():
    batches = [
        pa.record_batch({"key": keys})
        for keys in ([1, 1], [1], [1, 2], [3, 3], [3, 4, 5], [6])
    ]
    rebatched_keys = [
        table["key"].to_pylist() for table in rebatch_by_key(batches, "key")
    ]
    assert sum(rebatched_keys, []) == [1, 1, 1, 1, 2, 3, 3, 3, 4, 5, 6]
    assert sum(len(set(keys)) for keys in rebatched_keys) == 6


def test_salted_join_distributes_hot_key_without_losing_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = salted_join(
        skewed_df,
        materialize(skewed_df.groupBy("key").count(), "test"),
        ["key"],
        "count",
        ["id"],
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count_if(F.col("count") > 1))
        .collect()
    )
    assert (
        sum(row[1] for row in partition_counts) == 30_000
        and sum(row[2] for row in partition_counts) == 10_000
    )
    assert max(row[2] for row in partition_counts) < 3_000


def test_materialize_with_cleanup_deletes_intermediate_tables(spark):
    existing_df = materialize(spark.range(3), "test")
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(
            materialize_with_cleanup(lambda: materialize(existing_df, "test"), "test")
        )
        return intermediate_dfs[0]

    assert materialize_with_cleanup(compute, "test").count() == existing_df.count() == 3
    assert not Path(urlparse(intermediate_dfs[0].inputFiles()[0]).path).exists()


@pytest.mark.parametrize("cell_members", [4, 1000])
def test_cluster_candidates_finds_all_links_regardless_of_cell_size(
    spark, monkeypatch, cell_members
):
    monkeypatch.setattr(linking, "_SEATS_AT_ONCE", 5)
    rng = random.Random(1)
    values = [rng.randrange(400) for _ in range(150)]
    groups = [{rng.randrange(3), rng.randrange(30)} for _ in values]
    members = [
        (group, node, 10)
        for node, node_groups in enumerate(groups)
        for group in node_groups
    ]

    def make_comparator(table):
        node_values = table["value"].to_numpy()
        return (
            lambda pivot, candidates: abs(node_values[candidates] - node_values[pivot])
            <= 6
        )

    components_df = cluster_candidates(
        spark.createDataFrame(members, "group long, node long, length int"),
        spark.createDataFrame(enumerate(values), "node long, value long"),
        make_comparator,
        cell_members,
    )
    component_by_node = dict(components_df.collect())
    expected = reference_connected_components(
        list(zip(values, groups)), lambda a, b: abs(a[0] - b[0]) <= 6 and a[1] & b[1]
    )
    assert [
        component_by_node.get(node, node) for node in range(len(values))
    ] == expected


def test_large_near_duplicate_group_needs_few_comparisons_per_member(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def make_comparator(table):
        is_near_duplicate = table["node"].to_numpy() >= 2

        def is_linked(pivot, candidates):
            comparison_count.add(len(candidates))
            return is_near_duplicate[candidates] & is_near_duplicate[pivot]

        return is_linked

    nodes_df = spark.range(5000).toDF("node")
    components_df = cluster_candidates(
        nodes_df.selectExpr("0L AS group", "node", "10 AS length"),
        nodes_df,
        make_comparator,
        64,
    )
    assert components_df.groupBy("component").count().collect() == [(2, 4998)]
    assert comparison_count.value < 5 * 5000
