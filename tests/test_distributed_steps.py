"""Test lookup joins, row numbering, app similarity and connected components."""

import random

import pytest
from pyspark.sql import functions as F

from drainsift.operators.app_groups import find_similar_app_pairs, find_process_groups
from drainsift.operators.app_sets import find_cooccurring_apps
from drainsift.operators.components import connected_components
from drainsift.operators.lookup import lookup_join
from drainsift.operators.ranking import with_row_number
from drainsift.session import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING
from tests.comparison import assert_same_rows
from tests.telemetry import make_df


def make_session(spark, broadcast_bytes):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, broadcast_bytes)
    session.conf.set(TASK_ROWS_SETTING, 500)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def make_join_inputs(session):
    df = session.range(6000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 1000, 7)) AS key"
    )
    lookup_df = session.range(900).selectExpr(
        "id AS key", "if(id = 0, 2000, 4) AS demand", "string(id) AS answer"
    )
    return df, lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("broadcast_bytes", [0, 500, 10**6])
def test_lookup_join_matches_standard_join(spark, broadcast_bytes, how):
    df, lookup_df = make_join_inputs(make_session(spark, broadcast_bytes))
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], "demand", how).collect(),
        df.join(lookup_df, "key", how).collect(),
    )


def test_lookup_join_avoids_skew_when_table_exceeds_broadcast_threshold(spark):
    joined = lookup_join(*make_join_inputs(make_session(spark, 500)), ["key"], "demand")
    assert (
        joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 700
    )


@pytest.mark.parametrize(
    "broadcast_bytes, absent", [(500, "key = 0"), (0, "key = 0"), (0, "false")]
)
def test_lookup_join_avoids_skew_with_unmatched_hot_key_or_broadcast_disabled(
    spark, broadcast_bytes, absent
):
    df, lookup_df = make_join_inputs(make_session(spark, broadcast_bytes))
    joined = lookup_join(
        df.drop("id"), lookup_df.filter(f"NOT {absent}"), ["key"], "demand", "left"
    )
    assert (
        joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1200
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_records_with_duplicate_ids_keep_separate_app_sets(spark, broadcast_bytes):
    rows = [
        (rate_id, apps) for rate_id in range(20) for apps in (["a", "b"], ["c", "d"])
    ]
    rates = make_df(
        make_session(spark, broadcast_bytes), rows, "rate_id long, apps array<string>"
    )
    assert_same_rows(
        find_cooccurring_apps(rates).collect(),
        [(["a", "b"], 20, 2.0), (["c", "d"], 20, 2.0)],
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = make_session(spark, 0).range(1000, numPartitions=3)
    numbered = with_row_number(df, [F.desc("id")], "place")
    assert numbered.rdd.getNumPartitions() > 1
    assert [tuple(row) for row in numbered.collect()] == [
        (1000 - row_num, row_num) for row_num in range(1, 1001)
    ]
    assert with_row_number(df.filter("id < 0"), ["id"], "place").collect() == []


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    nodes = random.Random(5).sample(range(1000), 100)
    path = nodes[:70]
    star = nodes[70:90]
    cycle = nodes[90:]
    edges = [
        *zip(path, path[1:]),
        *[(star[0], leaf) for leaf in star[1:]],
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    actual = connected_components(
        make_df(spark, edges + edges[:5], "a int, b int")
    ).collect()
    assert_same_rows(
        actual,
        [
            (node, min(component))
            for component in (path, star, cycle)
            for node in component
        ],
    )


def test_large_app_list_counts_towards_similarity_without_pair_explosion(spark):
    names = [f"name {i}" for i in range(12_000)]
    app_lists = (
        [[name] for name in names for _ in range(5)]
        + [names + ["a", "b", "c"]]
        + [["a", "b"]] * 4
        + [["c"]] * 4
    )
    rates = make_df(spark, [(apps,) for apps in app_lists], "apps array<string>")
    assert_same_rows(find_similar_app_pairs(rates).collect(), [("a", "b")])


def test_apps_that_always_cooccur_are_grouped_without_pair_explosion(spark):
    names = [f"name {i:05d}" for i in range(12_000)]
    app_lists = (
        [names] * 5
        + [["a", "b", "c"]] * 5
        + [["c", "d"]] * 5
        + [["e", "f"]] * 4
        + [["g"]] * 9
    )
    groups = find_process_groups(
        make_df(spark, [(apps,) for apps in app_lists], "apps array<string>")
    )
    transitive_group = [
        ("a", "a", 4, 2),
        ("b", "a", 4, 2),
        ("c", "a", 4, 3),
        ("d", "a", 4, 1),
    ]
    assert_same_rows(
        groups.collect(),
        transitive_group + [(name, names[0], 12_000, 11_999) for name in names],
    )
