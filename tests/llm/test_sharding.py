"""Test contiguous shard assignment against the optimum computed by dynamic programming."""

import collections
import itertools
import random

import pytest
from pyspark.sql import functions as F

from drainsift.llm.sharding import assign_shards
from tests.llm.corpus import with_conflicting_columns

ROW_SCHEMA = "id long, key long, bytes long"


def optimal_max_shard_size(sizes, n_shards):
    prefix_sums = [0, *itertools.accumulate(sizes)]
    dp = prefix_sums
    for _ in range(n_shards - 1):
        dp = [
            min(max(dp[i], total - prefix_sums[i]) for i in range(end + 1))
            for end, total in enumerate(prefix_sums)
        ]
    return dp[-1]


def place(df, n_shards, **options):
    sharded_df = assign_shards(
        df, n_shards, F.col("key"), F.col("bytes"), F.col("id"), **options
    )
    return sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))


@pytest.mark.parametrize(
    "shards, hot, cells",
    [(24, 0, 1 << 14), (7, 0, 4), (24, 0, 16), (24, 400, 8), (1, 0, 4)],
)
def test_minimizes_max_shard_size(spark, shards, hot, cells):
    rng = random.Random(shards + cells)
    keys = [rng.randrange(400) for _ in range(800)] + [390] * hot
    rows = [
        (row_id, key, int(rng.paretovariate(1.5) * 100))
        for row_id, key in enumerate(keys)
    ]
    sharded_rows = place(
        spark.createDataFrame(rows, ROW_SCHEMA), shards, summary_cells=cells
    )
    assert [row[:3] for row in sharded_rows] == sorted(
        rows, key=lambda row: (row[1], row[0])
    )
    assert len({(row.key, row.shard) for row in sharded_rows}) == len(set(keys))
    bytes_by_key = collections.Counter()
    bytes_by_shard = collections.Counter()
    row_counts = collections.Counter()
    for row in sharded_rows:
        assert row.slot == row_counts[row.shard]
        row_counts[row.shard] += 1
        bytes_by_key[row.key] += row.bytes
        bytes_by_shard[row.shard] += row.bytes
    assert list(bytes_by_shard) == list(range(shards))
    assert max(bytes_by_shard.values()) == optimal_max_shard_size(
        bytes_by_key.values(), shards
    )


def test_spare_capacity_does_not_leave_empty_shards(spark):
    sharded_rows = place(
        spark.range(25).selectExpr("id", "id AS key", "10 AS bytes"), 24
    )
    assert sorted(collections.Counter(row.shard for row in sharded_rows).values()) == [
        1
    ] * 23 + [2]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(1, None, 5), (None, None, None), (2, 7, -3), (2, 7, -3), (3, 8, 10**12)]
    sharded_rows = place(
        with_conflicting_columns(
            spark.createDataFrame(rows, ROW_SCHEMA), "shard", "tie"
        ),
        5,
    )
    expected = [(None, 0, 0), (1, 0, 1), (2, 1, 0), (2, 1, 1), (3, 2, 0)]
    assert [(row.id, row.shard, row.slot) for row in sharded_rows] == expected
    assert {(row["offset"], row["a.b"]) for row in sharded_rows} == {("mine", "mine")}
    assert place(spark.createDataFrame([], ROW_SCHEMA), 3) == []
