"""Exact top-k inner product search, using a dual cover tree search over blocks of queries and vectors."""

import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from drainsift.llm.cover_tree import SCORE_SENTINEL, CoverTree, DualTreeSearch
from drainsift.llm.frames import materialize
from drainsift.operators.ranking import with_row_number
from drainsift.session import get_parallelism, repartition_by_keys
from drainsift.workspace import checkpoint

_TILES_PER_TASK = 4


class IndexStats(NamedTuple):
    """The number of ``trees`` in a query or data index, and the size of the ``largest`` tree in bytes."""

    trees: int
    largest: int


def quantise(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    doubles = vector.cast("array<double>")
    all_finite = F.forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_rows: int = 8192,
    strip_bytes: int = 1 << 26,
) -> DataFrame:
    """Return up to ``k`` vectors with the largest inner product for each query, excluding those with the query's id.

    Both inputs have a ``vec_id`` and an integer ``vector``. The result has ``query_id``, a 1-based ``rank``, ``vec_id``
    and ``score``; ties go to the smaller id. Both sides are indexed once, in blocks of about ``block_rows`` rows. The
    trees are partitioned into strips of up to about ``strip_bytes``. Each pair of strips (a tile) is searched
    independently and yields ``k`` rows per query, so neither side has to fit in memory. Within a tile, results from
    earlier trees prune the search of later ones.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and scores are clamped to the
    64-bit range. Duplicate vectors get consecutive ranks. Identical queries are deduplicated, while different queries
    that share an id are searched separately. Empty inputs produce no rows, and extra columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    distinct_queries = materialize(
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("variant", F.xxhash64("vector")),
        "search-queries",
    )
    num_query_blocks = max(math.ceil(distinct_queries.count() / block_rows), 1)
    query_trees = checkpoint(
        distinct_queries.withColumn(
            "block", F.pmod(F.xxhash64("vec_id", "variant"), F.lit(num_query_blocks))
        )
        .groupBy("block")
        .applyInArrow(_build_query_tree, "block long, tree binary")
    )
    data_index = _filter_valid_vectors(vectors).mapInArrow(
        functools.partial(_build_data_trees, block_rows), "tree binary"
    )
    data_index = checkpoint(
        data_index.withColumn("name", F.monotonically_increasing_id())
    )
    block_numbers = with_row_number(data_index.select("name"), ["name"], "block")
    data_trees = data_index.join(block_numbers.hint("shuffle_hash"), "name")
    tasks = get_parallelism(vectors.sparkSession)
    query_strips, data_strips = compute_strip_counts(
        _compute_index_stats(query_trees),
        _compute_index_stats(data_index),
        strip_bytes,
        tasks,
    )

    def group_by_tile(
        trees: DataFrame,
        strip_col: str,
        num_strips: int,
        other_strip_col: str,
        num_other_strips: int,
    ) -> GroupedData:
        other_strip_ids = F.explode(F.sequence(F.lit(0), F.lit(num_other_strips - 1)))
        replicated = trees.select(
            "tree",
            (F.col("block") % num_strips).cast("int").alias(strip_col),
            other_strip_ids.alias(other_strip_col),
        )
        tile_id = F.col("query_strip").cast("long") * data_strips + F.col("data_strip")
        return repartition_by_keys(
            replicated.select(tile_id.alias("tile"), "tree"), "tile"
        ).groupBy("tile")

    def search(query_side: pa.Table, data_side: pa.Table) -> pa.Table:
        return _search_tile(query_side, data_side, k)

    query_tiles = group_by_tile(
        query_trees, "query_strip", query_strips, "data_strip", data_strips
    )
    data_tiles = group_by_tile(
        data_trees, "data_strip", data_strips, "query_strip", query_strips
    )
    candidates = query_tiles.cogroup(data_tiles).applyInArrow(
        search, "query_id long, variant long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "variant").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def compute_strip_counts(
    query_stats: IndexStats, data_stats: IndexStats, strip_bytes: int, tasks: int
) -> tuple[int, int]:
    """Return query and data strip counts that bound the strip size and give each task a few tiles.

    Each side is shuffled once per strip of the other side, so shuffle cost is lowest when all strips are the same size.
    """

    def count_strips(stats: IndexStats, target_strips: float) -> int:
        return max(
            math.ceil(stats.trees / max(strip_bytes // stats.largest, 1)),
            min(math.ceil(target_strips), stats.trees),
        )

    target_tiles = _TILES_PER_TASK * tasks
    query_strips = count_strips(
        query_stats,
        math.sqrt(target_tiles * math.prod(query_stats) / math.prod(data_stats)),
    )
    return query_strips, count_strips(data_stats, target_tiles / query_strips)


def _compute_index_stats(trees: DataFrame) -> IndexStats:
    num_trees, max_tree_bytes = trees.agg(F.count("*"), F.max(F.length("tree"))).first()
    return IndexStats(num_trees or 1, max_tree_bytes or 1)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return rows.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _build_serialised_tree(rows: pa.Table, *label_cols: str) -> bytes:
    vectors = rows["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    points = np.zeros((len(rows), lengths.max()), np.int64)
    points[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return CoverTree.build(
        np.column_stack([rows[name].to_numpy() for name in label_cols]), points
    ).to_bytes()


def _build_query_tree(rows: pa.Table) -> pa.Table:
    return pa.table(
        {
            "block": rows["block"][:1],
            "tree": [_build_serialised_tree(rows, "vec_id", "variant")],
        }
    )


def _build_data_trees(
    block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build trees within each input partition, so that duplicate vectors cannot produce an oversized block."""
    buffered_batches = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered_batches, batch])
        while len(rows) >= block_rows:
            yield pa.record_batch(
                {"tree": [_build_serialised_tree(rows[:block_rows], "vec_id")]}
            )
            rows = rows[block_rows:]
        buffered_batches = rows.to_batches() if len(rows) else []
    if buffered_batches:
        yield pa.record_batch(
            {
                "tree": [
                    _build_serialised_tree(
                        pa.Table.from_batches(buffered_batches), "vec_id"
                    )
                ]
            }
        )


def _search_tile(query_side: pa.Table, data_side: pa.Table, k: int) -> pa.Table:
    results = [np.zeros((4, 0), np.int64)]
    if data_trees := [CoverTree.from_bytes(tree.as_py()) for tree in data_side["tree"]]:
        results += [
            _search_top_k(CoverTree.from_bytes(tree.as_py()), data_trees, k)
            for tree in query_side["tree"]
        ]
    return pa.table(
        list(np.hstack(results)), ["query_id", "variant", "vec_id", "score"]
    )


def _search_top_k(
    query_tree: CoverTree, data_trees: list[CoverTree], k: int
) -> np.ndarray:
    search = None
    for data_tree in data_trees:
        # Dimensions missing from one side do not affect the score, and dropping them can only reduce distances.
        shared_dims = min(query_tree.points.shape[1], data_tree.points.shape[1])
        truncated_trees = [
            tree._replace(points=tree.points[:, :shared_dims])
            for tree in (query_tree, data_tree)
        ]
        search = DualTreeSearch(*truncated_trees, k, earlier=search)
    query_idx, result_idx = np.nonzero(search.scores != SCORE_SENTINEL)
    return np.stack(
        [
            *query_tree.labels[query_idx].T,
            search.ids[query_idx, result_idx],
            search.scores[query_idx, result_idx],
        ]
    )
