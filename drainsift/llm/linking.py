"""Compute connected components of verified matches within candidate groups, without materializing all pairs.

A *cell* is a set of candidates small enough for one task, which links them with union-find and skips pairs that are
already connected. A group too large for one cell is hash-partitioned into many overlapping cells, which connects a
large set of near-duplicates in linear time. Nodes still outside the group's main component (*outsiders*) are then
compared with every group member, cell by cell, so no match is missed.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainsift.llm.arrays import split_by_size, concat_ranges, run_offsets, union_sets
from drainsift.llm.frames import salted_join, materialize
from drainsift.operators.components import connected_components
from drainsift.session import repartition_by_keys

# Given the rows of some cells, returns a predicate telling which of the rows `others` match the row `pivot`.
Matcher = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]
# Like Matcher, but the predicate takes one pivot for each row in `others`.
BatchMatcher = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]

CELL_MEMBERS = 256

_ALL, _OUTSIDER, _FACED = range(3)
_SEATS_AT_ONCE = 1 << 12
_PAIRS_AT_ONCE = 1 << 15
_FEW_PARTS = 4
_MEMBER_CHARS = 1 << 14
_PIECE_BYTES = 1 << 20
_TASK_EDGES = 1 << 20


def cluster_candidates(
    members: DataFrame,
    payloads: DataFrame,
    comparer: Matcher | BatchMatcher,
    cell_members: int,
    find_isolated: Callable[[DataFrame], DataFrame] | None = None,
    in_bulk: bool = False,
) -> DataFrame:
    """Return each linked ``node`` with its ``component``, identified by the component's smallest node.

    ``members`` has distinct rows of ``group``, ``node`` and text ``length``. ``payloads`` has one row per ``node`` with
    the columns ``comparer`` needs. Both should be materialized. Two nodes are linked if they share a group and the
    comparer reports a match. A cell holds about ``cell_members`` nodes, or fewer if their texts are long.

    For groups with very many outsiders, ``find_isolated`` receives the members and returns those that provably have no
    match in their group, so their comparisons can be skipped. With ``in_bulk``, the comparer receives pairs from many
    pivots and cells in one call.
    """
    link_fn = functools.partial(
        _link_cells_batched if in_bulk else _link_cells, comparer
    )
    members = members.select(
        "group", "node", (F.floor(F.col("length") / _MEMBER_CHARS) + 1).alias("weight")
    )
    group_loads = members.groupBy("group").agg(F.sum("weight").alias("load"))
    large_groups = materialize(
        group_loads.filter(F.col("load") > cell_members), "large-groups"
    )
    if large_groups.isEmpty():
        return _compute_components(
            _compute_edges(_assign_to_cells(members, payloads, F.col("group")), link_fn)
        )

    with_load = salted_join(members, large_groups, ["group"], "load", ["node"], "left")
    num_cells = F.ceil(F.coalesce("load", F.lit(1)) * 2 / max(cell_members, 2))
    cell_ids = F.array_distinct(
        F.array(
            *(F.xxhash64("group", _hash_partition(seed, num_cells)) for seed in (1, 2))
        )
    )
    components = _compute_components(
        _compute_edges(
            _assign_to_cells(with_load, payloads, F.explode(cell_ids)), link_fn
        )
    )

    labeled = with_load.filter("load IS NOT NULL").join(components, "node", "left")
    labeled = materialize(
        labeled.selectExpr(
            "group", "node", "weight", "coalesce(component, node) AS label"
        ),
        "crowds",
    )
    unmerged = materialize(
        _find_unmerged_groups(labeled, cell_members), "divided-groups"
    )
    if (
        find_isolated
        and not (
            fragmented := unmerged.filter(f"outsider_parts > {_FEW_PARTS}")
        ).isEmpty()
    ):
        isolated = find_isolated(
            salted_join(labeled, fragmented, ["group"], "load", ["node"]).select(
                "group", "node"
            )
        )
        labeled = materialize(
            labeled.join(isolated, ["group", "node"], "left_anti"), "crowds"
        )
        unmerged = materialize(
            _find_unmerged_groups(labeled, cell_members), "divided-groups"
        )
    if unmerged.isEmpty():
        return components
    missed_edges = _compute_edges(
        _facing_outsiders(
            salted_join(labeled, unmerged, ["group"], "load", ["node"]), payloads
        ),
        link_fn,
    )
    return (
        components
        if missed_edges.isEmpty()
        else _compute_components(components.union(missed_edges))
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into small tables, keeping all rows for a key in the same table."""
    pending = []
    for batch in batches:
        chunk_rows = max(len(batch) * _PIECE_BYTES // max(batch.nbytes, 1), 1)
        for start in range(0, len(batch), chunk_rows):
            chunk = batch.slice(start, chunk_rows)
            keys = chunk[key].to_numpy()
            last_key_start = np.searchsorted(keys, keys[-1])
            if last_key_start or pending and pending[-1][key][0].as_py() != keys[0]:
                yield pa.Table.from_batches([*pending, chunk[:last_key_start]])
                pending = []
            pending.append(chunk[last_key_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def _hash_partition(seed: int, num_partitions: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "node"), num_partitions)


def _assign_to_cells(
    members: DataFrame, payloads: DataFrame, cell: Column
) -> DataFrame:
    """Assign members to cells for all-pairs comparison and attach their payloads."""
    assignments = members.select(
        cell.alias("cell"),
        F.lit(_ALL).alias("side"),
        F.col("node").alias("label"),
        "node",
    )
    return payloads.join(assignments.hint("shuffle_hash"), "node")


def _find_unmerged_groups(labeled: DataFrame, cell_members: int) -> DataFrame:
    """Return groups with members outside their ``main`` label, with partition counts for outsiders and all members."""
    label_weights = labeled.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    groups = label_weights.groupBy("group").agg(
        F.max_by("label", "weight").alias("main"),
        F.sum("weight").alias("load"),
        F.ceil(F.sum("weight") / cell_members).alias("member_parts"),
        F.ceil((F.sum("weight") - F.max("weight")) / cell_members).alias(
            "outsider_parts"
        ),
    )
    return groups.filter("outsider_parts > 0")


def _facing_outsiders(members: DataFrame, payloads: DataFrame) -> DataFrame:
    """Assign members to cells that pair each partition of a group's outsiders with each partition of the whole group.

    An outsider may belong to very many cells, so its rows are replicated in two steps with a shuffle in between.
    """
    sides = F.when(F.col("label") == F.col("main"), F.lit([_FACED])).otherwise(
        F.lit([_OUTSIDER, _FACED])
    )
    is_outsider = F.col("side") == _OUTSIDER
    last_partition = (
        F.when(is_outsider, F.col("member_parts")).otherwise(F.col("outsider_parts"))
        - 1
    )
    chunks = members.withColumn("side", F.explode(sides))
    chunks = chunks.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_partition, F.lit(_SEATS_AT_ONCE)))
    )
    with_payloads = repartition_by_keys(
        payloads.join(chunks.hint("shuffle_hash"), "node"), "node", "start"
    )
    end = F.least(F.col("start") + _SEATS_AT_ONCE - 1, last_partition)
    assignments = with_payloads.withColumn("faced", F.explode(F.sequence("start", end)))
    outsider_cell = F.xxhash64(
        "group", _hash_partition(3, F.col("outsider_parts")), "faced"
    )
    member_cell = F.xxhash64(
        "group", "faced", _hash_partition(4, F.col("member_parts"))
    )
    cell = F.when(is_outsider, outsider_cell).otherwise(member_cell)
    return assignments.select(cell.alias("cell"), "side", "label", *payloads.columns)


def _compute_edges(
    assignments: DataFrame,
    link_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Return edges between labels that span the components found within each cell."""
    cells = assignments.repartition("cell").sortWithinPartitions("cell", "side", "node")
    return materialize(cells.mapInArrow(link_fn, "one long, other long"), "links")


def _link_cells(
    comparer: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in rebatch_by_key(batches, "cell"):
        is_match = comparer(rows)
        sides = rows["side"].to_numpy()
        old_labels = rows["label"].to_numpy()
        new_labels = old_labels.copy()
        for start, end in itertools.pairwise(
            run_offsets(rows["cell"].to_numpy()).tolist()
        ):
            labels = new_labels[start:end]
            num_pivots = int(np.searchsorted(sides[start:end], _FACED))
            for pivot in range(num_pivots):
                first_candidate = (
                    pivot + 1 if sides[start + pivot] == _ALL else num_pivots
                )
                others = first_candidate + np.flatnonzero(
                    labels[first_candidate:] != labels[pivot]
                )
                if (
                    len(others)
                    and (match_mask := is_match(start + pivot, start + others)).any()
                ):
                    matched = labels[others[match_mask]]
                    labels[
                        (
                            labels == matched
                            if len(matched) == 1
                            else np.isin(labels, matched)
                        )
                    ] = labels[pivot]
        yield pa.record_batch(
            {
                "one": old_labels[old_labels != new_labels],
                "other": new_labels[old_labels != new_labels],
            }
        )


def _link_cells_batched(
    comparer: BatchMatcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link cells in rounds that start with one pivot per cell and double, as early pivots connect most duplicates."""
    for rows in rebatch_by_key(batches, "cell"):
        is_match = comparer(rows)
        sides = rows["side"].to_numpy()
        row_idx = np.arange(len(rows))
        labels, label_idx = np.unique(rows["label"].to_numpy(), return_inverse=True)
        offsets, roots = run_offsets(rows["cell"].to_numpy()), np.arange(len(labels))
        starts, ends = (
            bounds.repeat(np.diff(offsets)) for bounds in (offsets[:-1], offsets[1:])
        )
        num_targets = np.add.reduceat(
            sides == _FACED, offsets[:-1], dtype=np.int64
        ).repeat(np.diff(offsets))
        candidate_starts = np.where(sides == _ALL, row_idx + 1, ends - num_targets)
        rounds = np.frexp(row_idx - starts)[1]
        for round_idx in range(rounds.max() + 1):
            pivots = np.flatnonzero((rounds == round_idx) & (sides != _FACED))
            pair_counts = ends[pivots] - candidate_starts[pivots]
            for low, high in split_by_size(pair_counts, _PAIRS_AT_ONCE):
                chunk_pivots = pivots[low:high]
                sizes = pair_counts[low:high]
                pairs = np.stack(
                    [
                        chunk_pivots.repeat(sizes),
                        concat_ranges(candidate_starts[chunk_pivots], sizes),
                    ]
                )
                pairs = pairs.compress(
                    np.not_equal(*roots[label_idx].take(pairs)), axis=1
                )
                if pairs.size:
                    roots = union_sets(roots, *label_idx[pairs[:, is_match(*pairs)]])
        yield pa.record_batch({"one": labels, "other": labels[roots]}).filter(
            labels != labels[roots]
        )


def _compute_components(edges: DataFrame) -> DataFrame:
    """Compute connected components, first contracting each partition's edges into stars to reduce distributed work."""
    partitioned = edges.toDF("one", "other").repartition(
        max(math.ceil(edges.count() / _TASK_EDGES), 1)
    )
    stars = materialize(
        partitioned.mapInArrow(_contract_edges, "one long, other long"), "stars"
    )
    return materialize(connected_components(stars), "components")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, endpoints = np.unique(
            np.append(edges["one"].to_numpy(), edges["other"].to_numpy()),
            return_inverse=True,
        )
        roots = nodes[union_sets(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
        yield pa.record_batch(
            {"one": nodes[nodes != roots], "other": roots[nodes != roots]}
        )
