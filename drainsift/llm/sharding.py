"""Partition an ordered table into contiguous shards, minimising the largest shard without splitting any group.

Rows are processed only with built-in DataFrame functions. Each row gets a cumulative byte offset in sort order, and a
shard may only end at a *boundary*, an offset where a group starts. The search for the shard capacity uses a
bounded-size summary of the boundaries, which Spark refines around the cut points until they are exact.
"""

import bisect
import functools
import itertools
import operator
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drainsift.session import get_parallelism
from drainsift.workspace import checkpoint

_NEIGHBOURS = 2


def assign_shards(
    df: DataFrame,
    shards: int,
    group: Column,
    size: Column,
    order: Column,
    summary_cells: int = 1 << 14,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive zero-based ``slot`` within that shard.

    Rows are sorted by ``group``, which should be a short key, then by ``order``. Each shard is a contiguous range of
    whole groups, chosen to minimise the maximum total ``size`` per shard. Within that optimum, shard sizes are
    balanced. An oversized group produces one oversized shard, but its rows are still numbered across many tasks.
    ``summary_cells`` is the approximate number of summary rows collected per search iteration.

    Null is a regular group key and sorts first. A size that is null or below 1 is treated as 1. Duplicate rows and ties
    get adjacent slots. Only trailing shards can be empty, when groups run out, and empty input produces empty output.
    Existing ``shard`` or ``slot`` columns are replaced; all others are preserved.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    offsets_df, total, n_rows = _compute_global_offsets(
        df.select(F.struct("*"), group, order, F.greatest(size.cast("long"), F.lit(1)))
    )
    boundaries = _BoundarySummary(
        offsets_df.filter("starts_group"), total, n_rows, summary_cells
    )
    cuts = _find_optimal_cuts(boundaries, shards)
    shard = F.expr(_shard_lookup_sql("offset", cuts, 0, shards))
    first_rank = _literal_array_element(
        [boundaries.ranks[cut] for cut in cuts], F.col("shard")
    )
    column_names = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    passthrough_cols = [
        F.col("row").getField(name).alias(name) for name in column_names
    ]
    return offsets_df.withColumn("shard", shard).select(
        *passthrough_cols, "shard", (F.col("rank") - first_rank).alias("slot")
    )


def _compute_global_offsets(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return each ``row`` with its global byte ``offset`` and zero-based ``rank``, plus the total bytes and row count.

    Prefix sums are computed within each range partition, then shifted using one collected summary row per partition.
    """
    df = checkpoint(
        df.toDF("row", "group", "order", "size").withColumn(
            "tie", F.monotonically_increasing_id()
        )
    )
    sort_keys = ["group", "order", "tie"]
    partitioned_df = df.repartitionByRange(
        get_parallelism(df.sparkSession), *sort_keys
    ).withColumn("part", F.spark_partition_id())
    window = Window.partitionBy("part").orderBy(*sort_keys)
    running_size = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_offsets_df = checkpoint(
        partitioned_df.withColumns(
            {
                "offset": running_size - F.col("size"),
                "rank": F.row_number().over(window) - 1,
                "differs": ~F.col("group").eqNullSafe(F.lag("group").over(window)),
            }
        )
    )
    summary_df = local_offsets_df.groupBy("part").agg(
        F.sum("size"), F.count("*"), F.min(F.struct("group")), F.max(F.struct("group"))
    )
    partition_stats = {
        partition_id: stats for partition_id, *stats in summary_df.collect()
    }
    offsets = [0]
    ranks = [0]
    new_group_flags = []
    prev_group = None
    for partition_id in range(max(partition_stats, default=0) + 1):
        size, count, first_group, last_group = partition_stats.get(
            partition_id, (0, 0, prev_group, prev_group)
        )
        offsets.append(offsets[-1] + size)
        ranks.append(ranks[-1] + count)
        new_group_flags.append(int(first_group != prev_group))
        prev_group = last_group
    partition_id = F.col("part")
    global_offsets_df = local_offsets_df.select(
        "row",
        (F.col("offset") + _literal_array_element(offsets, partition_id)).alias(
            "offset"
        ),
        (F.col("rank") + _literal_array_element(ranks, partition_id)).alias("rank"),
        F.when(
            F.col("rank") == 0,
            _literal_array_element(new_group_flags, partition_id) == 1,
        )
        .otherwise(F.col("differs"))
        .alias("starts_group"),
    )
    return global_offsets_df, offsets[-1], ranks[-1]


class _BoundaryCell(NamedTuple):
    """First boundary, last boundary and boundary count within an aligned range of ``2 ** width`` bytes."""

    first: int
    last: int
    boundaries: int
    width: int


class _BoundarySummary:
    """Driver-side summary of the group boundaries, refined on demand.

    In a cell with unresolved interior boundaries, every offset is treated as a boundary. A capacity that is infeasible
    under this relaxation is also infeasible for the actual boundaries.
    """

    def __init__(
        self, boundaries_df: DataFrame, total: int, n_rows: int, summary_cells: int
    ):
        self._table = boundaries_df
        self._summary_cells = summary_cells
        self.total = total
        self.ranks = {0: 0, total: n_rows}
        self._cells = [_BoundaryCell(total, total, 1, 0)]
        self._divide({_BoundaryCell(0, total, n_rows, total.bit_length())})

    def at_most(self, offset: int) -> int:
        """Return the last boundary at or before ``offset``."""
        cell = self._cells[self._index(offset)]
        return (
            cell.last
            if offset >= cell.last
            else offset if cell.boundaries > 2 else cell.first
        )

    def at_least(self, offset: int) -> int:
        """Return the first boundary at or after ``offset``, or the end offset if there is none."""
        offset = min(max(offset, 0), self.total)
        index = self._index(offset)
        cell = self._cells[index]
        if offset > cell.last:
            return self._cells[index + 1].first
        return offset if cell.boundaries > 2 or offset == cell.first else cell.last

    def groups_over(self, size: int) -> list[tuple[int, int]]:
        """Return the start offset and size of each group that spans cells and is larger than ``size``."""
        gaps = (
            (cell.last, next_cell.first - cell.last)
            for cell, next_cell in itertools.pairwise(self._cells)
        )
        return [gap for gap in gaps if gap[1] > size]

    def reveal(self, offsets: Iterable[int]) -> None:
        """Refine the unresolved cells around the given offsets."""
        indices = {self._index(offset) for offset in offsets}
        nearby_cells = {
            cell
            for i in indices
            for cell in self._cells[max(i - _NEIGHBOURS, 0) : i + _NEIGHBOURS + 1]
        }
        self._divide({cell for cell in nearby_cells if cell.boundaries > 2})

    def _index(self, offset: int) -> int:
        return (
            bisect.bisect_right(self._cells, offset, key=operator.attrgetter("first"))
            - 1
        )

    def _divide(self, cells: set[_BoundaryCell]) -> None:
        """Subdivide the given cells in a single pass over the boundaries."""
        split_bits = max((self._summary_cells // len(cells)).bit_length() - 1, 2)
        width_exprs = []
        for width in {cell.width for cell in cells}:
            cell_ids_sql = ", ".join(
                f"{cell.first >> width}L" for cell in cells if cell.width == width
            )
            width_exprs.append(
                F.expr(
                    f"if(shiftright(offset, {width}) IN ({cell_ids_sql}), {max(width - split_bits, 0)}, NULL)"
                )
            )
        matched_df = self._table.withColumn("width", F.coalesce(*width_exprs)).filter(
            "width IS NOT NULL"
        )
        summary_df = matched_df.groupBy(
            "width", F.expr("shiftright(offset, width)")
        ).agg(
            F.min("offset"), F.max("offset"), F.count("*"), F.min("rank"), F.max("rank")
        )
        self._cells = [cell for cell in self._cells if cell not in cells]
        for width, _, first, last, count, first_rank, last_rank in summary_df.collect():
            self._cells.append(_BoundaryCell(first, last, count, width))
            self.ranks.update({first: first_rank, last: last_rank})
        self._cells.sort()


def _find_optimal_cuts(boundaries: _BoundarySummary, shards: int) -> list[int]:
    """Return the start offset of each shard.

    The summary gives a lower bound on the capacity, so cuts that meet it and fall on actual boundaries are optimal.
    """
    greedy_cuts = functools.partial(_find_greedy_cuts, boundaries, shards)
    while True:
        capacity = bisect.bisect_left(
            range(boundaries.total),
            boundaries.total,
            key=lambda size: greedy_cuts(size)[-1],
        )
        cuts = _find_balanced_cuts(boundaries, shards, capacity)
        if all(cut in boundaries.ranks for cut in cuts):
            return cuts
        boundaries.reveal(cuts + greedy_cuts(capacity))


def _find_greedy_cuts(
    boundaries: _BoundarySummary, shards: int, capacity: int
) -> list[int]:
    """Greedily fill each shard up to ``capacity``. The capacity is feasible if the last cut is the end offset."""
    cuts = [0]
    for _ in range(shards):
        cuts.append(boundaries.at_most(cuts[-1] + capacity))
    return cuts


def _find_balanced_cuts(
    boundaries: _BoundarySummary, shards: int, capacity: int
) -> list[int]:
    """Return cuts for a feasible capacity, as close to an even split as the forward and backward greedy cuts allow.

    Purely greedy cuts would push all slack into the last shards, or leave them empty.
    """
    earliest_cuts = [boundaries.total]
    for _ in range(shards - 1):
        earliest_cuts.append(boundaries.at_least(earliest_cuts[-1] - capacity))
    oversized_groups = boundaries.groups_over(boundaries.total // shards)
    cuts = [0]
    for remaining_shards in range(shards, 1, -1):
        start = cuts[-1]
        remaining_oversized = [
            size for offset, size in oversized_groups if offset >= start
        ]
        target = start + (boundaries.total - start - sum(remaining_oversized)) // max(
            remaining_shards - len(remaining_oversized), 1
        )
        nearest = min(
            boundaries.at_most(target),
            boundaries.at_least(target),
            key=lambda cut: abs(cut - target),
        )
        lower_bound = max(
            earliest_cuts[remaining_shards - 1], boundaries.at_least(start + 1)
        )
        cuts.append(
            min(max(nearest, lower_bound), boundaries.at_most(start + capacity))
        )
    return cuts


def _shard_lookup_sql(offset_col: str, cuts: Sequence[int], low: int, high: int) -> str:
    """Build SQL that binary-searches ``[low, high)`` for the index of the last cut at or before ``offset_col``."""
    if high - low == 1:
        return str(low)
    mid = (low + high) // 2
    left_sql = _shard_lookup_sql(offset_col, cuts, low, mid)
    right_sql = _shard_lookup_sql(offset_col, cuts, mid, high)
    return f"if({offset_col} < {cuts[mid]}L, {left_sql}, {right_sql})"


def _literal_array_element(values: Sequence[int], index: Column) -> Column:
    return F.get(F.expr(f"array({', '.join(f'{value}L' for value in values)})"), index)
