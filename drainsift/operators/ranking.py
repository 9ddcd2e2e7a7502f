"""Assign global row numbers without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainsift.workspace import checkpoint

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort ``df`` and add consecutive 1-based row numbers as ``output_col``. The result preserves the sort order.

    Each range partition numbers its own rows; only per-partition row counts are collected to compute the offsets.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _POSITION_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [1]
    for index in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(index, 0))
    offset = F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return sorted_df.withColumn(
        output_col, offset + F.col(output_col).bitwiseAND((1 << _POSITION_BITS) - 1)
    )
