"""Binary search in a sorted array column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_insertion_index(
    df: DataFrame, output_col: str, sorted_array: Column, value: Column, max_len: int
) -> DataFrame:
    """Add ``output_col`` with the number of elements in ``sorted_array`` less than ``value``, or 0 for a null array.

    The array must be in ascending order with at most ``max_len`` elements. Each binary search step is one projection,
    so the search supports codegen. A higher-order array function would be interpreted and take linear time.
    """
    df = df.withColumn(output_col, F.lit(0))
    for step in (1 << bit for bit in reversed(range(max_len.bit_length()))):
        is_smaller = F.get(sorted_array, F.col(output_col) + (step - 1)) < value
        df = df.withColumn(
            output_col, F.col(output_col) + F.when(is_smaller, step).otherwise(0)
        )
    return df
