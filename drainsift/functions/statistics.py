"""Statistical helpers for pre-aggregated columns."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_columns(columns: Sequence[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return functools.reduce(operator.add, columns)


def total_entropy(class_counts: Sequence[Column]) -> Column:
    """Return the entropy of the class distribution in bits, multiplied by the total row count."""
    total = sum_columns(class_counts)
    return sum_columns(
        [
            F.when(count > 0, count * F.log2(total / count)).otherwise(0.0)
            for count in class_counts
        ]
    )


def uniform_hash(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a pseudorandom value in [0, 1), independent of partitioning and retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)
