"""Frequent and closed itemset mining over basket counts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainsift.functions.features import FeatureSet
from drainsift.operators.cube import compute_iceberg_cube
from drainsift.operators.lookup import lookup_join


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for reporting a pattern. Support and confidence may be columns that are constant within a cohort."""

    min_support: float | Column = 0.01
    min_confidence: float | Column = 0.5
    min_baskets: int = 1

    def __post_init__(self):
        for threshold in (self.min_support, self.min_confidence):
            if not isinstance(threshold, Column) and not 0 <= threshold <= 1:
                raise ValueError(
                    f"support and confidence must lie within 0..1: {threshold}"
                )

    def least_count(self, total: Column) -> Column:
        """Return the minimum support count for a pattern, given ``total`` baskets."""
        return F.greatest(
            F.ceil(total.cast("double") * self.min_support),
            F.lit(max(self.min_baskets, 1)),
        )


def with_totals(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``total``, the number of baskets in each row's cohort. ``baskets`` is scanned twice."""
    if not by:
        return baskets.withColumn("total", baskets.agg(F.sum("baskets")).scalar())
    totals = baskets.groupBy(*by).agg(
        F.sum("baskets").alias("total"), F.count("*").alias("_rows")
    )
    return lookup_join(baskets, totals, by, "_rows").drop("_rows")


def mine_frequent_itemsets(
    baskets: DataFrame, features: FeatureSet, thresholds: Thresholds
) -> DataFrame:
    """Return every itemset that meets the minimum support, with columns ``total``, ``items`` and ``baskets``."""
    min_count = thresholds.least_count(F.col("total"))
    return compute_iceberg_cube(
        with_totals(baskets),
        features.all,
        ["total"],
        ["baskets"],
        ["baskets"],
        min_count,
    )


def explode_immediate_subsets(itemsets: DataFrame) -> DataFrame:
    """Return one row per ``item`` in each itemset, with the remaining items in ``rest``."""
    return itemsets.withColumn("item", F.explode("items")).withColumn(
        "rest", F.array_remove("items", F.col("item"))
    )


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return frequent itemsets with no superset of equal support, flagged ``maximal`` if no superset is frequent.

    Support is anti-monotone, so both checks only need the supersets with one extra item.
    """
    superset_counts = (
        explode_immediate_subsets(itemsets)
        .groupBy(F.col("rest").alias("items"))
        .agg(F.max("baskets").alias("longer"))
    )
    return (
        itemsets.join(superset_counts, "items", "left")
        .filter(~F.col("longer").eqNullSafe(F.col("baskets")))
        .select("items", "baskets", F.col("longer").isNull().alias("maximal"))
    )
