"""Convert flat records to baskets: fit cut points, label readings and count identical baskets.

A basket has at most one item per feature, so it is stored as one label column per feature. Identical baskets are
aggregated into one row with a count before any shuffle. The row count is bounded by the number of label combinations,
so downstream mining costs about the same for a billion records as for a trillion.
"""

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainsift.functions import literals
from drainsift.functions.features import FeatureSet, NumericFeature, build_item_array
from drainsift.operators.lookup import lookup_join
from drainsift.operators.quantiles import compute_approximate_cuts, compute_exact_cuts

Cuts = Mapping[str, Sequence[float]]


def fit_cuts(
    records: DataFrame,
    features: Sequence[NumericFeature],
    rank_error: float | None = None,
) -> Cuts:
    """Compute cut points for each feature that has values: exact by default, approximate if ``rank_error`` is set."""
    if rank_error is None:
        cuts_df = compute_exact_cuts(records, features)
    else:
        cuts_df = compute_approximate_cuts(records, features, rank_error=rank_error)
    cuts = {}
    for row in sorted(cuts_df.collect()):
        cuts.setdefault(row.feature, []).append(row.cut)
    return cuts


def with_cuts(records: DataFrame, features: FeatureSet, cuts: Cuts) -> DataFrame:
    """Add the same cut points to every record, as literals that are constant-folded into the label expressions."""
    cut_literals = {
        f.cuts_column: map(literals.number, cuts.get(f.name, ()))
        for f in features.binned
    }
    return records.selectExpr(
        "*",
        *[
            f"{literals.typed_array_sql(values, 'DOUBLE')} AS {name}"
            for name, values in cut_literals.items()
        ],
    )


def pivot_cuts(cuts: DataFrame, features: FeatureSet, by: Sequence[str]) -> DataFrame:
    """Pivot one row per cut point into one row per group, with an array of cut points for each feature."""

    def build_cuts_array(feature: NumericFeature) -> Column:
        cut_exprs = [
            f"max(if(feature = '{feature.name}' AND cut_no = {cut_no}, cut, NULL))"
            for cut_no in range(1, feature.bins)
        ]
        return F.expr(
            f"array_compact({literals.typed_array_sql(cut_exprs, 'DOUBLE')}) AS {feature.cuts_column}"
        )

    return cuts.groupBy(*by).agg(
        F.max("n_values").alias("n_values"), *map(build_cuts_array, features.binned)
    )


def with_group_cuts(
    records: DataFrame, group_cuts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each record to its group's cut points, as returned by :func:`pivot_cuts`."""
    return lookup_join(records, group_cuts, by, "n_values", "left").drop("n_values")


def with_labels(records: DataFrame, features: FeatureSet) -> DataFrame:
    """Add a label column for each feature and drop the cut point columns."""
    label_exprs = [
        f"{feature.label_sql()} AS {feature.label_column}" for feature in features.all
    ]
    return records.selectExpr("*", *label_exprs).drop(
        *[feature.cuts_column for feature in features.binned]
    )


def count_baskets(
    labelled: DataFrame,
    features: FeatureSet,
    by: Sequence[Column | str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group and distinct basket, with its count in ``baskets``."""
    basket_count = F.sum(weight) if weight else F.count("*")
    return labelled.groupBy(*by, *features.label_columns).agg(
        basket_count.alias("baskets")
    )


def bin_edges_by_legend(features: FeatureSet) -> Column:
    """Build a map from each published feature's legend key to its bin edges. Requires the cut point columns."""
    entries = sorted(
        f"{literals.text(feature.legend.key)}, {feature.edges_sql()}"
        for feature in features.published
    )
    return F.expr(f"CAST(map({', '.join(entries)}) AS MAP<STRING, ARRAY<DOUBLE>>)")


def compute_item_shares(
    baskets_by_side: Mapping[str, DataFrame], features: FeatureSet
) -> DataFrame:
    """Return each ``item`` with ``<side>_baskets`` and ``<side>_share`` for every named DataFrame of basket counts."""
    tagged_dfs = [
        baskets.withColumn("side", F.lit(side))
        for side, baskets in baskets_by_side.items()
    ]
    items = functools.reduce(DataFrame.unionByName, tagged_dfs).withColumn(
        "item", F.explode(build_item_array(features.all))
    )
    count_exprs = [
        F.expr(f"sum(if(side = '{side}', baskets, 0)) AS {side}_baskets")
        for side in baskets_by_side
    ]
    share_exprs = {
        f"{side}_share": F.col(f"{side}_baskets")
        / baskets.agg(F.sum("baskets")).scalar()
        for side, baskets in baskets_by_side.items()
    }
    return items.groupBy("item").agg(*count_exprs).withColumns(share_exprs)
