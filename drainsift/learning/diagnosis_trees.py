"""Shallow decision trees that identify the conditions associated with high drain for each app."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainsift.functions.features import HIGH_DRAIN, build_item_array
from drainsift.functions.statistics import total_entropy
from drainsift.operators.cohort import Cohorts
from drainsift.operators.lookup import lookup_join
from drainsift.operators.records import build_app_cohorts
from drainsift.operators.usage import count_records_per_app
from drainsift.workspace import checkpoint

# Minimum total information gain for a split. A single item reaches this by chance about 1 in 5,000 times.
_MIN_GAIN_BITS = 10
_MIN_LEAF_SHARE = 0.01


def fit_diagnosis_trees(
    rates: DataFrame, min_share: float = 0.01, max_depth: int = 3, min_leaf: int = 20
) -> DataFrame:
    """Fit a decision tree for each app present in at least ``min_share`` of the records; return one row per node.

    High drain is the top quartile of the app's own rates. The root, node 1, holds all the app's records with a rate.
    A node ``n`` with a ``split_item`` routes records containing that item to node ``2n`` and the rest to ``2n + 1``.
    ``conditions`` is the decision path to the node, and ``high_share`` is its fraction of high-drain records.

    All trees are trained together, one level per pass over the aggregated baskets.
    """
    frequent_apps = count_records_per_app(rates).filter(
        F.col("records") >= max(min_share * rates.count(), 2 * min_leaf)
    )
    cohorts = Cohorts(
        lookup_join(
            build_app_cohorts(rates), frequent_apps, ["app"], "records", "left_semi"
        ),
        ["app"],
    )
    target_item = cohorts.features.target.item()
    baskets = cohorts.baskets.filter(target_item.isNotNull()).select(
        "app",
        F.lit(1).alias("node_no"),
        build_item_array(cohorts.features.conditions).alias("items"),
        "baskets",
        F.when(target_item == HIGH_DRAIN, F.col("baskets")).otherwise(0).alias("high"),
    )
    nodes = (
        baskets.groupBy("app", "node_no")
        .agg(F.sum("baskets").alias("records"), F.sum("high").alias("high_records"))
        .withColumn(
            "smallest_leaf",
            F.greatest(F.col("records") * _MIN_LEAF_SHARE, F.lit(min_leaf)),
        )
        .withColumn("path", F.array().cast("array<string>"))
    )
    levels = []
    for depth in range(max_depth):
        if depth:
            baskets = _descend(baskets, levels[-1])
        levels.append(
            checkpoint(
                nodes.join(
                    _find_best_splits(baskets, nodes), ["app", "node_no"], "left"
                )
            )
        )
        nodes = _build_child_nodes(levels[-1])

    for level in levels:
        nodes = nodes.unionByName(level, allowMissingColumns=True)
    return nodes.selectExpr(
        "app",
        "node_no",
        "size(path) AS depth",
        "array_join(path, ' and ') AS conditions",
        "split.item AS split_item",
        "records",
        "high_records",
        "high_records / records AS high_share",
    )


def _node_entropy(record_count: Column, high_count: Column) -> Column:
    return total_entropy([high_count, record_count - high_count])


def _find_best_splits(baskets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Find each node's ``split`` with the highest information gain, subject to the minimum gain and leaf size."""
    total, high, left, left_high = map(
        F.col, ["records", "high_records", "held", "held_high"]
    )
    entropy_delta = (
        _node_entropy(left, left_high)
        + _node_entropy(total - left, high - left_high)
        - _node_entropy(total, high)
    )
    return (
        baskets.withColumn("item", F.explode("items"))
        .groupBy("app", "node_no", "item")
        .agg(F.sum("baskets").alias("held"), F.sum("high").alias("held_high"))
        .join(nodes, ["app", "node_no"])
        .filter(
            (F.least(left, total - left) >= F.col("smallest_leaf"))
            & (entropy_delta <= -_MIN_GAIN_BITS)
        )
        .groupBy("app", "node_no")
        .agg(F.min(F.struct(entropy_delta, "item", left, left_high)).alias("split"))
    )


def _build_child_nodes(nodes: DataFrame) -> DataFrame:
    left_sql = (
        "2 * node_no, split.held, split.held_high, array_append(path, split.item)"
    )
    right_sql = "2 * node_no + 1, records - split.held, high_records - split.held_high"
    children_sql = f"stack(2, {left_sql}, {right_sql}, array_append(path, concat('not ', split.item)))"
    return nodes.filter("split IS NOT NULL").selectExpr(
        "app",
        "smallest_leaf",
        f"{children_sql} AS (node_no, records, high_records, path)",
    )


def _descend(baskets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Route baskets from split nodes to their children, dropping baskets that have reached a leaf."""
    splits = nodes.filter("split IS NOT NULL").select(
        "app", "node_no", "split.item", "records"
    )
    child_no = F.expr("2 * node_no + int(NOT array_contains(items, item))")
    return (
        lookup_join(baskets, splits, ["app", "node_no"], "records")
        .withColumn("node_no", child_no)
        .select(*baskets.columns)
    )
