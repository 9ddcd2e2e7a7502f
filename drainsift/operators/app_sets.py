"""Frequent itemsets of co-occurring apps, and association rules from app sets to battery drain."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainsift.functions.readings import distinct_apps
from drainsift.operators import rules
from drainsift.operators.cohort import Cohort
from drainsift.operators.itemsets import Thresholds
from drainsift.operators.lookup import lookup_join
from drainsift.workspace import checkpoint


def mine_frequent_app_sets(
    records: DataFrame,
    count_exprs: Mapping[str, Column],
    support_cols: Sequence[str],
    thresholds: Thresholds,
    max_size: int,
) -> DataFrame:
    """Return sets of up to ``max_size`` apps for which any count in ``support_cols`` meets the minimum support.

    ``count_exprs`` maps each count column to a record's contribution and must include ``baskets``. The result has the
    sorted ``items``, the count columns and the ``total`` number of records.

    App lists are filtered to frequent apps and aggregated by distinct list. Each pass then extends only the frequent
    itemsets by one app, so infrequent apps add no candidates regardless of list length.
    """
    sum_exprs = [F.sum(name).alias(name) for name in count_exprs]
    app_lists = (
        records.withColumns(dict(count_exprs))
        .groupBy(F.sort_array(distinct_apps(F.col("apps"))).alias("apps"))
        .agg(*sum_exprs)
    )
    app_lists = checkpoint(
        app_lists.withColumn("list_id", F.monotonically_increasing_id())
    )
    total = app_lists.agg(F.sum("baskets")).first()[0] or 0
    is_frequent = F.greatest(*support_cols, F.lit(0)) >= thresholds.least_count(
        F.lit(total)
    )

    occurrences = app_lists.select(
        "list_id", *count_exprs, F.explode("apps").alias("app")
    )
    frequent_apps = checkpoint(
        occurrences.groupBy("app").agg(*sum_exprs).filter(is_frequent)
    )
    frequent_occurrences = lookup_join(
        occurrences, frequent_apps, ["app"], "baskets", "left_semi"
    )
    filtered_lists = frequent_occurrences.groupBy("list_id", *count_exprs).agg(
        F.sort_array(F.collect_list("app")).alias("apps")
    )
    distinct_lists = checkpoint(
        filtered_lists.filter(F.size("apps") > 1).groupBy("apps").agg(*sum_exprs)
    )
    candidates = _extend_itemsets(
        distinct_lists.selectExpr(
            "CAST(array() AS ARRAY<STRING>) AS items", "apps AS rest", *count_exprs
        )
    )

    itemsets = level_itemsets = frequent_apps.select(
        F.array("app").alias("items"), *count_exprs
    )
    for size in range(2, max_size + 1):
        if size > 2:
            candidates = lookup_join(
                candidates,
                level_itemsets.select("items", "baskets"),
                ["items"],
                "baskets",
                "left_semi",
            )
        candidates = _extend_itemsets(candidates)
        level_itemsets = checkpoint(
            candidates.groupBy("items").agg(*sum_exprs).filter(is_frequent)
        )
        itemsets = itemsets.unionByName(level_itemsets)
    return itemsets.selectExpr("*", f"{total}L AS total")


def find_cooccurring_apps(
    rates: DataFrame, thresholds: Thresholds = Thresholds(), max_size: int = 3
) -> DataFrame:
    """Return frequent sets of two or more ``apps``, with their count (``records``) and ``lift`` over independence."""
    itemsets = mine_frequent_app_sets(
        rates, {"baskets": F.lit(1)}, ["baskets"], thresholds, max_size
    )
    itemsets = itemsets.selectExpr(
        "items AS apps",
        "baskets AS records",
        "baskets / total AS share",
        "explode(items) AS app",
    )
    singletons = itemsets.filter(F.size("apps") == 1).selectExpr(
        "app", "share AS own_share"
    )
    return (
        itemsets.filter(F.size("apps") > 1)
        .join(singletons, "app")
        .groupBy("apps", "records")
        .agg((F.max("share") / F.product("own_share")).alias("lift"))
    )


def mine_drain_rules(
    cohort: Cohort, thresholds: Thresholds = Thresholds(), max_size: int = 3
) -> DataFrame:
    """Return non-redundant rules that predict the cohort's target from sets of up to ``max_size`` apps."""
    target = cohort.features.target
    outcomes = rules.outcome_counts(target)
    records = cohort.labelled.withColumn("baskets", F.lit(1))
    itemsets = mine_frequent_app_sets(
        records,
        {"baskets": F.col("baskets"), **outcomes},
        list(outcomes),
        thresholds,
        max_size,
    )
    return rules.prune_redundant_rules(
        rules.build_rules_from_outcomes(itemsets, target, thresholds)
    )


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Emit one row per app in ``rest``, appending it to ``items`` and leaving only the later apps in ``rest``."""
    return candidates.selectExpr("*", "posexplode(rest) AS (taken, app)").selectExpr(
        "* EXCEPT (items, rest, taken, app)",
        "concat(items, array(app)) AS items",
        "slice(rest, taken + 2, size(rest)) AS rest",
    )
