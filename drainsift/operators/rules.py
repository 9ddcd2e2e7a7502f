"""Association rule generation, pruning and ranking.

A rules DataFrame has the columns ``antecedents`` (a sorted array of items), ``consequent``, ``confidence`` and
``baskets``, the number of baskets that contain all the rule's items.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainsift.functions.features import FeatureSet, NumericFeature
from drainsift.operators.cube import compute_iceberg_cube
from drainsift.operators.itemsets import (
    Thresholds,
    explode_immediate_subsets,
    with_totals,
)
from drainsift.operators.ranking import with_row_number
from drainsift.workspace import checkpoint

_RULE_KEY = ["antecedents", "consequent"]

# Subsets of an antecedent, as bit masks over its items. Proper subsets include the empty set unless marked non-empty.
_ALL_ITEMS_MASK = "(shiftleft(1L, size(antecedents)) - 1)"
_PROPER_SUBSET_MASKS = f"sequence(0, {_ALL_ITEMS_MASK} - 1)"
_NONEMPTY_PROPER_SUBSET_MASKS = (
    f"if(size(antecedents) > 1, sequence(1, {_ALL_ITEMS_MASK} - 1), NULL)"
)
_IMMEDIATE_SUBSET_MASKS = (
    f"transform(antecedents, (item, place) -> {_ALL_ITEMS_MASK} - shiftleft(1L, place))"
)


def outcome_counts(target: NumericFeature) -> dict[str, Column]:
    """Split the ``baskets`` count of a labelled row into one count column per target label."""
    label = F.col(target.label_column)
    baskets = F.col("baskets")
    return {
        f"outcome_{i}": F.when(label == outcome, baskets).otherwise(0)
        for i, outcome in enumerate(target.labels)
    }


def build_rules_from_outcomes(
    itemsets: DataFrame,
    target: NumericFeature,
    thresholds: Thresholds,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the qualifying rules from itemsets with ``total``, ``baskets`` and the :func:`outcome_counts` columns."""
    outcome_structs = [
        F.struct(
            F.lit(f"{target.name}={label}").alias("consequent"),
            F.col(count_col).alias("baskets"),
        )
        for label, count_col in zip(target.labels, outcome_counts(target))
    ]
    matched = F.col("baskets").alias("matched")
    return (
        itemsets.select(
            *group_cols,
            "total",
            F.col("items").alias("antecedents"),
            matched,
            F.inline(F.array(*outcome_structs)),
        )
        .withColumn("confidence", F.col("baskets") / F.col("matched"))
        .filter(meets_thresholds(thresholds))
        .drop("matched")
    )


def meets_thresholds(thresholds: Thresholds) -> Column:
    """Return a predicate for minimum support and confidence. Each rule must include its cohort's ``total``."""
    is_frequent = F.col("baskets") >= thresholds.least_count(F.col("total"))
    return is_frequent & (F.col("confidence") >= thresholds.min_confidence)


def mine_target_rules(
    baskets: DataFrame,
    features: FeatureSet,
    thresholds: Thresholds,
    group_cols: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Mine each cohort's qualifying rules that predict the target from conditions, including the cohort's ``total``.

    The target is aggregated rather than mined as an item: every set of conditions has one count per target label. This
    puts the numerator and denominator of a rule's confidence in one row, and prunes by the rule's own support rather
    than by the antecedent's.
    """
    outcome_cols = outcome_counts(features.target)
    cells = with_totals(baskets, group_cols).withColumns(outcome_cols)
    if group_cols:
        cells = cells.filter(F.col("total") >= thresholds.min_baskets)
    min_count = thresholds.least_count(F.col("total"))
    count_cols = ["baskets", *outcome_cols]
    itemsets = compute_iceberg_cube(
        cells,
        features.conditions,
        [*group_cols, "total"],
        count_cols,
        list(outcome_cols),
        min_count,
        partitions,
    )
    return build_rules_from_outcomes(itemsets, features.target, thresholds, group_cols)


def generate_association_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Generate all single-consequent rules from frequent itemsets, with ``support`` and ``lift``."""
    antecedent_counts = itemsets.select(
        F.col("items").alias("rest"), F.col("baskets").alias("matched")
    )
    item_counts = itemsets.filter(F.size("items") == 1).selectExpr(
        "get(items, 0) AS item", "baskets AS own"
    )
    confidence = F.col("baskets") / F.col("matched")
    return (
        explode_immediate_subsets(itemsets)
        .join(antecedent_counts, "rest")
        .filter(confidence >= min_confidence)
        .join(item_counts, "item")
        .select(
            F.col("rest").alias("antecedents"),
            F.col("item").alias("consequent"),
            confidence.alias("confidence"),
            "baskets",
            "total",
            (F.col("baskets") / F.col("total")).alias("support"),
            (confidence / (F.col("own") / F.col("total"))).alias("lift"),
        )
    )


def filter_by_consequent(rules: DataFrame, feature: str) -> DataFrame:
    """Return the rules whose consequent is an item of ``feature``."""
    return rules.filter(F.col("consequent").startswith(f"{feature}="))


def with_covering_rule(rules: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``covered_by``: the comma-separated antecedent of the shortest covering rule, or null if there is none.

    A rule covers another if both have the same consequent and exactly the same confidence, and its antecedent is a
    proper subset. An equi-join on each rule's subsets avoids comparing all pairs of rules with the same confidence.
    """
    sort_key = F.struct(
        F.size("simpler").alias("size"), F.array_join("simpler", ",").alias("text")
    )
    covering_rules = (
        _find_covering_rules(rules, group_cols, _NONEMPTY_PROPER_SUBSET_MASKS)
        .groupBy(*group_cols, *_RULE_KEY)
        .agg(F.min(sort_key)["text"].alias("covered_by"))
    )
    return rules.join(covering_rules, [*group_cols, *_RULE_KEY], "left")


def prune_redundant_rules(
    rules: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Drop the rules that are covered by another rule. ``rules`` is scanned several times.

    A covering rule has the same confidence, at least the same support and a subset of the covered rule's items, so the
    result is the same whether pruning runs before or after raising a threshold or excluding a feature.
    """
    if group_cols:
        # Many cohorts yield millions of rules. Most redundant ones are covered by a rule one item shorter, so drop
        # those before checking all subsets. This is safe because a shortest covering rule is never itself redundant.
        rules = checkpoint(
            _drop_covered_rules(rules, group_cols, _IMMEDIATE_SUBSET_MASKS)
        )
    return _drop_covered_rules(rules, group_cols, _NONEMPTY_PROPER_SUBSET_MASKS)


def filter_productive_rules(
    rules: DataFrame, frequent_rules: DataFrame, base_rates: DataFrame
) -> DataFrame:
    """Keep the ``rules`` whose confidence exceeds the maximum over their generalizations, added as ``best_simpler``.

    ``frequent_rules`` must contain all rules at the same minimum support, regardless of confidence. ``base_rates``
    holds the ``confidence`` of the empty antecedent for each ``consequent``.
    """
    generalizations = frequent_rules.select(
        F.col("antecedents").alias("simpler"), "consequent", "confidence"
    ).unionByName(base_rates.withColumn("simpler", F.array().cast("array<string>")))
    return (
        _explode_antecedent_subsets(rules, _PROPER_SUBSET_MASKS)
        .join(
            generalizations.withColumnRenamed("confidence", "simpler_confidence"),
            ["simpler", "consequent"],
        )
        .groupBy(*rules.columns)
        .agg(F.max("simpler_confidence").alias("best_simpler"))
        .filter(F.col("confidence") > F.col("best_simpler"))
    )


def report_order() -> list[Column]:
    """Return the report sort order: confidence descending, then antecedent size, antecedent text and consequent."""
    return [
        F.desc("confidence"),
        F.size("antecedents"),
        F.array_join("antecedents", ","),
        F.col("consequent"),
    ]


def rank_rules(rules: DataFrame) -> DataFrame:
    """Rank the rules by :func:`report_order`, adding the 1-based row number as ``place``."""
    return with_row_number(rules, report_order(), "place")


def _explode_antecedent_subsets(rules: DataFrame, masks_sql: str) -> DataFrame:
    """Return one row per rule and antecedent subset selected by ``masks_sql``, with the subset in ``simpler``."""
    exploded = rules.selectExpr("*", f"explode({masks_sql}) AS _chosen")
    subset_sql = (
        "filter(antecedents, (item, place) -> bit_get(_chosen, place) = 1) AS simpler"
    )
    return exploded.selectExpr("* EXCEPT (_chosen)", subset_sql)


def _find_covering_rules(
    rules: DataFrame, group_cols: Sequence[str], masks_sql: str
) -> DataFrame:
    """Return one row per rule and covering antecedent (``simpler``) among the subsets selected by ``masks_sql``."""
    match_cols = [*group_cols, "consequent", "confidence"]
    candidates = _explode_antecedent_subsets(
        rules.selectExpr(*match_cols, "antecedents"), masks_sql
    )
    return _filter_by_join(
        candidates,
        rules.selectExpr(*match_cols, "antecedents AS simpler"),
        [*match_cols, "simpler"],
        "left_semi",
    )


def _drop_covered_rules(
    rules: DataFrame, group_cols: Sequence[str], masks_sql: str
) -> DataFrame:
    return _filter_by_join(
        rules,
        _find_covering_rules(rules, group_cols, masks_sql),
        [*group_cols, *_RULE_KEY],
        "left_anti",
    )


def _filter_by_join(
    left: DataFrame, right: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Run a semi or anti join with a hash as the leading join key, so the sort can avoid comparing item arrays."""
    hash_sql = f"xxhash64({', '.join(join_keys)}) AS _digest"
    return (
        left.selectExpr("*", hash_sql)
        .join(right.selectExpr("*", hash_sql), ["_digest", *join_keys], how)
        .drop("_digest")
    )
