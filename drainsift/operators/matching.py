"""Match association rules to baskets without a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainsift.functions import literals
from drainsift.functions.features import FeatureSet
from drainsift.operators.baskets import count_baskets
from drainsift.operators.lookup import broadcast_if_small, lookup_join
from drainsift.operators.rules import rank_rules
from drainsift.session import repartition_by_keys


class RuleMatcher:
    """Matches baskets to ranked rules. ``rules`` holds each rule with its rank in ``place``; lower is better.

    A rule's shape is a bitmask of the features in its antecedent. A basket can match only one antecedent per shape,
    namely its own labels for those features, so matching is an equi-join with one probe per shape. Each distinct
    basket is matched once, and the results are joined back to the records.
    """

    def __init__(self, rules: DataFrame, features: FeatureSet):
        self.features = features
        self.rules = rank_rules(rules.select("antecedents", "consequent", "confidence"))
        label_exprs = [
            f"substr(get(filter(antecedents, item -> startswith(item, '{f.name}=')), 0), {len(f.name) + 2})"
            for f in features.conditions
        ]
        shape_sql = " + ".join(
            [
                "0L",
                *[
                    f"if(pattern[{bit}] IS NULL, 0, {1 << bit}L)"
                    for bit in range(len(label_exprs))
                ],
            ]
        )
        patterns = self.rules.selectExpr(
            "place",
            "consequent",
            f"{literals.typed_array_sql(label_exprs, 'STRING')} AS pattern",
        )
        patterns = patterns.selectExpr("*", f"{shape_sql} AS shape")
        self._shapes = sorted(patterns.agg(F.collect_set("shape")).first()[0])
        self._patterns = broadcast_if_small(patterns)

    def matches(self, basket_counts: DataFrame) -> DataFrame:
        """Return one row per distinct ``basket`` and rule whose antecedent it contains.

        ``baskets`` is the basket count, ``place`` identifies the rule, and ``hit`` flags a matching consequent.
        """
        conditions = self.features.conditions
        masked_labels = [
            f"if(shape & {1 << bit}L = 0, NULL, {f.label_column})"
            for bit, f in enumerate(conditions)
        ]
        shapes_sql = literals.typed_array_sql(
            (f"{shape}L" for shape in self._shapes), "BIGINT"
        )
        is_hit = self.features.target.item().eqNullSafe(F.col("consequent"))
        return (
            repartition_by_keys(
                count_baskets(basket_counts, self.features, weight="baskets").select(
                    "*", self._basket()
                ),
                "basket",
            )
            .selectExpr("*", f"explode({shapes_sql}) AS shape")
            .selectExpr(
                "*", f"{literals.typed_array_sql(masked_labels, 'STRING')} AS pattern"
            )
            .join(self._patterns, ["shape", "pattern"])
            .select("basket", "baskets", "place", is_hit.alias("hit"))
        )

    def measure(self, basket_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Count baskets matching the antecedent (``matched``) and the full rule (``hits``) per ``place`` and group.

        Groups with no matches are omitted. ``basket_counts`` is scanned twice.
        """
        matches = self.matches(basket_counts)
        if by:
            rules_agg = F.collect_list(F.struct("place", "hit")).alias("rules")
            joined_df = self._answered(
                basket_counts, basket_counts, matches.groupBy("basket").agg(rules_agg)
            )
            matches = joined_df.select(*by, "baskets", F.inline("rules"))
        hit_count = F.when(F.col("hit"), F.col("baskets")).otherwise(0)
        return matches.groupBy("place", *by).agg(
            F.sum("baskets").alias("matched"), F.sum(hit_count).alias("hits")
        )

    def with_best_rule(
        self, labelled_df: DataFrame, basket_counts: DataFrame, hits_only: bool = False
    ) -> DataFrame:
        """Add ``rule_count`` and the best matching rule's columns to ``labelled_df``, given its ``basket_counts``.

        A rule matches if the record contains its antecedent and, with ``hits_only``, also its consequent.
        """
        matches = self.matches(basket_counts)
        best_rules = (
            (matches.filter("hit") if hits_only else matches)
            .groupBy("basket")
            .agg(F.count("*").alias("rule_count"), F.min("place").alias("place"))
            .join(self.rules, "place")
        )
        return (
            self._answered(labelled_df, basket_counts, best_rules)
            .fillna(0, ["rule_count"])
            .drop("place")
        )

    def _answered(
        self, labelled_df: DataFrame, basket_counts: DataFrame, match_results: DataFrame
    ) -> DataFrame:
        """Left-join the per-basket ``match_results`` to ``labelled_df``.

        The lookup table includes unmatched baskets because they can also be hot keys.
        """
        frequencies = basket_counts.groupBy(self._basket()).agg(
            F.sum("baskets").alias("demand")
        )
        lookup_df = frequencies.join(match_results, "basket", "left")
        joined_df = lookup_join(
            labelled_df.select("*", self._basket()),
            lookup_df,
            ["basket"],
            "demand",
            "left",
        )
        return joined_df.drop("basket", "demand")

    def _basket(self) -> Column:
        """Combine all labels into a null-safe join key; unlike null columns, null array elements compare equal."""
        return F.expr(f"array({', '.join(self.features.label_columns)}) AS basket")
