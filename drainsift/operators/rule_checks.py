"""Validation of a cohort's association rules across time periods, cohorts, devices and thresholds."""

import itertools
import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainsift.functions import literals
from drainsift.functions.statistics import uniform_hash
from drainsift.functions.times import parse_day_start, week_start
from drainsift.operators import rules
from drainsift.operators.baskets import count_baskets
from drainsift.operators.cohort import Cohort, Cohorts
from drainsift.operators.itemsets import Thresholds, with_totals
from drainsift.operators.matching import RuleMatcher
from drainsift.operators.quantiles import compute_reweighted_cuts
from drainsift.session import ensure_parallelism
from drainsift.workspace import checkpoint

_RULE_KEY = ["antecedents", "consequent"]


def compute_weekly_confidence(
    cohort: Cohort, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute each rule's ``matched`` baskets, ``hits`` and ``confidence`` for every week its antecedent occurs in."""
    matcher = RuleMatcher(cohort.rules(thresholds), cohort.features)
    weekly_counts = matcher.measure(
        cohort.baskets_by("week_start", week_start(F.col("end_time"))), ["week_start"]
    )
    confidence = (F.col("hits") / F.col("matched")).alias("confidence")
    return weekly_counts.join(matcher.rules, "place").select(
        *_RULE_KEY, "week_start", "matched", "hits", confidence
    )


def detect_rule_drift(
    cohort: Cohort, cutoff: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compare the rules that qualify before and after the start of the ``cutoff`` day.

    Each rule gets a status of ``kept``, ``new`` or ``gone``, along with its confidence in both periods.
    """
    is_after_cutoff = F.col("later")
    baskets = cohort.baskets_by("later", F.col("end_time") > parse_day_start(cutoff))
    status = (
        F.when(F.bool_and(is_after_cutoff), "new")
        .when(F.bool_or(is_after_cutoff), "kept")
        .otherwise("gone")
    )
    qualifying_rules = rules.mine_target_rules(
        baskets, cohort.features, thresholds, ["later"]
    )
    max_confidence = F.max("confidence").alias("confidence")
    statuses = checkpoint(
        qualifying_rules.groupBy(*_RULE_KEY).agg(status.alias("status"), max_confidence)
    )

    matcher = RuleMatcher(statuses, cohort.features)
    confidence = F.col("hits") / F.col("matched")
    periods = {
        "confidence_before": ~is_after_cutoff,
        "confidence_after": is_after_cutoff,
    }
    return (
        matcher.measure(baskets, ["later"])
        .groupBy("place")
        .agg(
            *[
                F.max(F.when(in_period, confidence)).alias(name)
                for name, in_period in periods.items()
            ]
        )
        .join(matcher.rules, "place")
        .join(statuses, _RULE_KEY)
        .select(*_RULE_KEY, "status", *periods)
    )


def compare_cohorts(
    cohort: Cohort, other_records: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Evaluate the cohort's rules on the flattened ``other_records``, labelled using the cohort's cut points."""
    matcher = RuleMatcher(cohort.rules(thresholds), cohort.features)
    other_counts = matcher.measure(
        count_baskets(cohort.labelled_alike(other_records).labelled, cohort.features)
    )
    return matcher.rules.join(other_counts, "place", "left").selectExpr(
        *_RULE_KEY,
        "confidence",
        "coalesce(matched, 0) AS other_matched",
        "coalesce(hits, 0) AS other_hits",
        "hits / matched AS other_confidence",
    )


def compute_device_support(
    cohort: Cohort, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute each rule's supporting device count, top contributing device, and confidence excluding that device."""
    matcher = RuleMatcher(cohort.rules(thresholds), cohort.features)
    return (
        matcher.measure(
            cohort.baskets_by("device", F.coalesce("uuid", F.lit(""))), ["device"]
        )
        .groupBy("place")
        .agg(
            F.sum("matched").alias("matched"),
            F.sum("hits").alias("baskets"),
            F.count_if(F.col("hits") > 0).alias("devices"),
            F.min(F.struct(-F.col("hits"), "device", "hits", "matched")).alias("top"),
        )
        .join(matcher.rules, "place")
        .selectExpr(
            *_RULE_KEY,
            "baskets",
            "devices",
            "top.device AS top_uuid",
            "top.hits / baskets AS top_share",
            "try_divide(baskets - top.hits, matched - top.matched) AS confidence_without_top",
        )
    )


def threshold_sweep(
    cohort: Cohort, supports: Sequence[float], confidences: Sequence[float]
) -> DataFrame:
    """Count the itemsets, qualifying rules and non-redundant rules for every pair of thresholds.

    The cohort is mined once at the lowest thresholds, and that result is filtered for each stricter pair.
    """
    itemsets = cohort.itemsets(Thresholds(min(supports)))
    qualifying_rules = rules.filter_by_consequent(
        rules.generate_association_rules(itemsets, min(confidences)),
        cohort.features.target.name,
    )
    patterns = (
        rules.with_covering_rule(checkpoint(qualifying_rules))
        .selectExpr(
            "if(covered_by IS NULL, 'kept', 'redundant') AS kind",
            "total",
            "baskets",
            "confidence",
        )
        .union(itemsets.selectExpr("'itemset'", "total", "baskets", "1D"))
        # A sentinel row with a null kind meets all thresholds, so pairs with no matches still appear in the output.
        .union(itemsets.sparkSession.sql("SELECT NULL, 1L, 1L, 1D"))
    )
    threshold_pairs = [
        f"struct({literals.number(support)} AS min_support, {literals.number(confidence)} AS min_confidence)"
        for support, confidence in itertools.product(supports, confidences)
    ]
    return (
        patterns.selectExpr("*", f"inline(array({', '.join(threshold_pairs)}))")
        .filter(
            rules.meets_thresholds(
                Thresholds(F.col("min_support"), F.col("min_confidence"))
            )
        )
        .groupBy("min_support", "min_confidence")
        .agg(
            F.expr("count_if(kind = 'itemset') AS itemsets"),
            F.expr("count_if(kind != 'itemset') AS rate_rules"),
            F.expr("count_if(kind = 'kept') AS kept_rules"),
        )
    )


def productive_rules(
    cohort: Cohort, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the rules with higher confidence than all their generalizations.

    This excludes redundant rules, which have the same confidence as one of their generalizations.
    """
    frequent_rules = cohort.qualifying_rules(replace(thresholds, min_confidence=0.0))
    consequent_counts = cohort.baskets.groupBy(
        cohort.features.target.item().alias("consequent")
    ).agg(F.sum("baskets").alias("baskets"))
    base_rates = with_totals(consequent_counts).selectExpr(
        "consequent", "baskets / total AS confidence"
    )
    return rules.filter_productive_rules(
        frequent_rules.filter(rules.meets_thresholds(thresholds)),
        frequent_rules,
        base_rates,
    )


def select_greedy_cover(
    cohort: Cohort, consequent: str, length: int, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Select up to ``length`` rules for ``consequent`` by greedy set cover of the baskets that contain it."""
    matcher = RuleMatcher(
        cohort.rules(thresholds).filter(F.col("consequent") == consequent),
        cohort.features,
    )
    target_baskets = cohort.baskets.filter(cohort.features.target.item() == consequent)
    # Baskets matched by the same rules are interchangeable, so aggregate them into one row for each iteration to scan.
    uncovered = checkpoint(
        matcher.matches(target_baskets)
        .groupBy("basket", "baskets")
        .agg(F.sort_array(F.collect_list("place")).alias("places"))
        .groupBy("places")
        .agg(F.sum("baskets").alias("baskets"))
    )
    tie_breakers = [F.desc("confidence"), F.array_join("antecedents", ",")]
    selections, covered_count = [], 0
    while len(selections) < length:
        gains = (
            uncovered.select(F.explode("places").alias("place"), "baskets")
            .groupBy("place")
            .sum("baskets")
        )
        best_rule = (
            gains.toDF("place", "gain")
            .join(matcher.rules, "place")
            .orderBy(F.desc("gain"), *tie_breakers)
            .first()
        )
        if best_rule is None:
            break
        covered_count += best_rule.gain
        selections.append(
            f"({len(selections) + 1}, {best_rule.place}L, {best_rule.gain}L, {covered_count}L)"
        )
        uncovered = uncovered.filter(~F.array_contains("places", best_rule.place))

    selections_sql = literals.typed_array_sql(
        selections,
        "STRUCT<round_no INT, place BIGINT, newly_covered BIGINT, covered BIGINT>",
    )
    covered_share = (
        F.col("covered") / target_baskets.agg(F.sum("baskets")).scalar()
    ).alias("covered_share")
    selected_rules = target_baskets.sparkSession.sql(
        f"SELECT inline({selections_sql})"
    ).join(matcher.rules, "place")
    return selected_rules.select(
        "round_no", "antecedents", "confidence", "newly_covered", covered_share
    )


def compute_bootstrap_stability(
    cohort: Cohort, num_resamples: int, seed: int, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Measure how often each rule recurs when devices are resampled and binning, mining and pruning are rerun.

    This is a Poisson bootstrap over devices, since one device's records are not independent. All resamples are mined
    in one run as weighted cohorts, from a single scan of the records. The confidence range includes only the resamples
    in which the rule was found.
    """
    features = cohort.features.with_plain_columns()
    weights = _bootstrap_weights(num_resamples, seed)
    readings = checkpoint(
        ensure_parallelism(
            cohort.records.selectExpr("uuid", *cohort.features.plain_columns())
        )
    )
    cuts = compute_reweighted_cuts(
        readings.withColumns(weights), features.binned, list(weights), "resample"
    )
    bootstrap_stats = (
        Cohorts(
            resample_devices(readings, num_resamples, seed),
            ["resample"],
            features,
            "draws",
            cuts,
        )
        .rules(thresholds)
        .groupBy(*_RULE_KEY)
        .agg(
            F.count("*").alias("returned"),
            F.min("confidence").alias("lowest_confidence"),
            F.max("confidence").alias("highest_confidence"),
        )
    )
    scored_rules = (
        cohort.of_readings(readings)
        .rules(thresholds)
        .join(bootstrap_stats, _RULE_KEY, "left")
        .fillna(0, ["returned"])
    )
    return scored_rules.selectExpr(
        *_RULE_KEY,
        "confidence",
        f"{num_resamples} AS resamples",
        "returned",
        f"returned / {num_resamples} AS stability",
        "lowest_confidence",
        "highest_confidence",
    )


def resample_devices(
    flat_records: DataFrame, num_resamples: int, seed: int
) -> DataFrame:
    """Repeat each record once per ``resample`` that includes its device, with the Poisson weight in ``draws``."""
    draws = F.posexplode(
        F.array(*_bootstrap_weights(num_resamples, seed).values())
    ).alias("resample", "draws")
    return (
        flat_records.select("*", draws)
        .filter("draws > 0")
        .withColumn("resample", F.col("resample") + 1)
    )


def _bootstrap_weights(num_resamples: int, seed: int) -> dict[str, Column]:
    """Build one Poisson(1) weight column per resample, giving the number of times a record's device is drawn."""
    if num_resamples < 1:
        raise ValueError("at least one resample is needed")
    poisson_cdf = list(
        itertools.accumulate(math.exp(-1) / math.factorial(k) for k in range(12))
    )
    uniforms = {
        f"_draws{resample_id}": uniform_hash(seed, F.lit(resample_id), "uuid")
        for resample_id in range(1, num_resamples + 1)
    }
    cdf_array = F.expr(
        literals.typed_array_sql(map(literals.number, poisson_cdf), "DOUBLE")
    )
    ranks = {
        name: F.array_position(F.sort_array(F.array_append(cdf_array, u)), u)
        for name, u in uniforms.items()
    }
    return {name: rank - 1 for name, rank in ranks.items()}
