"""Test rule mining, pruning and the rule checks that have no SQL definition."""

import collections
import itertools
import math

import pytest
from pyspark.ml.fpm import FPGrowth

from drainsift.functions.features import (
    CPU,
    HIGH_DRAIN,
    NETWORK,
    RATE,
    STANDARD_FEATURES,
    FeatureSet,
    build_item_array,
)
from drainsift.operators import rule_checks, rules
from drainsift.operators.cohort import Cohort
from drainsift.operators.itemsets import Thresholds, mine_frequent_itemsets
from drainsift.queries import mining
from drainsift.queries.inputs import Tables, format_rules
from drainsift.workspace import checkpoint
from tests.comparison import assert_same_rows
from tests.telemetry import make_df

FEW_FEATURES = FeatureSet(RATE, (CPU, NETWORK))
BASKET_SCHEMA = (
    "label_rate string, label_cpu string, label_netType string, baskets long"
)


@pytest.fixture(scope="module")
def cohort(spark, medium_dir):
    return Tables(spark, medium_dir).app()


def test_mining_matches_hand_computed_example(spark):
    basket_counts = [
        ("q4", "q4", "wifi", 2),
        ("q4", "q4", "mobile", 2),
        ("q1", "q1", "wifi", 2),
        ("q1", "q1", "mobile", 1),
        ("q4", "q1", "mobile", 1),
    ]
    baskets_df = make_df(spark, basket_counts, BASKET_SCHEMA)
    thresholds = Thresholds(0.125, 0.5)
    itemsets_df = checkpoint(
        mine_frequent_itemsets(baskets_df, FEW_FEATURES, thresholds)
    )
    assert (
        itemsets_df.count(),
        rules.generate_association_rules(itemsets_df, 0.5).count(),
    ) == (22, 30)

    rules_df = checkpoint(rules.mine_target_rules(baskets_df, FEW_FEATURES, thresholds))
    assert rules_df.count() == 10
    assert [
        tuple(row)
        for row in format_rules(
            rules.rank_rules(rules.prune_redundant_rules(rules_df)), "confidence"
        ).collect()
    ] == [
        ("cpu=q4", "rate=q4", 1.0),
        ("cpu=q1,netType=wifi", "rate=q1", 1.0),
        ("cpu=q1", "rate=q1", 0.75),
        ("netType=mobile", "rate=q4", 0.75),
        ("netType=wifi", "rate=q1", 0.5),
        ("netType=wifi", "rate=q4", 0.5),
        ("cpu=q1,netType=mobile", "rate=q1", 0.5),
        ("cpu=q1,netType=mobile", "rate=q4", 0.5),
    ]


def test_min_support_count_uses_double_precision(spark):
    baskets_df = make_df(
        spark,
        [(None, "q1", None, 7), (None, "q2", None, 8), (None, None, None, 85)],
        BASKET_SCHEMA,
    )
    itemsets = mine_frequent_itemsets(
        baskets_df, FEW_FEATURES, Thresholds(0.07)
    ).collect()
    assert [row["items"] for row in itemsets] == [["cpu=q2"]]


def test_excluding_all_features_yields_no_rules(cohort):
    features = STANDARD_FEATURES.excluding(
        ",".join(feature.name for feature in STANDARD_FEATURES.all)
    )
    assert Cohort(cohort.records, features, cohort.cuts).rules().collect() == []


@pytest.mark.parametrize("share", [-0.1, 1.5, math.nan])
def test_min_support_must_be_between_zero_and_one(share):
    with pytest.raises(ValueError):
        Thresholds(min_support=share)


@pytest.mark.parametrize("by", [[], ["cohort"]])
def test_prunes_rule_when_any_antecedent_subset_has_equal_confidence(spark, by):
    rule_specs = [
        ("a", "x", 0.5),
        ("ab", "x", 0.6),
        ("abc", "x", 0.5),
        ("abd", "x", 0.6),
    ]
    rule_specs += [("ae", "x", 0.4), ("ac", "y", 0.5)]
    rows = [
        (0, list(items), consequent, confidence)
        for items, consequent, confidence in rule_specs
    ]
    rules_df = make_df(
        spark,
        rows,
        "cohort int, antecedents array<string>, consequent string, confidence double",
    )
    pruned_df = checkpoint(rules.prune_redundant_rules(rules_df, by))
    assert sorted("".join(row.antecedents) for row in pruned_df.collect()) == [
        "a",
        "ab",
        "ac",
        "ae",
    ]
    assert rules.prune_redundant_rules(pruned_df, by).count() == 4


def test_itemsets_and_rules_match_fp_growth(cohort):
    baskets_df = cohort.labelled.select(
        build_item_array(cohort.features.all).alias("items")
    )
    model = FPGrowth(minSupport=0.01, minConfidence=0.5).fit(baskets_df)
    itemsets_df = cohort.itemsets()
    assert_same_rows(
        itemsets_df.select("items", "baskets").collect(),
        model.freqItemsets.selectExpr("sort_array(items)", "freq").collect(),
    )
    assert_same_rows(
        rules.generate_association_rules(itemsets_df, 0.5)
        .select("antecedents", "consequent", "confidence", "lift")
        .collect(),
        model.associationRules.selectExpr(
            "sort_array(antecedent)", "consequent[0]", "confidence", "lift"
        ).collect(),
    )


def test_approximate_mining_matches_exact_mining_with_returned_cuts(
    spark, medium_dir, cohort
):
    rows = sorted(mining.mine_app_rules_approx(spark, medium_dir).collect())
    cuts = collections.defaultdict(list)
    for row in rows:
        if row.kind == "cut":
            cuts[row.subject].append(row.figure)
    assert {name: len(values) for name, values in cuts.items()} == {
        f.name: f.bins - 1 for f in STANDARD_FEATURES.binned
    }
    expected = format_rules(
        Cohort(cohort.records, cuts=cuts).rules(), "confidence"
    ).collect()
    assert_same_rows([row[1:] for row in rows if row.kind == "rule"], expected)


def test_sampled_rules_approximate_exact_rules_and_are_deterministic_per_seed(spark):
    df = spark.range(400_000).selectExpr(
        "id AS rate_id",
        "id % 100 AS cpu",
        "if(id % 7 < 2, 'mobile', 'wifi') AS network",
        "id % 100 + id % 61 AS rate",
    )
    full_cohort = Cohort(df, FEW_FEATURES)

    def collect_metrics(input_cohort, thresholds=Thresholds()):
        rows = format_rules(
            input_cohort.qualifying_rules(thresholds), "confidence", "baskets", "total"
        ).collect()
        return {row[:2]: (row.baskets / row.total, row.confidence) for row in rows}

    exact_metrics = collect_metrics(full_cohort, Thresholds(0, 0))
    sampled_cohort = full_cohort.sample(100_000, seed=1)
    sample_metrics = collect_metrics(sampled_cohort)
    assert sampled_cohort.records.count() == pytest.approx(100_000, rel=0.02)
    strong_rules = {
        rule
        for rule, (support, confidence) in exact_metrics.items()
        if support >= 0.02 and confidence >= 0.6
    }
    assert strong_rules and strong_rules <= set(sample_metrics)
    for rule, (support, confidence) in sample_metrics.items():
        assert (
            abs(support - exact_metrics[rule][0]) < 0.01
            and abs(confidence - exact_metrics[rule][1]) < 0.1
        )
    assert (
        collect_metrics(
            full_cohort.labelled_alike(df.repartition(5)).sample(100_000, seed=1)
        )
        == sample_metrics
    )
    assert collect_metrics(full_cohort.sample(100_000, seed=2)) != sample_metrics


def test_greedy_cover_matches_reference_implementation(cohort):
    baskets = [
        set(row[0])
        for row in cohort.labelled.select(
            build_item_array(cohort.features.all)
        ).collect()
    ]
    targets = uncovered = [basket for basket in baskets if HIGH_DRAIN in basket]
    candidates = [
        rule for rule in cohort.rules().collect() if rule.consequent == HIGH_DRAIN
    ]
    expected = []
    for step in itertools.count(1):
        gains = [
            sum(basket.issuperset(rule.antecedents) for basket in uncovered)
            for rule in candidates
        ]
        gain, best = min(
            zip(gains, candidates),
            key=lambda p: (-p[0], -p[1].confidence, ",".join(p[1].antecedents)),
        )
        if not gain:
            break
        uncovered = [
            basket for basket in uncovered if not basket.issuperset(best.antecedents)
        ]
        expected.append(
            (
                step,
                best.antecedents,
                best.confidence,
                gain,
                1 - len(uncovered) / len(targets),
            )
        )
    assert len(expected) > 3
    assert_same_rows(
        rule_checks.select_greedy_cover(cohort, HIGH_DRAIN, 3).collect(), expected[:3]
    )
    assert_same_rows(
        rule_checks.select_greedy_cover(cohort, HIGH_DRAIN, 1000).collect(), expected
    )


def test_bootstrap_stability_matches_mining_each_resample_separately(cohort):
    num_resamples = 3
    full_cohort = Cohort(cohort.records, FEW_FEATURES)
    resampled_df = checkpoint(
        rule_checks.resample_devices(full_cohort.records, num_resamples, seed=4)
    )
    devices_df = resampled_df.select("resample", "uuid", "draws").distinct()
    assert devices_df.count() == devices_df.drop("draws").distinct().count()

    confidences = collections.defaultdict(list)
    for resample in range(1, num_resamples + 1):
        exploded_df = resampled_df.filter(f"resample = {resample}").selectExpr(
            "*", "explode(sequence(1, draws))"
        )
        for rule in format_rules(
            Cohort(exploded_df, FEW_FEATURES).rules(), "confidence"
        ).collect():
            confidences[rule[:2]].append(rule.confidence)
    expected = [
        (
            *rule,
            len(values) / num_resamples,
            min(values, default=None),
            max(values, default=None),
        )
        for rule in format_rules(full_cohort.rules()).collect()
        for values in [confidences[tuple(rule)]]
    ]
    stability_df = rule_checks.compute_bootstrap_stability(
        full_cohort, num_resamples, seed=4
    )
    assert expected
    assert_same_rows(
        format_rules(
            stability_df, "stability", "lowest_confidence", "highest_confidence"
        ).collect(),
        expected,
    )


def test_bootstrap_samples_each_device_once_on_average(spark):
    resampled_df = rule_checks.resample_devices(
        spark.range(20_000).selectExpr("string(id) AS uuid"), 2, seed=0
    )
    mean_draws, inclusion_rate = resampled_df.selectExpr(
        "sum(draws) / 40000", "count(*) / 40000"
    ).first()
    assert (mean_draws, inclusion_rate) == pytest.approx(
        (1, 1 - math.exp(-1)), abs=0.02
    )
