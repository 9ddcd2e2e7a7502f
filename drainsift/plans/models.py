"""Jobs that fit a model on earlier records, save it, and evaluate it on later ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainsift.functions.features import RATE, NumericFeature
from drainsift.functions.readings import is_valid_rate
from drainsift.functions.times import parse_day_start
from drainsift.learning.clusters import cluster_profiles, build_usage_profiles
from drainsift.learning.drain_model import DrainModel
from drainsift.operators.baskets import fit_cuts
from drainsift.operators.cohort import Cohort
from drainsift.operators.itemsets import Thresholds
from drainsift.operators.matching import RuleMatcher
from drainsift.operators.records import flatten, filter_with_app
from drainsift.sources.documents import write_json
from drainsift.sources.records import read_rates, write_records

EVALUATION_FILE = "evaluation.json"


def rule_classifier_holdout(
    spark: SparkSession,
    rates: str,
    output: str,
    app: str,
    trained_until: str,
    min_support: float = Thresholds.min_support,
    min_confidence: float = Thresholds.min_confidence,
) -> DataFrame:
    """Predict the drain quartile of an app's holdout records using the best matching rule from its training set.

    Writes predictions to "scores", and coverage and accuracy to evaluation.json.
    """
    train_df, test_df = _train_test_split(
        filter_with_app(read_rates(spark, rates), app), trained_until
    )
    train_cohort = Cohort(train_df)
    test_cohort = train_cohort.labelled_alike(
        test_df.filter(RATE.valid_value().isNotNull())
    )
    matcher = RuleMatcher(
        train_cohort.rules(Thresholds(min_support, min_confidence)),
        train_cohort.features,
    )
    scores = matcher.with_best_rule(test_cohort.labelled, test_cohort.baskets).select(
        "rate_id",
        RATE.item().alias("actual"),
        F.col("consequent").alias("predicted"),
        "antecedents",
        "confidence",
    )
    scores = write_records(scores, f"{output}/scores")
    write_json(
        spark, f"{output}/{EVALUATION_FILE}", _compute_classification_metrics(scores)
    )
    return scores


def drain_quartile_classifier(
    spark: SparkSession, rates: str, output: str, trained_until: str
) -> DataFrame:
    """Fit and save a "model" of the drain quartile; store later records' "scores" and their evaluation.json."""
    train_df, test_df = _train_test_split(
        read_rates(spark, rates).filter(is_valid_rate(F.col("rate"))), trained_until
    )
    scored_df = _fit_and_reload(train_df, f"{output}/model").score(
        test_df.drop("s1", "s2")
    )
    scores = scored_df.selectExpr(
        "rate_id", "quartile AS actual", "expected_quartile AS predicted"
    )
    scores = write_records(scores, f"{output}/scores")
    write_json(
        spark, f"{output}/{EVALUATION_FILE}", _compute_classification_metrics(scores)
    )
    return scores


def drain_rate_regression(
    spark: SparkSession, rates: str, output: str, trained_until: str
) -> DataFrame:
    """Fit and save a "model" of the drain rate; store later records' "scores" and their evaluation.json.

    The evaluation sets the median absolute error beside that of always predicting the median training rate.
    """
    train_df, test_df = _train_test_split(
        read_rates(spark, rates).filter("rate > 0 AND rate <= 1"), trained_until
    )
    model = _fit_and_reload(train_df, f"{output}/model")
    scores = model.score(test_df.drop("s1", "s2")).selectExpr(
        "rate_id", "rate", "expected_rate AS predicted"
    )
    scores = write_records(scores, f"{output}/scores")

    predictions = {"model": F.col("predicted"), "constant": F.lit(model.median_rate)}
    errors = scores.select(
        *[
            F.abs(value - F.col("rate")).alias(name)
            for name, value in predictions.items()
        ]
    )
    medians = fit_cuts(
        errors, [NumericFeature(name, name, bins=2) for name in predictions]
    )
    metrics = {
        "median_absolute_error": {name: median for name, (median,) in medians.items()}
    }
    write_json(spark, f"{output}/{EVALUATION_FILE}", metrics)
    return scores


def device_usage_clusters(
    spark: SparkSession, rates: str, output: str, clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Group devices into types of usage; store the "devices" with their type, and the types in centres.json."""
    profiles = build_usage_profiles(flatten(read_rates(spark, rates)))
    assignments, centroids = cluster_profiles(profiles, clusters, seed)
    write_json(spark, f"{output}/centres.json", centroids)
    return write_records(assignments, f"{output}/devices")


def _train_test_split(rates: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Flatten and split rates: train up to and including the start of the ``cutoff`` date, test after it."""
    flat_df = flatten(rates)
    is_test = F.col("end_time") > parse_day_start(cutoff)
    return flat_df.filter(~is_test), flat_df.filter(is_test)


def _fit_and_reload(train_df: DataFrame, path: str) -> DrainModel:
    """Fit, save and reload a model, so that scoring also verifies that the saved copy is complete."""
    DrainModel.fit(train_df).save(train_df.sparkSession, path)
    return DrainModel.load(train_df.sparkSession, path)


def _compute_classification_metrics(scores: DataFrame) -> dict:
    confusion_counts = (
        scores.groupBy("actual", "predicted")
        .agg(F.count("*").alias("records"))
        .collect()
    )
    total = sum(row.records for row in confusion_counts)
    covered = sum(row.records for row in confusion_counts if row.predicted is not None)
    correct = sum(
        row.records for row in confusion_counts if row.predicted == row.actual
    )
    return {
        "records": total,
        "coverage": covered / total if total else None,
        "accuracy": correct / covered if covered else None,
        "confusion": [row.asDict() for row in sorted(confusion_counts, key=str)],
    }
