"""Battery drain statistics by app, device, model and condition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainsift.functions.features import (
    HIGH_DRAIN,
    LOW_DRAIN,
    RATE,
    FeatureSet,
    build_item_array,
)
from drainsift.functions.readings import is_valid_rate
from drainsift.functions.statistics import total_entropy, sum_columns
from drainsift.operators.cohort import Cohort
from drainsift.operators.lookup import lookup_join
from drainsift.operators.quantiles import (
    pivot_cuts,
    compute_exact_cuts,
    compute_exact_medians,
)
from drainsift.operators.records import or_unknown, explode_apps
from drainsift.operators.rules import outcome_counts

# Standard normal critical value for a two-sided 95% confidence interval.
_Z_SCORE_95 = 1.96


def compute_app_quartiles(rates: DataFrame) -> DataFrame:
    """Return the record count and the three exact drain rate quartiles for each app."""
    cuts = compute_exact_cuts(explode_apps(rates, "rate"), [RATE], ["app"])
    return pivot_cuts(cuts, ["app"], RATE.bins).withColumnRenamed("n_values", "records")


def compare_app_drain(rates: DataFrame, min_records: int = 30) -> DataFrame:
    """Compare mean drain with and without each app, and flag increases that exceed the 95% margin of error."""
    valid_rates = rates.filter(is_valid_rate(F.col("rate")))
    app_stats = (
        explode_apps(valid_rates, "rate")
        .groupBy("app")
        .agg(_rate_moments().alias("part"))
    )
    comparison = _compare_with_complement(
        app_stats.withColumn("whole", valid_rates.agg(_rate_moments()).scalar()),
        min_records,
    )
    return comparison.selectExpr(
        "app",
        "records",
        "mean_part AS mean_with",
        "mean_rest AS mean_without",
        "margin",
        "higher AS drains_more",
    )


def detect_device_anomalies(records: DataFrame, min_records: int = 10) -> DataFrame:
    """Find devices where an app's mean drain exceeds that on all other devices by more than the 95% margin of error."""
    occurrences = explode_apps(
        records.filter(is_valid_rate(F.col("rate")) & F.col("uuid").isNotNull()),
        "uuid",
        "rate",
    )
    device_stats = (
        occurrences.groupBy("uuid", "app")
        .agg(_rate_moments().alias("part"))
        .filter(F.col("part.n") >= min_records)
    )
    app_stats = (
        occurrences.groupBy("app")
        .agg(_rate_moments().alias("whole"))
        .filter(F.col("whole.n") >= 2 * min_records)
    )
    app_stats = app_stats.withColumn(
        "most_devices", F.floor(F.col("whole.n") / min_records)
    )
    return (
        _compare_with_complement(
            lookup_join(device_stats, app_stats, ["app"], "most_devices"), min_records
        )
        .filter("higher")
        .selectExpr(
            "uuid",
            "app",
            "records",
            "mean_part AS mean_device",
            "mean_rest AS mean_others",
            "margin",
        )
    )


def estimate_battery_life(records: DataFrame) -> DataFrame:
    """Return mean and median drain per model and OS version, with full-charge battery life in hours at the median."""
    group_keys = ["model", "os_version"]
    valid_rates = records.filter(is_valid_rate(F.col("rate"))).select(
        *map(or_unknown, group_keys), "uuid", "rate"
    )
    return (
        valid_rates.groupBy(*group_keys)
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("uuid").alias("devices"),
            F.avg("rate").alias("mean_rate"),
        )
        .join(
            compute_exact_medians(valid_rates, "rate", group_keys, "median_rate"),
            group_keys,
        )
        .withColumn("life_hours", F.try_divide(F.lit(100.0), "median_rate") / 3600)
    )


def summarise_conditions(cohort: Cohort) -> DataFrame:
    """Return the count of records with a rate, median rate, and high and low drain shares per condition ``item``."""
    outcome = RATE.item()
    item_rates = cohort.labelled.filter(outcome.isNotNull()).select(
        "rate",
        (outcome == HIGH_DRAIN).cast("int").alias("high"),
        (outcome == LOW_DRAIN).cast("int").alias("low"),
        F.explode(build_item_array(cohort.features.conditions)).alias("item"),
    )
    return (
        item_rates.groupBy("item")
        .agg(
            F.count("*").alias("records"),
            F.avg("high").alias("high_share"),
            F.avg("low").alias("low_share"),
        )
        .join(
            compute_exact_medians(item_rates, "rate", ["item"], "median_rate"), "item"
        )
        .select("item", "records", "median_rate", "high_share", "low_share")
    )


def feature_information(baskets: DataFrame, features: FeatureSet) -> DataFrame:
    """Return each condition's mutual information with the target in ``bits``. A null label is its own category."""
    outcomes = outcome_counts(features.target)
    count_cols = [F.col(name) for name in outcomes]
    sum_exprs = [F.sum(name) for name in outcomes]
    # Add a zero-count basket so that every feature appears in the result even when the input is empty.
    padded = baskets.unionByName(
        baskets.sparkSession.sql("SELECT 0L AS baskets"), allowMissingColumns=True
    )
    rename_map = {feature.label_column: feature.name for feature in features.conditions}
    information_gain = F.try_divide(
        total_entropy(sum_exprs) - F.sum(total_entropy(count_cols)),
        sum_columns(sum_exprs),
    )
    return (
        padded.withColumns(outcomes)
        .withColumnsRenamed(rename_map)
        .unpivot(list(outcomes), list(rename_map.values()), "feature", "label")
        .groupBy("feature", "label")
        .agg(*[sum_expr.alias(name) for sum_expr, name in zip(sum_exprs, outcomes)])
        .groupBy("feature")
        .agg(
            F.sum(
                F.when(F.col("label").isNotNull(), sum_columns(count_cols)).otherwise(0)
            ).alias("labelled"),
            F.greatest(information_gain, F.lit(0.0)).alias("bits"),
        )
    )


def profile_reading_quality(records: DataFrame, features: FeatureSet) -> DataFrame:
    """Count missing, out-of-range and valid readings per model and numeric condition, with the min and max values."""

    def build_summary(feature) -> Column:
        present_value = feature.present_value()
        valid_value = feature.valid_value()
        return F.struct(
            F.lit(feature.name).alias("feature"),
            (F.count("*") - F.count(present_value)).alias("n_missing"),
            (F.count(present_value) - F.count(valid_value)).alias("n_invalid"),
            F.count(valid_value).alias("n_valid"),
            F.min(present_value).alias("lowest"),
            F.max(present_value).alias("highest"),
        )

    summaries = F.array(
        *[
            build_summary(feature)
            for feature in features.numeric
            if feature is not features.target
        ]
    )
    return (
        records.groupBy(or_unknown("model"))
        .agg(summaries.alias("summaries"))
        .select("model", F.inline("summaries"))
    )


def _rate_moments() -> Column:
    return F.expr(
        "struct(count(*) AS n, avg(rate) AS mean, var_pop(rate) * count(*) AS squares, min(rate) = max(rate) AS flat)"
    )


def _compare_with_complement(group_stats: DataFrame, min_records: int) -> DataFrame:
    """Compare the moments of a subgroup (``part``) with those of its complement, derived by subtraction from ``whole``.

    If all rates in ``whole`` are equal, any difference in means is rounding error, so ``higher`` is false.
    """
    if min_records < 2:
        raise ValueError("a variance needs at least two records on each side")
    between_sum_squares = "pow(mean_part - mean_rest, 2) * records * rest / whole.n"
    complement_sum_squares = (
        f"greatest(whole.squares - part.squares - {between_sum_squares}, 0)"
    )
    margin_of_error = f"{_Z_SCORE_95}D * sqrt(part.squares / (records - 1) / records + {complement_sum_squares} / (rest - 1) / rest)"
    return (
        group_stats.selectExpr(
            "*",
            "part.n AS records",
            "part.mean AS mean_part",
            "whole.n - part.n AS rest",
        )
        .withColumn(
            "rest", F.when(F.least("records", "rest") >= min_records, F.col("rest"))
        )
        .filter(F.col("rest").isNotNull())
        .selectExpr(
            "*", "(whole.mean * whole.n - mean_part * records) / rest AS mean_rest"
        )
        .selectExpr("*", f"if(rest IS NULL, NULL, {margin_of_error}) AS margin")
        .selectExpr("*", "NOT whole.flat AND mean_part - mean_rest > margin AS higher")
    )
