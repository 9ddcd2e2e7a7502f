"""Validate queued report requests and mine their rules in a single batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainsift.functions.features import STANDARD_FEATURES
from drainsift.functions.text import parse_number, trim_text
from drainsift.operators.baskets import bin_edges_by_legend
from drainsift.operators.cohort import Cohorts
from drainsift.operators.itemsets import Thresholds
from drainsift.operators.lookup import lookup_join
from drainsift.operators.ranking import with_row_number
from drainsift.operators.records import build_app_cohorts, explode_apps
from drainsift.operators.rules import meets_thresholds, report_order
from drainsift.sources.schemas import FLAT_SAMPLE
from drainsift.workspace import checkpoint


def resolve_requests(
    requests: DataFrame, rates: DataFrame, defaults: Thresholds = Thresholds()
) -> DataFrame:
    """Run :func:`validate_requests` and add the ``cohort_size`` of each accepted request."""
    validated_df = validate_requests(requests, defaults)
    app_counts = (
        _join_requested_apps(explode_apps(rates), validated_df).groupBy("app").count()
    )
    cohort_size = F.when(F.col("status") == "accepted", F.coalesce("count", F.lit(0)))
    return validated_df.join(app_counts, "app", "left").select(
        *validated_df.columns, cohort_size.alias("cohort_size")
    )


def validate_requests(
    requests: DataFrame, defaults: Thresholds = Thresholds()
) -> DataFrame:
    """Return each request with its validation ``status``, parsed thresholds and excluded features (``left_out``).

    An unparseable threshold falls back to its default, but a numeric one outside [0, 1] rejects the request.
    """
    support = F.coalesce(
        parse_number(F.col("min_support")), F.lit(defaults.min_support)
    )
    confidence = F.coalesce(
        parse_number(F.col("min_confidence")), F.lit(defaults.min_confidence)
    )
    status = (
        F.when(F.col("application_name").isNull(), "missing_app")
        .when(support.between(0.0, 1.0) & confidence.between(0.0, 1.0), "accepted")
        .otherwise("bad_threshold")
    )
    excluded = F.split(trim_text(F.coalesce("excluded_features", F.lit(""))), ",")
    condition_names = F.lit([feature.name for feature in STANDARD_FEATURES.conditions])
    return requests.select(
        "request_id",
        F.col("application_name").alias("app"),
        status.alias("status"),
        support.alias("min_support"),
        confidence.alias("min_confidence"),
        excluded.alias("excluded"),
        F.array_intersect(condition_names, excluded).alias("left_out"),
    )


def process_requests(
    accepted_requests: DataFrame, rates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the report headers and pruned rules for the accepted requests, with each rule's rank in ``place``.

    The rates are scanned once for the readings of the requested apps. Each app is mined once, using all features and
    the lowest thresholds requested for it. The resulting rules are then filtered per request.
    """
    min_thresholds = [
        F.min("min_support").alias("app_support"),
        F.min("min_confidence").alias("app_confidence"),
    ]
    records = _join_requested_apps(
        build_app_cohorts(rates).select("app", *FLAT_SAMPLE.names),
        accepted_requests,
        *min_thresholds
    )
    cohorts = Cohorts(checkpoint(records), ["app", "app_support", "app_confidence"])

    def is_excluded(item: Column) -> Column:
        return F.array_contains("left_out", F.substring_index(item, "=", 1))

    def is_in_legend(key: Column, _: Column) -> Column:
        return (key == cohorts.features.target.legend.key) | ~F.array_contains(
            "excluded", key
        )

    rules = (
        cohorts.rules(Thresholds(F.col("app_support"), F.col("app_confidence")))
        .join(accepted_requests, "app")
        .filter(
            meets_thresholds(Thresholds(F.col("min_support"), F.col("min_confidence")))
        )
        .filter(~F.exists("antecedents", is_excluded))
        .select("request_id", "antecedents", "consequent", "confidence")
    )
    ranked_rules = with_row_number(
        checkpoint(rules), ["request_id", *report_order()], "place"
    )
    request_offsets = ranked_rules.groupBy("request_id").agg(
        F.min("place").alias("first"), F.count("*").alias("rules")
    )
    rules = lookup_join(
        ranked_rules, request_offsets, ["request_id"], "rules"
    ).selectExpr(*rules.columns, "place - first + 1 AS place")
    headers = accepted_requests.join(cohorts.cuts, "app", "left").select(
        "request_id",
        F.col("app").alias("applicationName"),
        F.col("min_support").alias("minSupport"),
        F.col("min_confidence").alias("minConfidence"),
        F.map_filter(bin_edges_by_legend(cohorts.features), is_in_legend).alias("bins"),
    )
    return headers, rules


def _join_requested_apps(
    app_records: DataFrame, requests: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Filter ``app_records`` to the requested apps and add ``agg_exprs``, aggregated over each app's requests."""
    requested_apps = requests.groupBy("app").agg(
        F.count("*").alias("requests"), *agg_exprs
    )
    return lookup_join(app_records, requested_apps, ["app"], "requests").drop(
        "requests"
    )
