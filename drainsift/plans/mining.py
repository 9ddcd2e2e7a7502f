"""Jobs that mine association rules for battery drain and write them to reports or tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainsift.functions.features import STANDARD_FEATURES, Feature
from drainsift.operators.baskets import bin_edges_by_legend, compute_item_shares
from drainsift.operators.cohort import Cohort, Cohorts
from drainsift.operators.itemsets import Thresholds
from drainsift.operators.pairing import pair_samples, rates_of_pairs
from drainsift.operators.quantiles import DEFAULT_RANK_ERROR, compute_approximate_cuts
from drainsift.operators.records import build_app_cohorts, filter_recent_rates
from drainsift.operators.rules import rank_rules
from drainsift.operators.usage import count_records_per_app
from drainsift.plans.rates import read_android_samples, derive_from_samples
from drainsift.plans.text import stage_text_samples
from drainsift.sources.app_store import (
    DEFAULT_BUCKETS,
    is_app_store,
    read_by_app,
    write_by_app,
)
from drainsift.sources.documents import load_cuts, save_cuts
from drainsift.sources.records import read_rates, write_records
from drainsift.sources.reports import write_rule_report
from drainsift.sources.stages import compute_fingerprint, load_or_compute_stage

REPORT_FILE = "report.json"


def mine_app_rules(
    spark: SparkSession,
    rates: str,
    output: str,
    app: str,
    min_support: float,
    min_confidence: float,
    excluded: str = "",
    rank_error: float | None = None,
    extra_features: Sequence[Feature] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Mine non-redundant rules that predict the drain quartile while an app runs, and write them to report.json.

    ``rates`` is the path of a rates table or of the output of app_cohort_store, in which case only the app's bucket is
    read. ``excluded`` is a comma-separated list of features to skip. Cut points are exact unless ``rank_error`` is set.
    ``partitions`` is the number of partitions used for mining and defaults to the number of shuffle partitions.
    """
    if app is None:
        raise ValueError("an app name is required")
    features = STANDARD_FEATURES.extended(extra_features).excluding(excluded)
    if is_app_store(spark, rates):
        cohort = Cohort(read_by_app(spark, rates, app), features, rank_error=rank_error)
    else:
        cohort = Cohort.of_app(
            read_rates(spark, rates), app, features, rank_error=rank_error
        )
    return mine_and_report_rules(
        cohort,
        Thresholds(min_support, min_confidence),
        output,
        app,
        partitions=partitions,
    )


def mine_text_rules(
    spark: SparkSession,
    lines: str,
    output: str,
    min_support: float,
    min_confidence: float,
    excluded: str = "",
    separator: str = ";",
    strict: bool = False,
    source_format: str = "text",
    partitions: int | None = None,
) -> DataFrame:
    """Load delimited text and write all its drain rules, including redundant ones, to report.json.

    A rerun into the same directory reuses the staged samples if the input is unchanged, and overwrites the report.
    """
    thresholds = Thresholds(min_support, min_confidence)
    samples = stage_text_samples(spark, lines, output, separator, strict, source_format)
    cohort = Cohort(samples, STANDARD_FEATURES.excluding(excluded))
    return mine_and_report_rules(
        cohort, thresholds, output, pruned=False, partitions=partitions
    )


def mine_and_report_rules(
    cohort: Cohort,
    thresholds: Thresholds,
    output: str,
    app: str | None = None,
    pruned: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Mine ``cohort``, write its report under ``output``, and return the rules with their rank in ``place``."""
    rules = rank_rules(
        (cohort.rules if pruned else cohort.qualifying_rules)(thresholds, partitions)
    )
    parameters = {
        "applicationName": app,
        "minSupport": float(thresholds.min_support),
        "minConfidence": float(thresholds.min_confidence),
    }
    parameter_columns = [
        F.lit(value).alias(name)
        for name, value in parameters.items()
        if value is not None
    ]
    write_rule_report(
        cohort.bins().select(*parameter_columns, "bins"),
        rules,
        f"{output}/{REPORT_FILE}",
    )
    return rules


def samples_to_rule_report(
    spark: SparkSession,
    samples: str,
    registrations: str,
    output: str,
    app: str,
    cutoff: str,
    min_support: float = Thresholds.min_support,
    min_confidence: float = Thresholds.min_confidence,
    excluded: str = "",
) -> DataFrame:
    """Build one app's report.json from raw samples, via the intermediate "rates" and "recent" tables.

    A rerun reuses tables that are complete and were built from the same inputs, and recomputes the others.
    """
    fingerprint = compute_fingerprint(spark, [samples, registrations])
    rates = load_or_compute_stage(
        spark,
        f"{output}/rates",
        fingerprint,
        lambda: derive_from_samples(spark, samples, registrations),
    )
    load_or_compute_stage(
        spark,
        f"{output}/recent",
        f"{fingerprint}-after-{cutoff}",
        lambda: filter_recent_rates(rates, cutoff),
    )
    return mine_app_rules(
        spark, f"{output}/recent", output, app, min_support, min_confidence, excluded
    )


def mine_rules_per_app(
    spark: SparkSession,
    rates: str,
    output: str,
    min_support: float = Thresholds.min_support,
    min_confidence: float = Thresholds.min_confidence,
    min_baskets: int = 20,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Mine all apps in one run using per-app cut points, and write "rules" and "bins" for lookup by app."""
    records = read_rates(spark, rates)
    cohorts = Cohorts(build_app_cohorts(records), ["app"])
    app_cuts = count_records_per_app(records).join(cohorts.cuts, "app", "left")
    write_by_app(
        app_cuts.select("app", bin_edges_by_legend(cohorts.features).alias("bins")),
        f"{output}/bins",
        buckets,
    )
    rules = cohorts.rules(Thresholds(min_support, min_confidence, min_baskets))
    return write_by_app(rules, f"{output}/rules", buckets)


def approx_cuts_per_app(
    spark: SparkSession,
    rates: str,
    output: str,
    rank_error: float = DEFAULT_RANK_ERROR,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Fit cut points for all apps in one run, within a relative rank error, and write them for lookup by app."""
    records = build_app_cohorts(read_rates(spark, rates))
    return write_by_app(
        compute_approximate_cuts(
            records, STANDARD_FEATURES.binned, ["app"], rank_error
        ),
        output,
        buckets,
    )


def saved_cuts_drift(
    spark: SparkSession, rates: str, samples: str, output: str, app: str
) -> DataFrame:
    """Save an app's historical cut points to cuts.json, and write the label drift in new samples' rates to "shares"."""
    baseline_cohort = Cohort.of_app(read_rates(spark, rates), app)
    save_cuts(spark, f"{output}/cuts.json", baseline_cohort.cuts)
    new_rates = rates_of_pairs(pair_samples(read_android_samples(spark, samples)))
    new_cohort = Cohort.of_app(
        new_rates, app, cuts=load_cuts(spark, f"{output}/cuts.json")
    )
    return write_records(
        compute_item_shares(
            {"old": baseline_cohort.baskets, "new": new_cohort.baskets},
            baseline_cohort.features,
        ),
        f"{output}/shares",
    )
