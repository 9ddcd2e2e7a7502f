"""Streaming jobs that apply and refresh mined association rules."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainsift.functions.features import HIGH_DRAIN, STANDARD_FEATURES
from drainsift.functions.times import day_of, parse_day_start
from drainsift.operators.baskets import Cuts, count_baskets
from drainsift.operators.cohort import Cohort
from drainsift.operators.itemsets import Thresholds
from drainsift.operators.matching import RuleMatcher
from drainsift.operators.records import (
    filter_android_samples,
    flatten_samples,
    filter_with_app,
)
from drainsift.operators.rules import prune_redundant_rules, mine_target_rules
from drainsift.sources import schemas
from drainsift.sources.batch_table import BatchTable
from drainsift.sources.documents import load_cuts, save_cuts
from drainsift.sources.files import Files
from drainsift.sources.records import read_rates
from drainsift.streaming.runner import Pace, run_stream
from drainsift.workspace import checkpoint


def stream_rule_alerts(
    spark: SparkSession,
    samples: str,
    archive: str,
    output: str,
    app: str,
    min_support: float = Thresholds.min_support,
    min_confidence: float = Thresholds.min_confidence,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append an app's incoming samples to the "alerts" table when they match one of its high-drain rules.

    The first run mines the archive and saves cuts.json and the "rules" table; later runs reuse them.
    """
    cuts = _load_or_fit_cuts(
        spark, output, lambda: Cohort.of_app(read_rates(spark, archive), app)
    )
    rules_table = BatchTable(spark, f"{output}/rules")
    alerts_table = BatchTable(spark, f"{output}/alerts", "received_day")
    if not rules_table.batches:
        rules_df = Cohort.of_app(read_rates(spark, archive), app, cuts=cuts).rules(
            Thresholds(min_support, min_confidence)
        )
        rules_table.replace(
            "mined",
            rules_df.filter(F.col("consequent") == HIGH_DRAIN).hint("rebalance"),
        )
    matcher = RuleMatcher(rules_table.read(), STANDARD_FEATURES)
    id_columns = ["sample_id", "uuid", "sample_time", "received_day"]

    def label_app_samples(uploads_df: DataFrame) -> DataFrame:
        samples_df = filter_with_app(
            filter_android_samples(uploads_df), app
        ).withColumn("received_day", day_of(F.col("received_at")))
        return Cohort(flatten_samples(samples_df), cuts=cuts).labelled.select(
            *id_columns, *matcher.features.label_columns
        )

    def append_alerts(batch_id: str, labelled_df: DataFrame) -> None:
        basket_counts_df = checkpoint(count_baskets(labelled_df, matcher.features))
        matched_df = matcher.with_best_rule(labelled_df, basket_counts_df).filter(
            F.col("rule_count") > 0
        )
        alerts_table.append_unseen(
            batch_id,
            matched_df.select(*id_columns, "rule_count", "antecedents", "confidence"),
            "sample_id",
        )

    return run_stream(
        spark,
        samples,
        schemas.UPLOAD,
        append_alerts,
        alerts_table,
        pace,
        label_app_samples,
    )


def stream_rule_refresh(
    spark: SparkSession,
    rates: str,
    output: str,
    app: str,
    fitted_until: str,
    min_support: float = Thresholds.min_support,
    min_confidence: float = Thresholds.min_confidence,
    pace: Pace = Pace(),
) -> DataFrame:
    """Refresh an app's "rules" table after each batch of rates, using cut points frozen at the start of a given day.

    The only state is a count per distinct basket, including infrequent ones. It does not grow with the record count,
    and a rule that becomes frequent later gets its full support count without reprocessing old batches.
    """
    features = STANDARD_FEATURES
    thresholds = Thresholds(min_support, min_confidence)
    in_fit_period = F.col("s2.sample_time") <= parse_day_start(fitted_until)
    cuts = _load_or_fit_cuts(
        spark,
        output,
        lambda: Cohort.of_app(read_rates(spark, rates).filter(in_fit_period), app),
    )
    baskets_table = BatchTable(spark, f"{output}/baskets")
    rules_table = BatchTable(spark, f"{output}/rules")

    def label_app_rates(rates_df: DataFrame) -> DataFrame:
        return Cohort.of_app(rates_df, app, cuts=cuts).labelled.select(
            *features.label_columns
        )

    def refresh_rules(batch_id: str, labelled_df: DataFrame) -> None:
        basket_counts_df = count_baskets(labelled_df, features)
        baskets_table.merge(
            batch_id,
            basket_counts_df,
            lambda union_df: count_baskets(union_df, features, weight="baskets"),
        )
        rules_table.replace(
            batch_id,
            prune_redundant_rules(
                checkpoint(
                    mine_target_rules(baskets_table.read(), features, thresholds)
                )
            ).hint("rebalance"),
        )

    return run_stream(
        spark, rates, schemas.RATE, refresh_rules, rules_table, pace, label_app_rates
    )


def _load_or_fit_cuts(
    spark: SparkSession, output: str, get_cohort: Callable[[], Cohort]
) -> Cuts:
    """Load the cut points saved under ``output``. They are fitted only once, so labels are stable across restarts."""
    path = f"{output}/cuts.json"
    if not Files(spark, path).exists(path):
        save_cuts(spark, path, get_cohort().cuts)
    return load_cuts(spark, path)
