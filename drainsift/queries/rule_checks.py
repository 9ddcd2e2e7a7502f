"""Queries that evaluate and apply the app's mined rules."""

from pyspark.sql import DataFrame, SparkSession

from drainsift.functions.features import HIGH_DRAIN, RATE
from drainsift.functions.text import join_sorted
from drainsift.operators import rule_checks
from drainsift.operators.matching import RuleMatcher
from drainsift.operators.records import filter_without_app
from drainsift.plans import models
from drainsift.queries import sql_parts as sql
from drainsift.queries.inputs import (
    APP,
    RECENT_CUTOFF,
    TRAINING_CUTOFF,
    Tables,
    format_rules,
)
from drainsift.workspace import scratch_path

_SUPPORTS = [0.005, 0.01, 0.02, 0.05, 0.1]
_CONFIDENCES = [0.5, 0.6, 0.7, 0.8, 0.9]
_HOLDS = "list_has_all(conditions, members)"


def _with_antecedents_as_text(rules_df: DataFrame) -> DataFrame:
    return rules_df.withColumn("antecedents", join_sorted("antecedents"))


def weekly_rule_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's confidence per week."""
    return _with_antecedents_as_text(
        rule_checks.compute_weekly_confidence(Tables(spark, data_dir).app())
    )


WEEKLY_RULE_CONFIDENCE_SQL = sql.build_statement(
    sql.APP_RULES,
    f"""SELECT antecedents, consequent, date_trunc('week', end_time)::DATE AS week_start, count(*) AS matched,
        count(*) FILTER (rate_item = consequent) AS hits, hits / count(*) AS confidence
    FROM rules JOIN baskets ON {_HOLDS} WHERE end_time IS NOT NULL GROUP BY 1, 2, 3""",
)


def rule_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rules before and after the cutoff, marking each as ``new``, ``gone`` or ``kept``."""
    return _with_antecedents_as_text(
        rule_checks.detect_rule_drift(Tables(spark, data_dir).app(), RECENT_CUTOFF)
    )


RULE_DRIFT_SQL = sql.build_statement(
    sql.APP_BASKETS,
    f"""periods AS (
        SELECT end_time > '{RECENT_CUTOFF}' AS cohort, rate_item, conditions
        FROM baskets WHERE end_time IS NOT NULL)""",
    sql.mining_sql("FROM periods"),
    """statuses AS (
        SELECT antecedents, members, consequent, if(count(*) = 2, 'kept', if(bool_or(cohort), 'new', 'gone')) AS status
        FROM qualifying GROUP BY ALL)""",
    f"""SELECT antecedents, consequent, status,
        avg((rate_item IS NOT DISTINCT FROM consequent)::INT) FILTER (NOT cohort) AS confidence_before,
        avg((rate_item IS NOT DISTINCT FROM consequent)::INT) FILTER (cohort) AS confidence_after
    FROM statuses JOIN periods ON {_HOLDS} GROUP BY ALL""",
)


def rule_app_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rule's confidence with and without the app running."""
    tables = Tables(spark, data_dir)
    return _with_antecedents_as_text(
        rule_checks.compare_cohorts(
            tables.app(), filter_without_app(tables.flat(), APP)
        )
    )


RULE_APP_CONTRAST_SQL = sql.build_statement(
    sql.FLAT,
    sql.baskets(sql.cohort_sql(fitted=sql.RUNS_APP)),
    sql.mining_sql("SELECT cohort, rate_item, conditions FROM baskets WHERE fitted"),
    f"""SELECT antecedents, consequent, confidence, count(id) AS other_matched,
        count(id) FILTER (rate_item = consequent) AS other_hits,
        other_hits / nullif(other_matched, 0) AS other_confidence
    FROM rules LEFT JOIN (FROM baskets WHERE NOT fitted) ON {_HOLDS} GROUP BY 1, 2, 3""",
)


def rule_device_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices supporting each rule and measure how much it depends on the top contributor."""
    return _with_antecedents_as_text(
        rule_checks.compute_device_support(Tables(spark, data_dir).app())
    )


RULE_DEVICE_SUPPORT_SQL = sql.build_statement(
    sql.APP_RULES,
    f"""per_device AS (
        SELECT antecedents, consequent, coalesce(uuid, '') AS device, count(*) AS holding,
            count(*) FILTER (rate_item = consequent) AS hits
        FROM rules JOIN baskets ON {_HOLDS} GROUP BY ALL)""",
    """SELECT antecedents, consequent, sum(hits)::BIGINT AS baskets, count(*) FILTER (hits > 0) AS devices,
        max(device) FILTER (is_top) AS top_uuid, max(hits) / sum(hits) AS top_share,
        sum(hits) FILTER (NOT is_top) / sum(holding) FILTER (NOT is_top) AS confidence_without_top
    FROM (SELECT *, row_number() OVER (PARTITION BY antecedents, consequent ORDER BY hits DESC, device) = 1 AS is_top
        FROM per_device)
    GROUP BY ALL""",
)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count itemsets and rules for each combination of minimum support and confidence."""
    return rule_checks.threshold_sweep(
        Tables(spark, data_dir).app(), _SUPPORTS, _CONFIDENCES
    )


THRESHOLD_SWEEP_SQL = sql.build_statement(
    sql.APP_BASKETS,
    sql.mining_sql(support=str(min(_SUPPORTS))),
    "patterns AS (SELECT n, baskets FROM itemsets UNION ALL SELECT n, baskets FROM frequent_rules)",
    f"""SELECT min_support, min_confidence,
        (SELECT count(*) FROM patterns WHERE baskets >= ceil(min_support * n)) AS itemsets,
        (SELECT count(*) FROM qualifying WHERE baskets >= ceil(min_support * n) AND confidence >= min_confidence)
            AS rate_rules,
        (SELECT count(*) FROM rules WHERE baskets >= ceil(min_support * n) AND confidence >= min_confidence)
            AS kept_rules
    FROM (SELECT *, unnest({_CONFIDENCES}::DOUBLE[]) AS min_confidence
        FROM unnest({_SUPPORTS}::DOUBLE[]) supports(min_support))""",
)


def productive_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rules with higher confidence than all of their generalizations."""
    return format_rules(
        rule_checks.productive_rules(Tables(spark, data_dir).app()),
        "confidence",
        "best_simpler",
    )


PRODUCTIVE_RULES_SQL = sql.build_statement(
    sql.APP_RULES,
    """SELECT rules.antecedents, consequent, rules.confidence, max(simpler.confidence) AS best_simpler
    FROM rules JOIN frequent_rules simpler USING (consequent)
    WHERE len(simpler.members) < len(rules.members) AND list_has_all(rules.members, simpler.members)
    GROUP BY ALL HAVING rules.confidence > best_simpler""",
)


def explain_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each of the app's rates to the highest-confidence rule that explains its drain quartile."""
    cohort = Tables(spark, data_dir).app()
    matcher = RuleMatcher(cohort.rules(), cohort.features)
    explained_df = _with_antecedents_as_text(
        matcher.with_best_rule(cohort.labelled, cohort.baskets, hits_only=True)
    )
    return explained_df.select(
        "rate_id",
        RATE.item().alias("rate_item"),
        "rule_count",
        "antecedents",
        "confidence",
    )


EXPLAIN_RATES_SQL = sql.build_statement(
    sql.APP_RULES,
    f"""SELECT rate_id, rate_item, count(antecedents) OVER (PARTITION BY rate_id) AS rule_count, antecedents, confidence
    FROM baskets LEFT JOIN rules ON rate_item = consequent AND {_HOLDS}
    QUALIFY row_number() OVER (PARTITION BY rate_id ORDER BY confidence DESC, len(members), antecedents) = 1""",
)


def rule_classifier_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict drain quartiles for the app's rates after the training cutoff, using rules mined from earlier rates."""
    rates_path = Tables(spark, data_dir).rates_path
    output_path = scratch_path(spark, "holdout")
    return _with_antecedents_as_text(
        models.rule_classifier_holdout(
            spark, rates_path, output_path, APP, TRAINING_CUTOFF
        )
    )


RULE_CLASSIFIER_HOLDOUT_SQL = sql.build_statement(
    sql.FLAT,
    sql.baskets(
        sql.cohort_sql(sql.RUNS_APP, fitted=f"end_time <= '{TRAINING_CUTOFF}'")
    ),
    sql.mining_sql("SELECT cohort, rate_item, conditions FROM baskets WHERE fitted"),
    f"""SELECT rate_id, rate_item AS actual, consequent AS predicted, antecedents, confidence
    FROM baskets LEFT JOIN rules ON {_HOLDS} WHERE NOT fitted AND rate_item IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY rate_id ORDER BY confidence DESC, len(members), antecedents, consequent) = 1""",
)


def rule_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to ten rules to maximize coverage of the app's high-drain records."""
    return _with_antecedents_as_text(
        rule_checks.select_greedy_cover(
            Tables(spark, data_dir).app(), HIGH_DRAIN, length=10
        )
    )


def rule_stability(
    spark: SparkSession, data_dir: str, resamples: int = 20, seed: int = 0
) -> DataFrame:
    """Measure how often each rule recurs in a device-level bootstrap that repeats binning, mining and pruning."""
    return _with_antecedents_as_text(
        rule_checks.compute_bootstrap_stability(
            Tables(spark, data_dir).app(), resamples, seed
        )
    )
