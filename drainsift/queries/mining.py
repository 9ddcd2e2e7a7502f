"""Queries that mine frequent itemsets and association rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainsift.functions import literals
from drainsift.functions.features import (
    RATE,
    FixedLabel,
    NumericFeature,
    CategoricalFeature,
)
from drainsift.functions.text import join_sorted
from drainsift.operators import itemsets, requests, rules
from drainsift.operators.itemsets import Thresholds
from drainsift.operators.quantiles import DEFAULT_RANK_ERROR
from drainsift.operators.records import or_unknown
from drainsift.plans import mining as jobs
from drainsift.plans import requests as request_jobs
from drainsift.queries import sql_parts as sql
from drainsift.queries.inputs import APP, RECENT_CUTOFF, Tables, format_rules
from drainsift.sources.records import read_records
from drainsift.sources.reports import read_report_rules, rule_fields
from drainsift.sources.schemas import MINING_REQUEST
from drainsift.workspace import scratch_path

_DEFAULTS = (Thresholds.min_support, Thresholds.min_confidence)
_PLACE_SQL = "row_number() OVER (ORDER BY confidence DESC, len(members), antecedents, consequent)::INT AS place"
_RULES_SQL = "SELECT antecedents, consequent, confidence FROM rules"
_APP_ITEMSETS = f"{sql.APP_BASKETS}, {sql.mining_sql(sql.WITH_RATE_AS_ITEM)}"


def _format_ranked_rules(ranked_df: DataFrame) -> DataFrame:
    return format_rules(ranked_df, "confidence", F.col("place").cast("int"))


def _run_app_report(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    rates_path = Tables(spark, data_dir).rates_path
    output_path = scratch_path(spark, "report")
    return jobs.mine_app_rules(
        spark, rates_path, output_path, APP, *_DEFAULTS, **options
    )


def mine_app_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules that predict the drain quartile while the app runs, and return them in report order."""
    return _format_ranked_rules(_run_app_report(spark, data_dir))


MINE_APP_RULES_SQL = sql.build_statement(
    sql.APP_RULES,
    f"SELECT antecedents, consequent, confidence, {_PLACE_SQL} FROM rules",
)


def sink_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the app's rules to a JSON report and read them back."""
    output_path = scratch_path(spark, "report")
    jobs.mine_and_report_rules(
        Tables(spark, data_dir).app(), Thresholds(), output_path, APP
    )
    return format_rules(
        read_report_rules(spark, f"{output_path}/{jobs.REPORT_FILE}"), "confidence"
    )


SINK_RULE_REPORT_SQL = sql.build_statement(sql.APP_RULES, _RULES_SQL)


def mine_rules_excluding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the app's rules, excluding the temperature and voltage features."""
    return format_rules(
        _run_app_report(
            spark, data_dir, excluded="temp,temperature,voltage,rate,network"
        ),
        "confidence",
    )


MINE_RULES_EXCLUDING_SQL = sql.build_statement(
    sql.APP_BASKETS,
    sql.mining_sql("""SELECT cohort, rate_item,
            [item FOR item IN conditions IF split_part(item, '=', 1) NOT IN ('temp', 'voltage')] AS conditions
        FROM baskets"""),
    _RULES_SQL,
)


def mine_custom_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the app's rules with battery level and OS version as additional features."""
    level_feature = NumericFeature(
        "level", "s2.battery_level", 0, 100, fixed=(FixedLabel("low", high=15),), bins=3
    )
    return format_rules(
        _run_app_report(
            spark,
            data_dir,
            extra_features=[level_feature, CategoricalFeature("os", "os_version")],
        ),
        "confidence",
    )


MINE_CUSTOM_FEATURES_SQL = sql.build_statement(
    sql.FLAT,
    sql.baskets(
        sql.cohort_sql(sql.RUNS_APP),
        more_binned="(11, 'level', 3, if(s2.battery_level > 15 AND s2.battery_level <= 100, s2.battery_level, NULL))",
        more_fixed="(11, if(s2.battery_level BETWEEN 0 AND 15, 'level=low', NULL)), (12, 'os=' || os_version)",
    ),
    sql.mining_sql(),
    _RULES_SQL,
)


def mine_app_rules_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the app's approximate cut points and the exact rules for the resulting bins."""
    cohort = Tables(spark, data_dir).app(rank_error=DEFAULT_RANK_ERROR)
    rules_df = jobs.mine_and_report_rules(
        cohort, Thresholds(), scratch_path(spark, "report"), APP
    )
    cut_literals = [
        f"('{feature}', 'q{cut_no}', {literals.number(cut)})"
        for feature, feature_cuts in cohort.cuts.items()
        for cut_no, cut in enumerate(feature_cuts, 1)
    ]
    cuts_array_sql = literals.typed_array_sql(
        cut_literals, "STRUCT<subject STRING, target STRING, figure DOUBLE>"
    )
    return spark.sql(f"SELECT 'cut' AS kind, inline({cuts_array_sql})").union(
        format_rules(rules_df, "confidence").selectExpr("'rule'", "*")
    )


def mine_text_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all drain rules from the text exports, including redundant ones, and return them in report order."""
    lines_path = Tables(spark, data_dir).lines_path
    output_path = scratch_path(spark, "report")
    return _format_ranked_rules(
        jobs.mine_text_rules(
            spark, lines_path, output_path, *_DEFAULTS, source_format="parquet"
        )
    )


MINE_TEXT_RULES_SQL = sql.build_statement(
    sql.PARSED_LINES,
    sql.baskets(
        "SELECT 0 AS cohort, line_id AS id, true AS fitted, * FROM parsed WHERE kind = 'good'"
    ),
    sql.mining_sql(),
    f"SELECT antecedents, consequent, confidence, {_PLACE_SQL} FROM qualifying",
)


def samples_to_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive rates from raw samples, filter to recent rates and mine the app's rules."""
    tables = Tables(spark, data_dir)
    output_path = scratch_path(spark, "chain")
    input_paths = [tables.samples_path, tables.registrations_path]
    return format_rules(
        jobs.samples_to_rule_report(
            spark, *input_paths, output_path, APP, RECENT_CUTOFF
        ),
        "confidence",
    )


SAMPLES_TO_RULE_REPORT_SQL = sql.build_statement(
    sql.SAMPLE_RATES,
    sql.flat("derived"),
    sql.baskets(
        sql.cohort_sql(
            f"{sql.RUNS_APP} AND rate >= 0 AND NOT isnan(rate) AND end_time > '{RECENT_CUTOFF}'"
        )
    ),
    sql.mining_sql(),
    _RULES_SQL,
)


def mine_fleet_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules over the full archive as a baseline for per-app rules."""
    return format_rules(
        Tables(spark, data_dir).fleet().rules(), "confidence", "baskets"
    )


MINE_FLEET_RULES_SQL = sql.build_statement(
    sql.FLEET_BASKETS,
    sql.mining_sql(),
    "SELECT antecedents, consequent, confidence, baskets FROM rules",
)


def sampled_rule_preview(
    spark: SparkSession, data_dir: str, seed: int = 0, sample_size: int = 100_000
) -> DataFrame:
    """Estimate the fleet's qualifying rules from a uniform sample, using the exact cut points.

    At the default sample size, the standard error is at most 0.0016 for support and 0.016 for confidence.
    """
    preview_df = (
        Tables(spark, data_dir).fleet().sample(sample_size, seed).qualifying_rules()
    )
    return format_rules(preview_df, "confidence", F.expr("baskets / total AS support"))


def mine_rules_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine each app's rules using its own cut points, write them to a lookup table and return them."""
    rules_df = jobs.mine_rules_per_app(
        spark, Tables(spark, data_dir).rates_path, scratch_path(spark, "apps")
    )
    return rules_df.select(
        "app",
        join_sorted("antecedents").alias("antecedents"),
        "consequent",
        "confidence",
        "baskets",
    )


MINE_RULES_PER_APP_SQL = sql.build_statement(
    sql.EXPLODED_APPS,
    sql.baskets(
        "SELECT app AS cohort, rate_id AS id, true AS fitted, * FROM sightings"
    ),
    sql.mining_sql(min_baskets=20),
    "SELECT cohort AS app, antecedents, consequent, confidence, baskets FROM rules",
)


def mine_rules_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules per device model, using fleet-wide cut points so labels are comparable across models."""
    rules_df = (
        Tables(spark, data_dir)
        .fleet()
        .rules_by("model", or_unknown("model"), Thresholds(min_baskets=20))
    )
    return rules_df.select(
        "model",
        join_sorted("antecedents").alias("antecedents"),
        "consequent",
        "confidence",
        "baskets",
    )


MINE_RULES_PER_MODEL_SQL = sql.build_statement(
    sql.FLEET_BASKETS,
    sql.mining_sql(
        "SELECT coalesce(model, 'unknown') AS cohort, rate_item, conditions FROM baskets",
        min_baskets=20,
    ),
    "SELECT cohort AS model, antecedents, consequent, confidence, baskets FROM rules",
)


def resolve_mining_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queued request with its status, resolved parameters and cohort size."""
    tables = Tables(spark, data_dir)
    resolved_df = requests.resolve_requests(
        read_records(spark, tables.requests_path, MINING_REQUEST), tables.rates()
    )
    excluded_features = join_sorted("left_out").alias("left_out")
    return resolved_df.select(
        "request_id",
        "status",
        "min_support",
        "min_confidence",
        excluded_features,
        "cohort_size",
    )


_RESOLVED = f"""resolved AS (
    SELECT request_id, application_name AS app,
        coalesce({sql.parse_number_sql("min_support")}, 0.01) AS support,
        coalesce({sql.parse_number_sql("min_confidence")}, 0.5) AS certainty,
        CASE WHEN app IS NULL THEN 'missing_app'
            WHEN support BETWEEN 0 AND 1 AND certainty BETWEEN 0 AND 1 THEN 'accepted'
            ELSE 'bad_threshold' END AS status,
        list_sort(list_intersect(string_split({sql.trim_sql("coalesce(excluded_features, '')")}, ','),
            ['cpu', 'distance', 'temp', 'voltage', 'screen', 'mobileNetType', 'netType', 'wifiStrength', 'wifiSpeed']
        )) AS left_out
    FROM mining_requests)"""

RESOLVE_MINING_REQUESTS_SQL = sql.build_statement(
    sql.EXPLODED_APPS,
    _RESOLVED,
    """SELECT request_id, status, support AS min_support, certainty AS min_confidence,
        coalesce(array_to_string(left_out, ','), '') AS left_out,
        if(status = 'accepted', (SELECT count(*) FROM sightings WHERE app = resolved.app), NULL) AS cohort_size
    FROM resolved""",
)


def answer_mining_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported rules for each accepted mining request."""
    tables = Tables(spark, data_dir)
    output_path = scratch_path(spark, "answers")
    rules_df = request_jobs.answer_mining_requests(
        spark, tables.requests_path, tables.rates_path, output_path
    )
    return rules_df.withColumn("antecedents", join_sorted("antecedents"))


ANSWER_MINING_REQUESTS_SQL = sql.build_statement(
    sql.EXPLODED_APPS,
    _RESOLVED,
    sql.baskets("""SELECT request_id AS cohort, rate_id AS id, true AS fitted, *
        FROM sightings JOIN resolved USING (app) WHERE status = 'accepted'"""),
    sql.mining_sql(
        """SELECT cohort, rate_item, support, certainty,
            [item FOR item IN conditions IF NOT list_contains(left_out, split_part(item, '=', 1))] AS conditions
        FROM baskets""",
        support="support",
        confidence="certainty",
    ),
    "SELECT cohort AS request_id, antecedents, consequent, confidence FROM rules",
)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent itemsets in the app's baskets."""
    itemsets_df = Tables(spark, data_dir).app().itemsets()
    return itemsets_df.select(
        join_sorted("items").alias("items"),
        F.size("items").alias("item_count"),
        "baskets",
    )


FREQUENT_ITEMSETS_SQL = sql.build_statement(
    _APP_ITEMSETS,
    "SELECT items, len(members)::INT AS item_count, baskets FROM itemsets",
)


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the app's closed itemsets, from which all frequent itemsets and their counts can be derived."""
    return itemsets.closed_itemsets(
        Tables(spark, data_dir).app().itemsets()
    ).withColumn("items", join_sorted("items"))


CLOSED_ITEMSETS_SQL = sql.build_statement(
    _APP_ITEMSETS,
    """extensions AS (
        SELECT [item FOR item IN members IF item != added] AS members, baskets
        FROM (SELECT *, unnest(members) AS added FROM itemsets))""",
    """SELECT items, baskets, members NOT IN (SELECT members FROM extensions) AS maximal
    FROM itemsets ANTI JOIN extensions USING (members, baskets)""",
)


def _mine_all_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.generate_association_rules(
        Tables(spark, data_dir).app().itemsets(), Thresholds.min_confidence
    )


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the app's association rules for all consequents, with support and lift."""
    return format_rules(
        _mine_all_rules(spark, data_dir), "confidence", "baskets", "support", "lift"
    )


ASSOCIATION_RULES_SQL = sql.build_statement(
    _APP_ITEMSETS,
    """SELECT premise.items AS antecedents, consequent, whole.baskets / premise.baskets AS confidence, whole.baskets,
        whole.baskets / whole.n AS support, confidence / (alone.baskets / whole.n) AS lift
    FROM (SELECT *, unnest(members) AS consequent FROM itemsets) whole
    JOIN itemsets premise ON premise.members = [item FOR item IN whole.members IF item != consequent]
    JOIN itemsets alone ON alone.members = [consequent]
    WHERE confidence >= 0.5""",
)


def filter_rate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the app's association rules to those whose consequent is a drain quartile."""
    return format_rules(
        rules.filter_by_consequent(_mine_all_rules(spark, data_dir), RATE.name),
        "confidence",
    )


FILTER_RATE_RULES_SQL = sql.build_statement(
    sql.APP_RULES, "SELECT antecedents, consequent, confidence FROM qualifying"
)


def project_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the app's qualifying drain rules onto the report schema."""
    projected_df = (
        Tables(spark, data_dir).app().qualifying_rules().select(*rule_fields())
    )
    return projected_df.withColumns(
        {column: join_sorted(column) for column in ("antecedents", "consequents")}
    )


PROJECT_RULES_SQL = sql.build_statement(
    sql.APP_RULES,
    "SELECT antecedents, consequent AS consequents, confidence FROM qualifying",
)


def sort_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the app's qualifying drain rules by descending confidence."""
    return _format_ranked_rules(
        rules.rank_rules(Tables(spark, data_dir).app().qualifying_rules())
    )


SORT_RULES_SQL = sql.build_statement(
    sql.APP_RULES,
    f"SELECT antecedents, consequent, confidence, {_PLACE_SQL} FROM qualifying",
)


def prune_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the app's drain rules after pruning those made redundant by a more general rule."""
    return format_rules(Tables(spark, data_dir).app().rules(), "confidence")


PRUNE_RULES_SQL = SINK_RULE_REPORT_SQL


def redundant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drain rule removed by pruning, with the more general rule that covers it."""
    redundant_df = rules.with_covering_rule(
        Tables(spark, data_dir).app().qualifying_rules()
    ).filter("covered_by IS NOT NULL")
    return format_rules(redundant_df, "confidence", "covered_by")


REDUNDANT_RULES_SQL = sql.build_statement(
    sql.APP_RULES,
    """SELECT antecedents, consequent, confidence,
        first(array_to_string(cover, ',') ORDER BY len(cover), array_to_string(cover, ',')) AS covered_by
    FROM qualifying JOIN covers USING (consequent, members) GROUP BY ALL""",
)
