"""Streaming queries that process all available input from a table and return the contents of the sink."""

from pyspark.sql import DataFrame, SparkSession

from drainsift.functions.text import join_sorted
from drainsift.queries import sql_parts as sql
from drainsift.queries.inputs import APP, RECENT_CUTOFF, Tables, format_rules
from drainsift.queries.rates import (
    PAIRS_TO_RATES_SQL,
    SAMPLES_TO_RATES_SQL,
    pair_rate_rows,
    sample_rate_rows,
)
from drainsift.streaming import rates, rules, summaries
from drainsift.workspace import scratch_path


def stream_sample_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingested Android samples with duplicate uploads removed."""
    ingested_df = rates.stream_sample_ingest(
        spark, Tables(spark, data_dir).samples_path, scratch_path(spark, "landed")
    )
    return ingested_df.select(
        "sample_id",
        "uuid",
        "sample_time",
        "received_at",
        "battery_level",
        "received_day",
    )


STREAM_SAMPLE_INGEST_SQL = sql.build_statement(
    sql.ANDROID,
    """SELECT DISTINCT sample_id, uuid, sample_time, received_at, battery_level, received_at::DATE AS received_day
    FROM android""",
)


def stream_samples_to_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive drain rates from the sample stream."""
    tables = Tables(spark, data_dir)
    output_path = scratch_path(spark, "rates")
    rates_df = rates.stream_samples_to_rates(
        spark, tables.samples_path, tables.registrations_path, output_path
    )
    return sample_rate_rows(rates_df)


STREAM_SAMPLES_TO_RATES_SQL = SAMPLES_TO_RATES_SQL


def stream_pairs_to_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stream of sample pairs to drain rates."""
    tables = Tables(spark, data_dir)
    output_path = scratch_path(spark, "rates")
    return pair_rate_rows(
        rates.stream_pairs_to_rates(
            spark, tables.pairs_path, tables.registrations_path, output_path
        )
    )


STREAM_PAIRS_TO_RATES_SQL = PAIRS_TO_RATES_SQL


def stream_recent_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-negative rates in a rolling window of the last 61 days."""
    recent_df = rates.stream_recent_rates(
        spark, Tables(spark, data_dir).rates_path, scratch_path(spark, "recent")
    )
    return recent_df.selectExpr(
        "rate_id", "s2.uuid", "s2.sample_time AS end_time", "rate"
    )


STREAM_RECENT_RATES_SQL = sql.build_statement(
    sql.FLAT,
    """SELECT rate_id, uuid, end_time, rate FROM flat WHERE rate >= 0 AND NOT isnan(rate)
    QUALIFY end_time > (max(end_time) OVER ())::DATE - 61""",
)


def stream_app_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's running record count and first-seen and last-seen timestamps."""
    counts_df = summaries.stream_app_counts(
        spark, Tables(spark, data_dir).rates_path, scratch_path(spark, "counts")
    )
    return counts_df.select("app", "records", "first_seen", "last_seen")


STREAM_APP_COUNTS_SQL = sql.build_statement(
    sql.EXPLODED_APPS,
    """SELECT app, count(*) AS records, min(end_time) AS first_seen, max(end_time) AS last_seen
    FROM sightings GROUP BY app""",
)


def stream_hourly_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet-wide drain rates by hour and network type."""
    hourly_df = summaries.stream_hourly_drain(
        spark, Tables(spark, data_dir).rates_path, scratch_path(spark, "hours")
    )
    return hourly_df.select("hour_start", "network", "records", "mean_rate", "max_rate")


STREAM_HOURLY_DRAIN_SQL = sql.build_statement(
    sql.FLAT,
    f"""SELECT date_trunc('hour', end_time) AS hour_start, {sql.NETWORK} AS network, count(*) AS records,
        avg(rate) AS mean_rate, max(rate) AS max_rate
    FROM flat WHERE end_time IS NOT NULL AND rate BETWEEN 0 AND 1 GROUP BY 1, 2""",
)


def stream_current_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's current model and OS version."""
    source_path = Tables(spark, data_dir).registrations_path
    output_path = scratch_path(spark, "devices")
    return summaries.stream_current_registrations(spark, source_path, output_path)


STREAM_CURRENT_REGISTRATIONS_SQL = """
    SELECT uuid, reg_id, reg_time, model, os_version, min(reg_time) OVER (PARTITION BY uuid) AS first_reg_time
    FROM registrations WHERE uuid IS NOT NULL AND reg_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY reg_time DESC, reg_id DESC) = 1"""


def stream_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the app's samples that match at least one of its high-drain rules."""
    tables = Tables(spark, data_dir)
    output_path = scratch_path(spark, "alerts")
    alerts_df = rules.stream_rule_alerts(
        spark, tables.samples_path, tables.rates_path, output_path, APP
    )
    return alerts_df.select(
        "sample_id",
        "uuid",
        "rule_count",
        join_sorted("antecedents").alias("antecedents"),
        "confidence",
    )


STREAM_RULE_ALERTS_SQL = sql.build_statement(
    sql.FLAT,
    sql.ANDROID,
    sql.baskets(
        f"""SELECT 0 AS cohort, 'rate ' || rate_id AS id, true AS fitted, NULL::BIGINT AS sample_id, uuid,
            {sql.FLAT_COLUMNS}
        FROM flat WHERE {sql.RUNS_APP}
        UNION SELECT 0, 'sample ' || sample_id, false, sample_id, uuid, NULL, {sql.readings_sql("android")}
        FROM android WHERE {sql.RUNS_APP}"""
    ),
    sql.mining_sql("SELECT cohort, rate_item, conditions FROM baskets WHERE fitted"),
    """SELECT sample_id, uuid, count(*) OVER (PARTITION BY id) AS rule_count, antecedents, confidence
    FROM baskets JOIN rules ON list_has_all(conditions, members) WHERE NOT fitted AND consequent = 'rate=q4'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY confidence DESC, len(members), antecedents) = 1""",
)


def stream_rule_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the app's rules from all streamed rates, using cut points fitted on data up to the cutoff."""
    source_path = Tables(spark, data_dir).rates_path
    output_path = scratch_path(spark, "rules")
    return format_rules(
        rules.stream_rule_refresh(spark, source_path, output_path, APP, RECENT_CUTOFF),
        "confidence",
        "baskets",
    )


STREAM_RULE_REFRESH_SQL = sql.build_statement(
    sql.FLAT,
    sql.baskets(sql.cohort_sql(sql.RUNS_APP, fitted=f"end_time <= '{RECENT_CUTOFF}'")),
    sql.mining_sql(),
    "SELECT antecedents, consequent, confidence, baskets FROM rules",
)
