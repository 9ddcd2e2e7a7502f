"""Queries that transform raw samples into stored drain rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainsift.functions.text import join_sorted
from drainsift.operators import pairing, records, registrations
from drainsift.plans import archive, incremental
from drainsift.plans import rates as jobs
from drainsift.queries import sql_parts as sql
from drainsift.queries.inputs import APP, RECENT_CUTOFF, Tables
from drainsift.sources.records import read_pairs, write_records
from drainsift.workspace import scratch_path

_PAIR_COLUMNS = [
    "s2.uuid AS uuid",
    "s1.sample_id AS first_id",
    "s2.sample_id AS second_id",
    "s1.sample_time AS start_time",
    "s2.sample_time AS end_time",
    "s1.battery_level AS first_level",
    "s2.battery_level AS second_level",
]
_ARCHIVE_COLUMNS = [
    "rate_id",
    "s2.uuid AS uuid",
    "s2.sample_time AS end_time",
    "rate",
    "model",
    "os_version",
]
_RATE_COLUMNS_SQL = """s2.uuid AS uuid, s2.sample_time AS end_time, rate,
    coalesce(array_to_string(apps, ','), '') AS apps, model, os_version"""


def pair_rate_rows(rates: DataFrame) -> DataFrame:
    """Flatten rates into rows keyed by pair ID."""
    return _format_rates(rates, ["rate_id AS pair_id"], [])


def sample_rate_rows(rates: DataFrame, *more: str) -> DataFrame:
    """Flatten rates into rows keyed by their two sample IDs."""
    return _format_rates(
        rates, ["s2.sample_id AS second_id", "s1.sample_id AS first_id"], list(more)
    )


def _format_rates(rates: DataFrame, ids: list[str], more: list[str]) -> DataFrame:
    columns = [
        "s2.uuid",
        "s2.sample_time AS end_time",
        "rate",
        "apps",
        "model",
        "os_version",
    ]
    return rates.withColumn("apps", join_sorted("apps")).selectExpr(
        *ids, *columns, *more
    )


def scan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all four record types, each with its own schema, and union their IDs, devices and timestamps."""
    tables = Tables(spark, data_dir)
    return (
        tables.samples()
        .selectExpr(
            "'sample' AS kind",
            "sample_id AS record_id",
            "uuid",
            "sample_time AS record_time",
        )
        .union(
            tables.registrations().selectExpr(
                "'registration'", "reg_id", "uuid", "reg_time"
            )
        )
        .union(
            read_pairs(spark, tables.pairs_path).selectExpr(
                "'pair'", "pair_id", "s2.uuid", "s2.sample_time"
            )
        )
        .union(
            tables.rates().selectExpr("'rate'", "rate_id", "s2.uuid", "s2.sample_time")
        )
    )


SCAN_RECORDS_SQL = """
    SELECT 'sample' AS kind, sample_id AS record_id, uuid, sample_time AS record_time FROM device_samples
    UNION ALL SELECT 'registration', reg_id, uuid, reg_time FROM registrations
    UNION ALL SELECT 'pair', pair_id, s2.uuid, s2.sample_time FROM sample_pairs
    UNION ALL SELECT 'rate', rate_id, s2.uuid, s2.sample_time FROM drain_rates"""


def sink_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full rate archive and read it back."""
    archive_df = write_records(
        Tables(spark, data_dir).rates(), scratch_path(spark, "archive")
    )
    return archive_df.selectExpr(*_ARCHIVE_COLUMNS)


SINK_RECORDS_SQL = f"SELECT {', '.join(_ARCHIVE_COLUMNS)} FROM drain_rates"


def filter_android(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples from Android devices."""
    return records.filter_android_samples(Tables(spark, data_dir).samples()).select(
        "sample_id", "uuid", "sample_time"
    )


FILTER_ANDROID_SQL = sql.build_statement(
    sql.ANDROID, "SELECT sample_id, uuid, sample_time FROM android"
)


def filter_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rates measured while the app was running."""
    return records.filter_with_app(Tables(spark, data_dir).rates(), APP).selectExpr(
        *_ARCHIVE_COLUMNS
    )


FILTER_APP_SQL = f"{SINK_RECORDS_SQL} WHERE {sql.RUNS_APP}"


def filter_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent, non-negative rates."""
    return records.filter_recent_rates(
        Tables(spark, data_dir).rates(), RECENT_CUTOFF
    ).selectExpr(*_ARCHIVE_COLUMNS)


FILTER_RECENT_SQL = f"{SINK_RECORDS_SQL} WHERE rate >= 0 AND NOT isnan(rate) AND s2.sample_time > '{RECENT_CUTOFF}'"


def recent_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write recent, non-negative rates for downstream mining and return them."""
    recent_df = jobs.recent_rates(
        spark,
        Tables(spark, data_dir).rates_path,
        scratch_path(spark, "recent"),
        RECENT_CUTOFF,
    )
    return recent_df.selectExpr(*_ARCHIVE_COLUMNS)


RECENT_RATES_SQL = FILTER_RECENT_SQL


def pair_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each sample with the previous sample from the same device, regardless of platform."""
    samples_df = (
        Tables(spark, data_dir)
        .samples()
        .select("uuid", "sample_id", "sample_time", "battery_level")
    )
    return pairing.pair_samples(samples_df).selectExpr(*_PAIR_COLUMNS)


PAIR_SAMPLES_SQL = sql.build_statement(
    sql.pairs_sql("device_samples"), f"SELECT {', '.join(_PAIR_COLUMNS)} FROM pairs"
)


def samples_to_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair Android samples, write the pairs and return them."""
    pairs_df = jobs.samples_to_pairs(
        spark, Tables(spark, data_dir).samples_path, scratch_path(spark, "pairs")
    )
    return pairs_df.selectExpr(*_PAIR_COLUMNS)


SAMPLES_TO_PAIRS_SQL = sql.build_statement(
    sql.ANDROID,
    sql.pairs_sql("android"),
    f"SELECT {', '.join(_PAIR_COLUMNS)} FROM pairs",
)


def pairs_to_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive rates from stored pairs, write the rates and return them."""
    tables = Tables(spark, data_dir)
    output_path = scratch_path(spark, "rates")
    return pair_rate_rows(
        jobs.pairs_to_rates(
            spark, tables.pairs_path, tables.registrations_path, output_path
        )
    )


PAIRS_TO_RATES_SQL = sql.build_statement(
    sql.derived_rates_sql("sample_pairs"),
    f"SELECT rate_id AS pair_id, {_RATE_COLUMNS_SQL} FROM derived",
)


def drain_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate and apps for each stored pair that measures battery drain."""
    rates_df = pairing.rates_of_pairs(
        read_pairs(spark, Tables(spark, data_dir).pairs_path)
    )
    return rates_df.select(
        F.col("rate_id").alias("pair_id"), "rate", join_sorted("apps").alias("apps")
    )


DRAIN_RATE_SQL = f"SELECT pair_id, rate, apps FROM ({PAIRS_TO_RATES_SQL})"


def attach_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored pair to the device model and OS version registered as of its end time."""
    tables = Tables(spark, data_dir)
    pairs_df = read_pairs(spark, tables.pairs_path).select(
        "pair_id", F.struct("s2.uuid", "s2.sample_time").alias("s2")
    )
    return registrations.attach_registration(
        pairs_df, tables.registrations(), "pair_id"
    ).drop("s2")


ATTACH_REGISTRATION_SQL = """
    SELECT pair_id, model, os_version
    FROM sample_pairs LEFT JOIN registrations known ON known.uuid = s2.uuid AND reg_time <= s2.sample_time
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY reg_time DESC, reg_id DESC) = 1"""


def samples_to_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive rates from raw Android samples, write the rates and return them."""
    tables = Tables(spark, data_dir)
    output_path = scratch_path(spark, "rates")
    return sample_rate_rows(
        jobs.samples_to_rates(
            spark, tables.samples_path, tables.registrations_path, output_path
        )
    )


_SAMPLE_RATE_COLUMNS_SQL = (
    f"s2.sample_id AS second_id, s1.sample_id AS first_id, {_RATE_COLUMNS_SQL}"
)

SAMPLES_TO_RATES_SQL = sql.build_statement(
    sql.SAMPLE_RATES, f"SELECT {_SAMPLE_RATE_COLUMNS_SQL} FROM derived"
)


def incremental_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``samples_to_rates`` output by arrival week, tagging each rate with the week its pair was completed."""
    tables = Tables(spark, data_dir)
    output_path = scratch_path(spark, "incremental")
    rates_df = incremental.incremental_rates(
        spark, tables.samples_path, tables.registrations_path, output_path
    )
    return sample_rate_rows(rates_df, "batch_week")


INCREMENTAL_RATES_SQL = sql.build_statement(
    sql.SAMPLE_RATES,
    f"""SELECT {_SAMPLE_RATE_COLUMNS_SQL},
        date_trunc('week', greatest(s1.received_at, s2.received_at))::DATE AS batch_week FROM derived""",
)


def merge_rate_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rates derived from pairs and samples into the archive, and return each rate with its origin."""
    tables = Tables(spark, data_dir)
    input_paths = [
        tables.rates_path,
        tables.pairs_path,
        tables.samples_path,
        tables.registrations_path,
    ]
    return archive.merge_rate_archive(
        spark, *input_paths, scratch_path(spark, "merged")
    ).selectExpr(
        "s2.uuid",
        "s1.sample_time AS start_time",
        "s2.sample_time AS end_time",
        "origin",
        "rate_id AS origin_id",
        "rate",
        "model",
    )


MERGE_RATE_ARCHIVE_SQL = sql.build_statement(
    sql.SAMPLE_RATES,
    sql.derived_rates_sql("sample_pairs", "converted"),
    """candidates(uuid, start_time, end_time, origin, origin_id, rate, model) AS (
        SELECT s2.uuid, s1.sample_time, s2.sample_time, 'archive', rate_id, rate, model FROM drain_rates
        UNION ALL SELECT s2.uuid, s1.sample_time, s2.sample_time, 'pairs', rate_id, rate, model FROM converted
        UNION ALL SELECT s2.uuid, s1.sample_time, s2.sample_time, 'samples', rate_id, rate, model FROM derived)""",
    """SELECT * FROM candidates WHERE uuid IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uuid, start_time, end_time ORDER BY origin, origin_id) = 1""",
)


def compact_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the sample table and return each deduplicated sample with its upload count."""
    compacted_df = archive.compact_samples(
        spark, Tables(spark, data_dir).samples_path, scratch_path(spark, "compacted")
    )
    return compacted_df.select(
        "sample_id", "uuid", "sample_day", "received_at", "copies"
    )


COMPACT_SAMPLES_SQL = """
    SELECT min(sample_id) AS sample_id, uuid, sample_time::DATE AS sample_day,
        arg_min(received_at, sample_id) AS received_at, count(*) AS copies
    FROM device_samples
    GROUP BY uuid, sample_time, battery_level, battery_state, apps, distance_traveled, android_fields"""


def app_cohort_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cohort store of recent flattened samples and summarize it per app."""
    rates_path = Tables(spark, data_dir).rates_path
    output_path = scratch_path(spark, "cohorts")
    return (
        archive.app_cohort_store(spark, rates_path, output_path, RECENT_CUTOFF)
        .groupBy("app")
        .agg(
            F.count("*").alias("records"),
            F.min("end_time").alias("first_end"),
            F.max("end_time").alias("last_end"),
            F.max("rate").alias("max_rate"),
        )
    )


APP_COHORT_STORE_SQL = sql.build_statement(
    sql.EXPLODED_APPS,
    f"""SELECT app, count(*) AS records, min(end_time) AS first_end, max(end_time) AS last_end, max(rate) AS max_rate
    FROM sightings WHERE rate >= 0 AND NOT isnan(rate) AND end_time > '{RECENT_CUTOFF}' GROUP BY app""",
)


def registration_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's model and OS version history as validity intervals (SCD Type 2)."""
    return jobs.registration_history(
        spark,
        Tables(spark, data_dir).registrations_path,
        scratch_path(spark, "history"),
    )


REGISTRATION_HISTORY_SQL = sql.build_statement(
    """winners AS (
        SELECT * FROM registrations WHERE uuid IS NOT NULL AND reg_time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY uuid, reg_time ORDER BY reg_id DESC) = 1)""",
    """starts AS (
        SELECT * FROM winners
        QUALIFY lag([model, os_version]) OVER (PARTITION BY uuid ORDER BY reg_time)
            IS DISTINCT FROM [model, os_version])""",
    """SELECT uuid, reg_time AS valid_from, lead(reg_time) OVER (PARTITION BY uuid ORDER BY reg_time) AS valid_to,
        reg_id, model, os_version FROM starts""",
)


def pairing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples by arrival date and pairing outcome: a usable rate or the reason for rejection."""
    return pairing.count_pairing_outcomes(Tables(spark, data_dir).samples())


PAIRING_FUNNEL_SQL = """
    SELECT received_at::DATE AS received_day, outcome, count(*) AS samples FROM (
        SELECT received_at, lag(battery_level) OVER device - battery_level AS lost,
            CASE WHEN length(uuid) > 16 THEN 'not_android'
                WHEN lag(sample_id) OVER device = sample_id THEN 'copy'
                WHEN lag(sample_id) OVER device IS NULL THEN 'first'
                WHEN lag(sample_time) OVER device = sample_time THEN 'same_time'
                WHEN battery_state IS DISTINCT FROM 'discharging'
                    OR lag(battery_state) OVER device IS DISTINCT FROM 'discharging' THEN 'not_discharging'
                WHEN lost IS NULL OR isnan(lost) THEN 'no_level'
                WHEN lost < 0 THEN 'negative' ELSE 'usable' END AS outcome
        FROM device_samples WINDOW device AS (PARTITION BY uuid ORDER BY sample_time, sample_id))
    GROUP BY ALL"""


def discharge_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group Android samples into continuous discharge sessions per device."""
    return pairing.build_discharge_sessions(
        records.filter_android_samples(Tables(spark, data_dir).samples())
    )


DISCHARGE_SESSIONS_SQL = sql.build_statement(
    sql.ANDROID,
    """linked AS (
        SELECT *, coalesce(lag(battery_state) OVER device = 'discharging'
            AND sample_time <= lag(sample_time) OVER device + INTERVAL 2 HOURS, false) AS continues
        FROM (SELECT DISTINCT ON (sample_id) * FROM android)
        WINDOW device AS (PARTITION BY uuid ORDER BY sample_time, sample_id))""",
    """numbered AS (
        SELECT *, count_if(NOT continues) OVER (PARTITION BY uuid ORDER BY sample_time, sample_id) AS session_no
        FROM linked WHERE battery_state = 'discharging')""",
    """SELECT first(sample_id ORDER BY sample_time, sample_id) AS first_id, uuid, min(sample_time) AS start_time,
        max(sample_time) AS end_time, count(*) AS samples,
        (first(battery_level ORDER BY sample_time, sample_id) - last(battery_level ORDER BY sample_time, sample_id))
            / ((epoch_us(end_time) - epoch_us(start_time)) / 1e6) AS rate
    FROM numbered GROUP BY uuid, session_no HAVING end_time > start_time""",
)
