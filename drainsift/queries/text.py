"""Queries on the delimited text format."""

from pyspark.sql import DataFrame, SparkSession

from drainsift.plans import text as jobs
from drainsift.queries import sql_parts as sql
from drainsift.queries.inputs import APP, Tables
from drainsift.sources import delimited
from drainsift.workspace import scratch_path

_SEPARATOR = ";"


def _read_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return delimited.parse_lines(
        delimited.read_lines(spark, Tables(spark, data_dir).lines_path, "parquet"),
        _SEPARATOR,
    )


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines of the text exports as flat samples."""
    return delimited.select_valid_lines(_read_parsed_lines(spark, data_dir)).drop(
        "file_name"
    )


SCAN_DELIMITED_SQL = sql.build_statement(
    sql.PARSED_LINES,
    f"SELECT line_id, {sql.FLAT_COLUMNS} FROM parsed WHERE kind = 'good'",
)


def load_text_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the text exports into a typed table and return it, quarantining invalid lines."""
    lines_path = Tables(spark, data_dir).lines_path
    output_path = scratch_path(spark, "text")
    return jobs.load_text_samples(
        spark, lines_path, output_path, _SEPARATOR, source_format="parquet"
    ).drop("file_name")


LOAD_TEXT_SAMPLES_SQL = SCAN_DELIMITED_SQL


def text_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which exports would fail a strict load, with the first invalid line and counts by error type."""
    return delimited.audit_files(_read_parsed_lines(spark, data_dir))


TEXT_EXPORT_AUDIT_SQL = sql.build_statement(
    sql.PARSED_LINES,
    """SELECT file_name, count(*) FILTER (kind = 'blank') AS blank_lines,
        count(*) FILTER (kind = 'short') AS short_lines, count(*) FILTER (kind = 'bad_number') AS bad_number_lines,
        count(*) FILTER (kind = 'good') AS good_lines, min(line_id) FILTER (kind != 'good') AS first_bad_line,
        bool_and(kind = 'good') AS loadable
    FROM parsed GROUP BY file_name""",
)


def export_flat_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the app's flat samples as text and return the exported records."""
    return jobs.export_flat_samples(
        spark, Tables(spark, data_dir).rates_path, scratch_path(spark, "export"), APP
    )


EXPORT_FLAT_SAMPLES_SQL = sql.build_statement(
    sql.FLAT,
    rf"""SELECT rate, coalesce(cpu, 'NaN') AS cpu, coalesce(distance, 'NaN') AS distance,
        coalesce(temperature, 'NaN') AS temperature, coalesce(voltage, 'NaN') AS voltage,
        coalesce(screen, 'NaN') AS screen, coalesce(mobile_network, 'null') AS mobile_network,
        coalesce(network, 'null') AS network, coalesce(wifi_strength, 'NaN') AS wifi_strength,
        coalesce(wifi_speed, 'NaN') AS wifi_speed
    FROM flat
    WHERE {sql.RUNS_APP} AND isfinite(rate) AND NOT regexp_matches(concat(mobile_network, network), '[;\r\n]')""",
)
