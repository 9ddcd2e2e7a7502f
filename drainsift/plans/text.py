"""Jobs that load and export flat samples as delimited text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainsift.operators.records import flatten, filter_with_app
from drainsift.sources import delimited
from drainsift.sources.records import read_rates, write_records
from drainsift.sources.stages import compute_fingerprint, load_or_compute_stage


def load_text_samples(
    spark: SparkSession,
    lines: str,
    output: str,
    separator: str = ",",
    strict: bool = False,
    source_format: str = "text",
) -> DataFrame:
    """Load delimited text into the typed "samples" table, and write invalid lines to "quarantine".

    In strict mode, any invalid line fails the job before anything is written.
    """
    parsed = delimited.parse_lines(
        delimited.read_lines(spark, lines, source_format), separator
    )
    if strict:
        delimited.require_valid_lines(parsed)
    else:
        write_records(
            delimited.select_invalid_lines(parsed).hint("rebalance"),
            f"{output}/quarantine",
        )
    return write_records(delimited.select_valid_lines(parsed), f"{output}/samples")


def stage_text_samples(
    spark: SparkSession,
    lines: str,
    output: str,
    separator: str,
    strict: bool,
    source_format: str,
) -> DataFrame:
    """Like :func:`load_text_samples`, but reuse the staged tables unless the input or parsing options changed."""
    parsed = delimited.parse_lines(
        delimited.read_lines(spark, lines, source_format), separator
    )
    fingerprint = compute_fingerprint(spark, [lines], separator, strict, source_format)

    def build_quarantine() -> DataFrame:
        if strict:
            delimited.require_valid_lines(parsed)
            return delimited.select_invalid_lines(parsed).limit(0)
        return delimited.select_invalid_lines(parsed).hint("rebalance")

    load_or_compute_stage(spark, f"{output}/quarantine", fingerprint, build_quarantine)
    return load_or_compute_stage(
        spark,
        f"{output}/samples",
        fingerprint,
        lambda: delimited.select_valid_lines(parsed),
    )


def export_flat_samples(
    spark: SparkSession, rates: str, output: str, app: str, separator: str = ";"
) -> DataFrame:
    """Export one app's finite rates as delimited "lines", writing rows the format cannot represent to "set_aside"."""
    flat_df = flatten(filter_with_app(read_rates(spark, rates), app)).filter(
        F.abs("rate") < float("inf")
    )
    is_exportable = delimited.fits_format(separator)
    flat_df.filter(is_exportable).select(delimited.format_line(separator)).write.text(
        f"{output}/lines"
    )
    write_records(
        flat_df.filter(~is_exportable)
        .select("rate_id", *delimited.FIELDS)
        .hint("rebalance"),
        f"{output}/set_aside",
    )
    exported_lines = spark.read.text(f"{output}/lines").toDF("line_text")
    return delimited.select_valid_lines(
        delimited.parse_lines(exported_lines, separator)
    )
