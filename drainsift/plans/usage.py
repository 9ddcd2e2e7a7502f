"""Jobs that publish the number of rate records per app."""

from pyspark.sql import DataFrame, SparkSession

from drainsift.operators.usage import count_records_per_app, rank_by_name_desc
from drainsift.sources.records import read_rates
from drainsift.sources.reports import (
    read_counts_json,
    write_counts_json,
    write_counts_tsv,
)

COUNTS_FILE = "app_counts.json"
STATS_FOLDER = "app_stats"


def app_counts_report(spark: SparkSession, rates: str, output: str) -> DataFrame:
    """Write app_counts.json, one object from app name to count, into the output folder, replacing an earlier one."""
    path = f"{output}/{COUNTS_FILE}"
    write_counts_json(count_records_per_app(read_rates(spark, rates)), path)
    return read_counts_json(spark, path)


def app_stats_report(spark: SparkSession, rates: str, output: str) -> DataFrame:
    """Write names and counts by descending name as the files that app_stats/MANIFEST lists from now on."""
    counts = rank_by_name_desc(count_records_per_app(read_rates(spark, rates)))
    write_counts_tsv(counts, f"{output}/{STATS_FOLDER}")
    return counts
