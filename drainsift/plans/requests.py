"""Job that processes the queue of report requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainsift.operators.requests import process_requests, validate_requests
from drainsift.sources import schemas
from drainsift.sources.batch_table import BatchTable
from drainsift.sources.files import Files
from drainsift.sources.records import read_rates, read_records
from drainsift.sources.reports import (
    list_complete_reports,
    read_report_rules,
    write_rule_reports,
)
from drainsift.workspace import checkpoint


def answer_mining_requests(
    spark: SparkSession, requests: str, rates: str, output: str
) -> DataFrame:
    """Write reports/<request_id>.json for each accepted request, and record the others in the "rejected" table.

    A rerun processes only the requests that have no complete report yet.
    """
    records = read_rates(spark, rates)
    reports_dir = f"{output}/reports"
    validated = checkpoint(
        validate_requests(read_records(spark, requests, schemas.MINING_REQUEST))
    )
    rejected = validated.filter(F.col("status") != "accepted").select(
        "request_id", F.col("status").alias("reason")
    )
    BatchTable(spark, f"{output}/rejected").replace("validated", rejected)

    Files(spark, reports_dir).make_folder(reports_dir)
    request_id = (
        F.substring_index("file_name", ".", 1).try_cast("long").alias("request_id")
    )
    completed_ids = list_complete_reports(spark, reports_dir).select(request_id)
    pending = checkpoint(
        validated.filter(F.col("status") == "accepted").join(
            completed_ids, "request_id", "left_anti"
        )
    )
    if not pending.isEmpty():
        write_rule_reports(
            *process_requests(pending, records), "request_id", reports_dir
        )
    return read_report_rules(spark, reports_dir).select(
        request_id, "antecedents", "consequent", "confidence"
    )
