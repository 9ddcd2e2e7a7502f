"""Streaming jobs that maintain summary tables. Each batch is aggregated separately, then merged with the stored rows.

A batch's apps and devices are spread across the whole key range, so those tables append each batch's rows, compact them
periodically and merge the rest on read. The cost of a batch therefore scales with its own size, not the table's.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainsift.functions.features import NETWORK
from drainsift.functions.readings import is_valid_rate
from drainsift.functions.times import hour_start, week_start
from drainsift.operators.records import flatten, explode_apps
from drainsift.operators.registrations import (
    latest_per_device,
    filter_valid_registrations,
)
from drainsift.sources import schemas
from drainsift.sources.batch_table import BatchTable
from drainsift.streaming.runner import Pace, run_stream

DEFAULT_FAN_IN = 8


def stream_app_counts(
    spark: SparkSession,
    rates: str,
    output: str,
    fan_in: int = DEFAULT_FAN_IN,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a table of each app's record count and first and last seen times. Read it with read_app_counts."""
    table = BatchTable(spark, output, "tier", spread_by="app")

    def extract_app_occurrences(rates_df: DataFrame) -> DataFrame:
        seen_at = F.col("s2.sample_time")
        return explode_apps(
            rates_df,
            F.lit(1).alias("records"),
            seen_at.alias("first_seen"),
            seen_at.alias("last_seen"),
        )

    def accumulate_counts(batch_id: str, batch_df: DataFrame) -> None:
        table.accumulate(batch_id, batch_df, _merge_app_counts, fan_in)

    return _merge_app_counts(
        run_stream(
            spark,
            rates,
            schemas.RATE,
            accumulate_counts,
            table,
            pace,
            extract_app_occurrences,
        )
    )


def read_app_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by :func:`stream_app_counts` as of its latest batch."""
    return _merge_app_counts(BatchTable(spark, path).read())


def stream_hourly_drain(
    spark: SparkSession, rates: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain a table of fleet-wide drain by hour and network type. Late records update their event-time hour."""
    table = BatchTable(spark, output, "week_start")

    def aggregate_hourly(partials_df: DataFrame) -> DataFrame:
        hourly_df = partials_df.groupBy("hour_start", "network").agg(
            F.sum("records").alias("records"),
            F.sum("rate_sum").alias("rate_sum"),
            F.max("max_rate").alias("max_rate"),
        )
        return hourly_df.withColumns(
            {
                "mean_rate": F.col("rate_sum") / F.col("records"),
                "week_start": week_start(F.col("hour_start")),
            }
        )

    def merge_batch(batch_id: str, batch_df: DataFrame) -> None:
        table.merge(batch_id, aggregate_hourly(batch_df), aggregate_hourly)

    def extract_drain_metrics(rates_df: DataFrame) -> DataFrame:
        valid_df = flatten(rates_df).filter(
            is_valid_rate(F.col("rate")) & F.col("end_time").isNotNull()
        )
        return valid_df.select(
            hour_start(F.col("end_time")).alias("hour_start"),
            NETWORK.label().alias("network"),
            F.lit(1).alias("records"),
            F.col("rate").alias("rate_sum"),
            F.col("rate").alias("max_rate"),
        )

    return run_stream(
        spark, rates, schemas.RATE, merge_batch, table, pace, extract_drain_metrics
    )


def stream_current_registrations(
    spark: SparkSession,
    registrations: str,
    output: str,
    fan_in: int = DEFAULT_FAN_IN,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a table of each device's latest registration. A late-arriving older one never overwrites it.

    Read it with read_current_registrations.
    """
    table = BatchTable(spark, output, "tier", spread_by="uuid")

    def prepare_registrations(registrations_df: DataFrame) -> DataFrame:
        return filter_valid_registrations(registrations_df).withColumn(
            "first_reg_time", F.col("reg_time")
        )

    def upsert_batch(batch_id: str, batch_df: DataFrame) -> None:
        table.accumulate(batch_id, batch_df, latest_per_device, fan_in)

    return latest_per_device(
        run_stream(
            spark,
            registrations,
            schemas.REGISTRATION,
            upsert_batch,
            table,
            pace,
            prepare_registrations,
        )
    )


def read_current_registrations(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by :func:`stream_current_registrations` as of its latest batch."""
    return latest_per_device(BatchTable(spark, path).read())


def _merge_app_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("app").agg(
        F.sum("records").alias("records"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
