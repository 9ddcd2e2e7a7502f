"""Streaming jobs for sample ingestion, rate computation and rate retention."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainsift.functions.readings import is_non_negative
from drainsift.functions.times import day_of, to_interval
from drainsift.operators.lookup import prefilter_by_keys
from drainsift.operators.pairing import rates_of_pairs
from drainsift.operators.records import filter_android_samples, filter_recent_rates
from drainsift.operators.registrations import attach_registration
from drainsift.plans.incremental import DEFAULT_DEVICE_BUCKETS, IncrementalRates
from drainsift.sources import schemas
from drainsift.sources.batch_table import BatchTable
from drainsift.sources.records import read_registrations
from drainsift.streaming.runner import Pace, run_stream


def stream_sample_ingest(
    spark: SparkSession, samples: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Ingest and deduplicate incoming Android samples into a table partitioned by received_day.

    Exact duplicates have the same received_day, so each batch is deduplicated against only the partitions it touches.
    """
    table = BatchTable(spark, output, "received_day")

    def ingest_batch(batch_id: str, uploads_df: DataFrame) -> None:
        samples_df = filter_android_samples(uploads_df).withColumn(
            "received_day", day_of(F.col("received_at"))
        )
        table.append_unseen(batch_id, samples_df, "sample_id")

    return run_stream(spark, samples, schemas.UPLOAD, ingest_batch, table, pace)


def stream_samples_to_rates(
    spark: SparkSession,
    samples: str,
    registrations: str,
    output: str,
    buckets: int = DEFAULT_DEVICE_BUCKETS,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the "rates" table from samples in any order, recomputing any rate whose interval a late sample splits."""
    incremental_rates = IncrementalRates(
        spark, output, read_registrations(spark, registrations), buckets
    )
    return run_stream(
        spark,
        samples,
        schemas.UPLOAD,
        incremental_rates.apply,
        incremental_rates.rates,
        pace,
    )


def stream_pairs_to_rates(
    spark: SparkSession,
    pairs: str,
    registrations: str,
    output: str,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append each incoming pair's rate to a table, joined with the registration as of the pair's end time."""
    table = BatchTable(spark, output)

    def enrich_and_append(batch_id: str, rates_df: DataFrame) -> None:
        (registrations_df,) = prefilter_by_keys(
            rates_df.select("s2.uuid"), read_registrations(spark, registrations)
        )
        table.append(
            batch_id, attach_registration(rates_df, registrations_df, "rate_id")
        )

    return run_stream(
        spark, pairs, schemas.PAIR, enrich_and_append, table, pace, rates_of_pairs
    )


def stream_recent_rates(
    spark: SparkSession, rates: str, output: str, days: int = 61, pace: Pace = Pace()
) -> DataFrame:
    """Maintain a table of non-negative rates, retaining the given number of days before the latest rate's date.

    A rate that ends at midnight expires with the previous day, so it is stored in that day's partition. Expiry can then
    drop whole partitions and never has to rewrite one.
    """
    table = BatchTable(spark, output, "slice_day")
    end_time = F.col("s2.sample_time")
    slice_day = day_of(end_time - to_interval(datetime.timedelta(microseconds=1)))

    def append_and_expire(batch_id: str, rates_df: DataFrame) -> None:
        end_times_df = rates_df.filter(is_non_negative(F.col("rate"))).select(end_time)
        if table.partitions:
            end_times_df = end_times_df.union(
                table.read([max(table.partitions)]).select(end_time)
            )
        window_start = end_times_df.agg(
            F.date_sub(day_of(F.max("sample_time")), days)
        ).first()[0]
        cutoff = (window_start or datetime.date.max).isoformat()
        expired_days = [day for day in table.partitions if day < cutoff]
        table.append(
            batch_id,
            filter_recent_rates(rates_df, cutoff).withColumn("slice_day", slice_day),
            dropping=expired_days,
        )

    return run_stream(spark, rates, schemas.RATE, append_and_expire, table, pace)
