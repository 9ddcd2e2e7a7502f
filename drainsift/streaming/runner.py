"""Run a file stream into tables with exactly-once semantics.

Spark's checkpoint records which files belong to each micro-batch, and every table logs the batches it has committed.
Writes are therefore idempotent: a batch replayed after a restart is skipped by tables that already committed it.

All state is kept in those tables instead of Spark's state store. No watermark is needed to bound memory, so late
records are never dropped, and a batch touches only the partitions that its records belong to.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from drainsift.sources.batch_table import BatchTable
from drainsift.sources.records import stream_records


@dataclass(frozen=True)
class Pace:
    """Maximum number of files per micro-batch and the trigger interval, such as ``"5 minutes"``.

    Without an ``interval``, the job processes all available files and returns. With one, it runs until stopped.
    """

    files_per_batch: int = 10_000
    interval: str | None = None


def run_stream(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    process_batch: Callable[[str, DataFrame], None],
    output_table: BatchTable,
    pace: Pace,
    preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Call ``process_batch`` with the ID and rows of each micro-batch, then return the contents of ``output_table``.

    Nothing in ``process_batch`` is pushed down to the scan, so filters and projections belong in ``preprocess``, which
    runs first.
    """
    trigger_options = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream_records(spark, source_path, schema, pace.files_per_batch)
        .transform(preprocess)
        .writeStream.foreachBatch(
            lambda batch_df, epoch_id: process_batch(f"batch-{epoch_id}", batch_df)
        )
        .option("checkpointLocation", f"{output_table.path}/_stream")
        .trigger(**trigger_options)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not output_table.batches:
        process_batch("empty", preprocess(spark.read.schema(schema).parquet()))
    return output_table.read()
