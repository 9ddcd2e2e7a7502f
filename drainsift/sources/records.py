"""Readers and writers for stored records. Schemas are always explicit, never inferred."""

import contextlib
import posixpath
import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from drainsift.session import enable_concurrent_writers
from drainsift.sources import schemas
from drainsift.sources.batch_table import BatchTable
from drainsift.sources.files import Files, escape_glob
from drainsift.workspace import scratch_path


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read records from a Parquet file or folder, or from a table maintained by an incremental job.

    Spark reads missing columns as null, so pointing at the wrong table would silently give empty results. To catch
    this, the columns of one Parquet file are validated against ``schema``.
    """
    table = BatchTable(spark, path)
    if table.batches:
        return table.read().select(*schema.names)
    records_df = spark.read.schema(schema).parquet(path)
    if len(input_files := records_df._jdf.inputFiles()):
        actual_columns = {
            *Files(spark, path).parquet_columns(input_files[0]),
            *re.findall(r"/([^/=]+)=", input_files[0]),
        }
        if missing_columns := [
            name for name in schema.names if name not in map(str.lower, actual_columns)
        ]:
            raise ValueError(
                f"the table at {path} lacks the columns {', '.join(missing_columns)}"
            )
    return records_df


def read_samples(spark: SparkSession, path: str) -> DataFrame:
    """Read raw uploaded samples."""
    return read_records(spark, path, schemas.UPLOAD)


def read_registrations(spark: SparkSession, path: str) -> DataFrame:
    """Read the registrations that devices report on install or upgrade."""
    return read_records(spark, path, schemas.REGISTRATION)


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read stored sample pairs."""
    return read_records(spark, path, schemas.PAIR)


def read_rates(spark: SparkSession, path: str) -> DataFrame:
    """Read stored drain rates."""
    return read_records(spark, path, schemas.RATE)


def write_records(
    records: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``records`` as Parquet and return a DataFrame that reads them back. Fails if ``path`` already exists."""
    output_df = records.hint("rebalance", *partition_by) if partition_by else records
    output_df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return (
        records.sparkSession.read.schema(records.schema)
        .parquet(path)
        .select(*records.columns)
    )


@contextlib.contextmanager
def set_aside(
    records: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Materialize ``records``, without a shuffle, to a shared scratch folder that is deleted on exit.

    Unlike a checkpoint, the Parquet copy is compressed and supports column pruning.
    """
    spark = records.sparkSession
    scratch_dir = scratch_path(spark, purpose)
    try:
        enable_concurrent_writers(spark)
        records.write.partitionBy(*partition_by).parquet(
            scratch_dir, compression="zstd"
        )
        yield spark.read.schema(records.schema).parquet(scratch_dir).select(
            *records.columns
        )
    finally:
        Files(spark, scratch_dir).discard(scratch_dir)


def stream_records(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Return a streaming DataFrame over a folder of incoming Parquet files, or over a single file."""
    if Files(spark, path).is_file(path):
        # The file source requires a folder or a glob, so wrap the file name in a single-alternative glob.
        folder, file_name = posixpath.split(escape_glob(path))
        path = posixpath.join(folder, "{" + file_name + "}")
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
