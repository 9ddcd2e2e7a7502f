"""Hash-bucketed tables that support lookups by app without a full scan.

App names make poor partition values: there are millions, and they can be empty, very long or differ only in case. Rows
are partitioned by a hash bucket of the name instead, and sorted by name within each file. A lookup reads one partition
and skips other apps' row groups using Parquet statistics.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from drainsift.sources.documents import read_json, write_json
from drainsift.sources.files import Files

DEFAULT_BUCKETS = 16


def hash_bucket(key: Column, buckets: int) -> Column:
    """Return the hash bucket ID for ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_by_app(df: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Write ``df`` to a new path, bucketed by its ``app`` column, and return the stored table."""
    # Rebalance so that a bucket skewed by a very common app is split across many tasks.
    bucketed_df = df.withColumn("app_bucket", hash_bucket(F.col("app"), buckets)).hint(
        "rebalance", "app_bucket"
    )
    bucketed_df.sortWithinPartitions("app_bucket", "app").write.partitionBy(
        "app_bucket"
    ).parquet(path)
    write_json(
        df.sparkSession,
        f"{path}/_layout.json",
        {"buckets": buckets, "schema": bucketed_df.schema.jsonValue()},
    )
    return read_by_app(df.sparkSession, path)


def is_app_store(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a table written by :func:`write_by_app`."""
    return Files(spark, path).exists(f"{path}/_layout.json")


def read_by_app(spark: SparkSession, path: str, app: str | None = None) -> DataFrame:
    """Read the rows that match ``app`` exactly, or all rows if ``app`` is ``None``."""
    layout = read_json(spark, f"{path}/_layout.json")
    df = spark.read.schema(StructType.fromJson(layout["schema"])).parquet(path)
    if app is not None:
        df = df.filter(
            (F.col("app_bucket") == hash_bucket(F.lit(app), layout["buckets"]))
            & (F.col("app") == app)
        )
    return df.drop("app_bucket")
