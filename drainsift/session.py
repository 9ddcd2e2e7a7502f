"""SparkSession setup and configuration for task sizes and broadcast limits."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.drainsift.taskRows"
BROADCAST_BYTES_SETTING = "spark.drainsift.broadcastBytes"
MAX_OPEN_FILES = 16

_DEFAULT_TASK_ROWS = 100_000
_DEFAULT_BROADCAST_BYTES = 32 << 20
_STORED_ROW_BYTES = 64
_SHARES_PER_TASK = 8
_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A mining job or micro-batch generates more classes than the default codegen cache holds, and with artifact
    # isolation enabled every cloned session would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; the library also runs in any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: the larger of the shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the configured number of rows that a single task can process efficiently."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the per-join broadcast limit, in bytes, for tables whose size depends on the data."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def get_skew_threshold(spark: SparkSession, total_rows: int) -> int:
    """Return the maximum number of rows per key that one task should receive, given ``total_rows`` input rows.

    The threshold is a fraction of the average task size, so hashing distributes the resulting chunks evenly and the
    chunk count scales with the number of tasks rather than the number of rows.
    """
    return math.ceil(
        max(get_rows_per_task(spark), total_rows / get_parallelism(spark))
        / _SHARES_PER_TASK
    )


def repartition_by_keys(
    frame: DataFrame, *keys: str, partitions: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` with an explicit count, so AQE does not coalesce partitions before a row fan-out."""
    return frame.repartition(partitions or get_parallelism(frame.sparkSession), *keys)


def ensure_parallelism(frame: DataFrame) -> DataFrame:
    """Repartition an input across all cores if it fits in a single task. Use before a row fan-out."""
    return (
        frame.repartition(frame.sparkSession.sparkContext.defaultParallelism)
        if fits_one_task(frame)
        else frame
    )


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let each task write to several partitions concurrently, avoiding a sort that would spill a whole input split.

    The setting persists for the session: resetting it would fail a write that another thread planned without a sort.
    """
    if not int(spark.conf.get(_MAX_OPEN_FILES_SETTING)):
        spark.conf.set(_MAX_OPEN_FILES_SETTING, MAX_OPEN_FILES)


def fits_one_task(frame: DataFrame) -> bool:
    """Return whether the total input of ``frame`` fits in a single task, using file sizes to avoid running a job.

    Sizes are taken before filters and projections, whose effect Spark only estimates. Unknown sizes count as large.
    """
    leaf_nodes = frame._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )
    return input_bytes <= get_rows_per_task(frame.sparkSession) * _STORED_ROW_BYTES
