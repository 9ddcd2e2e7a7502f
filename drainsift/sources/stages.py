"""Cached job stages that later runs reuse as long as their inputs are unchanged."""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from drainsift.sources.batch_table import BatchTable
from drainsift.sources.files import Files


def compute_fingerprint(
    spark: SparkSession, input_paths: Sequence[str], *parameters: object
) -> str:
    """Return a short hash of the parameters and of each input's path, file count, size and modification time."""
    input_stats = [(path, Files(spark, path).state(path)) for path in input_paths]
    return hashlib.sha256(repr((input_stats, parameters)).encode()).hexdigest()[:16]


def load_or_compute_stage(
    spark: SparkSession, path: str, fingerprint: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``path``, recomputing it first unless its latest committed batch matches ``fingerprint``."""
    table = BatchTable(spark, path)
    if table.batches[-1:] != [fingerprint]:
        table.replace(fingerprint, compute())
    return table.read()
