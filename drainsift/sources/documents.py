"""Small JSON sidecar files for a job's tables: cut points, cluster centres and evaluation metrics."""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from drainsift.sources.files import Files


def write_json(spark: SparkSession, path: str, content: object) -> None:
    """Write ``content`` to a new JSON file."""
    Files(spark, path).write_text(
        path, json.dumps(content, indent=2, allow_nan=False) + "\n"
    )


def read_json(spark: SparkSession, path: str):
    """Read and parse a file written by :func:`write_json`."""
    return json.loads(Files(spark, path).read_text(path))


def save_cuts(
    spark: SparkSession, path: str, cuts: Mapping[str, Sequence[float]]
) -> None:
    """Write each feature's cut points to a new file. Non-finite numbers are not valid JSON, so they become strings."""
    encoded_cuts = {
        feature: [cut if math.isfinite(cut) else json.dumps(cut) for cut in values]
        for feature, values in cuts.items()
    }
    write_json(spark, path, encoded_cuts)


def load_cuts(spark: SparkSession, path: str) -> dict[str, list[float]]:
    """Load the cut points written by :func:`save_cuts`, restoring their exact values."""
    return {
        feature: [float(cut) for cut in values]
        for feature, values in read_json(spark, path).items()
    }
