"""Queries that fit a model. There is no single correct result, so they have no SQL equivalent."""

from pyspark.sql import DataFrame, SparkSession

from drainsift.learning.attribution import fit_app_weights
from drainsift.learning.diagnosis_trees import fit_diagnosis_trees
from drainsift.learning.supervised_cuts import fit_supervised_cuts
from drainsift.plans import models as jobs
from drainsift.queries.inputs import TRAINING_CUTOFF, Tables
from drainsift.workspace import scratch_path


def drain_quartile_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted drain quartile for each record after the training cutoff."""
    rates_path = Tables(spark, data_dir).rates_path
    output_path = scratch_path(spark, "classifier")
    return jobs.drain_quartile_classifier(
        spark, rates_path, output_path, TRAINING_CUTOFF
    )


def drain_rate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted drain rate for each record after the training cutoff."""
    rates_path = Tables(spark, data_dir).rates_path
    output_path = scratch_path(spark, "regression")
    return jobs.drain_rate_regression(spark, rates_path, output_path, TRAINING_CUTOFF)


def app_drain_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each app's individual effect on the log drain rate."""
    return fit_app_weights(Tables(spark, data_dir).rates())


def device_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's usage profile and its assignment to one of four clusters."""
    return jobs.device_usage_clusters(
        spark, Tables(spark, data_dir).rates_path, scratch_path(spark, "clusters")
    )


def supervised_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the cut points that best separate the app's drain quartiles for each numeric condition feature."""
    return fit_supervised_cuts(Tables(spark, data_dir).app())


def drain_diagnosis_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small decision tree explaining high drain for each widely used app, and return the nodes."""
    return fit_diagnosis_trees(Tables(spark, data_dir).rates())
