"""Estimate each app's effect on battery drain, controlling for concurrently running apps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainsift.functions.readings import distinct_apps
from drainsift.learning.ridge import BLOCK_TERMS, fit_ridge


def fit_app_weights(
    rates: DataFrame,
    min_records: int = 20,
    l2_penalty: float = 10.0,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Fit a ridge regression of the log drain rate on apps with at least ``min_records`` records.

    Returns ``records``, ``weight`` and ``intercept`` per app. The loss is the sum of squared errors plus ``l2_penalty``
    times the sum of squared weights, and ``exp(weight)`` is the app's multiplicative effect on drain.
    """
    valid_rates = rates.filter("rate > 0 AND rate <= 1")
    examples = valid_rates.select(
        distinct_apps(F.col("apps")).alias("terms"), F.log("rate").alias("label")
    )
    fit = fit_ridge(examples, l2_penalty, min_records, block_terms)
    return fit.weights.withColumnRenamed("term", "app").withColumn(
        "intercept", F.lit(fit.intercept)
    )
