"""Predict battery drain from device conditions and running apps."""

import warnings
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drainsift.functions.features import (
    RATE,
    STANDARD_FEATURES,
    FeatureSet,
    CategoricalFeature,
    build_item_array,
)
from drainsift.functions.readings import distinct_apps
from drainsift.learning.ridge import RidgeFit, fit_ridge
from drainsift.operators.baskets import Cuts
from drainsift.operators.cohort import Cohort
from drainsift.sources.documents import load_cuts, read_json, save_cuts, write_json
from drainsift.sources.files import Files

_CONDITION_BINS = 8
_L2_PENALTY = 10.0
_TOLERANCE = 1e-3

_FEATURES = FeatureSet(
    RATE,
    tuple(
        (
            feature.with_bins(_CONDITION_BINS)
            if feature in STANDARD_FEATURES.binned
            else feature
        )
        for feature in STANDARD_FEATURES.conditions
    ),
).extended(
    [CategoricalFeature("model", "model"), CategoricalFeature("os", "os_version")]
)


@dataclass(frozen=True)
class DrainModel:
    """A log-linear model in which each condition, app, device model and OS version scales the drain by a factor.

    Readings are binned for robustness to outliers. Missing readings and unseen categories contribute no term.
    Every term in the training data gets a factor, and regularization shrinks those of rarer terms closer to 1.

    If no training rate is positive, ``regression`` is ``None`` and the model predicts zero drain.
    """

    cuts: Cuts
    regression: RidgeFit | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> "DrainModel":
        """Fit cut points on all flattened records in ``train_df``, and weights on those with a positive rate."""
        cohort = Cohort(train_df, _FEATURES)
        examples = cohort.labelled.filter("rate > 0").select(
            _build_terms().alias("terms"), F.log("rate").alias("label")
        )
        if examples.isEmpty():
            warnings.warn("no training record has a positive rate", stacklevel=2)
            return cls(cohort.cuts, None)
        return cls(cohort.cuts, fit_ridge(examples, _L2_PENALTY, tolerance=_TOLERANCE))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DrainModel":
        """Load the model saved at ``path``."""
        regression = None
        if Files(spark, path).exists(f"{path}/intercept.json"):
            regression = RidgeFit(
                spark.read.parquet(f"{path}/weights"),
                read_json(spark, f"{path}/intercept.json"),
            )
        return cls(load_cuts(spark, f"{path}/cuts.json"), regression)

    @property
    def median_rate(self) -> float:
        """The median training rate, used as a constant baseline prediction."""
        return self.cuts[RATE.name][1] if RATE.name in self.cuts else 0.0

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the cut points and regression coefficients to a new directory."""
        if self.regression:
            self.regression.weights.write.parquet(f"{path}/weights")
            write_json(spark, f"{path}/intercept.json", self.regression.intercept)
        save_cuts(spark, f"{path}/cuts.json", self.cuts)

    def score(self, records: DataFrame) -> DataFrame:
        """Add ``expected_rate``, its ``expected_quartile``, and the ``quartile`` of the observed rate."""

        def assign_quartile(rate_col: str) -> Column:
            return sum(
                (
                    (F.col(rate_col) > cut).cast("int")
                    for cut in self.cuts.get(RATE.name, ())
                ),
                F.lit(1),
            )

        predictions = records.withColumn("expected_rate", F.lit(0.0))
        if self.regression:
            scored = self.regression.with_fitted(
                Cohort(records, _FEATURES, self.cuts).labelled,
                _build_terms(),
                "log_rate",
            )
            predictions = scored.select(
                *records.columns,
                F.least(F.exp("log_rate"), F.lit(1.0)).alias("expected_rate"),
            )
        return predictions.withColumns(
            {
                "expected_quartile": assign_quartile("expected_rate"),
                "quartile": assign_quartile("rate"),
            }
        )


def _build_terms() -> Column:
    app_terms = F.transform(
        distinct_apps(F.col("apps")), lambda app: F.concat(F.lit("app="), app)
    )
    return F.concat(build_item_array(_FEATURES.conditions), app_terms)
