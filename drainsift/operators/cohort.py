"""End-to-end mining pipeline for a single cohort of records or for many cohorts at once."""

import contextlib
import functools
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainsift.functions.features import STANDARD_FEATURES, FeatureSet
from drainsift.functions.statistics import uniform_hash
from drainsift.operators.baskets import (
    Cuts,
    bin_edges_by_legend,
    count_baskets,
    pivot_cuts,
    fit_cuts,
    with_cuts,
    with_group_cuts,
    with_labels,
)
from drainsift.operators.itemsets import Thresholds, mine_frequent_itemsets
from drainsift.operators.quantiles import compute_exact_cuts
from drainsift.operators.records import flatten, filter_with_app
from drainsift.operators.rules import prune_redundant_rules, mine_target_rules
from drainsift.session import fits_one_task
from drainsift.workspace import checkpoint


class Cohort:
    """Flat records that are labelled with one set of cut points and mined together.

    Cut points and basket counts are computed lazily and cached, so multiple analyses share the same scans. Unless
    ``cuts`` is given, cut points are fitted on the records: exactly by default, approximately if ``rank_error`` is set.
    """

    def __init__(
        self,
        records: DataFrame,
        features: FeatureSet = STANDARD_FEATURES,
        cuts: Cuts | None = None,
        rank_error: float | None = None,
    ):
        self.records = records
        self.features = features
        self._cuts = cuts
        self._rank_error = rank_error

    @classmethod
    def of_app(
        cls,
        rates: DataFrame,
        app: str,
        features: FeatureSet = STANDARD_FEATURES,
        **options
    ) -> "Cohort":
        """Create a cohort from the rates recorded while ``app`` was running.

        Labels are relative to the cohort: ``rate=q4`` means high for this app.
        """
        return cls(flatten(filter_with_app(rates, app)), features, **options)

    @property
    def cuts(self) -> Cuts:
        """The cut points of each binned feature that has values."""
        if self._cuts is None:
            self._cuts = fit_cuts(self.records, self.features.binned, self._rank_error)
        return self._cuts

    @functools.cached_property
    def labelled(self) -> DataFrame:
        """The records with a label column for each feature."""
        return with_labels(
            with_cuts(self.records, self.features, self.cuts), self.features
        )

    @functools.cached_property
    def baskets(self) -> DataFrame:
        """The distinct baskets with their counts."""
        if self._cuts is not None or fits_one_task(self.records):
            return checkpoint(count_baskets(self.labelled, self.features))
        with self._scanned_once() as cached:
            return cached.baskets

    def of_readings(self, readings: DataFrame) -> "Cohort":
        """Return this cohort backed by ``readings``, a copy of its records with the features as plain columns."""
        return Cohort(
            readings, self.features.with_plain_columns(), self._cuts, self._rank_error
        )

    def labelled_alike(self, records: DataFrame) -> "Cohort":
        """Create a cohort from ``records`` using this cohort's cut points, so that their items are comparable."""
        return Cohort(records, self.features, self.cuts)

    def bins(self) -> DataFrame:
        """Return a single row whose ``bins`` column maps each published feature to its bin edges."""
        cuts_df = with_cuts(
            self.records.sparkSession.sql("VALUES (0)"), self.features, self.cuts
        )
        return cuts_df.select(bin_edges_by_legend(self.features).alias("bins"))

    def itemsets(self, thresholds: Thresholds = Thresholds()) -> DataFrame:
        """Return the frequent itemsets, whether or not they contain the target."""
        return checkpoint(
            mine_frequent_itemsets(self.baskets, self.features, thresholds)
        )

    def qualifying_rules(
        self, thresholds: Thresholds = Thresholds(), partitions: int | None = None
    ) -> DataFrame:
        """Return the rules that predict the target and meet the thresholds, including redundant ones."""
        return checkpoint(
            mine_target_rules(
                self.baskets, self.features, thresholds, partitions=partitions
            )
        )

    def rules(
        self, thresholds: Thresholds = Thresholds(), partitions: int | None = None
    ) -> DataFrame:
        """Return the non-redundant qualifying rules."""
        return prune_redundant_rules(self.qualifying_rules(thresholds, partitions))

    def rules_by(
        self, group_col: str, group_expr: Column, thresholds: Thresholds = Thresholds()
    ) -> DataFrame:
        """Mine non-redundant rules for each non-null value of ``group_expr``, using the whole cohort's cut points."""
        qualifying = mine_target_rules(
            self.baskets_by(group_col, group_expr),
            self.features,
            thresholds,
            [group_col],
        )
        return prune_redundant_rules(checkpoint(qualifying), [group_col])

    def baskets_by(self, group_col: str, group_expr: Column) -> DataFrame:
        """Count baskets for each non-null value of ``group_expr``, which is returned in column ``group_col``."""
        keyed_records = self.labelled.withColumn(group_col, group_expr).filter(
            F.col(group_col).isNotNull()
        )
        return checkpoint(count_baskets(keyed_records, self.features, [group_col]))

    def sample(self, size: int, seed: int, id_column: str = "rate_id") -> "Cohort":
        """Uniformly sample the readings of about ``size`` records, keeping this cohort's cut points.

        The sample does not depend on partitioning.
        """
        with self._scanned_once(id_column) as cached:
            fraction = size / max(cached.records.count(), 1)
            return cached.labelled_alike(
                checkpoint(
                    cached.records.filter(uniform_hash(seed, id_column) < fraction)
                )
            )

    @contextlib.contextmanager
    def _scanned_once(self, *extra_cols: str) -> Iterator["Cohort"]:
        """Yield a fitted copy with only the readings and ``extra_cols``, cached so multiple passes share one scan."""
        cached = self.of_readings(
            self.records.selectExpr(
                *extra_cols, *self.features.plain_columns()
            ).persist()
        )
        try:
            self._cuts = cached.cuts
            yield cached
        finally:
            cached.records.unpersist()


class Cohorts:
    """Multiple cohorts in one DataFrame, keyed by non-null ``by`` columns and each labelled with its own cut points.

    Cut points are fitted on the records unless ``cuts`` is given, with the output schema of :func:`compute_exact_cuts`.
    """

    def __init__(
        self,
        records: DataFrame,
        by: Sequence[str],
        features: FeatureSet = STANDARD_FEATURES,
        weight: str | None = None,
        cuts: DataFrame | None = None,
    ):
        self.records = records
        self.by = list(by)
        self.features = features
        self._weight = weight
        self._cuts = cuts

    @functools.cached_property
    def cuts(self) -> DataFrame:
        """One row per cohort that has values, with a column of cut points for each binned feature."""
        if self._cuts is None:
            self._cuts = compute_exact_cuts(
                self.records, self.features.binned, self.by, self._weight
            )
        return checkpoint(pivot_cuts(self._cuts, self.features, self.by))

    @functools.cached_property
    def baskets(self) -> DataFrame:
        """Each cohort's distinct baskets with their counts."""
        labelled = with_labels(
            with_group_cuts(self.records, self.cuts, self.by), self.features
        )
        return checkpoint(count_baskets(labelled, self.features, self.by, self._weight))

    def rules(self, thresholds: Thresholds = Thresholds()) -> DataFrame:
        """Return the non-redundant qualifying rules for each cohort."""
        return prune_redundant_rules(
            checkpoint(
                mine_target_rules(self.baskets, self.features, thresholds, self.by)
            ),
            self.by,
        )
