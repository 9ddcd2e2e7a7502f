"""Count itemsets with an iceberg cube, pruning infrequent cells as the cube is built.

An itemset is a basket with some labels masked out, so its count is a cell of the cube over the label columns. The
cube is rolled up a few features at a time. After each step, the processed features form a prefix whose total is an
upper bound on the count of every itemset that extends it, so infrequent prefixes are pruned before they are expanded.

Spark's FP-growth does not accept weighted baskets and mines one cohort per run. This implementation handles any number
of cohorts in one query plan, and its cost depends only on the distinct baskets.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainsift.functions import literals
from drainsift.functions.features import Feature, NumericFeature
from drainsift.session import repartition_by_keys

_FEATURES_PER_STEP = 3
_CODE_BITS = 20
_CODE_MASK = (1 << _CODE_BITS) - 1


@dataclass(frozen=True)
class _RollupStep:
    """Features that are rolled up together, bit-packed into one integer ``column`` that is cheap to hash and sort.

    Each feature has a bit field that is 0 if it has no label. A numeric feature's field holds its 1-based label index.
    Free-text labels cannot be indexed in advance, so their field is 1 and the label column is kept alongside the code.
    """

    column: str
    features: Sequence[Feature]

    @property
    def keys(self) -> list[str]:
        """The grouping columns that identify this step's labels."""
        return [
            self.column,
            *[feature.label_column for feature, _ in self._fields(numeric=False)],
        ]

    def encoded(self) -> str:
        """Return a SQL expression that packs a row's labels into the integer code."""
        field_exprs = [
            f"if({f.label_column} IS NULL, 0, {1 << shift}L)"
            for f, shift in self._fields(numeric=False)
        ]
        for feature, shift in self._fields(numeric=True):
            cases = [
                f"WHEN {literals.text(label)} THEN {index << shift}L"
                for index, label in enumerate(feature.labels, 1)
            ]
            field_exprs.append(
                f"CASE {feature.label_column} {' '.join(cases)} ELSE 0 END"
            )
        return f"{' + '.join(field_exprs)} AS {self.column}"

    def items(self) -> list[str]:
        """Return one SQL expression per feature that decodes its item, or null if it has none."""
        item_exprs = [feature.item_sql() for feature, _ in self._fields(numeric=False)]
        for feature, shift in self._fields(numeric=True):
            item_array_sql = literals.typed_array_sql(
                (literals.text(f"{feature.name}={label}") for label in feature.labels),
                "STRING",
            )
            item_exprs.append(
                f"get({item_array_sql}, int(shiftright({self.column}, {shift}) & {_CODE_MASK}) - 1)"
            )
        return item_exprs

    def with_blanks(self, cells: DataFrame) -> DataFrame:
        """Explode each row into one row per subset of its labels in this step, masking out the others."""
        field_masks = [
            _CODE_MASK << (_CODE_BITS * index) for index in range(len(self.features))
        ]
        subset_masks = [
            f"{sum(subset)}L"
            for subset in itertools.product(*[(0, mask) for mask in field_masks])
        ]
        is_valid_subset = " AND ".join(
            f"(_kept & {mask}L = 0 OR {self.column} & {mask}L != 0)"
            for mask in field_masks
        )
        text_label_exprs = [
            f"if(_kept & {1 << shift}L = 0, NULL, {feature.label_column}) AS {feature.label_column}"
            for feature, shift in self._fields(numeric=False)
        ]
        return (
            cells.selectExpr("*", f"explode(array({', '.join(subset_masks)})) AS _kept")
            .filter(is_valid_subset)
            .selectExpr(
                f"* EXCEPT ({', '.join(self.keys)})",
                f"{self.column} & _kept AS {self.column}",
                *text_label_exprs,
            )
        )

    def _fields(self, numeric: bool) -> list[tuple[Feature, int]]:
        fields = [
            (feature, _CODE_BITS * index) for index, feature in enumerate(self.features)
        ]
        return [
            (feature, shift)
            for feature, shift in fields
            if isinstance(feature, NumericFeature) == numeric
        ]


def compute_iceberg_cube(
    cells: DataFrame,
    features: Sequence[Feature],
    by: Sequence[str],
    count_cols: Sequence[str],
    support_cols: Sequence[str],
    min_count: Column,
    partitions: int | None = None,
) -> DataFrame:
    """Sum ``count_cols`` for every non-empty itemset in ``cells``, returning each itemset as sorted ``items``.

    An itemset is kept if any of its ``support_cols`` reaches ``min_count``, an expression over the ``by`` columns.
    ``partitions`` sets the partition count for expanding itemsets. It defaults to the number of shuffle partitions or
    cores, whichever is greater.
    """
    # Process high-cardinality features first, as they prune the most. Free text therefore comes first, and the rows
    # within a prefix are bounded by the combinations of a few bins.
    sorted_features = sorted(
        features,
        key=lambda f: len(f.labels) if isinstance(f, NumericFeature) else math.inf,
        reverse=True,
    )
    steps = [
        _RollupStep(f"_code{index}", batch)
        for index, batch in enumerate(
            itertools.batched(sorted_features, _FEATURES_PER_STEP)
        )
    ]
    group_keys = [
        F.col(key) for key in itertools.chain(by, *[step.keys for step in steps])
    ]
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in count_cols]

    cells, prefix_keys = cells.selectExpr(
        "*", *[step.encoded() for step in steps]
    ), list(by)
    for step in steps:
        cells = step.with_blanks(cells).groupBy(*group_keys).agg(*sum_exprs)
        prefix_keys += step.keys
        if step is steps[0] and step is not steps[-1]:
            # All later steps refine this prefix, so they reuse this partitioning without another shuffle.
            cells = repartition_by_keys(cells, *prefix_keys, partitions=partitions)
        prefix_totals = [
            f"sum({name}) OVER (PARTITION BY {', '.join(prefix_keys)})"
            for name in support_cols
        ]
        upper_bounds = support_cols if step is steps[-1] else prefix_totals
        cells = cells.withColumn(
            "_best", F.expr(f"greatest({', '.join(upper_bounds)}, 0)")
        ).filter(F.col("_best") >= min_count)

    items_sql = literals.non_null_array_sql(
        item for step in steps for item in step.items()
    )
    is_non_empty = " OR ".join(["false", *[f"{step.column} != 0" for step in steps]])
    return cells.filter(is_non_empty).selectExpr(
        *by, f"sort_array({items_sql}) AS items", *count_cols
    )
