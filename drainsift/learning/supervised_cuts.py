"""Supervised discretisation: choose cut points that maximise mutual information with the target, not bin balance."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainsift.functions.features import NumericFeature
from drainsift.functions.search import with_insertion_index
from drainsift.operators.baskets import fit_cuts
from drainsift.operators.cohort import Cohort
from drainsift.operators.quantiles import DEFAULT_RANK_ERROR
from drainsift.operators.rules import outcome_counts
from drainsift.workspace import checkpoint

_INITIAL_BINS = 512
_REFINEMENT_FACTOR = 4


class _Histogram(NamedTuple):
    """One feature's bins in ascending order, with the minimum value, maximum value and label counts of each."""

    lows: np.ndarray
    highs: np.ndarray
    counts: np.ndarray


def fit_supervised_cuts(
    cohort: Cohort, most_cuts: int = 3, share: float = 0.95, slack_bits: float = 0.005
) -> DataFrame:
    """Return ``n_values``, cut points (``cut1``, ``cut2``, ...) and mutual information (``bits``) per binned condition.

    The mutual information is guaranteed to be at least ``share`` of the optimum, or within ``slack_bits`` of it. Spark
    aggregates the records into a histogram, which gives the best cuts at bin boundaries and an upper bound for cuts
    inside bins. Bins whose bound is too high are subdivided and recounted. The information lost in a bin is at most
    about its fraction of the records, so the number of bins depends on ``slack_bits`` and not on the data.
    """
    target = cohort.features.target
    features = [
        feature
        for feature in cohort.features.conditions
        if feature in cohort.features.binned
    ]
    outcomes = outcome_counts(target)
    labelled_df = cohort.labelled.filter(
        F.col(target.label_column).isNotNull()
    ).withColumn("baskets", F.lit(1))
    value_exprs = [
        f"{feature.binned_value_sql()} AS `{feature.name}`" for feature in features
    ]
    records_df = checkpoint(
        labelled_df.withColumns(outcomes).selectExpr(*outcomes, *value_exprs)
    )

    quantile_cuts = fit_cuts(
        records_df,
        [NumericFeature(f.name, f.name, bins=_INITIAL_BINS) for f in features],
        DEFAULT_RANK_ERROR,
    )
    bin_edges = {name: np.unique(cuts) for name, cuts in quantile_cuts.items()}
    rows = {
        feature.name: {"feature": feature.name, "n_values": 0, "bits": 0.0}
        for feature in features
    }
    while bin_edges:
        for name, histogram in _compute_histograms(
            records_df, bin_edges, list(outcomes)
        ).items():
            cut_indices, bits = find_optimal_cuts(histogram.counts, most_cuts)
            to_refine = _select_bins_to_refine(
                histogram, most_cuts, max(bits / share, bits + slack_bits)
            )
            if len(to_refine):
                bin_edges[name] = np.union1d(
                    bin_edges[name],
                    _subdivide_ranges(
                        histogram.lows[to_refine], histogram.highs[to_refine]
                    ),
                )
            else:
                del bin_edges[name]
                cuts = {
                    f"cut{number}": histogram.highs[bin_idx]
                    for number, bin_idx in enumerate(cut_indices, 1)
                }
                rows[name] |= {
                    "n_values": int(histogram.counts.sum()),
                    **cuts,
                    "bits": bits,
                }
    float_fields = [
        (name, pa.float64())
        for name in [*[f"cut{number + 1}" for number in range(most_cuts)], "bits"]
    ]
    schema = pa.schema(
        [("feature", pa.string()), ("n_values", pa.int64()), *float_fields]
    )
    return records_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(list(rows.values()), schema)
    )


def find_optimal_cuts(counts: np.ndarray, most_cuts: int) -> tuple[list[int], float]:
    """Given class counts per bin, return the bins to cut after for maximum mutual information, and its value in bits."""
    min_costs, starts = _compute_min_costs(
        counts, most_cuts, np.zeros(len(counts), bool)
    )
    gains = (min_costs[0, -1] - min_costs[:, -1]) / counts.sum()
    best_n_cuts = int(np.argmax(gains >= gains.max() - 1e-12))
    boundaries = [len(counts)]
    for n_cuts in range(best_n_cuts, 0, -1):
        boundaries.append(int(starts[n_cuts, boundaries[-1]]))
    return [boundary - 1 for boundary in reversed(boundaries[1:])], float(
        gains[best_n_cuts]
    )


def _compute_min_costs(
    counts: np.ndarray, most_cuts: int, droppable: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum label encoding cost in bits and the last interval's start, by cut count and prefix length.

    Uses dynamic programming: an optimal split with n cuts extends an optimal split with n - 1. A cut may replace a
    ``droppable`` bin, whose records are then excluded from the cost.
    """

    def xlog2x(values: np.ndarray) -> np.ndarray:
        return values * np.log2(np.maximum(values, 1))

    prefix_sums = np.vstack([np.zeros(counts.shape[1]), counts.cumsum(axis=0)]).T.copy()
    min_costs = np.zeros((most_cuts + 1, len(counts) + 1))
    starts = np.zeros((most_cuts + 1, len(counts) + 1), int)
    prefix_costs = np.zeros_like(min_costs)
    prefix_costs[0, 1:] = np.inf
    for end in range(1, len(counts) + 1):
        interval_counts = prefix_sums[:, end, None] - prefix_sums[:, : end + 1]
        prefix_costs[1:, end] = (
            min_costs[:-1, end - 1] if droppable[end - 1] else np.inf
        )
        costs = prefix_costs[:, : end + 1] + (
            xlog2x(interval_counts.sum(axis=0)) - xlog2x(interval_counts).sum(axis=0)
        )
        min_costs[:, end], starts[:, end] = costs.min(axis=1), costs.argmin(axis=1)
        prefix_costs[1:, end] = np.minimum(prefix_costs[1:, end], min_costs[:-1, end])
    return min_costs, starts


def _select_bins_to_refine(
    histogram: _Histogram, most_cuts: int, threshold_bits: float
) -> np.ndarray:
    """Return the largest of the bins where an interior cut could be part of a split exceeding ``threshold_bits``.

    Dropping records never increases the label encoding cost, so dropping a bin bounds the gain of any cut inside it.
    """
    splittable = histogram.lows < histogram.highs
    sizes = histogram.counts.sum(axis=1)
    prefix_costs, _ = _compute_min_costs(histogram.counts, most_cuts - 1, splittable)
    suffix_costs, _ = _compute_min_costs(
        histogram.counts[::-1], most_cuts - 1, splittable[::-1]
    )
    cost_bounds = (prefix_costs[:, :-1] + suffix_costs[::-1, -2::-1]).min(axis=0)
    is_candidate = splittable & (
        (prefix_costs[0, -1] - cost_bounds) / sizes.sum() > threshold_bits
    )
    return np.flatnonzero(
        is_candidate & (sizes * _REFINEMENT_FACTOR > sizes[is_candidate].max(initial=0))
    )


def _subdivide_ranges(lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Return equal-width edges for each range, plus its median representable double to converge fast on long tails."""

    def remap_float_order(bits: np.ndarray) -> np.ndarray:
        return np.where(bits < 0, np.iinfo(np.int64).min - bits, bits)

    low_ranks = remap_float_order(lows.view(np.int64))
    high_ranks = remap_float_order(highs.view(np.int64))
    midpoints = remap_float_order(
        (low_ranks >> 1) + (high_ranks >> 1) + (low_ranks & high_ranks & 1)
    ).view(np.float64)
    fractions = np.arange(1, _REFINEMENT_FACTOR)[:, None] / _REFINEMENT_FACTOR
    return np.append(
        midpoints,
        np.nan_to_num(lows) * (1 - fractions) + np.nan_to_num(highs) * fractions,
    )


def _compute_histograms(
    records_df: DataFrame, bin_edges: dict[str, np.ndarray], count_cols: list[str]
) -> dict[str, _Histogram]:
    """Compute all feature histograms in one pass. Bins are right-closed, and empty bins are omitted."""
    cases = [
        f"WHEN '{name}' THEN {_large_array_sql(edges)}"
        for name, edges in bin_edges.items()
    ]
    values_df = records_df.unpivot(
        count_cols, list(bin_edges), "feature", "value"
    ).filter("value IS NOT NULL")
    values_df = values_df.selectExpr("*", f"CASE feature {' '.join(cases)} END AS grid")
    bin_rows = (
        with_insertion_index(
            values_df,
            "bar",
            F.col("grid"),
            F.col("value"),
            max(map(len, bin_edges.values())),
        )
        .groupBy("feature", "bar")
        .agg(F.min("value"), F.max("value"), *map(F.sum, count_cols))
        .collect()
    )
    tables = {
        name: np.array(
            [row[2:] for row in sorted(bin_rows) if row.feature == name], float
        )
        for name in bin_edges
    }
    return {
        name: _Histogram(table[:, 0], table[:, 1], table[:, 2:])
        for name, table in tables.items()
    }


def _large_array_sql(values: np.ndarray) -> str:
    """Build a SQL array from one string literal, which Spark parses far faster than thousands of numeric literals."""
    return (
        f"CAST(split('{' '.join(map(repr, values.tolist()))}', ' ') AS ARRAY<DOUBLE>)"
    )
