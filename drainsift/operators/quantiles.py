"""Exact and approximate equal-frequency cut points for any number of groups of any size.

With ``n`` values and ``b`` bins, cut ``i`` is the value at ascending rank ``ceil(i * n / b)``. Cuts are data values,
never interpolated, and duplicate cuts are retained.

Exact cuts do not require sorting the data. The first pass builds a fine-grained histogram to find the bucket that
contains each target rank; map-side aggregation keeps its shuffle small. The second pass processes only those buckets.
Any bucket that is still too large for one task is subdivided again.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainsift.functions import literals
from drainsift.functions.features import NumericFeature
from drainsift.operators.lookup import lookup_join
from drainsift.session import get_parallelism, fits_one_task, get_rows_per_task
from drainsift.workspace import as_constant, checkpoint

DEFAULT_RANK_ERROR = 0.0001

# Precision of the initial buckets. Grouped data uses coarser buckets to keep map-side aggregation effective.
_LEADING_BITS, _LEADING_BITS_PER_GROUP = 10, 7
_SUBDIVISIONS = 4096


def compute_exact_cuts(
    records: DataFrame,
    features: Sequence[NumericFeature],
    by: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """Compute exact cut points for each group and feature that has values.

    Returns the ``by`` columns, ``feature``, ``cut_no``, ``n_values`` and ``cut``. The ``by`` columns must not be null.
    If given, ``weight_col`` holds each record's frequency weight.
    """
    return _compute_bucketed_cuts(records, features, by, weight_col, rank_error=0.0)


def compute_approximate_cuts(
    records: DataFrame,
    features: Sequence[NumericFeature],
    by: Sequence[str] = (),
    rank_error: float = DEFAULT_RANK_ERROR,
) -> DataFrame:
    """Compute cuts like :func:`compute_exact_cuts`, allowing a relative rank error of up to ``rank_error``.

    Ungrouped data takes a single pass through Spark's quantile sketch. With a sketch per group, Spark would sort all
    records and merge a hot group's sketches in one task, so grouped data uses buckets and stops refining early instead.
    """
    if not 0 < rank_error < 1:
        raise ValueError(
            f"the rank error must lie strictly between 0 and 1: {rank_error}"
        )
    if by:
        return _compute_bucketed_cuts(records, features, by, None, rank_error)
    return _compute_sketch_cuts(records, features, rank_error)


def compute_reweighted_cuts(
    records: DataFrame,
    features: Sequence[NumericFeature],
    weight_cols: Sequence[str],
    index_col: str,
) -> DataFrame:
    """Compute exact cuts for each of ``weight_cols``, identified by its 1-based index in ``index_col``.

    All weights are summed in the same aggregation, so only the counts are replicated per weight, not the records.
    """
    _validate_bin_counts(features)
    values = _unpivot_features(records, features, weight_cols)
    weight_sums = [F.sum(column).alias(column) for column in weight_cols]
    stack_args = ", ".join(
        f"{index}, {column}" for index, column in enumerate(weight_cols, 1)
    )

    def unpivot_weights(counts: DataFrame, *id_cols: str) -> DataFrame:
        stack_sql = f"stack({len(weight_cols)}, {stack_args}) AS ({index_col}, _weight)"
        return counts.selectExpr("feature", *id_cols, stack_sql).filter("_weight > 0")

    bucket = _leading_bits("value", _LEADING_BITS)
    buckets = values.groupBy("feature", F.expr(bucket)).agg(
        F.expr("array(min(value), max(value)) AS ends"), *weight_sums
    )
    bounds_sql = "stack(2, ends[0], _weight, ends[1], 0L) AS (value, _weight)"
    bounds = unpivot_weights(buckets, "ends").selectExpr(
        index_col, "feature", bounds_sql
    )
    ranges = as_constant(
        _compute_initial_ranges(bounds, [index_col, "feature"], features, bucket)
    )
    target_buckets = ranges.selectExpr(
        "feature", f"{_leading_bits('low', _LEADING_BITS)} AS bucket"
    )
    candidates = values.withColumn("bucket", F.expr(bucket)).join(
        F.broadcast(target_buckets), target_buckets.columns, "left_semi"
    )
    refined_ranges = _refine_ranges(
        unpivot_weights(
            candidates.groupBy("feature", "value").agg(*weight_sums), "value"
        ),
        [index_col],
        ranges,
        0.0,
    )
    return refined_ranges.selectExpr(
        index_col, "feature", "cut_no", "n_values", "low AS cut"
    )


def compute_exact_medians(
    records: DataFrame, column: str, by: Sequence[str], output_col: str
) -> DataFrame:
    """Return each group's median, the value at rank ``ceil(n / 2)``, as ``output_col``, ignoring null and NaN."""
    return compute_exact_cuts(
        records, [NumericFeature("median", column, bins=2)], by
    ).selectExpr(*by, f"cut AS {output_col}")


def profile_features(
    records: DataFrame, features: Sequence[NumericFeature], bins: int = 4
) -> DataFrame:
    """Return one row of exact cuts per feature, including features with no values, using the same ``bins`` for all."""
    names_sql = literals.typed_array_sql(
        (literals.text(feature.name) for feature in features), "STRING"
    )
    all_features_df = records.sparkSession.sql(
        f"SELECT explode({names_sql}) AS feature, 0L AS n_values"
    )
    cuts = compute_exact_cuts(
        records, [feature.with_bins(bins) for feature in features]
    )
    return pivot_cuts(
        cuts.unionByName(all_features_df, allowMissingColumns=True), ["feature"], bins
    )


def pivot_cuts(cuts: DataFrame, by: Sequence[str], bins: int) -> DataFrame:
    """Pivot ``cuts`` to one row per group, with columns ``n_values``, ``cut1``, ``cut2`` and so on."""
    cut_columns = [
        F.expr(f"max(if(cut_no = {cut_no}, cut, NULL)) AS cut{cut_no}")
        for cut_no in range(1, bins)
    ]
    return cuts.groupBy(*by).agg(F.max("n_values").alias("n_values"), *cut_columns)


def _validate_bin_counts(features: Sequence[NumericFeature]) -> None:
    if any(feature.bins < 2 for feature in features):
        raise ValueError("cuts need at least two bins")


def _compute_sketch_cuts(
    records: DataFrame, features: Sequence[NumericFeature], rank_error: float
) -> DataFrame:
    _validate_bin_counts(features)
    accuracy = min(int(1 / rank_error) + 1, 2**31 - 1)

    def build_summary_sql(feature: NumericFeature) -> str:
        value_sql = feature.binned_value_sql()
        percentiles_sql = literals.typed_array_sql(
            (
                literals.number(cut_no / feature.bins)
                for cut_no in range(1, feature.bins)
            ),
            "DOUBLE",
        )
        cuts_sql = f"percentile_approx({value_sql}, {percentiles_sql}, {accuracy})"
        return f"struct('{feature.name}' AS feature, count({value_sql}) AS n_values, {cuts_sql} AS cuts)"

    # One task merges all partial sketches, so their number must scale with the cluster, not the input file count.
    return (
        records.coalesce(get_parallelism(records.sparkSession))
        .agg(
            F.expr(f"array({', '.join(map(build_summary_sql, features))}) AS summaries")
        )
        .selectExpr("inline(summaries)")
        .selectExpr("*", "posexplode(cuts) AS (place, cut)")
        .selectExpr("feature", "place + 1 AS cut_no", "n_values", "cut")
    )


def _compute_bucketed_cuts(
    records: DataFrame,
    features: Sequence[NumericFeature],
    by: Sequence[str],
    weight_col: str | None,
    rank_error: float,
) -> DataFrame:
    _validate_bin_counts(features)
    keys = [*by, "feature"]
    values = _unpivot_features(
        records, features, [*by, f"CAST({weight_col or 1} AS BIGINT) AS _weight"]
    )
    if not rank_error and fits_one_task(records):
        ranges = _compute_initial_ranges(values, keys, features, bucket="value")
    else:
        bucket = _leading_bits(
            "value", _LEADING_BITS_PER_GROUP if by else _LEADING_BITS
        )
        ranges = _refine_ranges(
            values,
            by,
            _compute_initial_ranges(values, keys, features, bucket),
            rank_error,
        )
    return ranges.selectExpr(*keys, "cut_no", "n_values", "low AS cut")


def _unpivot_features(
    records: DataFrame, features: Sequence[NumericFeature], id_exprs: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per record and ``feature`` with a non-null ``value`` to bin, retaining ``id_exprs``."""
    readings = records.selectExpr(
        *id_exprs,
        *[f"{feature.binned_value_sql()} AS `{feature.name}`" for feature in features],
    )
    return readings.unpivot(
        readings.columns[: len(id_exprs)], None, "feature", "value"
    ).filter("value IS NOT NULL")


def _leading_bits(value_sql: str, bits: int) -> str:
    """Build SQL for an order-preserving bucket key from the leading bits of a double of any magnitude.

    Uses Veltkamp splitting. Scaling down first prevents overflow, and each infinity gets its own bucket.
    """
    scaled_sql = f"({value_sql} * {literals.number(2.0**-64)})"
    product_sql = f"({scaled_sql} * {literals.number(2.0 ** (53 - bits) + 1)})"
    return f"nanvl({product_sql} - ({product_sql} - {scaled_sql}), {value_sql})"


def _buckets(values: DataFrame, keys: Sequence[str], bucket: str) -> DataFrame:
    """Build a weighted histogram per group, with each bucket's ``size``, ``low`` and ``high``.

    ``before`` is the cumulative count of the preceding buckets, and ``in_all`` is the group total.
    """
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return (
        values.groupBy(*keys, F.expr(f"{bucket} AS bucket"))
        .agg(
            F.expr("sum(_weight) AS size"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
        .selectExpr(
            "*",
            f"sum(size) OVER ({window_prefix} CURRENT ROW) - size AS before",
            f"sum(size) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS in_all",
        )
    )


def _find_rank_buckets(
    buckets: DataFrame, keys: Sequence[str], rank_sql: str
) -> DataFrame:
    """Return the buckets that contain the target rank, with ``rank`` made relative to the start of the bucket."""
    ranges = buckets.selectExpr(
        *keys,
        "cut_no",
        "n_values",
        f"{rank_sql} - before AS rank",
        "size",
        "low",
        "high",
    )
    return ranges.filter("rank >= 1 AND rank <= size")


def _compute_initial_ranges(
    values: DataFrame,
    keys: Sequence[str],
    features: Sequence[NumericFeature],
    bucket: str,
) -> DataFrame:
    bins_sql = (
        "CASE feature "
        + " ".join(f"WHEN '{feature.name}' THEN {feature.bins}" for feature in features)
        + " END"
    )
    buckets = _buckets(values, keys, bucket).selectExpr(
        "*",
        "in_all AS n_values",
        f"{bins_sql} AS bins",
        f"explode(sequence(1, {bins_sql} - 1)) AS cut_no",
    )
    return _find_rank_buckets(buckets, keys, "(cut_no * n_values + bins - 1) div bins")


def _refine_ranges(
    values: DataFrame, by: Sequence[str], ranges: DataFrame, rank_error: float
) -> DataFrame:
    """Narrow each range to a single value or to within ``rank_error``. Only the first pass scans all records."""
    keys = [*by, "feature"]
    cut_keys = [*keys, "cut_no"]
    rows_per_task = get_rows_per_task(values.sparkSession)
    bucket = f"if(size <= {rows_per_task}, value, floor((value - low) / (high - low) * {_SUBDIVISIONS}))"
    needs_refinement = F.expr(
        f"low < high AND size > {literals.number(rank_error)} * n_values"
    )
    # Without groups there is one range per feature and cut; with groups the number of ranges grows with the data.
    materialize = checkpoint if by else as_constant

    ranges = materialize(ranges)
    join_keys = keys
    frequency_col = "n_values"
    while not (pending_ranges := ranges.filter(needs_refinement)).isEmpty():
        # Keep converged ranges in the lookup table so that values in the large ones are dropped before any shuffle.
        joined_df = (
            lookup_join(values, ranges, join_keys, frequency_col)
            if by
            else values.join(F.broadcast(pending_ranges), join_keys)
        )
        candidates = joined_df.filter(needs_refinement).filter(
            "value >= low AND value <= high"
        )
        if not pending_ranges.filter(f"size > {rows_per_task}").isEmpty():
            candidates = checkpoint(candidates)
            values = candidates.select(*cut_keys, "value", "_weight")
            join_keys = cut_keys
            frequency_col = "size"
        refined_ranges = _find_rank_buckets(
            _buckets(candidates, [*cut_keys, "n_values", "rank"], bucket), keys, "rank"
        )
        ranges = materialize(
            ranges.filter(~needs_refinement).unionByName(refined_ranges)
        )
    return ranges
