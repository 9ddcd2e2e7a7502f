"""Ridge regression on sets of terms, with one weight per term and no limit on vocabulary size."""

import functools
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from drainsift.operators.lookup import lookup_join
from drainsift.operators.ranking import with_row_number
from drainsift.workspace import checkpoint

BLOCK_TERMS = 1 << 20

_SWEEPS = 60
_STEPS_PER_BLOCK = 2000


@dataclass(frozen=True)
class RidgeFit:
    """A fitted ridge model: a DataFrame of ``term``, ``records`` and ``weight``, plus the intercept."""

    weights: DataFrame
    intercept: float

    def with_fitted(
        self, records: DataFrame, terms: Column, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` as the intercept plus the weights of the distinct ``terms``, ignoring unseen terms."""
        indexed = checkpoint(
            records.withColumn("_record", F.monotonically_increasing_id())
        )
        weights = lookup_join(
            indexed.select("_record", F.explode(terms).alias("term")),
            self.weights,
            ["term"],
            "records",
        )
        weight_sums = weights.groupBy("_record").agg(F.sum("weight").alias("_sum"))
        prediction = F.coalesce("_sum", F.lit(0.0)) + self.intercept
        return (
            indexed.join(weight_sums, "_record", "left")
            .withColumn(output_col, prediction)
            .drop("_record", "_sum")
        )


def fit_ridge(
    examples: DataFrame,
    l2_penalty: float,
    min_records: int = 1,
    block_terms: int = BLOCK_TERMS,
    tolerance: float = 1e-6,
) -> RidgeFit:
    """Minimise the squared errors of ``label`` plus ``l2_penalty`` times the squared weights of the distinct ``terms``.

    The vocabulary is never collected to the driver. Terms are indexed by descending frequency and fitted by block
    coordinate descent: Spark's L-BFGS fits ``block_terms`` weights at a time to the partial residuals, which bounds the
    vector size. Iteration stops when the relative loss reduction estimated from the full gradient is at most
    ``tolerance``. Raises ``RuntimeError`` if the fit does not converge.
    """
    term_sets = examples.groupBy(F.sort_array("terms").alias("terms")).agg(
        F.count("*").alias("records"),
        F.avg("label").alias("label"),
        F.var_pop("label").alias("variance"),
    )
    term_sets = checkpoint(
        term_sets.withColumn("set_id", F.monotonically_increasing_id())
    )
    exploded = term_sets.select("set_id", "records", F.explode("terms").alias("term"))
    counts = (
        exploded.groupBy("term")
        .agg(F.sum("records").alias("records"))
        .filter(F.col("records") >= min_records)
    )
    vocab = with_row_number(counts, [F.desc("records"), "term"], "number").withColumn(
        "number", F.col("number") - 1
    )
    stat_exprs = [
        "sum(records)",
        "sum(records * label) / sum(records)",
        "max(label) - min(label)",
    ]
    (num_records, label_mean, label_range), vocab_size = (
        term_sets.selectExpr(*stat_exprs).first(),
        vocab.count(),
    )
    if not vocab_size or label_range < 1e-9:
        return RidgeFit(
            vocab.select("term", "records", F.lit(0.0).alias("weight")),
            label_mean or 0.0,
        )

    indexed_terms = lookup_join(exploded.drop("records"), vocab, ["term"], "records")
    term_indices = indexed_terms.groupBy("set_id").agg(
        F.sort_array(F.collect_list("number")).alias("numbers")
    )
    blocks = [
        range(vocab_size)[start : start + block_terms]
        for start in range(0, vocab_size, block_terms)
    ]
    state = term_sets.join(term_indices, "set_id", "left").selectExpr(
        "records",
        "variance",
        "coalesce(numbers, array()) AS numbers",
        "label AS residual",
        *[f"0D AS fitted{block.start}" for block in blocks],
    )
    for sweep in range(1, _SWEEPS + 1):
        fits = []
        for block in blocks:
            state, fit = _fit_block(
                state, block, l2_penalty / num_records, tolerance / (100 * sweep**4)
            )
            fits.append(fit)
        weights = checkpoint(
            vocab.join(
                functools.reduce(DataFrame.union, [fit.weights for fit in fits]),
                "number",
            )
        )
        if _estimate_relative_gain(state, weights, l2_penalty) <= tolerance:
            return RidgeFit(
                weights.select("term", "records", "weight"),
                sum(fit.intercept for fit in fits),
            )
    raise RuntimeError(f"the weights did not settle within {_SWEEPS} sweeps")


def _fit_block(
    state: DataFrame, block: range, l2_penalty: float, tolerance: float
) -> tuple[DataFrame, RidgeFit]:
    """Refit one block's weights (keyed by ``number``) and its intercept contribution. The penalty is per record."""
    fitted_col = f"fitted{block.start}"
    indices_sql = f"transform(filter(numbers, n -> n >= {block.start} AND n < {block.stop}), n -> n - {block.start})"
    # Parsing JSON is the only way to construct a sparse vector with built-in functions.
    vector_sql = f"struct(0 AS type, {len(block)} AS size, {indices_sql} AS indices, array_repeat(1D, size({indices_sql})) AS values)"
    features = F.from_json(
        F.expr(f"to_json(struct({vector_sql} AS x))"),
        StructType().add("x", VectorUDT()),
    )["x"]
    train_df = checkpoint(
        state.withColumns(
            {"label": F.col("residual") + F.col(fitted_col), "features": features}
        )
    )
    model = LinearRegression(
        solver="l-bfgs",
        weightCol="records",
        regParam=l2_penalty * _weighted_label_stddev(train_df),
        standardization=False,
        tol=tolerance,
        maxIter=_STEPS_PER_BLOCK,
    ).fit(train_df)
    updates = {
        fitted_col: F.col("prediction"),
        "residual": F.col("label") - F.col("prediction"),
    }
    weights = pa.table(
        {"number": pa.array(block, pa.int64()), "weight": model.coefficients.toArray()}
    )
    fit = RidgeFit(
        checkpoint(state.sparkSession.createDataFrame(weights)), model.intercept
    )
    return model.transform(train_df).withColumns(updates).select(*state.columns), fit


def _weighted_label_stddev(df: DataFrame) -> float:
    """Compute the weighted label standard deviation as Spark ML does, since it divides the penalty by this value."""
    mean = df.selectExpr("sum(records * label) / sum(records)").first()[0]
    sample_weight = F.col("records").cast("double")
    degrees_of_freedom = F.sum(sample_weight) - F.sum(
        sample_weight * sample_weight
    ) / F.sum(sample_weight)
    return df.agg(
        F.sqrt(F.sum(sample_weight * (F.col("label") - mean) ** 2) / degrees_of_freedom)
    ).first()[0]


def _estimate_relative_gain(
    state: DataFrame, weights: DataFrame, l2_penalty: float
) -> float:
    """Sum the loss reductions from optimising each weight independently, as a fraction of the current loss."""
    residual_sums = (
        state.selectExpr("explode(numbers) AS number", "records * residual AS pull")
        .groupBy("number")
        .sum("pull")
    )
    gradient = F.col("sum(pull)") - l2_penalty * F.col("weight")
    agg_exprs = [
        F.sum(gradient**2 / (F.col("records") + l2_penalty)),
        F.sum(F.col("weight") ** 2),
    ]
    gain, squared_norm = weights.join(residual_sums, "number").agg(*agg_exprs).first()
    sum_squared_errors = state.selectExpr(
        "sum(records * (residual * residual + variance))"
    ).first()[0]
    return gain / (sum_squared_errors + l2_penalty * squared_norm)
