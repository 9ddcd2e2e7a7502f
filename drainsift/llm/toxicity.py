"""Score text toxicity by comparing compression with dictionaries trained on toxic and non-toxic text."""

import dataclasses
import functools
import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from drainsift.llm.arrays import VectorizedHashTable, segment_ids, run_offsets
from drainsift.llm.compression_distance import (
    WINDOW_WORDS,
    DictionaryPair,
    find_vocabulary_words,
    train_dictionary,
    extract_windows,
    hash_word_forms,
)
from drainsift.llm.frames import materialize, temp_column_name
from drainsift.llm.texts import (
    NormalisedTexts,
    chunk_batches,
    to_string_list,
    apply_text_udf,
    sanitise_utf8,
)

# Model `f` holds out fold `f` for calibration. The last model is trained on all folds.
_NUM_FOLDS = 3
_MODEL_INDICES = range(_NUM_FOLDS + 1)
# Thresholds for a discriminative word form: (lift in toxic documents, log-likelihood ratio statistic).
# One strong indicator can classify a text, whereas many weak ones are needed, so each tier has its own dictionary pair.
_TIERS = ((20, 16), (4, 8))
_MAX_WORD_FORMS = 1 << 22
_SAMPLE_BYTES = 1024
_MARGINS = (0, 1, 2, 3, 4, 6)
_L2_PENALTY = 0.1


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression on the bytes that each toxic dictionary saves per window in excess of ``margin``.

    ``weights`` holds the intercept and the coefficients for a text's log-scaled mean and maximum savings.
    """

    dictionaries: Sequence[DictionaryPair]
    margin: int
    weights: tuple[float, ...]

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return the estimated probability that each text is toxic."""
        [features] = _compute_compression_features(
            self.dictionaries, NormalisedTexts(texts), [self.margin]
        )
        return _sigmoid(features @ self.weights)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    sample_windows: int = 5_000,
    dictionary_bytes: int = 1 << 14,
) -> ToxicityModel:
    """Fit a model on a hash-based sample of up to ``sample_rows`` ids per class of ``labels`` (``doc_id``, ``toxic``).

    Spark finds all discriminative words in the sample. Dictionaries of ``dictionary_bytes`` are trained on the
    discriminative words of toxic windows and on full non-toxic windows, using about ``sample_windows`` windows each.
    The margin and weights are fitted on out-of-fold features, and the intercept is corrected for the true class priors.

    Labels other than 0 and 1, null ids and labels without a matching document are ignored. Identical texts are
    deduplicated and labelled toxic if any copy is. Without toxic examples, no text gets a high score.
    """
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS toxic").filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    class_samples = [
        doc_labels.filter(f"toxic = {label}")
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_rows)
        for label in (0, 1)
    ]
    texts = docs.select("doc_id", "text").join(
        F.broadcast(class_samples[0].union(class_samples[1])), "doc_id"
    )
    sample = texts.groupBy(sanitise_utf8()).agg(F.max("toxic").alias("toxic"))
    sample = materialize(
        sample.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS))),
        "toxicity-sample",
    )

    pairs = _train_dictionary_pairs(
        sample, _build_vocabularies(sample), sample_windows, dictionary_bytes
    )
    features_df = sample.mapInArrow(
        functools.partial(_compute_out_of_fold_features, pairs),
        "toxic int, evidence array<double>",
    )
    rows = sorted(features_df.collect())
    targets = np.array([row.toxic for row in rows], np.float64)
    features = np.array([row.evidence for row in rows]).reshape(
        len(rows), len(_MARGINS), 1 + 2 * len(_TIERS)
    )
    _, weights, margin = min(
        (*_calibrate(features[:, i], targets), margin)
        for i, margin in enumerate(_MARGINS)
    )
    downsampling_factors = {
        label: max(count / sample_rows, 1)
        for label, count in doc_labels.groupBy("toxic").count().collect()
    }
    prior_shift = math.log(
        downsampling_factors.get(1, 1) / downsampling_factors.get(0, 1)
    )
    return ToxicityModel(pairs[-1], margin, (weights[0] + prior_shift, *weights[1:]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add a toxicity score from 0 to 1 as ``output_col``. The score depends only on the text and needs no shuffle.

    Every window is scored, regardless of text length. Null and empty texts get the minimum score, the same as a text
    with no discriminative words. Duplicate rows get identical scores, and empty input returns no rows. Other columns
    are preserved, including nulls; an existing ``output_col`` is overwritten.
    """
    return docs.withColumn(
        output_col,
        apply_text_udf(lambda texts: pa.array(model.scores(texts)), "double"),
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the documents that :func:`score_toxicity` scores below ``threshold``, preserving all columns."""
    score_col = temp_column_name()
    return (
        score_toxicity(docs, model, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _build_vocabularies(sample: DataFrame) -> list[list[VectorizedHashTable]]:
    """Select the discriminative word forms for each model and tier, based on per-class document frequencies."""
    class_sizes = np.zeros((len(_MODEL_INDICES), 2))
    for fold, label, count in sample.groupBy("fold", "toxic").count().collect():
        class_sizes[fold, label] = count
    count_cols = [
        f"{name}{fold}" for fold in range(_NUM_FOLDS) for name in ("ordinary", "toxic")
    ]
    counts = sample.mapInArrow(
        functools.partial(_count_forms, count_cols),
        f"form long, {' int, '.join(count_cols)} int",
    )
    counts = counts.groupBy("form").agg(
        *(F.sum(column).alias(column) for column in count_cols)
    )

    def build_form_stats(model_idx: int) -> Column:
        totals = (class_sizes.sum(axis=0) - class_sizes[model_idx] + 1).tolist()
        doc_frequencies = [
            sum(
                F.col(count_cols[2 * fold + label])
                for fold in range(_NUM_FOLDS)
                if fold != model_idx
            )
            for label in (0, 1)
        ]
        rates = [count / total for count, total in zip(doc_frequencies, totals)]
        pooled_rate = sum(doc_frequencies) / sum(totals)
        terms = [
            F.when(count > 0, count * F.ln(rate / pooled_rate)).otherwise(0)
            for count, rate in zip(doc_frequencies, rates)
        ]
        return F.struct(F.lit(model_idx), *rates, 2 * sum(terms))

    form_stats = counts.select(
        "form", F.inline(F.array(*map(build_form_stats, _MODEL_INDICES)))
    )
    tier_predicates = [
        f"toxic > {min_lift} * ordinary AND evidence >= {min_llr}"
        for min_lift, min_llr in _TIERS
    ]
    selected_forms = form_stats.toDF(
        "form", "model", "ordinary", "toxic", "evidence"
    ).filter(" OR ".join(tier_predicates))
    forms_table = (
        selected_forms.selectExpr("form", "model", *tier_predicates)
        .limit(_MAX_WORD_FORMS + 1)
        .toArrow()
    )
    if len(forms_table) > _MAX_WORD_FORMS:
        raise ValueError(
            "the sample has too many telling words to send to the tasks; lower sample_rows"
        )
    forms, models, *tier_masks = (column.to_numpy() for column in forms_table)
    return [
        [
            VectorizedHashTable(forms[mask & (models == model_idx)].view(np.uint64))
            for mask in tier_masks
        ]
        for model_idx in _MODEL_INDICES
    ]


def _train_dictionary_pairs(
    sample: DataFrame,
    vocabularies: list[list[VectorizedHashTable]],
    sample_windows: int,
    dictionary_bytes: int,
) -> list[list[DictionaryPair]]:
    """Train each model's dictionaries on a hash-based sample of windows from its training folds."""

    def collect_windows(label: int, reductions: list[VectorizedHashTable]) -> list[Row]:
        extract = functools.partial(_extract_training_windows, reductions)
        windows = sample.filter(f"toxic = {label}").mapInArrow(
            extract, "reduction long, fold long, window binary"
        )
        ordered = (windows.distinct() if reductions else windows).orderBy(
            F.xxhash64("window"), "reduction", "fold"
        )
        return ordered.limit(sample_windows * max(len(reductions), 1)).collect()

    def train_on_windows(rows: list[Row], vocab_idx: int, model_idx: int) -> bytes:
        return train_dictionary(
            [
                bytes(window)
                for row_vocab_idx, fold, window in rows
                if row_vocab_idx == vocab_idx and fold != model_idx
            ],
            dictionary_bytes,
        )

    toxic_windows = collect_windows(1, list(itertools.chain(*vocabularies)))
    non_toxic_windows = collect_windows(0, [])
    pairs = []
    for model_idx, tier_vocabs in enumerate(vocabularies):
        non_toxic_dictionary, indexed_vocabs = train_on_windows(
            non_toxic_windows, 0, model_idx
        ), enumerate(tier_vocabs, model_idx * len(tier_vocabs))
        pairs.append(
            [
                DictionaryPair(
                    vocab,
                    train_on_windows(toxic_windows, vocab_idx, model_idx),
                    non_toxic_dictionary,
                )
                for vocab_idx, vocab in indexed_vocabs
            ]
        )
    return pairs


def _count_forms(
    cells: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each word form's document frequency per chunk. ``cells`` names one count column per fold and class."""
    for chunk in chunk_batches(batches, 1 << 21):
        texts = NormalisedTexts(to_string_list(chunk["text"]))
        forms, inverse = np.unique(
            np.stack(hash_word_forms(texts)), return_inverse=True
        )
        pairs = np.sort(
            inverse << 32 | segment_ids(np.diff(texts.first_words)), axis=None
        )
        form_idx, doc_idx = np.divmod(pairs[run_offsets(pairs)[:-1]], 1 << 32)
        cell_idx = 2 * chunk["fold"].to_numpy() + chunk["toxic"].to_numpy()
        counts = np.bincount(
            cell_idx[doc_idx] * len(forms) + form_idx, minlength=len(cells) * len(forms)
        ).astype(np.int32)
        yield pa.record_batch(
            [forms.view(np.int64), *counts.reshape(len(cells), -1)], ["form", *cells]
        )


def _extract_training_windows(
    reductions: list[VectorizedHashTable], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield windows filtered to each vocabulary in ``reductions``, or unfiltered if it is empty. Long ones are split."""
    for chunk in chunk_batches(batches):
        texts = NormalisedTexts(to_string_list(chunk["text"]))
        forms = hash_word_forms(texts) if reductions else []
        word_selections = [
            find_vocabulary_words(forms, vocab) for vocab in reductions
        ] or [np.arange(texts.first_words[-1])]
        for vocab_idx, word_idx in enumerate(word_selections):
            doc_idx, windows = extract_windows(texts, word_idx)
            parts = [
                window[start : start + _SAMPLE_BYTES]
                for window in windows
                for start in range(0, len(window), _SAMPLE_BYTES)
            ]
            doc_idx = np.repeat(
                doc_idx,
                np.array(
                    [-(-len(window) // _SAMPLE_BYTES) for window in windows], np.int64
                ),
            )
            columns = [
                np.full(len(doc_idx), vocab_idx),
                chunk["fold"].take(doc_idx),
                pa.array(parts, pa.binary()),
            ]
            yield pa.record_batch(columns, ["reduction", "fold", "window"])


def _compute_out_of_fold_features(
    pairs: list[list[DictionaryPair]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, 1 << 20):
        for fold in np.unique(folds := chunk["fold"].to_numpy()):
            holdout = chunk.filter(folds == fold)
            features = np.hstack(
                _compute_compression_features(
                    pairs[fold],
                    NormalisedTexts(to_string_list(holdout["text"])),
                    _MARGINS,
                )
            )
            yield pa.record_batch(
                {"toxic": holdout["toxic"], "evidence": features.tolist()}
            )


def _compute_compression_features(
    pairs: Sequence[DictionaryPair], texts: NormalisedTexts, margins: Sequence[int]
) -> list[np.ndarray]:
    """Return a feature matrix per margin: an intercept, then ``log1p`` of each pair's mean and max excess savings."""
    forms = hash_word_forms(texts)
    columns_by_margin = [[np.ones(len(texts))] for _ in margins]
    for pair in pairs:
        doc_idx, savings = pair.savings(texts, forms)
        for margin, columns in zip(margins, columns_by_margin):
            excess = np.maximum(savings - margin, 0)
            max_excess = np.zeros(len(texts), np.int64)
            np.maximum.at(max_excess, doc_idx, excess)
            mean_excess = np.bincount(doc_idx, excess, len(texts)) / (
                np.diff(texts.first_words) / WINDOW_WORDS + 1
            )
            columns += [np.log1p(mean_excess), np.log1p(max_excess)]
    return [np.column_stack(columns) for columns in columns_by_margin]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _calibrate(
    features: np.ndarray, targets: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit a logistic regression constrained so that higher savings never lower the score. Return its loss and weights."""

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * targets) * (features @ weights)).sum()
            + _L2_PENALTY * weights @ weights / 2
        )

    def fit_newton(masked_features: np.ndarray) -> np.ndarray:
        weights = np.zeros(masked_features.shape[1])
        for _ in range(50):
            scores = _sigmoid(masked_features @ weights)
            hessian = masked_features.T * (
                scores * (1 - scores)
            ) @ masked_features + _L2_PENALTY * np.eye(len(weights))
            step = np.linalg.solve(
                hessian, masked_features.T @ (scores - targets) + _L2_PENALTY * weights
            )
            if np.abs(step).max() < 1e-6:
                break
            weights = min(
                (weights - step / 4**damping for damping in range(3)), key=compute_loss
            )
        return weights

    feature_mask = np.ones(features.shape[1])
    while (weights := fit_newton(features * feature_mask))[1:].min() < 0:
        feature_mask[1 + weights[1:].argmin()] = 0
    return float(compute_loss(weights)), tuple(weights.tolist())
