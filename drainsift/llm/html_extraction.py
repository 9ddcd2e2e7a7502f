"""Extract the main text of web pages as the highest-scoring contiguous span of word and tag tokens.

Follows Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence Segmentation" (2009).
"""

import collections
import dataclasses
import functools
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainsift.llm.frames import materialize
from drainsift.llm.markup import (
    BLANK,
    FURNITURE,
    INLINE_TAGS,
    LINK_WORDS,
    PARAGRAPH_TAGS,
    WORDS,
    Page,
    Token,
)
from drainsift.llm.texts import chunk_batches, to_string_list, sanitise_utf8

# Token context: whether or not the token is adjacent to running text.
_BESIDE_TEXT, _APART = "beside text", "apart"
_TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())
# Content markup is only a hint that text belongs together, so it waives the cost of at most this many tags.
_WAIVED_TAGS = 8
_TAG_COST_GRID = (1.0, 2.0, 3.0, 4.0, 6.0, 8.0)
_PRIOR_TOKENS = 20
_DOUBT = 1e-4

Feature = tuple[str, str]


@dataclasses.dataclass(frozen=True)
class TokenScorer:
    """Score tokens by their probability ``p`` of being main text: words score ``p``, tags cost ``tag_cost * (1 - p)``.

    ``counts`` maps each (token kind, context) feature to its main-text and total token counts. Probabilities are
    smoothed towards a prior based on the token's role, which dominates for rare or unseen features.
    """

    counts: Mapping[Feature, tuple[int, int]] = dataclasses.field(default_factory=dict)
    tag_cost: float = 6.0

    def scores(
        self, tokens: Sequence[Token], features: Sequence[Feature]
    ) -> list[float]:
        """Return the score of each token: positive for words and negative for tags."""
        weights = {feature: self._weight(*feature) for feature in set(features)}
        return [
            token.count * weights[feature] for token, feature in zip(tokens, features)
        ]

    def _weight(self, kind: str, context: str) -> float:
        if kind in (WORDS, FURNITURE) or kind in PARAGRAPH_TAGS or kind in _TABLE_TAGS:
            prior = 0.98 if context == _BESIDE_TEXT else 0.8
        else:
            prior = 0.98 if context == _BESIDE_TEXT and kind in INLINE_TAGS else 0.2
        content, total = self.counts.get((kind, context), (0, 0))
        probability = min(
            max((content + _PRIOR_TOKENS * prior) / (total + _PRIOR_TOKENS), _DOUBT),
            1 - _DOUBT,
        )
        return (
            probability
            if kind in (WORDS, LINK_WORDS)
            else self.tag_cost * (probability - 1)
        )


def fit_weights(pages: DataFrame, sample_pages: int = 10_000) -> TokenScorer:
    """Fit token weights on the labelled pages in a hash-based sample of about ``sample_pages`` pages.

    A page counts as labelled if its markup identifies the main text, for example with ``<article>``. Many pages already
    do, and others can be labelled by adding that element. This markup only supplies labels: the features are the token
    kind and whether it is adjacent to text. The tag cost is then grid-searched to minimise misclassified words.
    Only aggregate counts, one row per token kind and context, are collected to the driver.
    """
    fraction = min(sample_pages / max(pages.count(), 1), 1.0)
    is_sampled = F.pmod(F.xxhash64("page_id", "html"), F.lit(1 << 40)) < fraction * (
        1 << 40
    )
    sample = materialize(
        pages.filter(is_sampled).select(sanitise_utf8("html")), "labelled-pages"
    )
    counts = sample.mapInArrow(
        _count_tokens, "kind string, setting string, content long, total long"
    )
    rows = counts.groupBy("kind", "setting").sum().collect()
    weights = TokenScorer(
        {(kind, context): (content, total) for kind, context, content, total in rows}
    )
    errors = sample.mapInArrow(
        functools.partial(_count_errors, weights), "cost double, errors long"
    )
    trials = sorted(
        (num_errors, cost)
        for cost, num_errors in errors.groupBy("cost").sum("errors").collect()
    )
    return dataclasses.replace(weights, tag_cost=trials[0][1]) if trials else weights


def extract_main_text(pages: DataFrame, weights: TokenScorer) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from ``html`` for each page, without a shuffle.

    Words score positively and tags negatively, and a single scan finds the token span with the highest sum. Ties go to
    the first span. Boilerplate marked up as a menu, advert, form, comment or similar counts as one tag and produces no
    text, even in the middle of the article. Words score the same inside and outside content markup, which only waives
    the cost of a few tags. Character references are decoded, and whitespace and block boundaries collapse to one space.

    Null or empty HTML and pages without words produce an empty string. Long pages are never truncated, and malformed
    markup is parsed on a best-effort basis. Null IDs and duplicate rows pass through, empty input produces no rows,
    and other columns are ignored.
    """
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        sanitise_utf8("html"),
    )
    return rows.mapInArrow(
        functools.partial(_extract_batches, weights),
        "page_id long, url string, text string",
    )


def extract_page_text(html: str, weights: TokenScorer) -> str:
    """Extract the main text of a single page."""
    page = Page(html)
    tokens = list(page.tokens)
    for span in page.furniture:
        tokens[span.start - 1] = tokens[span.start - 1]._replace(kind=FURNITURE)
        tokens[span.start : span.stop] = [Token(BLANK, "", 0)] * len(span)
    scores = weights.scores(tokens, _extract_token_features(tokens))
    best_span = find_max_subarray(
        _discount_costs(scores, page.content, _WAIVED_TAGS * weights.tag_cost)
    )
    return " ".join(
        "".join(
            token.text for token in tokens[best_span.start : best_span.stop]
        ).split()
    )


def find_max_subarray(scores: Iterable[float]) -> range:
    """Return the first contiguous span with the largest positive sum, or an empty range if no score is positive."""
    best_span = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_span = range(start, end)
            best_sum = running_sum
    return best_span


def _ranges_to_mask(spans: Iterable[range], size: int) -> list[bool]:
    mask = [False] * size
    for span in spans:
        mask[span.start : span.stop] = [True] * len(span)
    return mask


def _discount_costs(
    scores: list[float], spans: Sequence[range], max_discount: float
) -> list[float]:
    """Reduce the tag costs within ``spans`` proportionally, by at most ``max_discount`` in total."""
    scores, tag_indices = list(scores), [
        idx for span in spans for idx in span if scores[idx] < 0
    ]
    total_cost = -sum(scores[idx] for idx in tag_indices)
    for idx in tag_indices:
        scores[idx] *= max(1 - max_discount / total_cost, 0)
    return scores


def _extract_token_features(tokens: Sequence[Token]) -> list[Feature]:
    is_text = [False, *(token.kind == WORDS for token in tokens), False]
    return [
        (token.kind, _BESIDE_TEXT if any(is_text[idx : idx + 3]) else _APART)
        for idx, token in enumerate(tokens)
    ]


def _iter_labelled_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Page, list[bool]]]:
    """Yield each page that has content markup, with a boolean mask of its main-text tokens."""
    for chunk in chunk_batches(batches, by="html"):
        for page in map(Page, to_string_list(chunk["html"])):
            if page.content:
                yield page, _ranges_to_mask(page.content, len(page.tokens))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    content_counts = collections.Counter()
    total_counts = collections.Counter()
    for page, labels in _iter_labelled_pages(batches):
        for token, feature, label in zip(
            page.tokens, _extract_token_features(page.tokens), labels
        ):
            content_counts[feature] += token.count * label
            total_counts[feature] += token.count
    if total_counts:
        columns = [
            *zip(*total_counts),
            [content_counts[feature] for feature in total_counts],
            list(total_counts.values()),
        ]
        yield pa.record_batch(
            dict(zip(["kind", "setting", "content", "total"], columns))
        )


def _count_errors(
    weights: TokenScorer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    errors = collections.Counter()
    for page, labels in _iter_labelled_pages(batches):
        scores = weights.scores(page.tokens, _extract_token_features(page.tokens))
        word_counts = [
            (idx, token.count)
            for idx, token in enumerate(page.tokens)
            if token.kind in (WORDS, LINK_WORDS)
        ]
        for cost in _TAG_COST_GRID:
            best_span = find_max_subarray(
                score if score > 0 else score * cost / weights.tag_cost
                for score in scores
            )
            errors[cost] += sum(
                count for idx, count in word_counts if (idx in best_span) != labels[idx]
            )
    if errors:
        yield pa.record_batch({"cost": list(errors), "errors": list(errors.values())})


def _extract_batches(
    weights: TokenScorer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, by="html"):
        texts = pa.array(
            [
                extract_page_text(html, weights)
                for html in to_string_list(chunk["html"])
            ],
            pa.string(),
        )
        yield chunk.drop_columns("html").append_column("text", texts)
