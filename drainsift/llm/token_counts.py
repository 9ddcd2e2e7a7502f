"""Count the tokens of every document by tokenizing each distinct pre-token once."""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainsift.llm.arrays import run_offsets
from drainsift.llm.frames import materialize
from drainsift.llm.pre_tokens import PreTokenizer, TokenizerFile
from drainsift.llm.texts import chunk_batches, sanitise_utf8
from drainsift.session import get_parallelism

_CHUNK_BYTES = 1 << 20
_ENCODED_BYTES = 1 << 14
_PENDING_TOKENS = 1 << 20
_KEY_BYTES = 32


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_common_tokens: int = 1 << 18
) -> DataFrame:
    """Return one row per document with its ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``. Token ids are not stored.

    Counts match ``sentencepiece`` for a ``.model`` file and ``tokenizers`` otherwise, without added special tokens,
    truncation or padding. A tokenizer is rejected if its tokens cross word boundaries in a test string.

    The first pass finds the distinct pre-tokens and counts the subword pieces in each. The second joins those counts to
    each document's pre-token frequencies. Up to ``max_common_tokens`` of the most frequent pre-tokens are sent to every
    task as bounded-length keys for a map-side join. Only rare pre-tokens are shuffled, which avoids hot join keys.

    Null and empty texts have zero bytes and tokens, and texts are never truncated. Rows with null or duplicate ids are
    counted independently. Empty input returns no rows, and other columns are ignored.
    """
    tokenizer = TokenizerFile(tokenizer_path)
    split = tokenizer.splitter()
    texts = docs.select(F.col("doc_id").cast("long"), sanitise_utf8())
    partial_frequencies = texts.select("text").mapInArrow(
        functools.partial(_count_corpus_pre_tokens, split),
        "token string, frequency long",
    )
    frequencies = (
        partial_frequencies.repartition(get_parallelism(docs.sparkSession), "token")
        .groupBy("token")
        .sum("frequency")
    )
    piece_counts = frequencies.toDF("token", "frequency").mapInArrow(
        functools.partial(_add_piece_counts, tokenizer),
        "key string, frequency long, pieces long",
    )
    vocabulary = materialize(piece_counts, "pre-tokens")

    partial_counts = texts.mapInArrow(
        functools.partial(
            _count_document_pre_tokens,
            split,
            _most_frequent_pre_tokens(vocabulary, max_common_tokens),
        ),
        "doc_id long, n_bytes long, common_pieces long, rare array<struct<key: string, times: int>>",
    )
    doc_counts = materialize(
        partial_counts.withColumn("row", F.monotonically_increasing_id()),
        "pre-token-frequencies",
    )
    rare_tokens = doc_counts.select("row", F.inline("rare")).join(
        vocabulary.hint("shuffle_hash"), "key"
    )
    rare_pieces = rare_tokens.groupBy("row").agg(
        F.sum(F.col("times") * F.col("pieces")).alias("rare_pieces")
    )
    n_tokens = F.col("common_pieces") + F.coalesce("rare_pieces", F.lit(0))
    return doc_counts.join(rare_pieces, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _most_frequent_pre_tokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect ``key`` and ``pieces`` for up to ``limit`` top pre-tokens, using a frequency histogram for the cutoff."""
    frequency_bin = F.floor(8 * F.log2("frequency"))
    for bin_idx, count in sorted(
        vocabulary.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        limit -= count
        if limit < 0:
            vocabulary = vocabulary.filter(frequency_bin > bin_idx)
            break
    return vocabulary.select("key", "pieces").toArrow()


def _keys(tokens: pa.Array) -> pa.Array:
    """Build join keys, replacing long pre-tokens with a space (which no pre-token contains) plus a 128-bit digest."""
    is_long = pc.greater(pc.binary_length(tokens), _KEY_BYTES)
    digests = [
        f" {xxhash.xxh3_128_hexdigest(token.encode())}"
        for token in tokens.filter(is_long).to_pylist()
    ]
    return pc.replace_with_mask(tokens, is_long, pa.array(digests, tokens.type))


def _count_corpus_pre_tokens(
    split: PreTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def sum_frequencies(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(tables)
            .group_by("token", use_threads=False)
            .aggregate([("frequency", "sum")])
        )
        return totals.rename_columns({"frequency_sum": "frequency"}).to_batches(1 << 16)

    pending = []
    for chunk in chunk_batches(batches, _CHUNK_BYTES):
        tokens, token_idx, _ = split(chunk["text"])
        frequencies = np.bincount(token_idx, minlength=len(tokens))
        pending.append(
            pa.table({"token": tokens, "frequency": frequencies}).filter(
                frequencies > 0
            )
        )
        if sum(map(len, pending)) >= _PENDING_TOKENS:
            yield from sum_frequencies(pending)
            pending = []
    if pending:
        yield from sum_frequencies(pending)


def _add_piece_counts(
    tokenizer: TokenizerFile, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = None
    for chunk in chunk_batches(batches, _ENCODED_BYTES, by="token"):
        encode = encode or tokenizer.encoder()
        piece_counts = pa.array(
            map(len, encode(chunk["token"].to_pylist())), pa.int64()
        )
        yield pa.record_batch(
            {
                "key": _keys(chunk["token"]),
                "frequency": chunk["frequency"],
                "pieces": piece_counts,
            }
        )


def _count_document_pre_tokens(
    split: PreTokenizer, common: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each document, sum the piece counts of its ``common`` pre-tokens and list the frequencies of the rest."""
    piece_counts = np.append(common["pieces"].to_numpy(), 0)
    for chunk in chunk_batches(batches, _CHUNK_BYTES):
        tokens, token_idx, doc_idx = split(chunk["text"])
        pairs = np.sort(doc_idx << 32 | token_idx)
        group_offsets = run_offsets(pairs)
        (pair_doc_idx, pair_token_idx), frequencies = np.divmod(
            pairs[group_offsets[:-1]], 1 << 32
        ), np.diff(group_offsets).astype(np.int32)
        keys = _keys(tokens)
        common_idx = (
            pc.index_in(keys, common["key"]).fill_null(-1).to_numpy()[pair_token_idx]
        )
        rare_rows = np.flatnonzero(common_idx < 0)
        rare_entries = pa.StructArray.from_arrays(
            [keys.take(pair_token_idx[rare_rows]), frequencies[rare_rows]],
            ["key", "times"],
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": pc.binary_length(chunk["text"])
                .fill_null(0)
                .cast(pa.int64()),
                "common_pieces": np.bincount(
                    pair_doc_idx, frequencies * piece_counts[common_idx], len(chunk)
                ).astype(np.int64),
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(pair_doc_idx[rare_rows], np.arange(len(chunk) + 1)),
                    rare_entries,
                ),
            }
        )
