"""Corpus preprocessing pipeline: toxicity filtering, deduplication, benchmark decontamination and tokenization.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns.
"""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainsift.llm import sentence_pieces
from drainsift.llm.decontamination import drop_contaminated
from drainsift.llm.frames import materialize_with_cleanup
from drainsift.llm.line_dedup import drop_duplicate_lines
from drainsift.llm.near_dedup import drop_near_duplicates
from drainsift.llm.queries import (
    PIECE_MODEL,
    TOXIC_FROM,
    read_table,
    tokenizer_path,
    train_toxicity_model,
)
from drainsift.llm.toxicity import drop_toxic


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``sf_dir`` labels. Keeps null, empty and duplicate texts."""
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir), TOXIC_FROM)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, recompute ``n_chars``, and drop documents left with only whitespace.

    Texts that were already null or empty are kept, as are duplicate rows, which the next stage removes.
    """
    return drop_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Null and empty texts form a single group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the ``sf_dir`` benchmark. Keeps null, empty and duplicate texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with BPE dropout and verify by decoding. Null and empty texts produce no token ids."""
    return sentence_pieces.encode(docs, tokenizer_path(PIECE_MODEL))


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            functools.partial(stage, spark, docs, sf_dir), name
        )
    return docs
