"""Queries that run each corpus operator with its production parameters on a full table from a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drainsift.llm import sentence_pieces
from drainsift.llm.decontamination import flag_contamination
from drainsift.llm.html_extraction import extract_main_text, fit_weights
from drainsift.llm.line_dedup import deduplicate_document_lines
from drainsift.llm.near_dedup import cluster_near_duplicates
from drainsift.llm.sharding import assign_shards
from drainsift.llm.substring_dedup import deduplicate_substrings
from drainsift.llm.token_counts import count_tokens
from drainsift.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from drainsift.llm.vector_search import quantise, top_inner_products

SHARDS = 24
ROW_OVERHEAD_BYTES = 8
TOXIC_FROM = 0.7
CONTEXT_TOKENS = 2048
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Return a predicate for the holdout split, the third of documents whose labels must not be used for training.

    Documents with a null id are not held out.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on the labelled documents outside the holdout split."""
    return fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out()))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return deduplicate_document_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, and count the matched passages and distinct benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs.select("doc_id", "text"), benchmark).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_passages",
        "size(array_distinct(leaks.item_id)) AS n_items",
        "array_min(leaks.edits) AS fewest_edits",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length, using weights fitted on the pages that have article markup."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_weights(pages)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts.

    Texts are sorted by digest, which also interleaves the sources. Null text is treated as empty.
    """
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    size = F.octet_length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        size.alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.unhex(F.sha2(text_bytes, 256)).alias("digest"),
    )
    sharded_df = assign_shards(
        docs, SHARDS, group=F.col("digest"), size=F.col("size"), order=F.col("doc_id")
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity score, predicted label and holdout flag for each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    scored_df = score_toxicity(docs, train_toxicity_model(spark, docs, data_dir))
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def dropout_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids with BPE dropout, and check that it round-trips."""
    return sentence_pieces.encode(
        read_table(spark, data_dir, "documents"), tokenizer_path(PIECE_MODEL)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for each id divisible by 50, excluding self-matches.

    Embeddings are quantised in steps of 1/256.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, returning removal counts and a digest of each result."""
    return deduplicate_substrings(
        read_table(spark, data_dir, "documents"), length=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


REPEATED_PASSAGES_SQL = """
WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS n_bytes FROM documents
), bytes AS (
    SELECT doc_id, unnest(range(n_bytes)) AS place, unnest(regexp_extract_all(digits, '..')) AS byte FROM texts
), strings AS (
    SELECT *, string_agg(byte, '') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
        AS string
    FROM bytes
), starts AS (
    SELECT doc_id, place, byte, strlen(string) = 100 AND min(doc_id) OVER (PARTITION BY string) < doc_id AS repeats
    FROM strings
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM starts
), edges AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT doc_id, n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN edges USING (doc_id)
GROUP BY doc_id, n_bytes
"""


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(WORD_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using count-weighted five-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))
