"""Cluster and deduplicate near-duplicate documents using MinHash LSH over word shingles."""

import dataclasses
import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drainsift.llm.arrays import lengths_to_offsets
from drainsift.llm.bag_minhash import Bags, compute_band_keys, compute_signatures
from drainsift.llm.frames import (
    DOCUMENT_KEY,
    join_as_struct,
    document_key,
    salted_join,
    materialize,
    materialize_with_cleanup,
    temp_column_name,
    join_texts,
)
from drainsift.llm.linking import CELL_MEMBERS, cluster_candidates
from drainsift.llm.texts import (
    NormalisedTexts,
    chunk_batches,
    to_string_list,
    sanitise_utf8,
)


@dataclasses.dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts match if the weighted Jaccard similarity of their ``shingle_words``-word shingles is at least
    ``similarity``. Only texts whose signatures agree in one of ``bands`` bands of ``band_rows`` values are compared.
    With the defaults, the false negative rate is 1 in 20,000 pairs at exactly 0.8, and 1 in 5 billion at 0.9.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5
    seed: int = 0


def cluster_near_duplicates(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    cell_members: int = CELL_MEMBERS,
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns one row per document with ``doc_id``, ``class_id``, ``class_size`` and ``kept``. A cluster is a connected
    component of matching texts. Its smallest ``doc_id`` is the ``class_id`` and identifies the document to keep.
    Matching ignores case and punctuation, and weights shingles by frequency. Every match is verified on the full
    texts. Exact duplicates are counted before any shuffle and compared once.

    Edge cases:

    - A text shorter than a shingle is treated as one shingle. Long texts are never truncated.
    - A text without words only clusters with identical texts. Null text is treated as empty.
    - Null ids sort last, and a cluster with only null ids gets the largest 64-bit id.
    - Rows with the same id and text get the same result.
    - Empty input returns no rows. Other input columns are ignored.
    """
    columns = ["doc_id", "class_id", "class_size", "kept"]
    return materialize_with_cleanup(
        lambda: _assign_clusters(docs, resemblance, cell_members).select(*columns),
        "near-duplicates",
    )


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    cell_members: int = CELL_MEMBERS,
) -> DataFrame:
    """Return the kept row of each cluster from :func:`cluster_near_duplicates`, with all input columns.

    Each cluster yields exactly one row, even if that row is duplicated in the input.
    """

    def count_kept_rows() -> DataFrame:
        return (
            _assign_clusters(docs, resemblance, cell_members)
            .filter("kept")
            .groupBy(*DOCUMENT_KEY)
            .count()
        )

    kept_counts = materialize_with_cleanup(count_kept_rows, "kept-documents")
    temp_col = temp_column_name()
    joined_df = join_as_struct(docs, kept_counts, temp_col)
    unique_df, duplicated_df = (
        joined_df.filter(f"{temp_col}.count {condition}")
        for condition in ("= 1", "> 1")
    )
    if kept_counts.filter("count > 1").isEmpty():
        return unique_df.drop(temp_col)
    row_number = F.row_number().over(
        Window.partitionBy(*document_key()).orderBy(
            F.xxhash64(F.struct("*").cast("string"))
        )
    )
    return unique_df.drop(temp_col).union(
        duplicated_df.withColumn(temp_col, row_number)
        .filter(F.col(temp_col) == 1)
        .drop(temp_col)
    )


def _assign_clusters(
    docs: DataFrame, resemblance: SimilarityConfig, cell_members: int
) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), *document_key(), sanitise_utf8())
    schema = "doc_id long, document long, version int, digest binary, length long, shingles long, bands array<long>"
    signatures = materialize(
        texts.mapInArrow(functools.partial(_minhash_batches, resemblance), schema),
        "signatures",
    )
    distinct_texts = signatures.groupBy("digest").agg(
        F.min(F.struct(*DOCUMENT_KEY)).alias("first"),
        F.count("*").alias("copies"),
        F.max("length").alias("length"),
        F.max("shingles").alias("shingles"),
        F.first("bands").alias("bands"),
    )
    nodes = materialize(
        distinct_texts.withColumn("node", F.monotonically_increasing_id()), "bags"
    )

    members = materialize(_find_candidate_groups(nodes), "near-candidates")
    candidates = materialize(
        nodes.join(members, "node", "left_semi").select("node", "shingles", "first.*"),
        "candidates",
    )
    payloads = materialize(
        join_texts(candidates, docs).drop(*DOCUMENT_KEY).dropDuplicates(["node"]),
        "candidate-texts",
    )
    make_matcher = functools.partial(_make_matcher, resemblance)
    find_isolated = functools.partial(_find_isolated_nodes, resemblance, payloads)
    components = cluster_candidates(
        members, payloads, make_matcher, cell_members, find_isolated
    )

    assignments = nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    clusters = assignments.groupBy("component").agg(
        F.min("first").alias("leader"),
        F.sum("copies").alias("class_size"),
        F.count("*").alias("variants"),
    )
    clustered_nodes = salted_join(
        assignments,
        materialize(clusters, "classes"),
        ["component"],
        "variants",
        ["node"],
    )
    clustered_nodes = materialize(
        clustered_nodes.select("digest", "copies", "leader", "class_size"),
        "bag-classes",
    )
    clustered_docs = salted_join(
        signatures, clustered_nodes, ["digest"], "copies", DOCUMENT_KEY
    )
    return clustered_docs.withColumns(
        {
            "class_id": F.col("leader.document"),
            "kept": F.struct(*DOCUMENT_KEY) == F.col("leader"),
        }
    )


def _find_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Group nodes that share an LSH band key, using the smallest node id as the group id.

    Similar texts share many bands, most of them with the same smallest node, so each text belongs to few groups.
    """
    node_bands = nodes.select("node", "length", F.explode("bands").alias("band"))
    shared_bands = (
        node_bands.groupBy("band")
        .agg(F.min("node").alias("group"), F.count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    members = salted_join(
        node_bands,
        materialize(shared_bands, "shared-bands"),
        ["band"],
        "nodes",
        ["node"],
    )
    return members.select("group", "node", "length").distinct()


def _find_isolated_nodes(
    resemblance: SimilarityConfig, payloads: DataFrame, crowd: DataFrame
) -> DataFrame:
    """Return the members of ``crowd`` whose similarity upper bound within their group is below the threshold.

    This prunes candidates that cannot match, such as texts that only share a template. The intersection of two texts
    excludes shingles unique to either one across all the given groups (the ``own`` column). The other text adds to
    the union at least its unique shingles, and at least its excess over this text's shareable shingle count.
    """
    texts = payloads.join(crowd, "node", "left_semi")
    shingles = texts.mapInArrow(
        functools.partial(_extract_shingles, resemblance),
        "shingle long, node long, weight long",
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*"), F.max("node"), F.max("weight")
    )
    unique_shingles = shingle_stats.toDF("shingle", "chunks", "node", "weight").filter(
        "chunks = 1 AND node IS NOT NULL"
    )
    crowd = crowd.join(
        unique_shingles.groupBy("node").agg(F.sum("weight").alias("own")),
        "node",
        "left",
    )
    crowd = materialize(
        crowd.fillna(0, ["own"]).join(payloads.drop("text"), "node"), "own-shingles"
    )
    group_minima = crowd.groupBy("group").agg(
        F.min("own"), F.min("shingles"), F.count("*")
    )
    group_minima = materialize(
        group_minima.toDF("group", "fewest_own", "fewest", "count"), "crowd-minima"
    )
    shareable = F.col("shingles") - F.col("own")
    upper_bound = shareable / (
        F.col("shingles") + F.greatest("fewest_own", F.col("fewest") - shareable)
    )
    return salted_join(crowd, group_minima, ["group"], "count", ["node"]).filter(
        upper_bound < resemblance.similarity
    )


def _extract_shingles(
    resemblance: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's distinct shingles with their weight and node (null if several nodes share the shingle)."""
    for chunk in chunk_batches(batches):
        bags = Bags.of_shingles(
            NormalisedTexts(to_string_list(chunk["text"])), resemblance.shingle_words
        )
        shingles, first_indices, node_counts = np.unique(
            bags.elements.view(np.int64), return_index=True, return_counts=True
        )
        nodes = np.repeat(chunk["node"].to_numpy(), np.diff(bags.offsets))
        owner_nodes = pa.array(nodes[first_indices], mask=node_counts > 1)
        yield pa.record_batch(
            {
                "shingle": shingles,
                "node": owner_nodes,
                "weight": bags.weights[first_indices],
            }
        )


def _minhash_batches(
    resemblance: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        raw_texts = to_string_list(chunk["text"])
        texts = NormalisedTexts(raw_texts)
        bags = Bags.of_shingles(texts, resemblance.shingle_words)
        signatures = compute_signatures(
            bags, resemblance.bands * resemblance.band_rows, resemblance.seed
        )
        has_words = np.diff(bags.offsets) > 0
        band_keys = compute_band_keys(signatures, resemblance.bands)[has_words].ravel()
        digests = [
            (
                xxhash.xxh3_128_digest(chars.tobytes())
                if len(chars)
                else xxhash.xxh3_128_digest(text.encode(), seed=1)
            )
            for chars, text in zip(
                np.split(texts.chars, texts.offsets[1:-1]), raw_texts
            )
        ]
        bands = pa.ListArray.from_arrays(
            lengths_to_offsets(has_words * resemblance.bands), band_keys
        )
        shingle_counts = np.diff(lengths_to_offsets(bags.weights)[bags.offsets])
        columns = {
            "digest": digests,
            "length": [len(text) for text in raw_texts],
            "shingles": shingle_counts,
            "bands": bands,
        }
        yield pa.record_batch(
            {name: chunk[name] for name in ("doc_id", *DOCUMENT_KEY)} | columns
        )


def _make_matcher(
    resemblance: SimilarityConfig, rows: pa.Table
) -> Callable[[int, np.ndarray], np.ndarray]:
    chunks = chunk_batches(rows.to_batches())
    chunk_bags = [
        Bags.of_shingles(
            NormalisedTexts(to_string_list(chunk["text"])), resemblance.shingle_words
        )
        for chunk in chunks
    ]
    elements, weights, offsets = zip(*chunk_bags)
    bags = Bags(
        np.concatenate(elements),
        np.concatenate(weights),
        lengths_to_offsets(np.concatenate([*map(np.diff, offsets)])),
    )
    return (
        lambda pivot, others: bags.similarities(pivot, others) >= resemblance.similarity
    )
