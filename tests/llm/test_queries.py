"""Test the built-in corpus queries on the provided datasets."""

import html
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from drainsift.llm import queries
from tests.comparison import assert_same_rows, assert_same_table
from tests.llm.corpus import normal


def column(data_dir, table_name, key_col, value_col):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[key_col].to_pylist(), table[value_col].to_pylist()))


@pytest.fixture(scope="module")
def texts(small_dir):
    return column(small_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    "name, table",
    [("nearest_embeddings", "embeddings"), ("repeated_passages", "documents")],
)
def test_query_matches_reference_sql(spark, small_dir, name, table):
    conn = duckdb.connect(config={"threads": 2})
    conn.execute(
        f"CREATE TABLE {table} AS FROM read_parquet('{small_dir}/{table}.parquet')"
    )
    expected = conn.sql(getattr(queries, f"{name.upper()}_SQL")).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, small_dir).toArrow(), expected)


def test_deduplicated_lines_are_unique(spark, small_dir, texts):
    rows = queries.deduplicated_lines(spark, small_dir).collect()
    output_lines = [
        normal(line) for row in rows for line in row.text.split("\n") if normal(line)
    ]
    distinct_input_lines = {
        normal(line) for text in texts.values() for line in text.split("\n")
    }
    assert len(rows) == len(texts) and len(set(output_lines)) == len(
        output_lines
    ) > 0.95 * len(distinct_input_lines)


def test_contamination_flags_match_substring_search(spark, medium_dir):
    items = column(medium_dir, "benchmark", "item_id", "text").values()
    texts = column(medium_dir, "documents", "doc_id", "text")
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert (
        dict(
            queries.benchmark_leaks(spark, medium_dir)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )
    assert any(expected.values())


def test_page_texts_match_article_content(spark, small_dir):
    pages = column(small_dir, "pages", "page_id", "html")
    articles = (
        re.sub("<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", page)[1])
        for page in pages.values()
    )
    expected = [" ".join(html.unescape(article).split()) for article in articles]
    result_df = queries.page_texts(spark, small_dir)
    assert result_df.dtypes == [
        ("page_id", "bigint"),
        ("url", "string"),
        ("text", "string"),
        ("n_chars", "bigint"),
    ]
    assert_same_rows(
        result_df.drop("url").collect(), zip(pages, expected, map(len, expected))
    )


def test_shards_cover_all_documents_and_colocate_identical_texts(
    spark, small_dir, texts
):
    result_df = queries.balanced_shards(spark, small_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]
    rows = result_df.collect()
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert {row.shard for row in rows} == set(range(24))
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_detects_toxicity_without_leaking_holdout_labels(spark, medium_dir, tmp_path):
    labels = column(medium_dir, "labels", "doc_id", "toxic")
    rows = sorted(queries.toxicity_scores(spark, medium_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert (
        outcomes.count((1, 1)) > 2 * outcomes.count((1, 0))
        and outcomes.count((0, 1)) <= 1
    )

    flipped_labels = [
        (row.doc_id, labels[row.doc_id] ^ row.held_out)
        for row in rows
        if row.doc_id in labels
    ]
    spark.createDataFrame(flipped_labels, "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)).collect(), rows)


def test_dropout_tokens_round_trip_through_sentencepiece(spark, small_dir, texts):
    processor = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_MODEL)
    )
    rows = queries.dropout_pieces(spark, small_dir).collect()
    assert {row.doc_id: processor.decode(row.token_ids) for row in rows} == texts
    assert sum(row.n_tokens for row in rows) > sum(
        map(len, processor.encode(list(texts.values())))
    )


def test_token_counts_match_huggingface_tokenizer(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.WORD_TOKENIZER))
    counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 2048)
        for doc_id, count in counts.items()
    ]
    assert_same_rows(
        queries.document_token_counts(spark, small_dir).collect(), expected
    )
