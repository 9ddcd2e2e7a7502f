"""Test the corpus pipeline on synthetic documents that include cases for every stage to remove."""

import random

import pytest

import corpus_pipeline
from drainsift.llm.frames import materialize
from drainsift.llm.queries import PIECE_MODEL, read_table, tokenizer_path
from drainsift.llm.sentence_pieces import decode
from tests.llm.corpus import (
    DOC_SCHEMA,
    insulting,
    prose,
    with_conflicting_columns,
    add_typos,
)

TOXIC_IDS = set(range(0, 240, 4))
COPY, NEAR_COPY, LEAK, FOOTER, NULL, EMPTY, LONG, REPEATED = range(1001, 1009)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    texts = {
        doc_id: (insulting if doc_id in TOXIC_IDS else prose)(rng, 150)
        for doc_id in range(240)
    }
    texts |= {
        COPY: texts[1],
        NEAR_COPY: f"{texts[2]} {'x' * 300}",
        LEAK: prose(rng, 90),
        NULL: None,
        EMPTY: "",
    }
    return texts | {
        FOOTER: f"Own words\n{texts[3]}",
        LONG: prose(rng, 80_000),
        REPEATED: "twice",
        None: "no id",
    }


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    leaked_item = add_typos(random.Random(2), texts[LEAK][200:350], 5)
    docs = spark.createDataFrame([*texts.items(), (REPEATED, "twice")], DOC_SCHEMA)
    tables = {
        "documents": docs.selectExpr(
            "*", "string(NULL) AS lang", "'web' AS source", "bigint(NULL) AS n_chars"
        ),
        "labels": spark.createDataFrame(
            [(n, int(n in TOXIC_IDS)) for n in range(200)], "doc_id long, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, leaked_item)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_expected_documents_and_preserves_schema(spark, folder):
    docs = with_conflicting_columns(
        read_table(spark, folder, "documents"), "score", "leaks", "n_removed", "kept"
    )
    removed_ids_by_stage = [TOXIC_IDS, {COPY}, {NEAR_COPY, EMPTY}, {LEAK}]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        result_df = materialize(stage(spark, docs, folder), name)
        assert result_df.dtypes == docs.dtypes
        assert {
            row.doc_id
            for row in docs.select("doc_id")
            .subtract(result_df.select("doc_id"))
            .collect()
        } == expected
        docs = result_df
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()


def test_token_ids_decode_to_retained_texts(spark, folder, texts):
    retained = {
        key: text or ""
        for key, text in texts.items()
        if key not in {*TOXIC_IDS, COPY, NEAR_COPY, EMPTY, LEAK}
    }
    decoded = decode(
        corpus_pipeline.run(spark, folder), tokenizer_path(PIECE_MODEL)
    ).collect()
    assert len(decoded) == len(retained) and dict(decoded) == retained | {
        FOOTER: "Own words"
    }


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_empty_input_returns_no_rows(spark, folder, stage):
    assert (
        stage(
            spark, read_table(spark, folder, "documents").filter("doc_id < 0"), folder
        ).collect()
        == []
    )
