"""Test SentencePiece encoding and token counts against the reference tokenizer libraries."""

import functools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from drainsift.llm import sentence_pieces
from drainsift.llm.pre_tokens import TokenizerFile
from drainsift.llm.queries import PIECE_MODEL, WORD_TOKENIZER, tokenizer_path
from drainsift.llm.sentence_pieces import SentencePieceModel, decode, encode
from drainsift.llm.token_counts import count_tokens
from tests.llm.corpus import DOC_SCHEMA, prose, count_shuffles, with_conflicting_columns

BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKENIZERS = [WORD_TOKENIZER, BYTE_TOKENIZER, PIECE_MODEL]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces,\ttabs\r\nand a break " + " " * 90,
    "It's they'RE!? 'd 12.5% é ́x İSTANBUL ΟΔΟΣ Привет, ß ÿ × ﬁ",
    "<s> </s> <unk> a<|endoftext|>b <|ENDOFTEXT|>. <|startoftext|>",
    "日本語のテキスト 🙂🙂 \0 \x1c\x85\xa0 ﻿� end",
    "international" * 400,
    "-" * 300,
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel(tokenizer_path(PIECE_MODEL))


def encode_texts(model, texts, dropout, key=1):
    return model.encode(texts, np.full(len(texts), key, np.uint64), dropout).to_pylist()


@given(
    st.lists(
        st.text(st.characters(codec="utf-8", exclude_characters="▁"))
        | st.text(" thein.\n"),
        max_size=5,
    )
)
@settings(deadline=None, max_examples=60)
def test_encode_without_dropout_matches_sentencepiece(model, library, texts):
    assert encode_texts(model, texts + EDGE_CASE_TEXTS, 0.0) == library.encode(
        texts + EDGE_CASE_TEXTS
    )


@given(
    st.lists(st.text() | st.text(" the▁"), max_size=5), st.sampled_from([0.1, 0.5, 1.0])
)
@settings(deadline=None, max_examples=60)
def test_encode_with_dropout_round_trips_with_both_decoders(
    model, library, texts, dropout
):
    texts += EDGE_CASE_TEXTS
    ids = encode_texts(model, texts, dropout)
    assert (
        model.decode(pa.array(ids, pa.list_(pa.int32())))
        == texts
        == [library.decode(seq) for seq in ids]
    )


def test_dropout_depends_on_key_but_not_batch_or_agenda_widths(model, monkeypatch):
    texts = [prose(random.Random(1), 300), *EDGE_CASE_TEXTS]
    ids = encode_texts(model, texts, 0.3)
    assert (
        ids
        == [encode_texts(model, [text], 0.3)[0] for text in texts]
        != encode_texts(model, texts, 0.3, key=2)
    )
    monkeypatch.setattr(sentence_pieces, "_WIDTHS", (2,))
    assert encode_texts(model, texts, 0.3) == ids


def test_dropout_token_count_approximates_sentencepiece_sampling(model, library):
    text = "the international community of researchers " * 2000
    for dropout in (0.1, 0.5):
        sampled_ids = library.encode(text, enable_sampling=True, alpha=dropout)
        assert len(encode_texts(model, [text], dropout)[0]) == pytest.approx(
            len(sampled_ids), rel=0.05
        )


def make_edge_case_rows():
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        prose(rng, 150_000),
        *(prose(rng, 40).title() + "." for _ in range(50)),
    ]
    return [*enumerate(texts), (3, texts[3]), (3, "same id"), (None, "no id")]


def test_encode_and_decode_handle_edge_case_rows(spark):
    rows = make_edge_case_rows()
    path = tokenizer_path(PIECE_MODEL)
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOC_SCHEMA), "key", "token_ids"
    )
    encoded = encode(docs, path)
    actual = encoded.collect()
    assert count_shuffles(encoded) == 0 and all(
        row.lossless and row.n_tokens == len(row.token_ids) for row in actual
    )
    assert actual[3] == actual[-3]
    assert sorted(encode(docs.repartition(3), path).collect(), key=repr) == sorted(
        actual, key=repr
    )
    assert decode(encoded, path).collect() == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert (
        decode(encode(spark.createDataFrame([], DOC_SCHEMA), path), path).collect()
        == []
    )


def test_decode_handles_invalid_token_ids(spark):
    df = spark.createDataFrame(
        [(1, None), (2, [1, None, -5, 10**6, 258, 2])],
        "doc_id long, token_ids array<int>",
    )
    assert decode(df, tokenizer_path(PIECE_MODEL)).collect() == [(1, ""), (2, "�" * 4)]


@functools.cache
def library_encoder(name):
    if name == PIECE_MODEL:
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZERS)
def test_pre_token_encoding_matches_full_text_encoding(name):
    tokenizer = TokenizerFile(tokenizer_path(name))
    pre_tokenize = tokenizer.splitter()
    encode_pre_tokens = tokenizer.encoder()
    fragments = st.sampled_from(
        [
            *"  \n\t\x1c\x85\xa0\u1680\u2003\u3000▁aé日.1🙂",
            "'s",
            " the",
            "<|endoftext|>",
            "<s>",
        ]
    )

    @given(
        st.lists(st.text() | st.lists(fragments).map("".join), min_size=1, max_size=5)
    )
    @settings(deadline=None, max_examples=300)
    def assert_matches_reference(texts):
        pre_tokens = pre_tokenize(pa.array(texts))
        for text_index, text in enumerate(texts):
            text_pre_tokens = pre_tokens.distinct.take(
                pre_tokens.numbers[pre_tokens.texts == text_index]
            ).to_pylist()
            assert sorted(sum(encode_pre_tokens(text_pre_tokens), [])) == sorted(
                library_encoder(name)(text)
            )

    assert_matches_reference()


@pytest.mark.parametrize(
    "name, common_tokens",
    [
        (WORD_TOKENIZER, 0),
        (WORD_TOKENIZER, 1 << 18),
        *((name, 100) for name in TOKENIZERS),
    ],
)
def test_token_counts_match_reference_library(spark, name, common_tokens):
    rows = make_edge_case_rows()
    path = tokenizer_path(name)
    encode_text = library_encoder(name)
    expected = [
        (doc_id, len((text or "").encode()), len(encode_text(text or "")))
        for doc_id, text in rows
    ]
    actual = count_tokens(
        with_conflicting_columns(spark.createDataFrame(rows, DOC_SCHEMA), "token"),
        path,
        common_tokens,
    )
    assert sorted(map(tuple, actual.collect()), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, PIECE_MODEL])
def test_count_tokens_handles_empty_input_and_null_text(spark, name):
    for rows in ([], [(1, None)]):
        actual = count_tokens(
            spark.createDataFrame(rows, DOC_SCHEMA), tokenizer_path(name)
        )
        assert actual.collect() == [(1, 0, 0)] * len(rows)


def test_rejects_tokenizer_that_merges_across_whitespace(spark, tmp_path):
    path = str(tmp_path / "phrases.json")
    Tokenizer(
        models.BPE(
            {"f": 0, " ": 1, "t": 2, "f ": 3, "f t": 4}, [("f", " "), ("f ", "t")]
        )
    ).save(path)
    with pytest.raises(ValueError, match="white space"):
        count_tokens(spark.createDataFrame([], DOC_SCHEMA), path)
