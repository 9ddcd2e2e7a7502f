"""Test q-gram decontamination against a brute-force alignment of every passage with every text."""

import random

import pytest

from drainsift.llm import qgram_index
from drainsift.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    flag_contamination,
)
from drainsift.llm.qgram_index import PassageIndex
from tests.llm.corpus import (
    DOC_SCHEMA,
    edits,
    normal,
    prose,
    count_shuffles,
    with_conflicting_columns,
    add_typos,
)

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    "edit_rate, at_once", [(0.0, 1 << 16), (0.1, 1 << 16), (0.1, 50), (0.2, 1 << 16)]
)
def test_search_finds_all_matches_within_edit_rate(monkeypatch, edit_rate, at_once):
    monkeypatch.setattr(qgram_index, "_PLACES_AT_ONCE", at_once)
    monkeypatch.setattr(qgram_index, "_HITS_AT_ONCE", at_once)
    rng = random.Random(1)
    items = [prose(rng, n_words) for n_words in (9, 12, 20, 25)] + ["la " * 20]
    texts = [
        f"{prose(rng, rng.randint(0, 4))} {add_typos(rng, item, n_typos)} {prose(rng, rng.randint(0, 4))}"
        for item in items
        for n_typos in (0, 2, 4, 6, 7, 8, 10, 12, 14, 17, 22, 30)
    ]
    texts += [items[2][:50], items[2][50:], items[3][4:-4]]
    distances = {
        (text_idx, item_idx): edits(
            normal(items[item_idx]), normal(texts[text_idx]) + " ", anywhere=True
        )
        for text_idx in range(len(texts))
        for item_idx in range(len(items))
    }
    expected = [
        [*pair, dist]
        for pair, dist in distances.items()
        if dist <= edit_rate * len(normal(items[pair[1]]))
    ]
    assert (
        PassageIndex(items, edit_rate, 200, 24).search(texts)[:, :3].tolist()
        == expected
    )


def test_search_locates_excerpt_of_long_item():
    rng = random.Random(2)
    item = prose(rng, 300)
    text = f"... {prose(rng, 50)} -- {item[-400:].upper().replace(' ', ',  ')}"
    index = PassageIndex([item], 0.1, 100, 24)
    matches = index.search(["", f"{text}! {prose(rng, 9)}", item[:60]])
    assert set(matches[:, 0]) == {1} and matches[-1].tolist() == [
        1,
        len(index.item) - 1,
        0,
        len(text),
    ]


def test_search_finds_all_excerpts_one_third_longer_than_passage():
    item = prose(random.Random(4), 60).replace(" ", "")
    excerpts = [item[start : start + 107] for start in range(len(item) - 106)]
    assert set(PassageIndex([item], 0.0, 80, 24).search(excerpts)[:, 0]) == set(
        range(len(excerpts))
    )


@pytest.mark.parametrize("at_once", [50, 1 << 16])
def test_search_finds_passages_at_every_offset(monkeypatch, at_once):
    monkeypatch.setattr(qgram_index, "_PLACES_AT_ONCE", at_once)
    monkeypatch.setattr(qgram_index, "_HITS_AT_ONCE", at_once)
    rng = random.Random(5)
    items = [prose(rng, 20), normal("la " * 25), prose(rng, 15)]
    passages = [
        item[start : start + 50] for item in items for start in range(len(item) - 49)
    ]
    texts = [
        add_typos(rng, item[rng.randrange(20) :][:62], n_typos)
        for item in items
        for n_typos in (0, 3, 5, 7, 9)
    ]
    distances = (
        [text_idx, passage_idx, edits(passage, normal(text) + " ", anywhere=True)]
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
    )
    assert PassageIndex(items, 0.1, 50, 24).search(texts)[:, :3].tolist() == [
        row for row in distances if row[2] <= 5
    ]


def test_each_thirteen_word_excerpt_counts_as_one_leak(spark):
    words = prose(random.Random(6), 80).split()
    excerpts = [" ".join(words[start : start + 13]) for start in range(len(words) - 12)]
    docs = spark.createDataFrame(
        list(enumerate([*excerpts, f"{excerpts[0]} {excerpts[-1]}"])), DOC_SCHEMA
    )
    flagged_df = flag_contamination(
        docs, spark.createDataFrame([(1, " ".join(words))], ITEM_SCHEMA)
    )
    assert [len(row.leaks) for row in sorted(flagged_df.collect())] == [1] * len(
        excerpts
    ) + [2]


@pytest.mark.parametrize("index_bytes", [200, 1 << 20])
def test_handles_edge_case_rows_and_conflicting_columns(spark, index_bytes):
    rng = random.Random(3)
    a = prose(rng, 20)
    b = prose(rng, 20)
    long_text = prose(rng, 300_000)
    benchmark = spark.createDataFrame(
        [(1, a), (1, a), (None, b), (2, None), (3, ""), (4, "ba")], ITEM_SCHEMA
    )
    rows = [
        (1, None),
        (2, ""),
        (3, a),
        (3, a),
        (None, f"{a} {b}"),
        (4, long_text),
        (5, f"{long_text} {b}"),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOC_SCHEMA), "leaks")
    config = ContaminationConfig(index_bytes=index_bytes)
    flagged_df = flag_contamination(docs, with_conflicting_columns(benchmark), config)
    assert flagged_df.columns == docs.columns
    assert flagged_df.selectExpr("doc_id", "array_distinct(leaks.item_id)").orderBy(
        "doc_id"
    ).collect() == [
        (None, [None, 1]),
        (1, []),
        (2, []),
        (3, [1]),
        (3, [1]),
        (4, []),
        (5, [None]),
    ]
    clean_df = drop_contaminated(docs, benchmark, config)
    assert sorted(clean_df.select("doc_id", "leaks").collect()) == [
        (1, "mine"),
        (2, "mine"),
        (4, "mine"),
    ]


def test_handles_empty_inputs(spark):
    docs = spark.createDataFrame([(1, "some words")], DOC_SCHEMA)
    benchmark = spark.createDataFrame([], ITEM_SCHEMA)
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.collect() == docs.collect() and count_shuffles(clean_df) == 0
    assert (
        flag_contamination(
            spark.createDataFrame([], DOC_SCHEMA), docs.toDF("item_id", "text")
        ).collect()
        == []
    )
