"""Test fuzzy line deduplication against brute-force pairwise comparison."""

import collections
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from drainsift.llm import edit_distance, gram_sketch, line_dedup
from drainsift.llm.arrays import lengths_to_offsets
from drainsift.llm.edit_distance import (
    levenshtein,
    pairs_within_edit_distance,
    within_edit_distance,
)
from drainsift.llm.line_dedup import (
    SHORT_LINE_CHARS,
    drop_duplicate_lines,
    deduplicate_document_lines,
)
from drainsift.llm.simhash import (
    block_masks,
    find_hamming_groups,
    fingerprints,
    trigram_fingerprints,
)
from drainsift.llm.texts import NormalisedTexts, to_code_points
from tests.llm.corpus import (
    DOC_SCHEMA,
    edits,
    reference_connected_components,
    normal,
    prose,
    with_conflicting_columns,
    replace_words,
    add_typos,
)


def simhash(text):
    return int(fingerprints(NormalisedTexts([text])).view(np.uint64)[0])


def spelling(text):
    [fingerprint] = trigram_fingerprints(
        NormalisedTexts([text]), SHORT_LINE_CHARS
    ).to_pylist()
    return None if fingerprint is None else fingerprint % 2**64


@given(
    st.text("a é", max_size=90),
    st.lists(st.text("a é", max_size=90), min_size=1, max_size=4),
)
@settings(deadline=None)
def test_bit_parallel_levenshtein_matches_reference(query, candidates):
    assert levenshtein(query, candidates).tolist() == [
        edits(query, candidate) for candidate in candidates
    ]


@given(st.lists(st.text("a é🙂", max_size=30), min_size=4, max_size=4))
@settings(deadline=None)
def test_edit_distance_ignores_common_prefix_and_suffix(parts):
    prefix, suffix, *middles = parts
    left, right = (prefix + middle + suffix for middle in middles)
    distance = edits(left, right)
    assert [
        within_edit_distance(left, [right], np.array([threshold]))[0]
        for threshold in (distance, distance - 1)
    ] == [True, False]


def test_edit_distance_threshold_is_exact():
    rng = random.Random(2)
    for n_typos in range(1, 40, 3):
        original = prose(rng, 40)
        variant = add_typos(rng, original, n_typos)
        distance = edits(original, variant)
        assert within_edit_distance(
            original, [variant] * 2, np.array([distance, distance - 1])
        ).tolist() == [True, False]


def test_batched_edit_distance_thresholds_are_exact():
    rng = random.Random(10)
    lines = [prose(rng, n_words) for n_words in (4, 5, 10, 30, 200) for _ in range(4)]
    pairs = [
        (line, add_typos(rng, line, len(line) // chars_per_typo))
        for line in lines
        for chars_per_typo in (3, 7, 30)
    ]
    pairs += [(line, line[9:] + line[:4]) for line in lines] + [
        *itertools.pairwise(lines),
        ("", ""),
        ("é🙂", ""),
    ]
    texts = [text for pair in pairs for text in pair]
    offsets = lengths_to_offsets(list(map(len, texts)))
    packed_pairs = (
        to_code_points("".join(texts)),
        offsets[:-1].reshape(-1, 2).T,
        np.diff(offsets).reshape(-1, 2).T,
    )
    distances = np.array([levenshtein(left, [right])[0] for left, right in pairs])
    assert (
        pairs_within_edit_distance(*packed_pairs, distances).all()
        and not pairs_within_edit_distance(*packed_pairs, distances - 1).any()
    )


@given(st.lists(st.text("a é🙂", max_size=30), min_size=4, max_size=4))
@settings(deadline=None)
def test_batched_edit_distance_ignores_common_prefix_and_suffix(parts):
    prefix, suffix, *middles = parts
    left, right = (3 * prefix + middle + 3 * suffix for middle in middles)
    starts, lengths = (
        np.array(pair).repeat(2).reshape(2, 2)
        for pair in ([0, len(left)], [len(left), len(right)])
    )
    thresholds = edits(left, right) - np.arange(2)
    assert pairs_within_edit_distance(
        to_code_points(f"{left}{right} "), starts, lengths, thresholds
    ).tolist() == [True, False]


def test_edit_distance_threshold_is_exact_for_single_long_pair():
    rng = random.Random(16)
    original = prose(rng, 1000)
    # The corrupted variants are synthetic test data.
    for variant in (
        add_typos(rng, original, len(original) // 7),
        original[400:] + "é🙂" * 50,
        replace_words(rng, original, 300),
    ):
        [distance] = levenshtein(original, [variant])
        assert [
            within_edit_distance(original, [variant], np.array([distance - delta]))[0]
            for delta in (0, 1)
        ] == [True, False]


def test_edit_distance_exits_early_for_unrelated_long_lines(monkeypatch):
    rng = random.Random(17)
    left, right = (prose(rng, 2000)[:6000] for _ in range(2))
    monkeypatch.setattr(
        edit_distance,
        "levenshtein",
        lambda *_: pytest.fail("the whole distance was computed"),
    )
    assert within_edit_distance(left, [right], np.array([900])).tolist() == [False]


def test_duplicate_lines_are_fingerprinted_once_per_batch(monkeypatch):
    counts = []
    monkeypatch.setattr(
        line_dedup,
        "fingerprints",
        lambda lines: counts.append(len(lines)) or fingerprints(lines),
    )
    texts = [f"Menu\n\nStory {doc_id}\nAll rights reserved" for doc_id in range(50)]
    batch = pa.record_batch({"document": range(50), "version": [0] * 50, "text": texts})
    actual = pa.Table.from_batches(line_dedup._fingerprint_lines([batch])).to_pylist()
    lines = [
        (doc_id, *entry)
        for doc_id, text in enumerate(texts)
        for entry in enumerate(text.split("\n"))
    ]
    expected = [
        (doc_id, line_no, simhash(line)) for doc_id, line_no, line in lines if line
    ]
    assert [
        (row["document"], row["line_no"], row["simhash"] % 2**64) for row in actual
    ] == expected
    assert sum(counts) == 53


def test_disambiguates_only_repeated_grams_within_zone():
    rng = np.random.default_rng(13)
    grams = rng.choice(rng.integers(1 << 32, size=900, dtype=np.uint32), 5000)
    zones = np.arange(10, dtype=np.uint32).repeat(500)
    unique_grams = grams.copy()
    gram_sketch._disambiguate_repeated_grams(unique_grams, zones)
    assert len(set(zip(zones, unique_grams))) == len(grams) and set(
        zip(zones, grams)
    ) < set(zip(zones, unique_grams))


def get_ngram_groups(spark, lines):
    lines_df = spark.createDataFrame(enumerate(lines), "node long, text string")
    groups = collections.defaultdict(set)
    for group, node, _ in (
        gram_sketch.find_candidate_groups(lines_df, 0.85, 10_000).distinct().collect()
    ):
        groups[group].add(node)
    return groups


def test_shared_phrase_alone_does_not_group_lines(spark):
    rng = random.Random(11)
    phrase = prose(rng, 7)
    groups = get_ngram_groups(spark, [f"{prose(rng, 14)} {phrase}" for _ in range(250)])
    assert sum(map(len, groups.values())) < 10


def test_groups_dense_cluster_with_noisy_variants_regardless_of_pass_count(
    spark, monkeypatch
):
    rng = random.Random(12)
    line = prose(rng, 25)
    lines = [
        line,
        *(
            add_typos(rng, line, n_typos)
            for n_typos in [1] * 900 + [len(line) // 9] * 50
        ),
    ]
    lines += [prose(rng, 25) for _ in range(50)]
    groups = get_ngram_groups(spark, lines)
    assert groups[0] == set(range(951))
    monkeypatch.setattr(gram_sketch, "_TEXTS_PER_WAVE", 400)
    assert get_ngram_groups(spark, lines) == groups


@pytest.mark.parametrize("partitions", [8, 500])
def test_ngram_search_shuffles_fewer_rows_than_input_lines(
    spark, monkeypatch, partitions
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    rng = random.Random(14)
    shuffled_rows = spark.sparkContext.accumulator(0)
    original_search = gram_sketch._search_buckets
    lines = [prose(rng, n_words) for n_words in (8, 25, 60) for _ in range(1000)]
    near_duplicates = [add_typos(rng, line, 1) for line in lines]

    def counting_search(similarity, batches):
        batches = list(batches)
        shuffled_rows.add(sum(map(len, batches)))
        return original_search(similarity, batches)

    monkeypatch.setattr(gram_sketch, "_search_buckets", counting_search)
    groups = get_ngram_groups(session, lines + near_duplicates)
    assert groups == {i: {i, len(lines) + i} for i in range(len(lines))}
    assert 0 < shuffled_rows.value < len(lines)


def test_small_ngram_search_runs_at_most_one_task_per_core(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 50)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(18)
    task_count = spark.sparkContext.accumulator(0)
    original_search = gram_sketch._search_buckets
    lines = [prose(rng, 25) for _ in range(1000)]
    monkeypatch.setattr(
        gram_sketch,
        "_search_buckets",
        lambda *args: task_count.add(1) or original_search(*args),
    )
    groups = get_ngram_groups(
        session, lines + [add_typos(rng, line, 1) for line in lines]
    )
    assert groups == {i: {i, len(lines) + i} for i in range(len(lines))}
    assert 0 < task_count.value <= spark.sparkContext.defaultParallelism


def test_bucket_size_limit_applies_across_partitions(spark, monkeypatch):
    rng = random.Random(15)
    original_search = gram_sketch._search_buckets
    lines = [prose(rng, 25)] * 60 + [prose(rng, 25) for _ in range(20)]

    def bounded_search(similarity, batches):
        batches = list(batches)
        buckets = np.frombuffer(
            b"".join(
                blob for batch in batches for blob in batch["buckets"].to_pylist()
            ),
            np.int64,
        )
        assert np.unique(buckets, return_counts=True)[1].max(initial=0) <= 50
        return original_search(similarity, batches)

    monkeypatch.setattr(gram_sketch, "_search_buckets", bounded_search)
    lines_df = spark.createDataFrame(
        enumerate(lines), "node long, text string"
    ).repartition(4)
    groups = collections.defaultdict(set)
    for group, node, _ in gram_sketch.find_candidate_groups(
        lines_df, 0.85, 50
    ).collect():
        groups[group].add(node)
    assert set(range(60)) in groups.values()


@given(st.sets(st.integers(0, 63), max_size=6), st.sampled_from([1, 1e4, 1e6]))
@settings(deadline=None)
def test_at_least_one_block_mask_excludes_all_differing_bits(differing_bits, n_buckets):
    diff_mask = sum(1 << bit for bit in differing_bits)
    assert any(
        not mask & diff_mask for mask in block_masks(list(range(64)), 6, n_buckets)
    )


def test_fingerprints_are_independent_of_batching():
    texts = ["", "a", "ab cd", "?", prose(random.Random(3), 500), "abcd", ""]
    assert fingerprints(NormalisedTexts(texts)).view(np.uint64).tolist() == list(
        map(simhash, texts)
    )
    batched = (
        trigram_fingerprints(NormalisedTexts(texts), SHORT_LINE_CHARS)
        .view("uint64")
        .to_pylist()
    )
    assert batched == list(map(spelling, texts)) and batched.count(None) == 1


def test_simhash_distance_separates_similar_from_unrelated_lines():
    rng = random.Random(7)
    lines = [prose(rng, 40) for _ in range(300)]
    similar_dists = [
        (simhash(line) ^ simhash(replace_words(rng, line, 1))).bit_count()
        for line in lines
    ]
    unrelated_dists = [
        (simhash(left) ^ simhash(right)).bit_count()
        for left, right in itertools.pairwise(lines)
    ]
    assert (
        np.mean(np.array(similar_dists) <= 6) > 0.9
        and min(unrelated_dists) > 15
        and np.mean(unrelated_dists) > 30
    )


def test_hamming_groups_match_brute_force_on_skewed_data(spark):
    rng = random.Random(4)
    centres = [rng.getrandbits(62) for _ in range(60)]
    hashes = [
        centre ^ sum(1 << bit for bit in rng.sample(range(62), 3))
        for centre in centres * 4 + centres[:1] * 900
    ]
    hashes_df = spark.createDataFrame(
        [(*row, 50) for row in enumerate(hashes)], "node long, simhash long, length int"
    )
    groups = [set() for _ in hashes]
    for group, node, _ in find_hamming_groups(hashes_df, 6, 0.85).collect():
        groups[node].add(group)
    for i, left_hash in enumerate(hashes):
        for j, right_hash in enumerate(hashes[:i]):
            assert bool(groups[i] & groups[j]) == (
                (left_hash ^ right_hash).bit_count() <= 6
            )


@pytest.mark.parametrize("limits", [{}, {"cell_members": 4, "bucket_rows": 12}])
def test_keeps_first_line_of_each_connected_component(spark, limits):
    rng = random.Random(5)
    base_lines = [prose(rng, rng.randint(3, 30)) for _ in range(25)] + [
        prose(rng, 30)
    ] * 15
    texts = [
        [
            add_typos(rng, rng.choice(base_lines), rng.choice([0, 1, 1, 2, 9]))
            for _ in range(5)
        ]
        for _ in range(40)
    ]
    lines = [normal(line) for text in texts for line in text]

    def is_near_duplicate(left, right):
        threshold = 0.01 * max(len(left), len(right))
        return (
            abs(len(left) - len(right)) <= threshold and edits(left, right) <= threshold
        )

    roots = reference_connected_components(lines, is_near_duplicate)
    assert len(set(roots)) < len(set(lines)) - 10
    expected = [
        [line for i, line in enumerate(text, 5 * doc_id) if roots[i] == i]
        for doc_id, text in enumerate(texts)
    ]
    docs = spark.createDataFrame(
        [(doc_id, "\n".join(text)) for doc_id, text in enumerate(texts)][::-1],
        DOC_SCHEMA,
    )
    result_df = deduplicate_document_lines(docs, similarity=0.99, **limits)
    assert sorted(result_df.collect()) == [
        (doc_id, "\n".join(doc_lines), 5, 5 - len(doc_lines))
        for doc_id, doc_lines in enumerate(expected)
    ]


def test_removes_short_lines_differing_by_one_digit(spark):
    rng = random.Random(8)
    notices = [f"Updated 202{{}} by {prose(rng, 7)}" for _ in range(200)]
    rows = [
        (year, "\n".join(notice.format(year) for notice in notices)) for year in (1, 2)
    ]
    first, second = sorted(
        deduplicate_document_lines(spark.createDataFrame(rows, DOC_SCHEMA)).collect()
    )
    assert first.n_removed == 0 and second.n_removed == len(notices)


def test_removes_near_duplicate_lines_of_any_length(spark):
    rng = random.Random(9)
    lines = [
        prose(rng, n_words)
        for n_words in (4, 6, 10, 20, 50, 170, 700)
        for _ in range(20)
    ]
    near_duplicates = [add_typos(rng, line, len(line) // 10) for line in lines]
    docs = spark.createDataFrame(
        [(1, "\n".join(lines)), (2, "\n".join(near_duplicates))], DOC_SCHEMA
    )
    assert [
        row.n_removed for row in sorted(deduplicate_document_lines(docs).collect())
    ] == [0, len(lines)]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rng = random.Random(6)
    long_text = prose(rng, 150_000)
    rows = [
        (1, "Hello, world\n\n---\nHELLO world!\r\n---\nBye"),
        (2, None),
        (3, ""),
        (4, "twice\nbye"),
        (4, "twice\nbye"),
        (None, "twice\nlast"),
        (5, long_text),
        (6, add_typos(rng, long_text, 40)),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOC_SCHEMA), "n_lines")
    result_df = deduplicate_document_lines(docs)
    assert result_df.columns == [*docs.columns, "n_removed"]
    assert result_df.orderBy("doc_id").select(
        "doc_id", "text", "n_lines", "n_removed", "document"
    ).collect() == [
        (None, "last", 2, 1, "mine"),
        (1, "Hello, world\n\n---\n---\nBye", 6, 1, "mine"),
        (2, None, 0, 0, "mine"),
        (3, "", 0, 0, "mine"),
        (4, "twice", 2, 1, "mine"),
        (4, "twice", 2, 1, "mine"),
        (5, long_text, 1, 0, "mine"),
        (6, "", 1, 1, "mine"),
    ]


def test_drops_document_only_when_all_content_is_removed(spark):
    docs = spark.createDataFrame(
        [(1, "a\nb"), (2, "b\n\na"), (3, " "), (4, None), (5, "c\na")], DOC_SCHEMA
    )
    result_df = drop_duplicate_lines(docs.selectExpr("*", "7 AS n_removed"))
    assert sorted(result_df.collect()) == [
        (1, "a\nb", 7),
        (3, " ", 7),
        (4, None, 7),
        (5, "c", 7),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        deduplicate_document_lines(spark.createDataFrame([], DOC_SCHEMA)).collect()
        == []
    )
