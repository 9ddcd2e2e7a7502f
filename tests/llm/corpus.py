"""Synthetic text generators and brute-force reference implementations for testing the corpus operators."""

import itertools
import random
import re

DOC_SCHEMA = "doc_id long, text string"
MAX_ID = 2**63 - 1

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "document version row group order size offset rank part node label digest first salt lines found col".split()

_SYLLABLES = (
    "ba che di fo gu ha ji ko lu me ñi or pa qué ri sto tu ve wä xi yo zen".split()
)
_INSULTS = "snarfwit blorp grumkle plonkhead dwerg".split()


def prose(rng: random.Random, words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def insulting(rng: random.Random, words: int) -> str:
    return " ".join(
        rng.choice(_INSULTS) if index % 40 == 7 else prose(rng, 1)
        for index in range(words)
    )


def add_typos(rng: random.Random, text: str, num_typos: int) -> str:
    for _ in range(num_typos):
        index = rng.randrange(len(text))
        text = (
            text[:index] + rng.choice(["", "x", "x" + text[index]]) + text[index + 1 :]
        )
    return text


def replace_words(rng: random.Random, text: str, num_replacements: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = prose(rng, 1) + "q"
    return " ".join(words)


def with_conflicting_columns(df, *extra_columns):
    return df.selectExpr(
        "*",
        *[
            f"'mine' AS `{name}`"
            for name in [*CONFLICTING_COLUMNS, "a.b", *extra_columns]
        ],
    )


def normal(text: str | None) -> str:
    return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))


def edits(pattern: str, text: str, anywhere: bool = False) -> int:
    """Return the Levenshtein distance from ``pattern`` to ``text``, or to its closest substring if ``anywhere``."""
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def reference_connected_components(items: list, is_linked) -> list[int]:
    """Return the smallest index in each item's connected component."""
    labels = list(range(len(items)))
    for i, j in itertools.combinations(range(len(items)), 2):
        if labels[i] != labels[j] and is_linked(items[i], items[j]):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def count_shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")
