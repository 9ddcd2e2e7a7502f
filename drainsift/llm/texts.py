"""Executor-side text utilities for chunking Arrow batches and normalising text for comparison."""

import functools
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from drainsift.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, split_by_size

SPACE = ord(" ")
CHUNK_BYTES = 1 << 18


def _normalise_char(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LMN"
        else SPACE
    )


_NORMALISATION_TABLE = np.array(
    [_normalise_char(chr(code)) for code in range(1 << 16)], np.uint32
)


def sanitise_utf8(column: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 with the Unicode replacement character."""
    return F.make_valid_utf8(F.col(column).cast("string")).alias(column)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES, by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of about ``max_bytes`` in column ``by``, to bound memory use."""
    for batch in batches:
        for start, end in split_by_size(
            pc.binary_length(batch[by]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch.slice(start, end - start)


def to_string_list(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to a list of strings, replacing nulls with empty strings."""
    return texts.fill_null("").to_pylist()


def apply_text_udf(
    func: Callable[[list[str]], pa.Array],
    return_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of the ``text`` column, treating nulls as empty strings."""

    def compute(texts: pa.Array) -> pa.Array:
        chunks = chunk_batches([pa.record_batch({"text": texts})], max_bytes)
        return pa.concat_arrays(
            [func(to_string_list(chunk["text"])) for chunk in chunks]
        )

    # Mark the UDF nondeterministic so that filter pushdown does not evaluate it a second time.
    return F.arrow_udf(compute, return_type).asNondeterministic()(sanitise_utf8())


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def from_code_points(code_points: np.ndarray) -> str:
    """Convert code points back to a string. Inverse of :func:`to_code_points`."""
    return code_points.tobytes().decode("utf-32-le")


class NormalisedTexts:
    """Texts normalised to lowercase words, each followed by one space, and concatenated into a single array.

    A word is a sequence of letters, marks, digits and characters outside the Basic Multilingual Plane. Text ``i`` is
    ``chars[offsets[i]:offsets[i + 1]]``, which is empty if the text has no words.
    """

    def __init__(self, texts: Sequence[str]):
        raw = to_code_points(" ".join([*texts, ""]))
        normalised = _NORMALISATION_TABLE.take(raw, mode="clip")
        if raw.max(initial=0) >= len(_NORMALISATION_TABLE):
            normalised = np.where(raw < len(_NORMALISATION_TABLE), normalised, raw)
        keep_mask = normalised != SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        self._dropped = np.flatnonzero(~keep_mask)
        self._raw_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        self.chars = normalised[keep_mask]
        self.offsets = self._raw_offsets - np.searchsorted(
            self._dropped, self._raw_offsets
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, number: int) -> str:
        """Return the normalised text at index ``number``, without its trailing space."""
        return from_code_points(
            self.chars[self.offsets[number] : self.offsets[number + 1]]
        )[:-1]

    def raw_places(self, text_idx: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map ``positions`` in ``chars`` to offsets within the original texts at indices ``text_idx``."""
        dropped_before = np.searchsorted(
            self._dropped - np.arange(len(self._dropped)), positions, "right"
        )
        return positions + dropped_before - self._raw_offsets[text_idx]

    @functools.cached_property
    def word_offsets(self) -> np.ndarray:
        """The start offset of each word in ``chars``, followed by the total character count."""
        return np.append(0, np.flatnonzero(self.chars == SPACE) + 1)

    @functools.cached_property
    def first_words(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.word_offsets, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit rolling hash of each ``chars[start:end]``."""
        powers, prefix_sums = self._polynomial
        size = len(self.chars)
        return mix64(
            (prefix_sums.take(ends) - prefix_sums.take(starts))
            * powers.take(size - starts)
            * pow(GOLDEN_GAMMA, -size, 1 << 64)
        )

    @functools.cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers = np.cumprod(
            np.broadcast_to(np.uint64(GOLDEN_GAMMA), len(self.chars) + 1)
        )
        prefix_sums = np.zeros(len(powers), np.uint64)
        np.cumsum(powers[:-1] * self.chars, out=prefix_sums[1:])
        return powers, prefix_sums
