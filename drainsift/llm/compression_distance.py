"""Score text windows by the difference in compressed size between two zstandard dictionaries.

Only about one word in fifty is abusive, and the variation between dictionaries on the remaining words outweighs that
signal. Each window is therefore first filtered to the words whose full form or stem is in a given vocabulary.
"""

import dataclasses
import functools
import itertools
from collections.abc import Sequence

import numpy as np
import zstandard

from drainsift.llm.arrays import (
    VectorizedHashTable,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from drainsift.llm.texts import NormalisedTexts, from_code_points

WINDOW_WORDS = 64

_STEM_CHARS = (5, 6, 7)
_COMPRESSION_LEVEL = 3
# Incompressible blocks are stored raw, which would hide small savings. This padding is always compressible.
_SAMPLE_PADDING = bytes(40)


def hash_word_forms(texts: NormalisedTexts) -> list[np.ndarray]:
    """Hash every word and each of its stems (fixed-length prefixes). A short word is its own stem."""
    starts = texts.word_offsets[:-1]
    ends = texts.word_offsets[1:]
    return [
        texts.hashes(starts, end)
        for end in (
            ends,
            *(np.minimum(starts + stem_len, ends) for stem_len in _STEM_CHARS),
        )
    ]


def find_vocabulary_words(
    form_hashes: Sequence[np.ndarray], vocabulary: VectorizedHashTable
) -> np.ndarray:
    """Return the indices of the words with at least one form in the vocabulary."""
    return np.flatnonzero(
        functools.reduce(np.maximum, map(vocabulary.find, form_hashes)) >= 0
    )


def extract_windows(
    texts: NormalisedTexts, word_idx: np.ndarray
) -> tuple[np.ndarray, list[bytes]]:
    """Filter all windows to the words in ``word_idx`` and return the text index and bytes of each non-empty window."""
    text_idx = np.searchsorted(texts.first_words, word_idx, "right") - 1
    runs = run_offsets(
        text_idx, (word_idx - texts.first_words[text_idx]) // WINDOW_WORDS
    )
    word_lengths = texts.word_offsets[word_idx + 1] - texts.word_offsets[word_idx]
    joined = from_code_points(
        texts.chars.take(concat_ranges(texts.word_offsets[word_idx], word_lengths))
    )
    bounds = itertools.pairwise(lengths_to_offsets(word_lengths)[runs].tolist())
    return text_idx[runs[:-1]], [
        f" {joined[start:end]}".encode() for start, end in bounds
    ]


def train_dictionary(samples: list[bytes], max_bytes: int) -> bytes:
    """Train a dictionary of up to ``max_bytes``, falling back to the raw samples if there are too few to train on."""
    try:
        return zstandard.train_dictionary(
            max_bytes, samples, k=32, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join([b" " * 8, *samples])[-max_bytes:]


@dataclasses.dataclass(frozen=True)
class DictionaryPair:
    """Compression dictionaries for toxic and ordinary text, and the vocabulary on which they are compared."""

    vocabulary: VectorizedHashTable
    toxic: bytes
    ordinary: bytes

    def savings(
        self, texts: NormalisedTexts, form_hashes: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the bytes saved by the toxic dictionary for each window with vocabulary words."""
        text_idx, windows = extract_windows(
            texts, find_vocabulary_words(form_hashes, self.vocabulary)
        )
        return text_idx, _compressed_sizes(self.ordinary, windows) - _compressed_sizes(
            self.toxic, windows
        )


def _compressed_sizes(dictionary: bytes, samples: list[bytes]) -> np.ndarray:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compress = zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=zstd_dict, write_dict_id=False
    ).compress
    return np.array(
        [len(compress(sample + _SAMPLE_PADDING)) for sample in samples], np.int64
    )
