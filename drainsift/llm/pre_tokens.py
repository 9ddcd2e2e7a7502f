"""Split texts into pre-tokens: substrings that a tokenizer encodes the same way regardless of context."""

import functools
import os
import pathlib
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from drainsift.llm.arrays import lengths_to_offsets, segment_ids
from drainsift.llm.texts import SPACE

# A word of Latin-1 or basic Cyrillic letters (stable across Unicode versions), plus trailing punctuation.
_PLAIN_WORD_PATTERN = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿЀ-џ]+)(?P<marks>[.,;:!?]*)$"
# UTF-8 lead bytes of all non-ASCII whitespace and SentencePiece's word boundary marker, keyed by sequence length.
_WHITESPACE_LEAD_BYTES = {2: (0xC2,), 3: (0xE1, 0xE2, 0xE3)}
_PROBE_TEXT = " The Zebra's café,   naïvely\nUNCOUNTABLE?! Привет. x2 of the\xa0 <|endoftext|>\t(tokenisations); Done."


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens: the ``distinct`` values, and each occurrence's dictionary index and text index."""

    distinct: pa.Array
    numbers: np.ndarray
    texts: np.ndarray


PreTokenizer = Callable[[pa.Array], PreTokens]
Encoder = Callable[[list[str]], list[list[int]]]


class TokenizerFile:
    """The contents of a ``sentencepiece`` ``.model`` file or, for any other suffix, a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        self._path = path
        self._content = pathlib.Path(path).read_bytes()
        self._is_piece_model = pathlib.Path(path).suffix == ".model"

    def encoder(self, whole_texts: bool = False) -> Encoder:
        """Load the tokenizer for pre-tokens or whole texts, without added special tokens, truncation or padding."""
        if self._is_piece_model:
            encode = functools.partial(
                SentencePieceProcessor(model_proto=self._content).encode, num_threads=1
            )
            return (
                encode
                if whole_texts
                else functools.partial(_encode_without_dummy_prefix, encode)
            )
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def splitter(self) -> PreTokenizer:
        """Return a pre-tokenizer that preserves the probe text's tokens, preferring the one with fewest pre-tokens."""
        [expected], encode = (
            self.encoder(whole_texts=True)([_PROBE_TEXT]),
            self.encoder(),
        )
        for pre_tokenizer in (folded_words, spaced_words, spaced_words_after_space):
            pre_tokens = pre_tokenizer(pa.array([_PROBE_TEXT]))
            if sorted(
                sum(
                    encode(pre_tokens.distinct.take(pre_tokens.numbers).to_pylist()), []
                )
            ) == sorted(expected):
                return pre_tokenizer
        raise ValueError(
            f"the tokens of {self._path} reach across white space, so words cannot be counted one by one"
        )


def folded_words(texts: pa.Array) -> PreTokens:
    """Split into lowercased plain words and trailing punctuation, for tokenizers that ignore case and whitespace.

    Any other whitespace-delimited string is left intact for the tokenizer to split.
    """
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded_words = pc.dictionary_encode(words.flatten())
    matches = pc.extract_regex(encoded_words.dictionary, _PLAIN_WORD_PATTERN)
    base_words = pc.coalesce(
        pc.utf8_lower(pc.struct_field(matches, "letters")), encoded_words.dictionary
    )
    punctuation = pc.struct_field(matches, "marks").fill_null("")
    tokens = pc.dictionary_encode(pa.concat_arrays([base_words, punctuation]))
    base_ids, punct_ids = tokens.indices.to_numpy().reshape(2, -1)
    word_idx = encoded_words.indices.to_numpy()
    text_idx = segment_ids(words.value_lengths().to_numpy())
    punctuated = np.flatnonzero(pc.binary_length(punctuation).to_numpy()[word_idx])
    return PreTokens(
        tokens.dictionary,
        np.append(base_ids[word_idx], punct_ids[word_idx[punctuated]]),
        np.append(text_idx, text_idx[punctuated]),
    )


def spaced_words(texts: pa.Array) -> PreTokens:
    """Split before each space that is known not to follow whitespace, for tokenizers that preserve every byte."""
    encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
    data = np.frombuffer(b"".join(encoded), np.uint8)
    offsets = lengths_to_offsets([len(text) for text in encoded])
    split_points = np.flatnonzero((data[1:] == SPACE) & (data[:-1] > SPACE)) + 1
    for width, lead_bytes in _WHITESPACE_LEAD_BYTES.items():
        split_points = split_points[
            ~np.isin(data.take(split_points - width, mode="clip"), lead_bytes)
        ]
    bounds = np.union1d(split_points, offsets).astype(np.int32)
    words = pc.dictionary_encode(
        pa.StringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        )
    )
    return PreTokens(
        words.dictionary,
        words.indices.to_numpy(),
        segment_ids(np.diff(np.searchsorted(bounds, offsets))),
    )


def spaced_words_after_space(texts: pa.Array) -> PreTokens:
    """Apply :func:`spaced_words` for tokenizers that add a prefix space to every non-empty text."""
    return spaced_words(
        pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
    )


def _encode_without_dummy_prefix(encode: Encoder, tokens: list[str]) -> list[list[int]]:
    """Encode pre-tokens, putting a placeholder word before a leading space so SentencePiece adds no extra space."""
    prefix_len = len(encode(["a"])[0])
    encoded = encode(
        [f"a{token}" if token.startswith(" ") else token for token in tokens]
    )
    return [
        ids[prefix_len:] if token.startswith(" ") else ids
        for token, ids in zip(tokens, encoded)
    ]
