"""SentencePiece encoding with seeded merge dropout (Provilkov et al., "BPE-Dropout", 2020), and decoding."""

import functools
import heapq
import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from drainsift.llm.arrays import (
    VectorizedHashTable,
    mix64,
    mix64_scalar,
    lengths_to_offsets,
    split_by_size,
)
from drainsift.llm.texts import (
    chunk_batches,
    to_code_points,
    from_code_points,
    to_string_list,
    sanitise_utf8,
)

_WORD_MARK = "▁"
_CHUNK_BYTES = 1 << 19
# Maximum word length of each vectorised batch. A batch stores its words' merge queues as the columns of one matrix.
_WIDTHS = (4, 8, 16, 64)
_PLACE_BITS = 6
_PIECE_BITS = 24
_NO_MERGE = 1 << 30
_ABSORBED = -1


def encode(
    docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``token_ids``, ``n_tokens`` and a ``lossless`` round-trip flag.

    Each candidate merge is skipped with probability ``dropout``, based on a hash of the seed, document id, text
    position and merged piece. A word's segmentation therefore varies across occurrences and seeds, but is
    deterministic under task retries and repartitioning. No shuffle is required.

    Without dropout the token ids match the ``sentencepiece`` library, except that a literal "▁" uses byte fallback,
    because the library would turn it into a space. Null and empty texts produce no tokens, and texts are never
    truncated. Duplicate rows get identical token ids, a null ``doc_id`` is treated like any other id, empty input
    produces no rows, and other columns are ignored.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")
    doc_id = F.col("doc_id").cast("long")
    texts_df = docs.select(
        doc_id,
        F.xxhash64(F.lit(seed).cast("long"), doc_id).alias("key"),
        sanitise_utf8(),
    )
    encode_fn = functools.partial(
        _encode_batches, SentencePieceModel(model_path), dropout
    )
    return texts_df.mapInArrow(
        encode_fn, "doc_id long, token_ids array<int>, n_tokens long, lossless boolean"
    )


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    A null list decodes to an empty string and control tokens are dropped. Null ids, unknown ids and invalid UTF-8
    become replacement characters.
    """
    tokens_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>")
    )
    return tokens_df.mapInArrow(
        functools.partial(_decode_batches, SentencePieceModel(model_path)),
        "doc_id long, text string",
    )


class SentencePieceModel:
    """Vocabulary and merge rules of a SentencePiece BPE model with byte fallback and no text normalisation."""

    def __init__(self, path: str):
        processor = SentencePieceProcessor(model_file=path)
        ids = range(processor.vocab_size())
        self.unknown = processor.unk_id()
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(i).replace(_WORD_MARK, " "): i
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        alphabet = sorted({char for piece in vocab if len(piece) > 1 for char in piece})
        preserves_text = (
            processor.normalize("ﬁ  A\n").replace(_WORD_MARK, " ") == " ﬁ  A\n"
        )
        if (
            self.unknown in self._byte_ids
            or not preserves_text
            or not vocab.keys() >= set(alphabet)
        ):
            raise ValueError(f"{path} cannot encode every text losslessly")

        surfaces = {i: piece.encode() for piece, i in vocab.items()} | {
            self.unknown: "�".encode()
        }
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(self._byte_ids.tolist())}
        self._surfaces = pa.array(
            [surfaces.get(i, b"") for i in ids], pa.large_binary()
        )
        self.lengths = np.array([len(processor.id_to_piece(i)) for i in ids])
        ranks = np.unique([-processor.get_score(i) for i in ids], return_inverse=True)[
            1
        ]
        self.priorities = np.append(ranks << _PLACE_BITS, _NO_MERGE).astype(np.int32)

        code_point_to_id = {
            ord(piece): i for piece, i in vocab.items() if len(piece) == 1
        }
        self._character_ids = np.full(max(code_point_to_id) + 2, self.unknown, np.int64)
        self._character_ids[list(code_point_to_id)] = list(code_point_to_id.values())
        merges = {
            vocab[piece[:split]] << _PIECE_BITS | vocab[piece[split:]]: i
            for piece, i in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self._pairs = np.array(list(merges), np.uint64)
        self._pair_table = VectorizedHashTable(self._pairs)
        self._merged = np.array([*merges.values(), -1])

        # Two small lookup matrices over mergeable characters: which pairs occur within a piece, and which form one.
        self._letters = np.zeros(len(ids), np.int64)
        self._letters[[vocab[char] for char in alphabet]] = np.arange(
            1, len(alphabet) + 1
        )
        self._adjoining = np.zeros((len(alphabet) + 1,) * 2, bool)
        self._first_merges = np.full(self._adjoining.shape, -1, np.int32)
        for left, right in {
            pair for piece in vocab for pair in itertools.pairwise(piece)
        }:
            cell = self._letters[vocab[left]], self._letters[vocab[right]]
            self._adjoining[cell], self._first_merges[cell] = True, vocab.get(
                left + right, -1
            )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair of piece ids, or -1 if the pair cannot be merged."""
        return self._merged.take(
            self._pair_table.find((left << _PIECE_BITS | right).view(np.uint64))
        )

    def merged_one(self, left: int, right: int) -> int:
        """Scalar version of :meth:`merged`."""
        return self._merge_map.get(left << _PIECE_BITS | right, -1)

    @functools.cached_property
    def _merge_map(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._merged.tolist()))

    def encode(
        self, texts: Sequence[str], keys: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Encode each text as token ids, using its unsigned 64-bit key to seed merge dropout."""
        texts = [text and " " + text for text in texts]
        code_points = to_code_points("".join(texts))
        offsets = lengths_to_offsets([len(text) for text in texts])
        symbols = self._character_ids.take(code_points, mode="clip")
        alphabet_indices = self._letters.take(symbols)
        pair_indices = alphabet_indices * len(self._adjoining)
        pair_indices[:-1] += alphabet_indices[1:]
        pair_indices[offsets[offsets > 0] - 1] = 0

        # Split into independent words at character pairs that occur in no piece, since no merge can span them.
        word_bounds = np.append(
            0, np.flatnonzero(~self._adjoining.take(pair_indices)) + 1
        )
        text_keys = keys - (offsets[:-1] << _PIECE_BITS).view(np.uint64)
        word_keys = np.repeat(text_keys, np.diff(np.searchsorted(word_bounds, offsets)))
        _BpeMerger(self, symbols, self._first_merges.take(pair_indices), dropout).run(
            word_bounds[:-1], np.diff(word_bounds), word_keys
        )

        token_starts = np.flatnonzero(symbols != _ABSORBED)
        ids = symbols.take(token_starts).astype(np.int32)
        offsets = np.searchsorted(token_starts, offsets)
        is_unknown = ids == self.unknown
        fallback_chars = code_points[token_starts[is_unknown]]
        if fallback_chars.max(initial=0) >= 0x80:
            token_counts = np.ones(len(ids), np.int64)
            token_counts[is_unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], fallback_chars, "right"
            )
            ids = np.repeat(ids, token_counts)
            offsets = lengths_to_offsets(token_counts)[offsets]
        ids[ids == self.unknown] = self._byte_ids[
            np.frombuffer(from_code_points(fallback_chars).encode(), np.uint8)
        ]
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to a string."""
        flat_ids = token_ids.flatten().fill_null(self.unknown).to_numpy()
        surfaces = self._surfaces.take(
            np.where(
                (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
                flat_ids,
                self.unknown,
            )
        )
        grouped = pa.LargeListArray.from_arrays(
            lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy()),
            surfaces,
        )
        texts = pc.binary_join(grouped, pa.scalar(b"", pa.large_binary()))
        return [
            text.removeprefix(b" ").decode(errors="replace")
            for text in texts.to_pylist()
        ]


class _BpeMerger:
    """Applies BPE merges to a batch of words, highest score first, breaking ties by leftmost position.

    ``symbols`` holds the piece that starts at each position, and ``candidates`` the result of merging it with the next.
    A dropped merge is permanently removed from the queue, but its pieces may still merge with their other neighbours.
    """

    def __init__(
        self,
        model: SentencePieceModel,
        symbols: np.ndarray,
        candidates: np.ndarray,
        dropout: float,
    ):
        self._model = model
        self._symbols = symbols
        self._offers = candidates
        self._skip_below = round(dropout * (1 << 32))
        self._start_of_ending = np.arange(len(symbols))

    def run(self, starts: np.ndarray, lengths: np.ndarray, keys: np.ndarray) -> None:
        for prev_width, width in itertools.pairwise((1, *_WIDTHS)):
            words = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            if len(words):
                self._side_by_side(starts[words], lengths[words], keys[words])
        for word in np.flatnonzero(lengths > _WIDTHS[-1]):
            self._by_heap(int(starts[word]), int(lengths[word]), int(keys[word]))

    def _side_by_side(
        self, starts: np.ndarray, lengths: np.ndarray, keys: np.ndarray
    ) -> None:
        model = self._model
        symbols = self._symbols
        n_words = len(starts)
        queues = np.full((lengths.max(), n_words), _NO_MERGE, np.int32)
        for pos, row in enumerate(queues[:-1]):
            row[:] = (
                model.priorities.take(
                    self._offers.take(starts + np.minimum(lengths - 1, pos))
                )
                | pos
            )
        flat_queues = queues.reshape(-1)

        def enqueue_merges(
            words: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> None:
            self._offers[left] = pieces = model.merged(
                symbols.take(left), symbols.take(right)
            )
            pos = left - starts.take(words)
            flat_queues[pos * n_words + words] = model.priorities.take(pieces) | pos

        while len(words := np.flatnonzero((best := queues.min(axis=0)) < _NO_MERGE)):
            pos = (best.take(words) & (1 << _PLACE_BITS) - 1).astype(np.int64)
            flat_queues[pos * n_words + words] = _NO_MERGE
            offsets = starts.take(words) + pos
            pieces = self._offers.take(offsets).astype(np.int64)
            draws = (
                mix64(
                    keys.take(words) + (offsets << _PIECE_BITS | pieces).view(np.uint64)
                )
                >> 32
            )
            accepted = np.flatnonzero(draws >= self._skip_below)
            words, pos, offsets, pieces = (
                words.take(accepted),
                pos.take(accepted),
                offsets.take(accepted),
                pieces.take(accepted),
            )

            left_lengths = model.lengths.take(symbols.take(offsets))
            merged_lengths = model.lengths.take(pieces)
            symbols[offsets], symbols[offsets + left_lengths] = pieces, _ABSORBED
            flat_queues[(pos + left_lengths) * n_words + words] = _NO_MERGE
            ends = offsets + merged_lengths
            self._start_of_ending[ends - 1] = offsets
            with_next = np.flatnonzero(pos + merged_lengths < lengths.take(words))
            with_prev = np.flatnonzero(pos > 0)
            enqueue_merges(
                words.take(with_next), offsets.take(with_next), ends.take(with_next)
            )
            offsets = offsets.take(with_prev)
            enqueue_merges(
                words.take(with_prev), self._start_of_ending.take(offsets - 1), offsets
            )

    def _by_heap(self, start: int, size: int, key: int) -> None:
        """Merge one long word in ``O(size * log(size))`` time. Heap entries pack priority, position and piece id."""
        model = self._model
        symbols = self._symbols[start : start + size].tolist()
        start_by_end = list(range(size))
        candidates = [-1] * size
        heap = []

        def enqueue_merge(left: int, right: int) -> None:
            candidates[left] = piece = model.merged_one(symbols[left], symbols[right])
            if piece >= 0:
                heapq.heappush(
                    heap,
                    model.priorities.item(piece) * size + left << _PIECE_BITS | piece,
                )

        for pos in range(1, size):
            enqueue_merge(pos - 1, pos)
        while heap:
            sort_key, piece = divmod(heapq.heappop(heap), 1 << _PIECE_BITS)
            left = sort_key % size
            if (
                candidates[left] != piece
                or mix64_scalar(key + (start + left << _PIECE_BITS | piece)) >> 32
                < self._skip_below
            ):
                continue
            right = left + model.lengths.item(symbols[left])
            symbols[left], symbols[right], candidates[right] = piece, _ABSORBED, -1
            end = left + model.lengths.item(piece)
            start_by_end[end - 1] = left
            if end < size:
                enqueue_merge(left, end)
            if left:
                enqueue_merge(start_by_end[left - 1], left)
        self._symbols[start : start + size] = symbols


def _encode_batches(
    model: SentencePieceModel, dropout: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, _CHUNK_BYTES):
        texts = to_string_list(chunk["text"])
        ids = model.encode(texts, chunk["key"].to_numpy().view(np.uint64), dropout)
        lossless = [decoded == text for decoded, text in zip(model.decode(ids), texts)]
        counts = ids.value_lengths().cast(pa.int64())
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "token_ids": ids,
                "n_tokens": counts,
                "lossless": lossless,
            }
        )


def _decode_batches(
    model: SentencePieceModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in split_by_size(
            batch["token_ids"].value_lengths().fill_null(0).to_numpy(), _CHUNK_BYTES
        ):
            chunk = batch.slice(start, end - start)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "text": model.decode(chunk["token_ids"])}
            )
