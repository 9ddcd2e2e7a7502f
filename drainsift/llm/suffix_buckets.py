"""Range-partition text suffixes into buckets using sampled splitters, and serialize them for the shuffle.

Suffixes are ordered by anchor, then prefix, then document. Each splitter is an actual suffix and the inclusive upper
bound of its bucket, so even a substring shared by most documents does not skew the bucket sizes.
"""

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from drainsift.llm.arrays import (
    sliding_uint64_view,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from drainsift.llm.suffix_sort import (
    ANCHOR_BYTES,
    RUN_DTYPE,
    find_anchor_positions,
    gather_slices,
)

_SLICE_BYTES = 1 << 16
_PACKED_RUNS = 1 << 18
_SIGN_BIT = 1 << 63


def build_sort_keys(
    prefixes: np.ndarray, anchors: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Build a byte-string sort key for each suffix from its row of prefix bytes, anchor offset and document id."""
    anchor_bytes = np.take_along_axis(
        prefixes, anchors[:, None] + np.arange(ANCHOR_BYTES), axis=1
    )
    doc_id_bytes = (
        (doc_ids.astype(np.uint64) ^ _SIGN_BIT)
        .astype(">u8")
        .view(np.uint8)
        .reshape(-1, 8)
    )
    return _as_byte_strings(np.hstack([anchor_bytes, prefixes, doc_id_bytes]))


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


class SortPass(NamedTuple):
    """A contiguous range of buckets sorted in one pass. Bucket ``b`` covers ``(splitters[b - 1], splitters[b]]``.

    ``splitters`` holds the bytes of one sort key per row, and ``buckets`` is the range of buckets in this pass.
    """

    splitters: np.ndarray
    buckets: range
    length: int

    def deal(self, chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Partition this pass's suffixes, yielding rows of ``bucket`` and serialized payload (``parcel``)."""
        buffer, num_runs = [], 0
        for chunk in chunks:
            texts = chunk["text"].fill_null(b"").to_pylist()
            data = np.frombuffer(b"".join([*texts, bytes(2 * self.length)]), np.uint8)
            offsets = lengths_to_offsets([len(text) for text in texts])
            doc_keys = np.zeros(len(texts), RUN_DTYPE)
            doc_keys["document"], doc_keys["version"] = (
                chunk["document"].to_numpy(),
                chunk["version"].to_numpy(),
            )
            for start in range(0, offsets[-1] - self.length + 1, _SLICE_BYTES):
                buffer.append(self._route(data, offsets, doc_keys, start))
                num_runs += len(buffer[-1][0])
                if num_runs >= _PACKED_RUNS:
                    yield self._pack(*map(np.concatenate, zip(*buffer)))
                    buffer, num_runs = [], 0
        if num_runs:
            yield self._pack(*map(np.concatenate, zip(*buffer)))

    def unpack(
        self, bucket: int, payloads: Iterable[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deserialize a bucket's runs and text, appending the previous bucket's last suffix with a start of -1.

        Only that suffix needs comparing across the boundary, since any match in this bucket has a larger document id.
        """
        runs = []
        texts = []
        decompressor = zstandard.ZstdDecompressor()
        for payload in payloads:
            num_runs = int.from_bytes(payload[:4])
            content = np.frombuffer(decompressor.decompress(payload[4:]), np.uint8)
            runs.append(
                content[: num_runs * RUN_DTYPE.itemsize]
                .reshape(RUN_DTYPE.itemsize, num_runs)
                .T.copy()
                .view(RUN_DTYPE)
                .ravel()
            )
            texts.append(content[num_runs * RUN_DTYPE.itemsize :])
        if bucket:
            key = self.splitters[bucket - 1]
            texts.append(key[ANCHOR_BYTES:-8].copy())
            doc_id = int.from_bytes(key[-8:].tobytes()) - _SIGN_BIT
            runs.append(
                np.array(
                    [
                        (
                            doc_id,
                            0,
                            -1,
                            1,
                            find_anchor_positions(texts[-1], self.length)[0],
                        )
                    ],
                    RUN_DTYPE,
                )
            )
        return np.concatenate(runs), np.concatenate(texts)

    def _runs(
        self, data: np.ndarray, offsets: np.ndarray, start: int
    ) -> tuple[np.ndarray, ...]:
        """Return the start, suffix count and anchor position of each run in one slice of the concatenated texts."""
        anchors = find_anchor_positions(
            data[start : min(start + _SLICE_BYTES + self.length - 1, offsets[-1])],
            self.length,
        )
        slice_offsets = offsets[
            np.searchsorted(offsets, start) : np.searchsorted(
                offsets, start + len(anchors) + self.length
            )
        ]
        doc_bounds = np.clip(
            np.append(slice_offsets, slice_offsets - self.length + 1) - start,
            0,
            len(anchors),
        )
        is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        is_boundary[doc_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        return (
            start + bounds[:-1],
            np.diff(bounds),
            start + anchors[bounds[:-1]].astype(np.int64),
        )

    def _route(
        self, data: np.ndarray, offsets: np.ndarray, doc_keys: np.ndarray, start: int
    ) -> tuple[np.ndarray, ...]:
        """Return the bucket, record and padded text of this pass's runs, splitting any that share a splitter's anchor."""
        run_starts, counts, anchors = self._runs(data, offsets, start)
        splitter_prefixes = self.splitters[:, :8].copy().view(">u8").ravel()
        anchor_prefixes = sliding_uint64_view(data).view(">u8")[anchors]
        low = splitter_prefixes[0] if self.buckets.start else 0
        high = (
            splitter_prefixes[-1]
            if self.buckets.stop <= len(splitter_prefixes)
            else (1 << 64) - 1
        )
        doc_idx = np.searchsorted(offsets, run_starts, "right") - 1
        selected = np.flatnonzero(
            (anchor_prefixes >= low)
            & (anchor_prefixes <= high)
            & (run_starts + self.length <= offsets[doc_idx + 1])
        )
        run_starts = run_starts[selected]
        counts = counts[selected]
        anchors = anchors[selected]
        doc_idx = doc_idx[selected]

        splitter_anchors = _as_byte_strings(self.splitters[:, :ANCHOR_BYTES])
        run_anchors = _as_byte_strings(gather_slices(data, anchors, ANCHOR_BYTES))
        buckets = np.searchsorted(splitter_anchors, run_anchors)
        if (
            len(splitter_anchors)
            and (
                needs_split := splitter_anchors.take(buckets, mode="clip")
                == run_anchors
            ).any()
        ):
            part_counts = np.where(needs_split, counts, 1)
            run_idx = segment_ids(part_counts)
            run_starts = concat_ranges(run_starts, part_counts)
            counts = np.where(needs_split, 1, counts)[run_idx]
            needs_split = needs_split[run_idx]
            anchors = anchors[run_idx]
            doc_idx = doc_idx[run_idx]
            buckets = buckets[run_idx]
            prefixes = gather_slices(data, run_starts[needs_split], self.length)
            sort_keys = build_sort_keys(
                prefixes,
                (anchors - run_starts)[needs_split],
                doc_keys["document"][doc_idx[needs_split]],
            )
            buckets[needs_split] = np.searchsorted(
                _as_byte_strings(self.splitters), sort_keys
            )

        selected = np.flatnonzero(
            (buckets >= self.buckets.start) & (buckets < self.buckets.stop)
        )
        run_starts = run_starts[selected]
        doc_idx = doc_idx[selected]
        runs = doc_keys.take(doc_idx)
        runs["start"], runs["suffixes"], runs["anchor"] = (
            run_starts - offsets[doc_idx],
            counts[selected],
            anchors[selected] - run_starts,
        )
        return (
            buckets[selected],
            runs,
            gather_slices(data, run_starts, 2 * self.length - ANCHOR_BYTES),
        )

    def _pack(
        self, buckets: np.ndarray, runs: np.ndarray, texts: np.ndarray
    ) -> pa.RecordBatch:
        order = np.argsort(buckets, kind="stable")
        compressor = zstandard.ZstdCompressor(level=1)
        payloads = []
        bounds = run_offsets(buckets[order])
        length_masks = np.tri(texts.shape[1] + 1, texts.shape[1], -1, bool)
        for start, end in itertools.pairwise(bounds.tolist()):
            bucket_runs = runs.take(order[start:end])
            text = texts.take(order[start:end], axis=0)[
                length_masks.take(bucket_runs["suffixes"] + self.length - 1, axis=0)
            ]
            fields = (
                bucket_runs.view(np.uint8)
                .reshape(len(bucket_runs), RUN_DTYPE.itemsize)
                .T
            )
            payloads.append(
                len(bucket_runs).to_bytes(4)
                + compressor.compress(fields.tobytes() + text.tobytes())
            )
        return pa.record_batch(
            {"bucket": buckets[order[bounds[:-1]]].astype(np.int32), "parcel": payloads}
        )
