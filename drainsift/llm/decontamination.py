"""Detect benchmark contamination: documents that contain benchmark passages, verbatim or lightly edited."""

import dataclasses
import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainsift.llm.arrays import segment_ids, run_offsets
from drainsift.llm.frames import (
    DOCUMENT_KEY,
    join_as_struct,
    document_key,
    materialize,
    temp_column_name,
)
from drainsift.llm.qgram_index import PassageIndex
from drainsift.llm.texts import to_string_list, apply_text_udf, sanitise_utf8

_LEAKS_SCHEMA = "array<struct<item_id: long, passage: long, edits: long, end: long>>"
_CHUNK_BYTES = 1 << 20


@dataclasses.dataclass(frozen=True)
class ContaminationConfig:
    """Settings for leak detection. Texts are compared by their lowercased words, ignoring layout and punctuation.

    A passage is any ``passage_chars`` consecutive characters of a benchmark item; the default fits into 13 short words.
    A passage has leaked if it occurs with at most ``edit_rate`` edits per character. A shorter item is one passage, and
    items below ``min_chars`` characters are ignored because they match too often. ``index_bytes`` limits how much
    benchmark text is sent to the tasks at a time.
    """

    edit_rate: float = 0.1
    passage_chars: int = 50
    min_chars: int = 24
    index_bytes: int = 1 << 20

    def __post_init__(self):
        if not 0 <= self.edit_rate <= 0.25:
            raise ValueError("q-grams can only filter for edit rates from 0 to 0.25")


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    output_col: str = "leaks",
) -> DataFrame:
    """Add an array column ``output_col`` of the ``benchmark`` (``item_id``, ``text``) passages found in each document.

    Leaked passages that overlap within an item are deduplicated to the first one with the fewest ``edits``. Each entry
    has the ``item_id``, the offset of the ``passage`` in the normalised item, and the exclusive ``end`` character offset
    of the match in the document. No match within the edit budget is missed. A benchmark that fits in one index needs
    one scan and no shuffle; a larger one is sharded and needs one scan per shard.

    Null and empty texts never match on either side, and long texts are not truncated. Duplicate items count once,
    duplicate documents get identical arrays, and null ids pass through. An empty benchmark gives empty arrays, and an
    empty corpus gives no rows. An existing ``output_col`` is replaced, and all other columns are preserved.
    """
    items_df = benchmark.select(F.col("item_id").cast("long"), sanitise_utf8())
    n_shards = max(
        math.ceil(
            (items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
            / config.index_bytes
        ),
        1,
    )

    def build_leaks_column(shard: int) -> Column:
        shard_items = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        )
        shard_items = (
            shard_items.filter("text <> ''").distinct().toArrow().combine_chunks()
        )
        index = PassageIndex(
            to_string_list(shard_items["text"]),
            config.edit_rate,
            config.passage_chars,
            config.min_chars,
        )
        search = functools.partial(
            _find_leaks,
            index,
            shard_items["item_id"].combine_chunks(),
            config.passage_chars,
        )
        return apply_text_udf(search, _LEAKS_SCHEMA, _CHUNK_BYTES)

    if n_shards == 1:
        return docs.withColumn(output_col, F.sort_array(build_leaks_column(0)))
    shard_dfs = [
        materialize(
            docs.select(*document_key(), F.explode(build_leaks_column(shard))), "leaks"
        )
        for shard in range(n_shards)
    ]
    leaks_df = (
        functools.reduce(DataFrame.union, shard_dfs)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set("col").alias("leaks"))
    )
    struct_col = temp_column_name()
    leaks = F.coalesce(
        F.sort_array(F.col(struct_col)["leaks"]), F.array().cast(_LEAKS_SCHEMA)
    )
    return (
        join_as_struct(docs, leaks_df, struct_col)
        .withColumn(output_col, leaks)
        .drop(struct_col)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the documents in which :func:`flag_contamination` finds a leak, preserving all columns."""
    leaks_col = temp_column_name()
    return (
        flag_contamination(docs, benchmark, config, leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _find_leaks(
    index: PassageIndex, item_ids: pa.Array, passage_chars: int, texts: list[str]
) -> pa.Array:
    matches = index.search(texts)
    text_idx, passage_idx, edits, _ = matches.T
    group_offsets = run_offsets(
        text_idx,
        index.item[passage_idx],
        np.cumsum(np.diff(passage_idx, prepend=0) >= passage_chars),
    )
    text_idx, passage_idx, edits, end = matches[
        np.lexsort((edits, segment_ids(np.diff(group_offsets))))[group_offsets[:-1]]
    ].T
    columns = [
        item_ids.take(index.item[passage_idx]),
        index.part[passage_idx],
        edits,
        end,
    ]
    entries = pa.StructArray.from_arrays(
        columns, ["item_id", "passage", "edits", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)), entries
    )
