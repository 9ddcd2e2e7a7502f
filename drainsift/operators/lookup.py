"""Skew-tolerant many-to-one joins that check table size before broadcasting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from drainsift.session import broadcast_bytes, get_skew_threshold, fits_one_task
from drainsift.workspace import checkpoint

_HOT_KEY_FACTOR = 4


class LookupTable:
    """A lookup table with few rows per key, prepared for joins with a much larger DataFrame.

    ``frequency_col`` estimates how many rows look up each key and must be constant per key. A table within the
    broadcast threshold is broadcast in full. Otherwise, the most frequent keys are broadcast up to the threshold, and
    only rows with other keys are shuffled. For heavily skewed keys such as apps, nearly all rows avoid the shuffle.
    Hot keys among the shuffled rows are salted, whether or not they appear in the lookup table.
    """

    def __init__(self, lookup_df: DataFrame, on: Sequence[str], frequency_col: str):
        self.rows = checkpoint(lookup_df)
        self._on = list(on)
        self._level = F.expr(f"floor(4 * log2(greatest({frequency_col}, 1)))")
        remaining_bytes = broadcast_bytes(lookup_df.sparkSession)
        self._highest_shuffled = None
        self._any_broadcast = False
        for level, size_bytes in sorted(
            self.rows.groupBy(self._level)
            .agg(_estimate_size_bytes(lookup_df))
            .collect(),
            reverse=True,
        ):
            remaining_bytes -= size_bytes
            if remaining_bytes < 0:
                self._highest_shuffled = level
                break
            self._any_broadcast = True

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table with an ``inner``, ``left`` or ``left_semi`` join.

        ``df`` is scanned three times if only part of the table is broadcast.
        """
        if self._highest_shuffled is None:
            return df.join(F.broadcast(self.rows), self._on, how)
        if not self._any_broadcast:
            return _salted_join(df, self.rows, self._on, how)
        broadcast_df = F.broadcast(
            self.rows.filter(self._level > self._highest_shuffled)
        )
        shuffle_df = self.rows.filter(self._level <= self._highest_shuffled)
        matched_df = df.join(broadcast_df, self._on, "inner" if how == "left" else how)
        return matched_df.union(
            _salted_join(
                df.join(broadcast_df, self._on, "left_anti"), shuffle_df, self._on, how
            )
        )


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Run a shuffle join, first counting the keys of ``df`` and salting hot keys to spread them across tasks.

    A key is hot if it has more than half the rows of an average task, so the number of hot keys scales with the task
    count rather than the data size.
    """
    spark, key_hash = df.sparkSession, F.xxhash64(*on)
    key_counts = checkpoint(df.groupBy(key_hash.alias("_key")).count())
    rows_per_salt = get_skew_threshold(
        spark, key_counts.agg(F.sum("count")).first()[0] or 0
    )
    hot_keys = (
        key_counts.selectExpr("_key", f"ceil(count / {rows_per_salt}) AS _salts")
        .filter(f"_salts > {_HOT_KEY_FACTOR}")
        .toArrow()
    )
    if not len(hot_keys):
        return df.join(lookup_df, on, how)

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = input_df.withColumn("_key", key_hash).join(
            F.broadcast(spark.createDataFrame(hot_keys)), "_key", "left"
        )
        return (
            with_salt_counts.fillna(1, ["_salts"])
            .withColumn("_salt", salt)
            .drop("_key", "_salts")
        )

    # Salt by row ID because rows may be duplicates. Checkpoint so that the salts stay stable across task retries.
    salted_df = checkpoint(
        add_salt(df, F.pmod(F.xxhash64(F.monotonically_increasing_id()), "_salts"))
    )
    return salted_df.join(
        add_salt(lookup_df, F.expr("explode(sequence(0, _salts - 1))")),
        [*on, "_salt"],
        how,
    ).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    frequency_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a single-use :class:`LookupTable`."""
    return LookupTable(lookup_df, on, frequency_col).join(df, how)


def prefilter_by_keys(keys_df: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """Semi-join each of ``tables`` to ``keys_df`` if the distinct keys are small enough to broadcast.

    This is only an optimization: a small batch avoids shuffling the rows of all other devices. A large batch touches
    most devices anyway, so the tables are returned unfiltered.
    """
    if not all(map(fits_one_task, tables)):
        keys_df = checkpoint(keys_df.distinct())
        if is_broadcastable(keys_df):
            return [
                table.join(F.broadcast(keys_df), keys_df.columns, "left_semi").select(
                    *table.columns
                )
                for table in tables
            ]
    return list(tables)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if it passes :func:`is_broadcastable`."""
    return F.broadcast(df) if is_broadcastable(df) else df


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` fits the broadcast threshold. This scans ``df``, so it should be cheap to recompute."""
    return (df.agg(_estimate_size_bytes(df)).first()[0] or 0) <= broadcast_bytes(
        df.sparkSession
    )


def _estimate_size_bytes(df: DataFrame) -> Column:
    """Build an aggregate that estimates in-memory size: 8 bytes per row, field and element, plus string lengths."""
    size_exprs = [f"{8 * len(df.schema) + 8}L"]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, ArrayType, MapType, StructType)):
            size_exprs.append(f"coalesce(octet_length(string({field.name})), 0)")
        if isinstance(field.dataType, (ArrayType, MapType)):
            size_exprs.append(f"8 * greatest(size({field.name}), 0)")
    return F.expr(f"sum({' + '.join(size_exprs)})")
