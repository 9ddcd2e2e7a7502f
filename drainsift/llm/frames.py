"""DataFrame utilities shared by the corpus operators."""

import contextlib
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drainsift.llm.texts import sanitise_utf8
from drainsift.operators.lookup import prefilter_by_keys
from drainsift.session import get_parallelism
from drainsift.sources.files import Files
from drainsift.workspace import scratch_path

DOCUMENT_KEY = ["document", "version"]

_MAX_DOC_ID = (1 << 63) - 1
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROWS_PER_SALT = 64
_SALTS_PER_TASK = 4
_HOT_KEYS_PER_TASK = 8

_temp_tables: ContextVar[list[str]] = ContextVar("passing_tables")


def materialize(
    df: DataFrame, purpose: str, divided_by: str | None = None
) -> DataFrame:
    """Compute ``df`` once by writing it to shared scratch storage as Parquet and reading it back.

    The table survives executor loss. Unlike a checkpoint, it is compressed and supports column pruning.
    It is partitioned by ``divided_by``, if given, so filters on that column also get partition pruning.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    with _eager_shuffle_cleanup(spark):
        df.write.parquet(path, partitionBy=divided_by, compression="zstd")
    _temp_tables.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``compute``, then delete the intermediate tables it created."""
    token = _temp_tables.set(paths := [])
    try:
        df = compute()
    finally:
        _temp_tables.reset(token)
    result_df = materialize(df, purpose)
    for path in paths:
        Files(df.sparkSession, path).discard(path)
    return result_df


@contextlib.contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files when it finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def document_key() -> list[Column]:
    """Return the document join and sort key: ``doc_id`` (nulls last), then a hash to distinguish texts sharing an id."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    return [doc_id.alias("document"), F.hash(F.xxhash64("text")).alias("version")]


def join_texts(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` from ``docs`` onto ``df`` by document key. Duplicate documents produce duplicate rows."""
    [texts_df] = prefilter_by_keys(
        df.select(*DOCUMENT_KEY), docs.select(*document_key(), "text")
    )
    return texts_df.join(df.hint("shuffle_hash"), DOCUMENT_KEY).withColumn(
        "text", sanitise_utf8()
    )


def join_as_struct(docs: DataFrame, lookup_df: DataFrame, output_col: str) -> DataFrame:
    """Left join ``lookup_df`` (one row per document key) as the struct column ``output_col``, without sorting the texts."""
    join_keys = [temp_column_name() for _ in DOCUMENT_KEY]
    struct_df = lookup_df.select(
        *DOCUMENT_KEY, F.struct(*lookup_df.drop(*DOCUMENT_KEY).columns)
    ).toDF(*join_keys, output_col)
    return (
        docs.withColumns(dict(zip(join_keys, document_key())))
        .join(struct_df.hint("shuffle_hash"), join_keys, "left")
        .drop(*join_keys)
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    count_col: str,
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an ``inner`` or ``left`` join to a materialized table with one row per key, salting hot keys to avoid skew.

    ``count_col`` in ``lookup_df`` holds the number of ``df`` rows with each key. Rows of the hottest keys are salted
    with a hash of ``salt_by``. Only the list of hot keys is broadcast; it is capped at a fixed number of keys per task,
    so any other key accounts for only a small fraction of one task's rows.
    """
    on = list(on)
    parallelism = get_parallelism(df.sparkSession)
    hot_key_salts = F.least(
        F.ceil(F.col(count_col) / _ROWS_PER_SALT), F.lit(_SALTS_PER_TASK * parallelism)
    )
    hot_keys_df = (
        lookup_df.filter(F.col(count_col) > _ROWS_PER_SALT)
        .orderBy(F.desc(count_col), *on)
        .limit(_HOT_KEYS_PER_TASK * parallelism)
    )
    salt_counts_df = F.broadcast(hot_keys_df.select(*on, hot_key_salts.alias("salts")))
    n_salts = F.coalesce("salts", F.lit(1))
    salted_df = df.join(salt_counts_df, on, "left").withColumn(
        "salt", F.pmod(F.xxhash64(*salt_by), n_salts)
    )
    replicated_df = lookup_df.join(salt_counts_df, on, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("salts")
        .join(replicated_df.drop("salts"), [*on, "salt"], how)
        .drop("salt")
    )
