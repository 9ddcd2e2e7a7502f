"""A Parquet table with atomic, idempotent commits keyed by batch ID.

Overwriting Parquet partitions in place loses data if a job fails midway, and replaying an append creates duplicates.
Every write therefore goes to new folders, and a commit log entry, written last, records what was added and removed::

    data/<partition column>=<value>/write_id=<unique>/part-*.parquet
    _log/<version>-<batch_id>.json

Some entries include a snapshot of all live folders. Snapshots get less frequent as the folder count grows, keeping the
log size linear in the number of batches. Only one writer at a time is supported; a writer that detects a concurrent
commit fails.
"""

import functools
import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from drainsift.sources.files import Files
from drainsift.workspace import checkpoint

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WRITERS_PER_PARTITION = 8
_LISTED_FOLDERS_PER_ENTRY = 16


class BatchTable:
    """The table at ``path``. A new table is partitioned by ``partition_by``, an optional date or integer column.

    For batches skewed towards one partition, ``spread_by`` names a column whose hash salts the rows across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        spread_by: str | None = None,
    ):
        self._spark = spark
        self.path = path
        self._files = Files(spark, path)
        self._spread_by = spread_by
        log_files = self._files.find(f"{path}/_log", "*.json")
        self.batches = [
            log_file.removesuffix(".json").split("-", 1)[1] for log_file in log_files
        ]
        self._state = {"partition_by": partition_by, "schema": None, "folders": {}}
        deltas = []
        while log_files and "folders" not in (
            entry := self._entry(len(log_files) - 1 - len(deltas))
        ):
            deltas.append(entry)
        if log_files:
            self._state = functools.reduce(self._changed, reversed(deltas), entry)
        self._entries_since_listing = len(deltas)
        self._written_here: set[str] = set()

    @property
    def partitions(self) -> set[str]:
        """The values of the partition column, as strings."""
        return set(self._state["folders"])

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table as of its latest batch, optionally limited to ``partitions``."""
        if not self.batches:
            raise FileNotFoundError(f"no batch has been stored at {self.path}")
        return self._scan(
            self._folders(self.partitions if partitions is None else partitions)
        )

    def read_batch(self, batch_id: str) -> DataFrame:
        """Read the rows added by one batch. Only valid for append-only tables."""
        return self._scan(self._entry(self.batches.index(batch_id))["written"])

    def partitions_of_batch(self, batch_id: str) -> set[str]:
        """Return the partitions that one batch wrote to."""
        return {
            self._partition_of(folder)
            for folder in self._entry(self.batches.index(batch_id))["written"]
        }

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values in ``df``. The result is bounded by the number of dates or buckets."""
        if not self._state["partition_by"]:
            return {""}
        partition_value = F.coalesce(
            F.col(self._state["partition_by"]).cast("string"), F.lit(_NULL_PARTITION)
        )
        return {row[0] for row in df.select(partition_value).distinct().collect()}

    def append(
        self,
        batch_id: str,
        df: DataFrame,
        dropping: Iterable[str] = (),
        arranged: bool = False,
    ) -> None:
        """Append ``df`` and drop the existing data in the ``dropping`` partitions in the same commit.

        Set ``arranged`` to skip the shuffle when ``df`` is already clustered so that each task writes few partitions.
        """
        if batch_id not in self.batches:
            self._commit(batch_id, df, set(dropping), arranged)

    def append_unseen(self, batch_id: str, df: DataFrame, key: str) -> None:
        """Deduplicate ``df`` and append the rows whose ``key`` is new. Rows that share a key must be identical."""
        if batch_id in self.batches:
            return
        new_df = df.distinct()
        if self.batches:
            new_df = new_df.join(
                self.read(self.partitions_of(df)).select(key), key, "left_anti"
            )
        self._commit(batch_id, new_df.select(*df.columns), set())

    def replace(self, batch_id: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``. This is idempotent, so it runs even if the batch was already committed."""
        self._commit(batch_id, df, self.partitions)

    def merge(
        self,
        batch_id: str,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        arranged: bool = False,
    ) -> None:
        """Rewrite the partitions affected by ``df``, applying ``merge_fn`` to the union of existing and new rows.

        ``arranged`` has the same meaning as in :meth:`append`, but applies to the output of ``merge_fn``.
        """
        if batch_id in self.batches:
            return
        affected_partitions = set()
        if self.partitions:
            df = checkpoint(df)
            affected_partitions = self.partitions_of(df)
            df = df.unionByName(self.read(affected_partitions))
        self._commit(batch_id, merge_fn(df), affected_partitions, arranged)

    def accumulate(
        self,
        batch_id: str,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        fan_in: int,
    ) -> None:
        """Append mergeable rows with tiered compaction. Readers apply ``merge_fn`` to all rows for the final result.

        Each partition is a tier, and batches are appended to tier 0. When a tier would reach ``fan_in`` writes, they
        are merged into one write in the next tier, which keeps both write and read amplification logarithmic.
        """
        if fan_in < 2:
            raise ValueError("at least two writes must be combined at a time")
        full_tiers = []
        while len(self._folders([str(len(full_tiers))])) >= fan_in - 1:
            full_tiers.append(str(len(full_tiers)))
        tier_col = self._state["partition_by"]
        df = df.unionByName(self.read(full_tiers).drop(tier_col)) if full_tiers else df
        self.append(
            batch_id,
            merge_fn(df).withColumn(tier_col, F.lit(len(full_tiers))),
            dropping=full_tiers,
        )

    def compact(self, partitions: Iterable[str]) -> None:
        """Compact partitions fragmented by many small batches, without changing their rows."""
        partitions = set(partitions)
        self._commit(
            f"compaction-{len(self.batches)}", self.read(partitions), partitions
        )

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted folders from earlier runs. They are unreferenced and safe to clean up."""
        unreferenced = set(self._find_written("*")) - self._folders(self.partitions)
        return [f"{self.path}/data/{folder}" for folder in sorted(unreferenced)]

    def _entry(self, version: int) -> dict:
        return json.loads(
            self._files.read_text(
                f"{self.path}/_log/{version:010d}-{self.batches[version]}.json"
            )
        )

    def _changed(self, state: dict, entry: dict) -> dict:
        dropped_partitions = set(entry["dropped"])
        folders = {
            value: list(paths)
            for value, paths in state["folders"].items()
            if value not in dropped_partitions
        }
        for folder in entry["written"]:
            folders.setdefault(self._partition_of(folder), []).append(folder)
        return {
            "partition_by": state["partition_by"],
            "schema": entry["schema"],
            "folders": folders,
        }

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(self._state["schema"]).toNullable()
        paths = [f"{self.path}/data/{folder}" for folder in sorted(folders)]
        reader = self._spark.read.schema(
            StructType([*schema.fields, StructField("write_id", StringType())])
        )
        if paths:
            reader = reader.option("basePath", f"{self.path}/data")
        return reader.parquet(*paths).selectExpr(*schema.names)

    @staticmethod
    def _partition_of(folder: str) -> str:
        return folder.rpartition("/")[0].partition("=")[2]

    def _folders(self, partitions: Iterable[str]) -> set[str]:
        return {
            folder
            for partition in partitions
            for folder in self._state["folders"].get(partition, ())
        }

    def _find_written(self, write_id: str) -> list[str]:
        partition_glob = "*=*/" if self._state["partition_by"] else ""
        return self._files.find(
            f"{self.path}/data", f"{partition_glob}write_id={write_id}"
        )

    def balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` to produce well-sized output files and split skewed partitions."""
        partition_col = self._state["partition_by"]
        if not partition_col:
            return df
        salt = F.expr(
            f"pmod(xxhash64({self._spread_by or partition_col}), {_WRITERS_PER_PARTITION})"
        )
        return (
            df.withColumn("_writer", salt)
            .hint("rebalance", partition_col, "_writer")
            .drop("_writer")
        )

    def _commit(
        self,
        batch_id: str,
        df: DataFrame,
        dropped_partitions: set[str],
        arranged: bool = False,
    ) -> None:
        partition_cols = [column for column in [self._state["partition_by"]] if column]
        write_id = f"w{uuid.uuid4().hex}"
        output_df = df if arranged else self.balanced(df)
        writer = output_df.withColumn("write_id", F.lit(write_id)).write.partitionBy(
            *partition_cols, "write_id"
        )
        writer.mode("append").parquet(f"{self.path}/data")

        written_folders = self._find_written(write_id)
        entry = {
            "schema": df.schema.jsonValue(),
            "written": written_folders,
            "dropped": sorted(dropped_partitions),
        }
        new_state = self._changed(self._state, entry)
        self._entries_since_listing += 1
        live_folder_count = sum(map(len, new_state["folders"].values()))
        if (
            not self.batches
            or self._entries_since_listing * _LISTED_FOLDERS_PER_ENTRY
            >= live_folder_count
        ):
            entry, self._entries_since_listing = entry | new_state, 0
        version = f"{len(self.batches):010d}"
        if self._files.find(f"{self.path}/_log", f"{version}-*.json"):
            raise RuntimeError(f"another job has changed the table at {self.path}")
        self._files.write_text(
            f"{self.path}/_log/{version}-{batch_id}.json", json.dumps(entry)
        )

        # Protect active readers: delete folders this instance wrote only after two consecutive versions omit them.
        previous_folders, self._state = self._folders(self.partitions), new_state
        self.batches.append(batch_id)
        for folder in self._written_here - previous_folders:
            self._files.discard(f"{self.path}/data/{folder}")
        self._written_here = (self._written_here & previous_folders) | set(
            written_folders
        )
