"""Incrementally maintain a rates table from late and out-of-order samples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drainsift.functions.times import week_start
from drainsift.operators.lookup import is_broadcastable, prefilter_by_keys
from drainsift.operators.pairing import rates_of_pairs, registered_pairs
from drainsift.operators.records import filter_android_samples
from drainsift.session import (
    MAX_OPEN_FILES,
    enable_concurrent_writers,
    fits_one_task,
    get_rows_per_task,
)
from drainsift.sources.app_store import hash_bucket
from drainsift.sources.batch_table import BatchTable
from drainsift.sources.documents import read_json, write_json
from drainsift.sources.files import Files
from drainsift.sources.records import read_registrations, read_samples, set_aside

DEFAULT_DEVICE_BUCKETS = 8


class IncrementalRates:
    """Maintain the ``rates`` table under ``path`` so that after each batch it covers all samples received so far.

    A new sample only affects the pairs it belongs to, so only its previous and next samples are needed. Each is either
    in the same week or is the device's first or last sample of another week, stored in the small ``week_ends`` table.
    All tables are partitioned by ``cell``, which combines the week and the device bucket. A batch reads the samples in
    its own partitions and the week boundaries in its own buckets, and rewrites only partitions with stale rates.
    Existing samples in a partition are re-paired only for devices with new samples in that partition, and unchanged
    rates are not shuffled.

    The first run fixes the number of ``buckets``; choose it so that each partition is about one file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        registrations: DataFrame,
        buckets: int = DEFAULT_DEVICE_BUCKETS,
    ):
        self.rates = BatchTable(spark, f"{path}/rates", "cell")
        self._samples = BatchTable(spark, f"{path}/samples", "cell")
        self._week_ends = BatchTable(spark, f"{path}/week_ends", "cell")
        self._registrations = registrations
        if not Files(spark, path).exists(layout_path := f"{path}/buckets.json"):
            write_json(spark, layout_path, buckets)
        self._buckets = read_json(spark, layout_path)

    def apply(self, batch: str, raw_samples: DataFrame) -> None:
        """Insert, update and delete rates for a batch of samples. Reapplying a batch is a no-op."""
        self._catch_up()
        columns = {
            "batch": F.lit(batch),
            "cell": self._cell(F.col("uuid"), F.col("sample_time")),
        }
        if batch not in self._samples.batches:
            samples = _repartition_for_write(
                self._samples, filter_android_samples(raw_samples).withColumns(columns)
            )
            enable_concurrent_writers(samples.sparkSession)
            self._samples.append(batch, samples, arranged=True)
        self._catch_up()

    def _cell(self, uuid: Column, time: Column) -> Column:
        return F.unix_date(week_start(time)).cast("long") * self._buckets + hash_bucket(
            uuid, self._buckets
        )

    def _catch_up(self) -> None:
        """Sync the rates with the stored samples, which are at most one batch ahead, even after an interrupted run."""
        for batch in set(self._samples.batches) - set(self.rates.batches):
            new_samples, batch_partitions = self._samples.read_batch(
                batch
            ), self._samples.partitions_of_batch(batch)
            pair_candidates = new_samples
            boundary_candidates = new_samples
            if self._week_ends.batches:
                buckets = {int(cell) % self._buckets for cell in batch_partitions}
                bucket_partitions = {
                    cell
                    for cell in self._week_ends.partitions
                    if int(cell) % self._buckets in buckets
                }
                pair_candidates = pair_candidates.unionByName(
                    self._week_ends.read(bucket_partitions)
                )
                if existing_partitions := batch_partitions & bucket_partitions:
                    existing_samples = self._samples.read(existing_partitions).filter(
                        F.col("batch") != batch
                    )
                    pair_candidates = pair_candidates.unionByName(
                        *prefilter_by_keys(
                            _filter_by_cells(new_samples, existing_partitions).select(
                                "uuid", "cell"
                            ),
                            existing_samples,
                        )
                    )
                    boundary_candidates = new_samples.unionByName(
                        self._week_ends.read(existing_partitions)
                    )
            self._week_ends.append(
                batch, _week_ends(boundary_candidates), dropping=batch_partitions
            )
            pair_candidates, registrations = prefilter_by_keys(
                new_samples.select("uuid"), pair_candidates, self._registrations
            )
            cell = self._cell(F.col("s2.uuid"), F.col("s2.sample_time"))
            with set_aside(
                _find_changed_pairs(batch, pair_candidates, registrations).withColumn(
                    "cell", cell
                ),
                "pairs",
            ) as pairs:
                self._upsert(batch, pairs)

    def _upsert(self, batch: str, pairs: DataFrame) -> None:
        """Delete the rates that share an end sample with a changed pair, and insert the rates of those pairs."""
        rates = rates_of_pairs(pairs)
        stale_partitions = set()
        repartitioned = False
        if (
            overlapping_partitions := self.rates.partitions
            and self.rates.partitions & self.rates.partitions_of(pairs)
        ):
            changed_ids = _filter_by_cells(pairs, overlapping_partitions).select(
                F.col("pair_id").alias("rate_id")
            )
            existing_rates = self.rates.read(overlapping_partitions)
            # Small partitions are worth shuffling, as that compacts each into a single file.
            if repartitioned := not fits_one_task(existing_rates) and is_broadcastable(
                changed_ids
            ):
                rates = _repartition_for_write(self.rates, rates)
                changed_ids = F.broadcast(changed_ids)
            stale_partitions = self.rates.partitions_of(
                existing_rates.join(changed_ids, "rate_id", "left_semi")
            )
            rates = rates.unionByName(
                self.rates.read(stale_partitions).join(
                    changed_ids, "rate_id", "left_anti"
                )
            )
        enable_concurrent_writers(pairs.sparkSession)
        self.rates.append(
            batch, rates, dropping=stale_partitions, arranged=repartitioned
        )


def incremental_rates(
    spark: SparkSession,
    samples: str,
    registrations: str,
    output: str,
    buckets: int = DEFAULT_DEVICE_BUCKETS,
) -> DataFrame:
    """Update the "rates" table with one batch of samples per arrival week, skipping weeks already processed.

    A batch ID combines the week and its row count, so a week that has grown since the last run is reprocessed. The
    samples are scanned twice regardless of the number of weeks: once to count them, and once to stage the pending
    samples partitioned by week.
    """
    raw_samples = read_samples(spark, samples).withColumn(
        "week", week_start(F.col("received_at"))
    )
    table = IncrementalRates(
        spark, output, read_registrations(spark, registrations), buckets
    )
    batch_ids = {
        week: f"{week}-with-{row_count}"
        for week, row_count in sorted(raw_samples.groupBy("week").count().collect())
    }
    if pending_weeks := [
        week for week, batch in batch_ids.items() if batch not in table.rates.batches
    ]:
        with set_aside(
            filter_android_samples(raw_samples).filter(
                F.col("week").isin(pending_weeks)
            ),
            "arrivals",
            ["week"],
        ) as staged_samples:
            for week in pending_weeks:
                table.apply(
                    batch_ids[week],
                    staged_samples.filter(F.col("week") == week).drop("week"),
                )
    if not table.rates.batches:
        table.apply("empty", raw_samples.drop("week"))
    return table.rates.read()


def _repartition_for_write(table: BatchTable, df: DataFrame) -> DataFrame:
    """Rebalance small partitions. A few large ones skip the shuffle, as each task writes them well-sized files."""
    if fits_one_task(df):
        return table.balanced(df)
    row_counts = (
        df.groupBy("cell")
        .count()
        .dropna()
        .filter(F.col("count") * MAX_OPEN_FILES > get_rows_per_task(df.sparkSession))
    )
    large_partitions = [
        row.cell
        for row in row_counts.orderBy(F.desc("count"))
        .limit(MAX_OPEN_FILES - 1)
        .collect()
    ]
    is_large = F.col("cell").isNotNull() & F.col("cell").isin(large_partitions)
    return (
        df.filter(is_large).unionByName(table.balanced(df.filter(~is_large)))
        if large_partitions
        else table.balanced(df)
    )


def _filter_by_cells(df: DataFrame, cells: set[str]) -> DataFrame:
    return df.filter(F.col("cell").isin(sorted(map(int, cells))))


def _find_changed_pairs(
    batch: str, samples: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Return the pairs containing a sample from the batch. Other pairs may span rows missing from ``samples``."""
    first, second = F.col("s1"), F.col("s2")
    metadata_fields = ["received_at", "batch", "cell"]
    return (
        registered_pairs(samples, registrations)
        .filter((first["batch"] == batch) | (second["batch"] == batch))
        .withColumns(
            {
                "s1": first.dropFields(*metadata_fields),
                "s2": second.dropFields(*metadata_fields),
                "batch_week": week_start(
                    F.greatest(first["received_at"], second["received_at"])
                ),
            }
        )
    )


def _week_ends(samples: DataFrame) -> DataFrame:
    """Return the first and last sample per device and week."""
    sample = F.struct("*")
    sort_key = F.struct("sample_time", "sample_id")
    boundaries = F.array_distinct(
        F.array(F.min_by(sample, sort_key), F.max_by(sample, sort_key))
    )
    return (
        samples.groupBy("uuid", "cell")
        .agg(boundaries.alias("ends"))
        .select(F.inline("ends"))
    )
