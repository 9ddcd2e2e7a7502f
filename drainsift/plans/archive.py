"""Jobs that compact, deduplicate and partition the sample and rate tables for efficient reads."""

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drainsift.functions.times import day_of, week_start
from drainsift.operators.records import flatten, explode_apps, filter_recent_rates
from drainsift.plans.rates import derive_from_pairs, derive_from_samples
from drainsift.session import get_parallelism, get_rows_per_task
from drainsift.sources import schemas
from drainsift.sources.app_store import DEFAULT_BUCKETS, write_by_app
from drainsift.sources.batch_table import BatchTable
from drainsift.sources.records import read_rates, read_samples, set_aside
from drainsift.sources.stages import compute_fingerprint

# Rate sources in order of precedence, most trusted first.
ORIGINS = ["archive", "pairs", "samples"]

_INTERVAL_KEY = ["s2.uuid", "s1.sample_time", "s2.sample_time"]
_SORT_COLUMNS = ["end_week", *_INTERVAL_KEY]
_SAMPLES_PER_TASK = 40
_HOT_KEYS_PER_TASK = 8


def compact_samples(spark: SparkSession, samples: str, output: str) -> DataFrame:
    """Deduplicate repeated uploads of raw samples and write them to a table partitioned by sample_day."""
    dedup_cols = [name for name in schemas.SAMPLE.names if name != "sample_id"]
    compacted = (
        read_samples(spark, samples)
        .groupBy(*dedup_cols)
        .agg(
            F.min("sample_id").alias("sample_id"),
            F.min_by("received_at", "sample_id").alias("received_at"),
            F.count("*").alias("copies"),
        )
        .select(
            *schemas.UPLOAD.names,
            "copies",
            day_of(F.col("sample_time")).alias("sample_day"),
        )
    )
    table = BatchTable(spark, output, "sample_day")
    table.replace("compacted", compacted)
    return table.read()


def app_cohort_store(
    spark: SparkSession,
    rates: str,
    output: str,
    cutoff: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Write each recent flattened sample once per app it lists, so that mining an app reads only that app's rows."""
    flat_records = flatten(filter_recent_rates(read_rates(spark, rates), cutoff))
    return write_by_app(
        explode_apps(flat_records, "rate_id", "end_time", *schemas.FLAT_SAMPLE.names),
        output,
        buckets,
    )


def merge_rate_archive(
    spark: SparkSession,
    archive: str,
    pairs: str,
    samples: str,
    registrations: str,
    output: str,
) -> DataFrame:
    """Merge rates derived from pairs and samples into the "rates" table, which the first run seeds from the archive.

    Rates are deduplicated by device and interval. Rates with a null device or timestamp go to the "quarantine" table.
    Later runs read the archive only if it is new or has changed.
    """
    batch_prefix = f"merge-{compute_fingerprint(spark, [archive])}"
    # Materialize the derived rates once, since both the merge and the quarantine read them.
    with (
        set_aside(
            derive_from_pairs(spark, pairs, registrations), "pair-rates"
        ) as pair_rates,
        set_aside(
            derive_from_samples(spark, samples, registrations), "sample-rates"
        ) as sample_rates,
    ):
        rates_by_origin = {"pairs": pair_rates, "samples": sample_rates}
        if not any(
            batch.startswith(batch_prefix)
            for batch in BatchTable(spark, f"{output}/rates").batches
        ):
            rates_by_origin["archive"] = read_rates(spark, archive)
        return merge_rates(spark, rates_by_origin, output, batch_prefix)


def merge_rates(
    spark: SparkSession,
    rates_by_origin: dict[str, DataFrame],
    output: str,
    batch_prefix: str = "merge",
) -> DataFrame:
    """Merge rates from each origin into the tables at ``output``, rewriting only the affected end_week partitions."""
    tagged_rates = [
        df.withColumn("origin", F.lit(origin)) for origin, df in rates_by_origin.items()
    ]
    rates = functools.reduce(DataFrame.unionByName, tagged_rates)
    has_interval_key = F.expr(
        " AND ".join(f"{field} IS NOT NULL" for field in _INTERVAL_KEY)
    )

    quarantine_table = BatchTable(spark, f"{output}/quarantine")
    quarantine_table.merge(
        f"{batch_prefix}-{len(quarantine_table.batches)}",
        rates.filter(~has_interval_key),
        lambda df: df.distinct(),
    )

    rates_table = BatchTable(spark, f"{output}/rates", "end_week")
    valid_rates = rates.filter(has_interval_key).withColumn(
        "end_week", week_start(F.col("s2.sample_time"))
    )
    rates_table.merge(
        f"{batch_prefix}-{len(rates_table.batches)}",
        valid_rates,
        _deduplicate_and_sort,
        arranged=True,
    )
    return rates_table.read()


def _deduplicate_and_sort(rates: DataFrame) -> DataFrame:
    """Deduplicate rates and sort them by week, device and time.

    A single shuffle both co-locates duplicates and determines the file layout. Consecutive rates of a device share a
    sample, so this sort order also compresses well.
    """
    spark = rates.sparkSession
    row_count = rates.count()
    if row_count <= get_rows_per_task(spark):
        return _deduplicate_rates(rates.repartition("end_week"))
    num_partitions = max(
        row_count // get_rows_per_task(spark), spark.sparkContext.defaultParallelism
    )
    return _deduplicate_rates(
        _deduplicate_hot_keys(rates).repartitionByRange(num_partitions, *_SORT_COLUMNS)
    )


def _deduplicate_hot_keys(rates: DataFrame) -> DataFrame:
    """Find hot interval keys by sampling and deduplicate them early to reduce skew. The final result is unchanged."""
    spark = rates.sparkSession
    key_hash = F.xxhash64(*_INTERVAL_KEY)
    sampled_keys = rates.select(key_hash.alias("key")).sample(
        min(_SAMPLES_PER_TASK / get_rows_per_task(spark), 1.0), seed=0
    )
    hot_key_counts = (
        sampled_keys.groupBy("key")
        .count()
        .filter(2 * F.col("count") > _SAMPLES_PER_TASK)
    )
    hot_keys = (
        hot_key_counts.orderBy(F.desc("count"))
        .limit(_HOT_KEYS_PER_TASK * get_parallelism(spark))
        .collect()
    )
    if not hot_keys:
        return rates
    is_hot_key = key_hash.isin([row.key for row in hot_keys])
    # This window triggers its own shuffle, and Spark drops the duplicates within each task before that shuffle.
    return rates.filter(~is_hot_key).unionByName(
        _deduplicate_rates(rates.filter(is_hot_key))
    )


def _deduplicate_rates(rates: DataFrame) -> DataFrame:
    precedence_window = Window.partitionBy(*_SORT_COLUMNS).orderBy(
        F.array_position(F.lit(ORIGINS), F.col("origin")), "rate_id"
    )
    return (
        rates.withColumn("_place", F.row_number().over(precedence_window))
        .filter(F.col("_place") == 1)
        .drop("_place")
    )
