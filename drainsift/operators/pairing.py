"""Build sample pairs, drain rates and discharge sessions from raw samples."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drainsift.functions.readings import (
    distinct_apps,
    drain_rate,
    is_android,
    is_discharging,
    is_discharge_pair,
)
from drainsift.functions.times import day_of, to_interval
from drainsift.operators.records import filter_android_samples
from drainsift.operators.registrations import (
    RECORD_SORT_RANK,
    build_registration_timeline,
)
from drainsift.operators.timeline import Segments, timeline_position
from drainsift.session import repartition_by_keys, get_rows_per_task

SESSION_GAP = datetime.timedelta(hours=2)

_BATTERY_FIELDS = ["sample_time", "sample_id", "uuid", "battery_level", "battery_state"]


def pair_samples(samples: DataFrame) -> DataFrame:
    """Pair each sample (``s2``) with the same device's previous sample (``s1``), ordered by time and then ID.

    A pair uses the ID of its second sample. Exact duplicates pair with each other and repeat that ID, but produce no
    rate.
    """
    timeline = _build_sample_timeline(samples)
    segments = Segments.plan(timeline)
    timeline = segments.collapse_crowds(timeline)
    pairs = (
        segments.look_back(timeline, {"s1": "s2"})
        .filter(F.col("s1").isNotNull())
        .select("s1", "s2")
    )
    if segments.any_crowded:
        duplicates = _replicate_rows(
            timeline.filter(F.col("copies") > 1), F.col("copies") - 1
        )
        pairs = pairs.union(duplicates.select("s2", "s2"))
    return pairs.select(F.col("s2.sample_id").alias("pair_id"), "s1", "s2")


def rates_of_pairs(pairs: DataFrame) -> DataFrame:
    """Return the discharge pairs with their drain ``rate`` and combined ``apps``, using the pair ID as ``rate_id``."""
    first, second = F.col("s1"), F.col("s2")
    return pairs.filter(is_discharge_pair(first, second)).select(
        F.col("pair_id").alias("rate_id"),
        "s1",
        "s2",
        drain_rate(first, second).alias("rate"),
        F.sort_array(distinct_apps(first["apps"], second["apps"])).alias("apps"),
        *[column for column in pairs.columns if column not in ("pair_id", "s1", "s2")],
    )


def registered_pairs(samples: DataFrame, registrations: DataFrame) -> DataFrame:
    """Pair consecutive distinct samples and add the ``model`` and ``os_version`` as of the second sample.

    Samples and registrations share one timeline, so pairing and the as-of join need only one shuffle in total.
    """
    timeline = _build_sample_timeline(samples).unionByName(
        build_registration_timeline(registrations), allowMissingColumns=True
    )
    return (
        _with_previous_values(timeline, {"s1": "s2", "in_force": "registration"})
        .filter(F.col("s1.sample_id") != F.col("s2.sample_id"))
        .select(
            F.col("s2.sample_id").alias("pair_id"),
            "s1",
            "s2",
            "in_force.model",
            "in_force.os_version",
        )
    )


def count_pairing_outcomes(samples: DataFrame) -> DataFrame:
    """Count samples by ``received_day`` and ``outcome``: either ``usable`` or the reason there is no usable rate."""
    samples = samples.select(
        *_BATTERY_FIELDS, day_of(F.col("received_at")).alias("received_day")
    )
    first, second = F.col("s1"), F.col("s2")
    level_drop = first["battery_level"] - second["battery_level"]
    outcome = (
        F.when(first.isNull(), "first")
        .when(first["sample_id"] == second["sample_id"], "copy")
        .when(first["sample_time"] == second["sample_time"], "same_time")
        .when(~is_discharge_pair(first, second), "not_discharging")
        .when(level_drop.isNull() | F.isnan(level_drop), "no_level")
        .when(level_drop < 0, "negative")
        .otherwise("usable")
    )
    outcome_counts = F.stack(
        F.lit(2), outcome, F.lit(1).cast("long"), F.lit("copy"), F.col("copies") - 1
    )
    android_df = _with_previous_values(
        _build_sample_timeline(filter_android_samples(samples)), {"s1": "s2"}
    )
    non_android_df = samples.filter(~is_android(F.col("uuid")))
    return (
        android_df.select("s2.received_day", outcome_counts.alias("outcome", "samples"))
        .filter(F.col("samples") > 0)
        .union(non_android_df.select("received_day", F.lit("not_android"), F.lit(1)))
        .groupBy("received_day", "outcome")
        .agg(F.sum("samples").alias("samples"))
    )


def build_discharge_sessions(
    samples: DataFrame, max_gap: datetime.timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize consecutive discharging samples at most ``max_gap`` apart and compute each session's drain rate.

    Zero-duration sessions are dropped.
    """
    first, second = F.col("s1"), F.col("s2")
    continues_session = is_discharging(first["battery_state"]) & (
        second["sample_time"] - first["sample_time"] <= to_interval(max_gap)
    )
    running_window = (
        Window.partitionBy("uuid", "segment")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sessions = (
        _with_previous_values(
            _build_sample_timeline(samples.select(*_BATTERY_FIELDS)), {"s1": "s2"}
        )
        .filter(
            is_discharging(second["battery_state"])
            & ~first["sample_id"].eqNullSafe(second["sample_id"])
        )
        .withColumn("run", F.count_if(~continues_session).over(running_window))
        .groupBy("uuid", "segment", "run")
        .agg(
            F.min("s2").alias("s1"),
            F.max("s2").alias("s2"),
            F.count("*").alias("samples"),
        )
    )

    # Run 0 continues a session from an earlier segment, and a segment's last run may continue into a later one. Only
    # these two partial sessions per segment need to be merged across segments.
    is_boundary_run = F.col("run").isin(
        0, F.max("run").over(Window.partitionBy("uuid", "segment"))
    )
    merge_window = Window.partitionBy("uuid", "lane").orderBy("segment", "run")
    return (
        partial_sessions.withColumn(
            "lane", F.when(is_boundary_run, -1).otherwise(F.col("segment"))
        )
        .withColumn("session", F.count_if(F.col("run") > 0).over(merge_window))
        .groupBy("uuid", "lane", "session")
        .agg(
            F.min("s1").alias("s1"),
            F.max("s2").alias("s2"),
            F.sum("samples").alias("samples"),
        )
        .filter(second["sample_time"] > first["sample_time"])
        .select(
            first["sample_id"].alias("first_id"),
            "uuid",
            first["sample_time"].alias("start_time"),
            second["sample_time"].alias("end_time"),
            "samples",
            drain_rate(first, second).alias("rate"),
        )
    )


def _build_sample_timeline(samples: DataFrame) -> DataFrame:
    position = timeline_position(
        F.col("sample_time"), RECORD_SORT_RANK, F.col("sample_id")
    )
    return samples.select("uuid", position, F.struct("*").alias("s2"))


def _with_previous_values(
    timeline: DataFrame, lag_columns: dict[str, str]
) -> DataFrame:
    segments = Segments.plan(timeline)
    return segments.look_back(segments.collapse_crowds(timeline), lag_columns)


def _replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times, distributing the copies of a single row across tasks."""
    chunk_size = get_rows_per_task(df.sparkSession)
    chunks = df.withColumn(
        "_from", F.explode(F.sequence(F.lit(1), num_copies, F.lit(chunk_size)))
    )
    copy_indices = F.sequence(
        "_from", F.least(F.col("_from") + (chunk_size - 1), num_copies)
    )
    return (
        repartition_by_keys(chunks, "_from")
        .withColumn("_from", F.explode(copy_indices))
        .drop("_from")
    )
