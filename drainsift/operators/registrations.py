"""Point-in-time lookups and history of each device's model and OS version."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainsift.functions.readings import is_valid_rate
from drainsift.functions.times import to_interval, parse_day_start
from drainsift.operators.timeline import Segments, look_back, timeline_position
from drainsift.workspace import checkpoint

# Timeline tie-breaker: records sort after registrations with the same timestamp, so those registrations apply to them.
RECORD_SORT_RANK = 1

COMPARISON_SPAN = datetime.timedelta(days=14)


def filter_valid_registrations(registrations: DataFrame) -> DataFrame:
    """Return registrations with a non-null ``uuid`` and ``reg_time``."""
    return registrations.filter(
        F.col("uuid").isNotNull() & F.col("reg_time").isNotNull()
    )


def build_registration_timeline(registrations: DataFrame) -> DataFrame:
    """Convert registrations to timeline rows. On timestamp ties, the highest ``reg_id`` sorts last and takes effect."""
    position = timeline_position(
        F.col("reg_time"), RECORD_SORT_RANK - 1, F.col("reg_id")
    )
    return filter_valid_registrations(registrations).select(
        "uuid", position, F.struct("model", "os_version").alias("registration")
    )


def attach_registration(
    records: DataFrame, registrations: DataFrame, id_column: str
) -> DataFrame:
    """Add the ``model`` and ``os_version`` of the device's latest registration at or before the time of ``s2``.

    This is a left as-of join, implemented by merging both tables in time order. A range join would compare every
    record of a device with every one of its registrations.
    """
    device_id = F.col("s2.uuid")
    position = timeline_position(
        F.col("s2.sample_time"), RECORD_SORT_RANK, F.col(id_column)
    )
    timeline = records.select(
        F.coalesce(device_id, F.lit("")).alias("uuid"),
        position,
        F.struct("*").alias("record"),
    )
    timeline = timeline.unionByName(
        build_registration_timeline(registrations), allowMissingColumns=True
    )
    segments = Segments.plan(timeline)
    return (
        segments.look_back(
            segments.collapse_crowds(timeline), {"in_force": "registration"}
        )
        .filter(F.col("record").isNotNull())
        .select("record.*", "in_force")
        .withColumns(
            {
                name: F.when(device_id.isNotNull(), F.col("in_force")[name])
                for name in ("model", "os_version")
            }
        )
        .drop("in_force")
    )


def latest_per_device(registrations: DataFrame) -> DataFrame:
    """Return each device's latest registration and earliest ``first_reg_time``. Can be reapplied to its own output."""
    latest = F.max(F.struct("reg_time", "reg_id", "model", "os_version")).alias(
        "newest"
    )
    return (
        registrations.groupBy("uuid")
        .agg(latest, F.min("first_reg_time").alias("first_reg_time"))
        .select(
            "uuid",
            "newest.reg_id",
            "newest.reg_time",
            "newest.model",
            "newest.os_version",
            "first_reg_time",
        )
    )


def build_registration_history(registrations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each device's model and OS version; ``valid_to`` is exclusive."""
    changes = _with_previous(registrations, "model", "os_version").filter(
        ~F.col("now").eqNullSafe(F.col("previous"))
    )
    period_starts = checkpoint(
        changes.select("uuid", F.col("reg_time").alias("valid_from"), "reg_id", "now.*")
    )
    reverse_position = timeline_position(
        (parse_day_start("1970-01-01") - F.col("valid_from")).cast("decimal(20,6)")
    )
    periods = look_back(
        period_starts.select("*", reverse_position), {"valid_to": "valid_from"}
    )
    return periods.select(
        "uuid", "valid_from", "valid_to", "reg_id", "model", "os_version"
    )


def compare_drain_around_upgrades(
    registrations: DataFrame,
    rates: DataFrame,
    span: datetime.timedelta = COMPARISON_SPAN,
) -> DataFrame:
    """Compare the same devices' mean drain rate in the ``span`` before and after each OS version change.

    Each change reads its device's running totals at three timestamps, and their differences give the window totals.
    This takes linear time, whereas a range join of changes to rates would be quadratic for a device that changes often.
    """
    versions = _with_previous(
        registrations.filter(F.col("os_version").isNotNull()), "os_version"
    )
    change = F.struct(
        "reg_time",
        F.col("previous.os_version").alias("old_version"),
        F.col("now.os_version").alias("new_version"),
    )
    window_bounds = checkpoint(
        versions.filter(F.col("now") != F.col("previous"))
        .select(
            "uuid", change.alias("change"), F.explode(F.lit([-1, 0, 1])).alias("side")
        )
        .select(
            "*",
            timeline_position(
                F.col("change.reg_time") + to_interval(span) * F.col("side")
            ),
        )
    )
    # Decimal addition is exact, so subtracting two large running totals loses no precision.
    rate_timeline = rates.filter(
        is_valid_rate(F.col("rate")) & F.col("s2.uuid").isNotNull()
    ).select(
        "s2.uuid",
        timeline_position(F.col("s2.sample_time"), 1, F.col("rate_id")),
        F.col("rate").cast("decimal(28,22)").alias("rate"),
        F.lit(1).cast("long").alias("one"),
    )
    running_totals = look_back(
        window_bounds.unionByName(rate_timeline, allowMissingColumns=True),
        totals={"drain": "rate", "seen": "one"},
    )

    def mean_between(start: int, end: int):
        def build_delta_sql(total_col: str) -> str:
            return f"double(sum(CASE side WHEN {end} THEN {total_col} WHEN {start} THEN -{total_col} END))"

        return F.expr(
            f"try_divide({build_delta_sql('drain')}, {build_delta_sql('seen')})"
        )

    return (
        running_totals.filter(F.col("change").isNotNull())
        .groupBy("uuid", "change")
        .agg(mean_between(-1, 0).alias("before"), mean_between(0, 1).alias("after"))
        .dropna(subset=["before", "after"])
        .groupBy("change.old_version", "change.new_version")
        .agg(
            F.count("*").alias("changes"),
            F.avg("before").alias("mean_before"),
            F.avg("after").alias("mean_after"),
        )
    )


def _with_previous(registrations: DataFrame, *fields: str) -> DataFrame:
    """Deduplicate registrations by device and timestamp, keeping the highest ``reg_id``.

    ``now`` holds each registration's ``fields``, and ``previous`` holds those of the device's preceding registration.
    """
    latest = F.max(F.struct("reg_id", F.struct(*fields).alias("now"))).alias("winner")
    deduplicated_df = (
        filter_valid_registrations(registrations)
        .groupBy("uuid", "reg_time")
        .agg(latest)
    )
    timeline = checkpoint(
        deduplicated_df.select(
            "uuid", "reg_time", "winner.*", timeline_position(F.col("reg_time"))
        )
    )
    return look_back(timeline, {"previous": "now"})
