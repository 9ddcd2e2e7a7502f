"""Skew-resistant window aggregates over each device's preceding rows in time order.

A window partitioned by ``uuid`` would send all rows of a skewed device to one task. Instead, such a device's timeline
is split into segments of roughly equal size, with boundaries taken from a sample of the rows, so bursts and repeated
timestamps are split as evenly as regular uploads. Each segment starts with a carry-in row that aggregates all earlier
segments, so a window over the segment gives exactly the same result as a window over the whole device. Sampling affects
only the partitioning, never the result.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drainsift.functions import literals
from drainsift.functions.search import with_insertion_index
from drainsift.session import get_skew_threshold, fits_one_task, get_rows_per_task
from drainsift.workspace import as_constant

_SAMPLES_PER_SEGMENT = 20


@dataclass(frozen=True)
class Segments:
    """Segment boundaries for the timelines of skewed devices.

    ``boundaries`` has the columns ``uuid``, ``position`` and ``crowded``. Its size scales with the number of tasks, not
    the data volume. ``crowded`` marks a hot key: a position shared by so many rows that no boundary can balance them.
    """

    boundaries: DataFrame | None = None
    devices: tuple[str, ...] = ()
    longest: int = 0
    any_crowded: bool = False

    @classmethod
    def plan(cls, df: DataFrame) -> "Segments":
        """Choose segment boundaries by sampling the ``uuid`` and ``position`` columns of ``df``."""
        if fits_one_task(df):
            return cls()
        positions = df.select("uuid", "position")
        row_count = positions.count()
        if row_count <= get_rows_per_task(df.sparkSession):
            return cls()
        skew_threshold = get_skew_threshold(df.sparkSession, row_count)
        stride = min(_SAMPLES_PER_SEGMENT, skew_threshold)
        # The sample has a fixed number of rows per task, so it fits one window partition even if all share a device.
        cumulative_count = F.sum("count").over(
            Window.partitionBy("uuid").orderBy("position")
        )
        boundaries = as_constant(
            positions.sample(stride / skew_threshold, seed=0)
            .groupBy("uuid", "position")
            .count()
            .withColumn("drawn", cumulative_count)
            .filter(F.col("drawn") % stride < F.col("count"))
            .select("uuid", "position", (2 * F.col("count") > stride).alias("crowded"))
        )
        boundary_rows = boundaries.select("uuid", "crowded").collect()
        if not boundary_rows:
            return cls()
        skewed_devices = tuple({row.uuid for row in boundary_rows})
        return cls(
            boundaries,
            skewed_devices,
            len(boundary_rows),
            any(row.crowded for row in boundary_rows),
        )

    def collapse_crowds(self, df: DataFrame) -> DataFrame:
        """Deduplicate identical rows at hot keys, recording their count in ``copies`` (1 for all other rows)."""
        with_copies = df.withColumn("copies", F.lit(1).cast("long"))
        if not self.any_crowded:
            return with_copies
        hot_keys = F.broadcast(self.boundaries.filter("crowded"))
        hot_key_groups = df.join(hot_keys, ["uuid", "position"], "left_semi").groupBy(
            *df.columns
        )
        return with_copies.join(
            hot_keys, ["uuid", "position"], "left_anti"
        ).unionByName(hot_key_groups.agg(F.count("*").alias("copies")))

    def look_back(
        self,
        df: DataFrame,
        latest: Mapping[str, str] | None = None,
        totals: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add each row's ``segment`` and running aggregates over the same device's preceding rows.

        ``latest`` and ``totals`` map output columns to source columns, taking the last non-null value and the sum
        respectively. ``uuid`` and ``position`` must not be null. The result stays partitioned by ``uuid`` and
        ``segment``, so further work within segments needs no shuffle.
        """
        latest = dict(latest or {})
        totals = dict(totals or {})
        df = self._assign(df)
        if self.devices:
            carry_in_rows = self._openings(
                df, set(latest.values()), set(totals.values())
            )
            df = df.unionByName(carry_in_rows, allowMissingColumns=True)
        window = _preceding_rows_window(["uuid", "segment"], "position")
        return df.withColumns(_running_aggregates(latest, totals, window)).filter(
            F.col("position").isNotNull()
        )

    def _assign(self, df: DataFrame) -> DataFrame:
        if not self.devices:
            return df.withColumn("segment", F.lit(0))
        device_boundaries = self.boundaries.groupBy("uuid").agg(
            F.sort_array(F.collect_list("position")).alias("_boundaries")
        )
        df = df.join(F.broadcast(device_boundaries), "uuid", "left")
        return with_insertion_index(
            df, "segment", F.col("_boundaries"), F.col("position"), self.longest
        ).drop("_boundaries")

    def _openings(self, df: DataFrame, latest: set[str], totals: set[str]) -> DataFrame:
        """Build one carry-in row per segment of a skewed device, aggregating all earlier segments.

        Carry-in rows have no position, so they sort first within their segment.
        """
        segment_aggregates = (
            df.filter(f"uuid IN ({', '.join(map(literals.text, self.devices))})")
            .groupBy("uuid", "segment")
            .agg(
                *[
                    F.max_by(
                        name, F.when(F.col(name).isNotNull(), F.col("position"))
                    ).alias(name)
                    for name in latest
                ],
                *[F.sum(name).alias(name) for name in totals],
            )
        )
        window = _preceding_rows_window(["uuid"], "segment")
        return segment_aggregates.withColumns(
            _running_aggregates(
                {name: name for name in latest}, {name: name for name in totals}, window
            )
        )


def look_back(
    df: DataFrame,
    latest: Mapping[str, str] | None = None,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Plan segments for ``df`` and apply :meth:`Segments.look_back`."""
    return Segments.plan(df).look_back(df, latest, totals)


def timeline_position(time: Column, rank: int = 0, tie: Column | None = None) -> Column:
    """Build the ``position`` sort key: ``time``, then the ``rank`` of the row type, then the tie-breaker ``tie``."""
    tie = F.lit(0) if tie is None else tie
    return F.struct(
        time.alias("time"), F.lit(rank).alias("rank"), tie.cast("long").alias("tie")
    ).alias("position")


def _preceding_rows_window(partition_cols: list[str], order_col: str):
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _running_aggregates(
    latest: Mapping[str, str], totals: Mapping[str, str], window
) -> dict[str, Column]:
    return {
        **{
            name: F.last(source, ignorenulls=True).over(window)
            for name, source in latest.items()
        },
        **{name: F.sum(source).over(window) for name, source in totals.items()},
    }
