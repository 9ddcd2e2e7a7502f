"""Sequential pattern mining of app starts within a day, and how often high drain follows each sequence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainsift.functions.features import HIGH_DRAIN
from drainsift.functions.readings import distinct_apps
from drainsift.functions.times import day_of
from drainsift.operators.cohort import Cohort
from drainsift.operators.itemsets import Thresholds
from drainsift.operators.lookup import LookupTable, broadcast_if_small
from drainsift.workspace import checkpoint

_DEVICE_DAY_KEY = ["uuid", "day"]


def mine_app_start_sequences(
    cohort: Cohort, thresholds: Thresholds = Thresholds(min_baskets=5)
) -> DataFrame:
    """Mine frequent sequences of one to three started ``apps``, with their ``device_days`` and ``high_days`` counts.

    A device-day counts toward ``high_days`` if high drain occurs once the sequence is complete, that is, if the
    sequence completes no later than the day's last high-drain record.

    A device-day's starts are never collected into an array, since their number is unbounded. Instead, each device-day
    is summarized by the first and last start of every frequent app. That is sufficient for pairs; triples only need an
    extra lookup of the middle app's earliest start after the first app. Only frequent sequences are extended.
    """
    records = cohort.labelled.filter(
        F.col("uuid").isNotNull() & F.col("end_time").isNotNull()
    ).select(
        "uuid",
        day_of(F.col("end_time")).alias("day"),
        "end_time",
        F.when(cohort.features.target.item() == HIGH_DRAIN, F.col("end_time")).alias(
            "high_time"
        ),
        F.array_except(
            distinct_apps(F.col("s2.apps")), distinct_apps(F.col("s1.apps"))
        ).alias("started"),
    )
    last_high_time = F.max("high_time").alias("last_high")
    device_days = LookupTable(
        records.groupBy(*_DEVICE_DAY_KEY).agg(
            last_high_time, F.count("*").alias("demand")
        ),
        _DEVICE_DAY_KEY,
        "demand",
    )
    is_frequent = F.col("device_days") >= thresholds.least_count(
        F.lit(device_days.rows.count())
    )

    def find_frequent_sequences(occurrences: DataFrame) -> DataFrame:
        count_exprs = [
            F.count("*").alias("device_days"),
            F.count_if("high").alias("high_days"),
        ]
        return occurrences.groupBy("apps").agg(*count_exprs).filter(is_frequent)

    def extend_sequences(prefixes: DataFrame) -> DataFrame:
        """Extend each prefix completed at ``reached`` by an app started later that day, and keep the frequent ones."""
        extensions = prefixes.selectExpr("apps", "reached", "inline(outline)").filter(
            "last > reached"
        )
        return find_frequent_sequences(
            extensions.selectExpr(
                "concat(apps, array(app)) AS apps", "last_in_time > reached AS high"
            )
        )

    app_starts = records.select(
        *_DEVICE_DAY_KEY, "end_time", F.explode("started").alias("app")
    )
    start_ranges = checkpoint(
        device_days.join(app_starts)
        .groupBy(*_DEVICE_DAY_KEY, "app")
        .agg(
            F.min("end_time").alias("first"),
            F.max("end_time").alias("last"),
            F.expr("max(if(end_time <= last_high, end_time, NULL)) AS last_in_time"),
            F.count("*").alias("starts"),
        )
    )
    singletons = checkpoint(
        find_frequent_sequences(
            start_ranges.selectExpr(
                "array(app) AS apps", "last_in_time IS NOT NULL AS high"
            )
        )
    )
    frequent_apps = broadcast_if_small(singletons.selectExpr("apps[0] AS app"))
    # There are at most (mean apps per device-day / minimum support) frequent apps, which bounds each summary's size.
    summary_col = F.collect_list(
        F.struct("app", "first", "last", "last_in_time")
    ).alias("outline")
    daily_summaries = (
        start_ranges.join(frequent_apps, "app")
        .groupBy(*_DEVICE_DAY_KEY)
        .agg(summary_col, F.sum("starts").alias("demand"))
    )
    summary_lookup = LookupTable(daily_summaries, _DEVICE_DAY_KEY, "demand")

    first_apps = summary_lookup.rows.selectExpr("outline", "inline(outline)")
    singleton_prefixes = first_apps.selectExpr(
        "array(app) AS apps", "first AS reached", "outline"
    )
    pairs = LookupTable(extend_sequences(singleton_prefixes), ["apps"], "device_days")

    pair_occurrences = (
        summary_lookup.join(app_starts.join(frequent_apps, "app"))
        .selectExpr(*_DEVICE_DAY_KEY, "end_time", "app AS middle", "inline(outline)")
        .filter("first < end_time")
        .selectExpr(*_DEVICE_DAY_KEY, "array(app, middle) AS apps", "end_time")
    )
    pair_prefixes = (
        pairs.join(pair_occurrences, "left_semi")
        .groupBy(*_DEVICE_DAY_KEY, "apps")
        .agg(F.min("end_time").alias("reached"))
    )
    return singletons.unionByName(pairs.rows).unionByName(
        extend_sequences(pair_prefixes.join(summary_lookup.rows, _DEVICE_DAY_KEY))
    )
