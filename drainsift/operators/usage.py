"""App usage metrics. An app counts once per record, even if the record's app list contains duplicates."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drainsift.functions.times import day_of, month_start
from drainsift.operators.lookup import lookup_join
from drainsift.operators.ranking import with_row_number
from drainsift.operators.records import or_unknown, explode_apps

# 2^13 registers give a standard error of about 1.2%.
_SKETCH_BITS = 13
_SCREENING_BUCKETS = 1 << 16


def count_records_per_app(rates: DataFrame) -> DataFrame:
    """Count the ``records`` that list each ``app``."""
    return explode_apps(rates).groupBy("app").agg(F.count("*").alias("records"))


def rank_by_name_desc(app_counts: DataFrame) -> DataFrame:
    """Rank app counts by name in descending code point order, adding the row number as ``place``."""
    return with_row_number(app_counts, [F.desc("app")], "place")


def find_popular_apps(rates: DataFrame, min_share: float) -> DataFrame:
    """Return record counts for the apps that appear in at least ``min_share`` of the records.

    To avoid aggregation state for the long tail of rare apps, the first pass counts apps in a fixed number of hash
    buckets. A frequent app's bucket is also frequent, so the second pass counts only the apps in those few buckets.
    The result has no false positives or false negatives.
    """
    min_count = math.ceil(Fraction(str(min_share)) * rates.count())
    bucketed_apps = explode_apps(rates).withColumn(
        "bucket", F.pmod(F.xxhash64("app"), F.lit(_SCREENING_BUCKETS))
    )
    frequent_buckets = (
        bucketed_apps.groupBy("bucket").count().filter(F.col("count") >= min_count)
    )
    app_counts = (
        bucketed_apps.join(F.broadcast(frequent_buckets), "bucket", "left_semi")
        .groupBy("app")
        .agg(F.count("*").alias("records"))
    )
    return app_counts.filter(F.col("records") >= min_count)


def compute_daily_usage(flat_records: DataFrame) -> DataFrame:
    """Compute the record count, device count and share of daily active devices per day and app."""
    dated_records = flat_records.filter(F.col("end_time").isNotNull()).withColumn(
        "usage_day", day_of(F.col("end_time"))
    )
    active_devices = dated_records.groupBy("usage_day").agg(
        F.count_distinct("uuid").alias("active")
    )
    usage = _count_records_and_devices(
        explode_apps(dated_records, "usage_day", "uuid"), "usage_day"
    )
    device_share = F.try_divide("devices", "active").alias("device_share")
    return lookup_join(usage, active_devices, ["usage_day"], "active").select(
        *usage.columns, device_share
    )


def top_apps_per_model(flat_records: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` apps per model, ranked by device count, then record count, then name."""
    usage = _count_records_and_devices(
        explode_apps(flat_records, or_unknown("model"), "uuid"), "model"
    )
    # Spark applies the per-model limit before the shuffle, so no task receives a model's full app list.
    window = Window.partitionBy("model").orderBy(
        F.desc("devices"), F.desc("records"), "app"
    )
    top_apps = usage.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= places
    )
    return top_apps.select("model", "place", "app", "devices", "records")


def estimate_distinct_devices(flat_records: DataFrame) -> DataFrame:
    """Compute exact record counts and approximate distinct devices per app and ``period`` (a month or ``all``).

    The overall estimate merges the monthly HyperLogLog sketches, so the records are scanned only once.
    """
    valid_records = flat_records.filter(
        F.col("uuid").isNotNull() & F.col("end_time").isNotNull()
    )
    # Hash the uuid first, because the sketch ignores empty strings.
    app_records = explode_apps(
        valid_records,
        month_start(F.col("end_time")).alias("month"),
        F.xxhash64("uuid").alias("device"),
    )
    return (
        app_records.groupBy("app", "month")
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg("device", _SKETCH_BITS).alias("sketch"),
        )
        .withColumn(
            "period",
            F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))),
        )
        .groupBy("app", "period")
        .agg(
            F.sum("records").alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("devices"),
        )
    )


def _count_records_and_devices(app_records: DataFrame, group_col: str) -> DataFrame:
    return app_records.groupBy(group_col, "app").agg(
        F.count("*").alias("records"), F.count_distinct("uuid").alias("devices")
    )
