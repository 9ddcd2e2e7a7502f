"""Filters and projections of samples and rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainsift.functions import features
from drainsift.functions.readings import (
    READING_PATHS,
    distinct_apps,
    is_android,
    is_non_negative,
)
from drainsift.functions.times import parse_day_start
from drainsift.session import ensure_parallelism


def filter_android_samples(samples: DataFrame) -> DataFrame:
    """Return samples from Android devices, the only ones that report device conditions."""
    return samples.filter(is_android(F.col("uuid")))


def filter_with_app(records: DataFrame, app: str) -> DataFrame:
    """Return records whose ``apps`` array contains an exact match for ``app``."""
    return records.filter(F.array_contains("apps", F.lit(app)))


def filter_without_app(records: DataFrame, app: str) -> DataFrame:
    """Return records whose ``apps`` array does not contain ``app``, including those with null arrays or elements."""
    return records.filter(~F.array_contains("apps", F.lit(app)).eqNullSafe(True))


def filter_recent_rates(rates: DataFrame, cutoff: str) -> DataFrame:
    """Return non-negative rates that end strictly after the start of the ``cutoff`` date (``yyyy-MM-dd``)."""
    return rates.filter(
        is_non_negative(F.col("rate"))
        & (F.col("s2.sample_time") > parse_day_start(cutoff))
    )


def flatten(rates: DataFrame) -> DataFrame:
    """Add ``uuid``, ``end_time`` and the nine readings of each rate's second sample as top-level columns."""
    paths = {"uuid": "uuid", "end_time": "sample_time", **READING_PATHS}
    return rates.selectExpr(
        "*", *[f"s2.{path} AS {name}" for name, path in paths.items()]
    )


def flatten_samples(samples: DataFrame) -> DataFrame:
    """Add each sample's nine readings as top-level columns, plus a null ``rate`` since a rate requires two samples."""
    reading_exprs = [f"{path} AS {name}" for name, path in READING_PATHS.items()]
    return samples.selectExpr("*", "CAST(NULL AS DOUBLE) AS rate", *reading_exprs)


def explode_apps(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode ``apps`` into one row per record and distinct ``app``, retaining ``columns``."""
    return records.select(
        *columns, F.explode(distinct_apps(F.col("apps"))).alias("app")
    )


def build_app_cohorts(rates: DataFrame) -> DataFrame:
    """Flatten ``rates`` and return one row per rate and distinct ``app``."""
    return explode_apps(ensure_parallelism(flatten(rates)), "*")


def or_unknown(name: str) -> Column:
    """Return column ``name`` with nulls replaced by ``unknown``."""
    return F.coalesce(name, F.lit("unknown")).alias(name)


def clean_records(flat_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and all readings, nulling invalid numbers and normalizing invalid category codes.

    No rows are dropped.
    """
    return flat_df.select(
        *passthrough_cols,
        features.RATE.valid_value().alias("rate"),
        features.CPU.valid_value().alias("cpu"),
        features.DISTANCE.fixed_label().alias("moved"),
        features.TEMPERATURE.valid_value().alias("temperature"),
        features.VOLTAGE.valid_value().alias("voltage"),
        features.SCREEN.binned_value().alias("screen"),
        features.SCREEN.fixed_label().isNotNull().alias("screen_auto"),
        features.MOBILE_NETWORK.label().alias("mobile_network"),
        features.NETWORK.label().alias("network"),
        features.WIFI_STRENGTH.valid_value().alias("wifi_strength"),
        features.WIFI_SPEED.valid_value().alias("wifi_speed"),
    )
