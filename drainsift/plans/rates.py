"""Jobs that build pair and rate tables from raw samples. None of them overwrites existing output."""

from pyspark.sql import DataFrame, SparkSession

from drainsift.operators.pairing import pair_samples, rates_of_pairs, registered_pairs
from drainsift.operators.records import filter_android_samples, filter_recent_rates
from drainsift.operators.registrations import (
    attach_registration,
    build_registration_history,
)
from drainsift.sources import schemas
from drainsift.sources.records import (
    read_pairs,
    read_rates,
    read_registrations,
    read_samples,
    write_records,
)


def read_android_samples(spark: SparkSession, samples: str) -> DataFrame:
    """Read the Android samples at a path, projected to the sample schema used in pairs and rates."""
    return filter_android_samples(read_samples(spark, samples)).select(
        *schemas.SAMPLE.names
    )


def derive_from_samples(
    spark: SparkSession, samples: str, registrations: str
) -> DataFrame:
    """Compute drain rates from the Android samples at a path, without writing them."""
    return rates_of_pairs(
        registered_pairs(
            read_android_samples(spark, samples),
            read_registrations(spark, registrations),
        )
    )


def derive_from_pairs(spark: SparkSession, pairs: str, registrations: str) -> DataFrame:
    """Compute drain rates from the pairs at a path, without writing them."""
    rates = rates_of_pairs(read_pairs(spark, pairs))
    return attach_registration(
        rates, read_registrations(spark, registrations), "rate_id"
    )


def samples_to_pairs(spark: SparkSession, samples: str, output: str) -> DataFrame:
    """Pair each Android sample with the same device's previous sample and write the pairs."""
    return write_records(pair_samples(read_android_samples(spark, samples)), output)


def pairs_to_rates(
    spark: SparkSession, pairs: str, registrations: str, output: str
) -> DataFrame:
    """Write the drain rates of stored pairs, each joined to the registration as of its end time."""
    return write_records(derive_from_pairs(spark, pairs, registrations), output)


def samples_to_rates(
    spark: SparkSession, samples: str, registrations: str, output: str
) -> DataFrame:
    """Write the drain rates of raw Android samples, without writing the intermediate pairs."""
    return write_records(derive_from_samples(spark, samples, registrations), output)


def recent_rates(
    spark: SparkSession, rates: str, output: str, cutoff: str
) -> DataFrame:
    """Write the non-negative rates that end after the start of the cutoff date (yyyy-MM-dd)."""
    return write_records(filter_recent_rates(read_rates(spark, rates), cutoff), output)


def registration_history(
    spark: SparkSession, registrations: str, output: str
) -> DataFrame:
    """Write the validity intervals of each device's model and OS version."""
    return write_records(
        build_registration_history(read_registrations(spark, registrations)), output
    )
