"""Input tables and shared parameters for the predefined queries."""

from pyspark.sql import Column, DataFrame, SparkSession

from drainsift.functions.text import join_sorted
from drainsift.operators.cohort import Cohort
from drainsift.operators.records import flatten
from drainsift.sources.records import read_rates, read_registrations, read_samples

APP = "app.chat"
RECENT_CUTOFF = "2016-06-22"
TRAINING_CUTOFF = "2016-07-22"


class Tables:
    """Paths and convenience readers for the tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self.samples_path = f"{data_dir}/device_samples.parquet"
        self.registrations_path = f"{data_dir}/registrations.parquet"
        self.pairs_path = f"{data_dir}/sample_pairs.parquet"
        self.rates_path = f"{data_dir}/drain_rates.parquet"
        self.lines_path = f"{data_dir}/reading_lines.parquet"
        self.requests_path = f"{data_dir}/mining_requests.parquet"

    def samples(self) -> DataFrame:
        """Read the raw samples."""
        return read_samples(self._spark, self.samples_path)

    def registrations(self) -> DataFrame:
        """Read the device registrations."""
        return read_registrations(self._spark, self.registrations_path)

    def rates(self) -> DataFrame:
        """Read the historical drain rates."""
        return read_rates(self._spark, self.rates_path)

    def flat(self) -> DataFrame:
        """Read the drain rates with their readings flattened into top-level columns."""
        return flatten(self.rates())

    def fleet(self, **options) -> Cohort:
        """Build a single cohort from all rate records."""
        return Cohort(self.flat(), **options)

    def app(self, **options) -> Cohort:
        """Build the cohort for :data:`APP`."""
        return Cohort.of_app(self.rates(), APP, **options)


def format_rules(rules: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``antecedents`` formatted as a string, ``consequent`` and the given columns."""
    return rules.select(
        join_sorted("antecedents").alias("antecedents"), "consequent", *columns
    )
