"""Command-line interface with one subcommand per job. Options are derived from the job's parameters."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from drainsift.plans import (
    archive,
    incremental,
    mining,
    models,
    rates,
    requests,
    text,
    usage,
)
from drainsift.queries.catalog import QUERIES
from drainsift.session import start_session
from drainsift.sources.records import write_records
from drainsift.streaming import rates as rate_streams
from drainsift.streaming import rules as rule_streams
from drainsift.streaming import summaries
from drainsift.streaming.runner import Pace

_CONVERTERS = {str: str, int: int, int | None: int, float: float, float | None: float}


def query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a predefined query on a directory of tables and write the result as Parquet."""
    if name not in QUERIES:
        raise ValueError(
            f"unknown query {name!r}; choose from {', '.join(sorted(QUERIES))}"
        )
    write_records(QUERIES[name](spark, data_dir), output)


JOBS = [
    rates.samples_to_pairs,
    rates.pairs_to_rates,
    rates.samples_to_rates,
    rates.recent_rates,
    rates.registration_history,
    incremental.incremental_rates,
    archive.compact_samples,
    archive.merge_rate_archive,
    archive.app_cohort_store,
    usage.app_counts_report,
    usage.app_stats_report,
    text.load_text_samples,
    text.export_flat_samples,
    mining.mine_app_rules,
    mining.mine_text_rules,
    mining.samples_to_rule_report,
    mining.mine_rules_per_app,
    mining.approx_cuts_per_app,
    mining.saved_cuts_drift,
    requests.answer_mining_requests,
    models.rule_classifier_holdout,
    models.drain_quartile_classifier,
    models.drain_rate_regression,
    models.device_usage_clusters,
    rate_streams.stream_sample_ingest,
    rate_streams.stream_samples_to_rates,
    rate_streams.stream_pairs_to_rates,
    rate_streams.stream_recent_rates,
    summaries.stream_app_counts,
    summaries.stream_hourly_drain,
    summaries.stream_current_registrations,
    rule_streams.stream_rule_alerts,
    rule_streams.stream_rule_refresh,
    query,
]


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add CLI options for the job's parameters. Those without defaults are required; unsupported types are skipped."""
    for parameter in inspect.signature(job).parameters.values():
        option = "--" + parameter.name.replace("_", "-")
        converter = _CONVERTERS.get(parameter.annotation)
        if parameter.annotation is bool:
            subparser.add_argument(option, action="store_true")
        elif parameter.annotation is Pace:
            subparser.add_argument(
                "--files-per-batch", type=int, default=Pace.files_per_batch
            )
            subparser.add_argument(
                "--interval",
                help="keep running and look for new files this often, as in '5 minutes'",
            )
        elif converter and parameter.default is parameter.empty:
            subparser.add_argument(option, type=converter, required=True)
        elif converter:
            subparser.add_argument(
                option,
                type=converter,
                default=parameter.default,
                help="default: %(default)r",
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="drainsift", description="Battery drain analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    job(start_session(f"drainsift {job.__name__}"), **options)
