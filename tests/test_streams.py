"""Streams give the rows of their SQL definition whatever the batches, also when stopped and resumed."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from drainsift.functions.text import join_sorted
from drainsift.queries.catalog import get_sql_definition
from drainsift.queries.inputs import APP, RECENT_CUTOFF, Tables
from drainsift.queries.rates import pair_rate_rows, sample_rate_rows
from drainsift.sources import schemas
from drainsift.sources.batch_table import BatchTable
from drainsift.streaming import rates, rules, summaries
from drainsift.streaming.runner import Pace
from tests.comparison import assert_same_table, connect
from tests.failures import fail_after_log_write, fail_before_log_write
from tests.telemetry import at, rate, write

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
DAY = 86400


def with_text(rows):
    return rows.withColumn("antecedents", join_sorted("antecedents"))


def with_end(rows):
    return rows.selectExpr("*", "s2.uuid", "s2.sample_time AS end_time")


# Each job with its streamed table, the static tables before its output, the parameters after it, and its flat form.
STREAMS = [
    (rates.stream_sample_ingest, "samples", [], [], None),
    (rates.stream_samples_to_rates, "samples", ["registrations"], [], sample_rate_rows),
    (rates.stream_pairs_to_rates, "pairs", ["registrations"], [], pair_rate_rows),
    (rates.stream_recent_rates, "rates", [], [], with_end),
    (summaries.stream_app_counts, "rates", [], [3], None),
    (summaries.stream_hourly_drain, "rates", [], [], None),
    (summaries.stream_current_registrations, "registrations", [], [3], None),
    (rules.stream_rule_alerts, "samples", ["rates"], [APP], with_text),
    (rules.stream_rule_refresh, "rates", [], [APP, RECENT_CUTOFF], with_text),
]


@pytest.mark.parametrize("case", STREAMS, ids=lambda case: case[0].__name__)
def test_shuffled_batches_with_stops(spark, awkward_dir, tmp_path, case):
    job, streamed, static, parameters, flat_form = case
    tables = Tables(spark, awkward_dir)
    source = tmp_path / "source"
    whole = pq.read_table(getattr(tables, f"{streamed}_path"))
    order = random.Random(2).sample(range(len(whole)), len(whole))
    source.mkdir()
    for part in range(4):
        pq.write_table(whole.take(order[part::4]), source / f"{part}.parquet")

    def run():
        inputs = [str(source), *[getattr(tables, f"{name}_path") for name in static]]
        return job(
            spark,
            *inputs,
            str(tmp_path / "output"),
            *parameters,
            pace=ONE_FILE_PER_BATCH,
        )

    for stop in (
        fail_before_log_write("batch-1.json"),
        fail_after_log_write("batch-2.json"),
    ):
        with stop, pytest.raises(StreamingQueryException, match="stopped on purpose"):
            run()
    result = flat_form(run()) if flat_form else run()
    expected = (
        connect(awkward_dir).sql(get_sql_definition(job.__name__)).to_arrow_table()
    )
    assert len(expected)
    assert_same_table(result.select(*expected.column_names).toArrow(), expected)


def test_the_rolling_slice_expires_as_newer_rates_arrive(spark, tmp_path):
    def kept_after(name, *rows):
        write(tmp_path / "source" / name, rows, schemas.RATE)
        kept = rates.stream_recent_rates(
            spark, str(tmp_path / "source"), str(tmp_path / "slice"), days=2
        )
        return sorted(row.rate_id for row in kept.collect())

    assert kept_after("a", rate(0, -1.0, time=at(50 * DAY))) == []
    assert kept_after(
        "b", rate(1, 0.1, time=at(DAY)), rate(2, 0.1, time=at(DAY + 0.000001))
    ) == [1, 2]
    assert kept_after("c", rate(3, 0.1, time=at(3 * DAY))) == [2, 3]
    assert kept_after(
        "d", rate(4, 0.1, time=at(DAY)), rate(5, 0.1, time=at(2 * DAY))
    ) == [2, 3, 5]
    assert BatchTable(spark, str(tmp_path / "slice")).partitions == {
        "2016-08-23",
        "2016-08-24",
    }


def test_a_stream_can_start_before_any_file_has_arrived(spark, tmp_path):
    (tmp_path / "source").mkdir()
    paths = str(tmp_path / "source"), str(tmp_path / "counts")
    assert summaries.stream_app_counts(spark, *paths).count() == 0
    write(tmp_path / "source/late.parquet", [rate(0, 0.1)], schemas.RATE)
    assert summaries.stream_app_counts(spark, *paths).first().records == 1


def test_with_an_interval_a_stream_runs_until_it_is_stopped(spark, tmp_path):
    session = spark.newSession()
    source = tmp_path / "source"
    write(source / "first.parquet", [rate(0, 0.1)], schemas.RATE)
    write(tmp_path / "second.parquet", [rate(1, 0.1)], schemas.RATE)
    with ThreadPoolExecutor(1) as pool:
        pace = Pace(interval="200 milliseconds")
        job = pool.submit(
            summaries.stream_app_counts,
            session,
            str(source),
            str(tmp_path / "counts"),
            pace=pace,
        )
        while not session.streams.active and not job.done():
            time.sleep(0.1)
        (stream,) = session.streams.active
        try:
            stream.processAllAvailable()
            (source / "second.parquet").hardlink_to(tmp_path / "second.parquet")
            stream.processAllAvailable()
            # The first call may have been answered by a listing that began before the file appeared.
            stream.processAllAvailable()
        finally:
            stream.stop()
    assert job.result().first().records == 2
