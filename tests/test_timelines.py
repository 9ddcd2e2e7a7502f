"""Tests for sample pairing, drain rates, registration joins and the underlying segmentation of skewed devices."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from drainsift.operators.pairing import (
    build_discharge_sessions,
    pair_samples,
    rates_of_pairs,
)
from drainsift.operators.records import (
    filter_android_samples,
    filter_recent_rates,
    filter_with_app,
)
from drainsift.operators.registrations import attach_registration
from drainsift.operators.timeline import Segments, look_back, timeline_position
from drainsift.session import get_skew_threshold
from drainsift.sources import schemas
from tests.telemetry import (
    INF,
    NAN,
    START,
    at,
    make_df,
    rate,
    make_registration,
    sample,
)


def test_look_back_matches_per_device_reference_loop(strained):
    rng = random.Random(1)
    rows = [
        (rng.choice(["rig", "rig", "a", "b"]), n, n if rng.random() < 0.02 else None)
        for n in range(1500)
    ]
    expected = set()
    for _, device_rows in itertools.groupby(sorted(rows), key=lambda row: row[0]):
        seen = []
        for _, step, value in device_rows:
            expected.add(
                (step, seen[-1] if seen else None, sum(seen) if seen else None)
            )
            seen += [] if value is None else [value]

    events = make_df(strained, rows, "uuid string, step int, value long").select(
        "*", timeline_position(F.col("step"))
    )
    actual = look_back(
        events.withColumn("amount", F.col("value")),
        {"latest": "value"},
        {"total": "amount"},
    )
    assert sorted(
        map(tuple, actual.select("step", "latest", "total").collect())
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("time", "tie"),
    [("id", "id"), ("0", "id"), ("0", "0")],
    ids=["steady", "stuck", "copies"],
)
def test_segment_sizes_are_bounded_under_skew(strained, time, tie):
    row_count = 60_000
    events = strained.range(row_count).selectExpr(
        "if(id % 3 = 0, 'rig', string(id % 500)) AS uuid",
        f"if(id % 3 = 0, {time}, id) AS time",
        f"if(id % 3 = 0, {tie}, id) AS tie",
    )
    events = events.select(
        "uuid", timeline_position(F.col("time"), tie=F.col("tie")), "tie"
    )
    segments = Segments.plan(events)
    rows = segments.look_back(segments.collapse_crowds(events), {"previous": "tie"})
    sizes = (
        rows.groupBy("uuid", "segment")
        .agg(F.count("*").alias("rows"), F.sum("copies").alias("copies"))
        .collect()
    )
    assert max(segment.rows for segment in sizes) <= 2.5 * get_skew_threshold(
        strained, row_count
    )
    assert sum(segment.copies for segment in sizes) == row_count


def test_discharge_session_spans_multiple_segments(strained):
    samples = [sample(n, "rig", at(60 * n), 100 - n / 10) for n in range(900)]
    samples[700]["battery_state"] = "charging"
    sessions = (
        build_discharge_sessions(make_df(strained, samples, schemas.SAMPLE))
        .orderBy("first_id")
        .collect()
    )
    assert [(session.first_id, session.samples) for session in sessions] == [
        (0, 700),
        (701, 199),
    ]
    assert [session.rate for session in sessions] == pytest.approx([0.1 / 60] * 2)


def test_pair_samples_orders_by_time_then_id_and_pairs_duplicates(spark):
    samples = [
        sample(9, time=at(0)),
        sample(2, time=at(5)),
        sample(1, time=at(5)),
        sample(1, time=at(5)),
    ]
    pairs = pair_samples(make_df(spark, [*samples, sample(4, "lone")], schemas.SAMPLE))
    assert sorted(
        map(tuple, pairs.select("s1.sample_id", "s2.sample_id").collect())
    ) == [(1, 1), (1, 2), (9, 1)]


def test_rates_require_discharging_pairs_with_positive_duration(spark):
    start_sample = sample(1, level=80.0, apps=["b", None, "a"])
    end_samples = [
        sample(2, time=at(100), level=79.0, apps=["c", "a"]),
        sample(2, time=at(0.5), level=81.0, apps=None),
        sample(2, time=at(100), level=None),
        sample(2, time=at(0)),
        sample(2, time=at(-5)),
        sample(2, time=None),
        sample(2, time=at(100), state="charging"),
        sample(2, time=at(100), state=None),
    ]
    rates = rates_of_pairs(
        make_df(
            spark,
            [(n, start_sample, end) for n, end in enumerate(end_samples)],
            schemas.PAIR,
        )
    )
    assert [
        tuple(row) for row in rates.select("rate_id", "rate", "apps").collect()
    ] == [
        (0, 0.01, ["a", "b", "c"]),
        (1, -2.0, ["a", "b"]),
        (2, None, ["a", "b"]),
    ]


def test_attaches_latest_registration_as_of_pair_end(spark):
    registrations = [
        make_registration(1, "", at(10), "first"),
        make_registration(3, "", at(20), None),
        make_registration(2, "", at(20), "loses the tie"),
        make_registration(4, "", None, "has no time"),
        make_registration(5, None, at(0), "has no device"),
    ]
    join_keys = [
        ("", at(9)),
        ("", at(10)),
        ("", at(19)),
        ("", at(20)),
        ("", None),
        (None, at(15)),
        ("other", at(15)),
    ]
    pairs = make_df(
        spark,
        [(n, sample(1), sample(2, *key)) for n, key in enumerate(join_keys)],
        schemas.PAIR,
    )
    joined = attach_registration(
        pairs, make_df(spark, registrations, schemas.REGISTRATION), "pair_id"
    )
    assert [row.model for row in joined.orderBy("pair_id").collect()] == [
        None,
        "first",
        "first",
        *[None] * 4,
    ]


def test_filters_handle_boundary_values(spark):
    samples = make_df(
        spark, [sample(1, "x" * 16), sample(2, "x" * 17), sample(3, "")], schemas.SAMPLE
    )
    assert [row.sample_id for row in filter_android_samples(samples).collect()] == [
        1,
        3,
    ]

    rows = [
        rate(n, value, time=at(1))
        for n, value in enumerate([0.0, INF, -0.1, NAN, None])
    ]
    rows += [rate(5, 0.1, ["app.chat.lite"], time=START), rate(6, 0.1, None, time=None)]
    rates = make_df(spark, rows, schemas.RATE)
    assert [
        row.rate_id for row in filter_recent_rates(rates, "2016-08-22").collect()
    ] == [0, 1]
    assert [row.rate_id for row in filter_with_app(rates, "app.chat").collect()] == [
        0,
        1,
        2,
        3,
        4,
    ]
    with pytest.raises(ValueError):
        filter_recent_rates(rates, "22.08.2016")
