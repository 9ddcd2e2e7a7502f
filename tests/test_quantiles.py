"""Validate quantile cut points against a sort-based reference implementation."""

import bisect
import math
import random
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from drainsift.functions.features import NumericFeature
from drainsift.operators.baskets import fit_cuts
from drainsift.operators.quantiles import compute_approximate_cuts, compute_exact_cuts
from drainsift.queries import labels, sql_parts
from tests.comparison import connect
from tests.telemetry import INF, NAN, make_df

_RNG = random.Random(3)
DISTRIBUTIONS = {
    "spread": [_RNG.lognormvariate(0, 3) * _RNG.choice([-1, 1]) for _ in range(3000)],
    "neighbours": [1 + n * 2.0**-52 for n in range(2000)] + [1.0001],
    "tiny": [n * 5e-324 for n in range(-300, 300)] + [1e-310],
    "extremes": [-INF, -sys.float_info.max, -0.0, 0.0, sys.float_info.max, INF, INF]
    * 40,
    "equal": [7.0] * 500,
    "single": [3.0],
}


def reference_cuts(values, bins):
    sorted_values = sorted(values)
    return (
        [
            sorted_values[-(-cut * len(sorted_values) // bins) - 1]
            for cut in range(1, bins)
        ]
        if sorted_values
        else []
    )


def assert_within_rank_error(sorted_values, cut, cut_no, bins, rank_error):
    target_rank = -(-cut_no * len(sorted_values) // bins)
    tolerance = math.ceil(rank_error * len(sorted_values)) + 1
    min_rank = bisect.bisect_left(sorted_values, cut) + 1
    max_rank = bisect.bisect_right(sorted_values, cut)
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_weighted_exact_cuts_match_reference_for_each_distribution(request, session):
    rows = [
        (shape, value, 1 + n % 3)
        for shape, values in DISTRIBUTIONS.items()
        for n, value in enumerate(values)
    ]
    invalid_rows = [("spread", None, 1), ("spread", NAN, 1), ("void", NAN, 1)]
    df = make_df(
        request.getfixturevalue(session),
        rows + invalid_rows,
        "shape string, x double, copies int",
    )
    actual = compute_exact_cuts(
        df, [NumericFeature("x", "x", bins=7)], ["shape"], "copies"
    ).collect()

    expected = set()
    for shape in DISTRIBUTIONS:
        values = [
            value
            for row_shape, value, weight in rows
            if row_shape == shape
            for _ in range(weight)
        ]
        expected |= {
            (shape, "x", cut_no, len(values), cut)
            for cut_no, cut in enumerate(reference_cuts(values, 7), 1)
        }
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_bucket_containing_all_values_is_subdivided(strained):
    df = make_df(
        strained, [(value,) for value in DISTRIBUTIONS["neighbours"]], "x double"
    )
    assert fit_cuts(df, [NumericFeature("x", "x")]) == {
        "x": reference_cuts(DISTRIBUTIONS["neighbours"], 4)
    }


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(allow_nan=False), min_size=1, max_size=80), st.integers(2, 9))
def test_cuts_match_reference_for_arbitrary_doubles(strained, values, bins):
    values = values * 300
    df = make_df(strained, [(value,) for value in values], "x double")
    assert fit_cuts(df, [NumericFeature("x", "x", bins=bins)]) == {
        "x": reference_cuts(values, bins)
    }


def test_exact_cuts_reject_single_bin(spark):
    with pytest.raises(ValueError):
        compute_exact_cuts(spark.range(3), [NumericFeature("x", "id", bins=1)])


@pytest.mark.parametrize("by", [[], ["shape"]])
@pytest.mark.parametrize("rank_error", [0.01, 0.0001])
def test_approximate_cuts_are_within_rank_error_across_partitions(
    strained, rank_error, by
):
    row_count = 300_007
    df = strained.range(row_count, numPartitions=13).selectExpr(
        f"id * 7919 % {row_count} AS x", "'even' AS shape"
    )
    actual = compute_approximate_cuts(
        df, [NumericFeature("x", "x", bins=10)], by, rank_error
    ).collect()
    assert sorted((row.cut_no, row.n_values) for row in actual) == [
        (cut_no, row_count) for cut_no in range(1, 10)
    ]
    for row in actual:
        assert_within_rank_error(range(row_count), row.cut, row.cut_no, 10, rank_error)


@pytest.mark.parametrize(
    ("query", "records"),
    [
        (labels.approx_quantile_cuts, sql_parts.cohort_sql()),
        (
            labels.approx_cuts_per_app,
            "SELECT app AS cohort, rate_id AS id, true AS fitted, * FROM sightings",
        ),
    ],
)
def test_approximate_queries_are_within_rank_error(
    strained, awkward_dir, query, records
):
    select_sql = "SELECT cohort, feature, bins, list(reading ORDER BY reading) FROM binned GROUP BY ALL"
    groups = connect(awkward_dir).sql(
        sql_parts.build_statement(
            sql_parts.EXPLODED_APPS, sql_parts.baskets(records), select_sql
        )
    )
    rows = query(strained, awkward_dir).collect()
    rows_by_key = {
        (row.asDict().get("app", 0), row.feature, row.cut_no): row for row in rows
    }
    for cohort, feature, bins, sorted_values in groups.fetchall():
        for cut_no in range(1, bins):
            row = rows_by_key.pop((cohort, feature, cut_no))
            assert row.n_values == len(sorted_values)
            assert_within_rank_error(sorted_values, row.cut, cut_no, bins, 0.0001)
    assert not rows_by_key


def test_approximate_cuts_are_independent_of_file_size(spark, strained):
    def collect_cuts(session):
        df = session.range(30_000).selectExpr("id % 2 AS app", "1 + id / 7 AS x")
        return sorted(
            compute_approximate_cuts(
                df, [NumericFeature("x", "x")], ["app"], rank_error=0.05
            ).collect()
        )

    assert collect_cuts(spark) == collect_cuts(strained)
