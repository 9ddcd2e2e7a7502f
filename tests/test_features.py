"""Test feature labels, bin edges and exclusion lists against hand-computed results."""

import pytest
from pyspark.sql import functions as F

from drainsift.functions import literals
from drainsift.functions.features import (
    CPU,
    RATE,
    STANDARD_FEATURES,
    FeatureSet,
    FixedLabel,
    NumericFeature,
    CategoricalFeature,
    build_item_array,
)
from drainsift.operators.cohort import Cohort
from drainsift.sources.schemas import FLAT_SAMPLE
from tests.telemetry import INF, NAN, EDGE_CASE_NAMES, make_df

READINGS_AND_LABELS = [
    (
        (0.001, 0, 0, 5, 3.5, -1, "lte", "wifi", -100, 0),
        "q1 q1 no q1 q1 auto lte wifi q1 q1",
    ),
    (
        (0.002, 10, 99.9, 20, 3.6, 0, "16", "wifi", -80, 6),
        "q1 q1 no q1 q1 q1 unknown wifi q1 q1",
    ),
    (
        (0.003, 20, 100, 25, 3.7, 50, "17", "mobile", -60, 54),
        "q2 q2 yes q2 q1 q2 17 mobile q2 q2",
    ),
    (
        (0.004, 100, 250, 100, 3.8, 100, "null", "null", 0, 54),
        "q2 q4 yes q4 q2 q3 unknown unknown q4 q2",
    ),
    (
        (0.005, -1, 0, 4.9, 3.9, 255, "0", "unknown", -101, -1),
        "q3 - no - q2 q4 unknown unknown - -",
    ),
    (
        (0.006, 100.1, -5, 100.1, 4.0, 256, "edge", "0", 1, 54),
        "q3 - no - q2 - edge 0 - q2",
    ),
    (
        (0.007, 40, 0, 30, 4.1, -2, "30", "WIFI", -50, 54),
        "q4 q3 no q3 q3 - unknown WIFI q3 q2",
    ),
    (
        (0.008, 60, 0, 35, 4.2, -0.5, "unknown", "wifi", -40, 72),
        "q4 q3 no q3 q3 q1 unknown wifi q3 q4",
    ),
]


@pytest.fixture(scope="module")
def cohort(spark):
    return Cohort(
        make_df(spark, [readings for readings, _ in READINGS_AND_LABELS], FLAT_SAMPLE)
    )


def collect_labels(cohort):
    rows = (
        cohort.labelled.orderBy("rate").select(*cohort.features.label_columns).collect()
    )
    return [" ".join("-" if label is None else label for label in row) for row in rows]


def test_labels_at_boundary_values(cohort):
    assert collect_labels(cohort) == [labels for _, labels in READINGS_AND_LABELS]


def test_bin_edges_keep_duplicate_cut_points_and_exclude_voltage(cohort):
    assert cohort.cuts["voltage"] == [3.7, 4.0]
    assert cohort.bins().first().bins == {
        "cpu": [0, 10, 20, 60, 100],
        "rate": [0, 0.002, 0.004, 0.006, 1],
        "screen": [0, 0, 50, 100, 255],
        "temperature": [5, 20, 25, 35, 100],
        "wifiSpeed": [0, 6, 54, 54, INF],
        "wifiStrength": [-100, -80, -60, -40, 0],
    }


@pytest.mark.parametrize("absent", [None, NAN])
def test_missing_readings_yield_no_numeric_labels_or_cut_points(spark, absent):
    null_cohort = Cohort(
        make_df(spark, [(*[absent] * 6, None, None, absent, absent)], FLAT_SAMPLE)
    )
    assert collect_labels(null_cohort) == ["- - - - - - unknown unknown - -"]
    assert null_cohort.bins().first().bins["cpu"] == [0, 100]


def test_feature_without_cut_points_labels_all_rows_q1(cohort):
    assert {
        labels.split()[0] for labels in collect_labels(Cohort(cohort.records, cuts={}))
    } == {"q1"}


@pytest.mark.parametrize(
    ("excluded", "lost_items", "lost_edges"),
    [
        ("", set(), set()),
        ("rate,network,nonsense,CPU", set(), set()),
        ("\t cpu,voltage\n", {"cpu", "voltage"}, {"cpu"}),
        ("cpu, screen", {"cpu"}, {"cpu"}),
        ("temp", {"temp"}, set()),
        ("temperature", set(), {"temperature"}),
        ("temp,,temperature", {"temp"}, {"temperature"}),
    ],
)
def test_exclusion_lists(excluded, lost_items, lost_edges):
    remaining = STANDARD_FEATURES.excluding(excluded)
    assert {f.name for f in STANDARD_FEATURES.all} - {
        f.name for f in remaining.all
    } == lost_items
    published_keys = {feature.legend.key for feature in remaining.published}
    assert {
        feature.legend.key for feature in STANDARD_FEATURES.published
    } - published_keys == lost_edges


def test_custom_features_support_special_characters(spark):
    level = NumericFeature(
        "level",
        "nested.level",
        0,
        100,
        (FixedLabel("it's \\low ${x}", high=15),),
        bins=2,
    )
    features = FeatureSet(
        RATE, (level, CategoricalFeature("order", "note", junk=("n'a",)))
    )
    rows = [
        (None, {"level": value}, note)
        for value, note in [(15, "n'a"), (16, None), (90, ""), (101, "a,b")]
    ]
    labelled = Cohort(
        make_df(spark, rows, "rate double, nested struct<level: int>, note string"),
        features,
    ).labelled
    assert [
        row[0] for row in labelled.select(build_item_array(features.all)).collect()
    ] == [
        ["level=it's \\low ${x}"],
        ["level=q1"],
        ["level=q2", "order="],
        ["order=a,b"],
    ]


def test_rejects_invalid_feature_definitions():
    with pytest.raises(ValueError):
        CategoricalFeature("a=b", "column")
    with pytest.raises(ValueError):
        CPU.with_bins(0)
    with pytest.raises(ValueError):
        STANDARD_FEATURES.extended([CategoricalFeature("CPU", "column")])


def test_sql_literals_round_trip(spark):
    texts = [*EDGE_CASE_NAMES, "a\nb", "\\u0041", "100\\%", None]
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, -INF]
    expressions = [*map(literals.text, texts), *map(literals.number, numbers)]
    assert list(spark.range(1).select(*map(F.expr, expressions)).first()) == [
        *texts,
        *numbers,
    ]
