"""Query tests on small tables with hand-computed expected results."""

import datetime
import math

import pytest

from drainsift.queries.catalog import QUERIES
from tests.comparison import assert_same_rows
from tests.telemetry import START, at, rate, make_registration, sample, write_tables

DAY = 86400
ANY = "mobileNetType=unknown"
WIFI = "netType=wifi"
MOBILE = "netType=mobile"


def make_data_dir(tmp_path, **tables):
    return write_tables(tmp_path, tables)


@pytest.fixture(scope="module")
def eight_rates(tmp_path_factory):
    """Write two rates per quartile. The three highest use mobile data, producing the only rule left after filtering."""
    before = datetime.datetime(2016, 6, 21)
    after = datetime.datetime(2016, 6, 28)
    rows = [
        (0.001, "wifi", "c", before, ["maps"]),
        (0.002, "wifi", "c", before, []),
        (0.003, "wifi", "c", after, []),
        (0.004, "wifi", "c", after, []),
        (0.005, "wifi", "c", after, []),
        (0.006, "mobile", "b", before, []),
        (0.007, "mobile", "b", after, ["game", "game"]),
        (0.008, "mobile", "a", after, ["game", "maps", None]),
    ]
    rates = [
        rate(rate_id, value, ["app.chat", *apps], uuid, time, network=network)
        | {"model": None if uuid == "c" else "x"}
        for rate_id, (value, network, uuid, time, apps) in enumerate(rows)
    ]
    return make_data_dir(tmp_path_factory.mktemp("eight"), drain_rates=rates)


EXPECTED_RULE_DRIFT = [
    (WIFI, "rate=q1", "gone", 1.0, 0.0),
    (MOBILE, "rate=q3", "gone", 1.0, 0.0),
    (WIFI, "rate=q2", "new", 0.0, 2 / 3),
    (MOBILE, "rate=q4", "new", 0.0, 1.0),
]
UNUSED_COLUMNS = [
    "cpu",
    "distance",
    "temp",
    "voltage",
    "screen",
    "wifiStrength",
    "wifiSpeed",
]
EXPECTED_OUTPUTS_FOR_EIGHT_RATES = {
    "weekly_rule_confidence": [
        (MOBILE, "rate=q4", datetime.date(2016, 6, 20), 1, 0, 0.0),
        (MOBILE, "rate=q4", datetime.date(2016, 6, 27), 2, 2, 1.0),
    ],
    "rule_drift": [
        *EXPECTED_RULE_DRIFT,
        *[(f"{ANY},{item}", *rest) for item, *rest in EXPECTED_RULE_DRIFT],
        (ANY, "rate=q1", "gone", 2 / 3, 0.0),
    ],
    "rule_device_support": [(MOBILE, "rate=q4", 2, 2, "a", 0.5, 0.5)],
    "productive_rules": [(MOBILE, "rate=q4", 2 / 3, 0.25)],
    "threshold_sweep": [
        (support, confidence, 23, *((2, 1) if confidence < 2 / 3 else (0, 0)))
        for support in (0.005, 0.01, 0.02, 0.05, 0.1)
        for confidence in (0.5, 0.6, 0.7, 0.8, 0.9)
    ],
    "closed_itemsets": [
        (ANY, 8, False),
        (f"{ANY},{WIFI}", 5, False),
        (f"{ANY},{MOBILE}", 3, False),
        (f"{ANY},rate=q3", 2, False),
        (f"{ANY},{WIFI},rate=q1", 2, True),
        (f"{ANY},{WIFI},rate=q2", 2, True),
        (f"{ANY},{WIFI},rate=q3", 1, True),
        (f"{ANY},{MOBILE},rate=q3", 1, True),
        (f"{ANY},{MOBILE},rate=q4", 2, True),
    ],
    "feature_information": [
        ("netType", 8, 3 / 8 * math.log2(8 / 3) + 5 / 8 * math.log2(8 / 5) - 0.25),
        ("mobileNetType", 8, 0.0),
        *[(feature, 0, 0.0) for feature in UNUSED_COLUMNS],
    ],
    "condition_drain_summary": [
        (ANY, 8, 0.004, 0.25, 0.25),
        (WIFI, 5, 0.003, 0.0, 0.4),
        (MOBILE, 3, 0.007, 2 / 3, 0.0),
    ],
    "frequent_app_sets": [
        ("app.chat,game", 2, 2, 1.0),
        ("app.chat,maps", 2, 2, 1.0),
        ("game,maps", 2, 1, 2.0),
        ("app.chat,game,maps", 3, 1, 2.0),
    ],
    "app_drain_rules": [
        ("game", "rate=q4", 2, 1.0),
        ("maps", "rate=q1", 1, 0.5),
        ("maps", "rate=q4", 1, 0.5),
    ],
    "model_battery_life": [
        ("x", "unknown", 3, 2, 0.007, 0.007, 100 / 0.007 / 3600),
        ("unknown", "unknown", 5, 1, 0.003, 0.003, 100 / 0.003 / 3600),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_OUTPUTS_FOR_EIGHT_RATES)
def test_query_returns_expected_rows_for_eight_rates(spark, eight_rates, name):
    assert_same_rows(
        QUERIES[name](spark, eight_rates).collect(),
        EXPECTED_OUTPUTS_FOR_EIGHT_RATES[name],
    )


def test_detects_high_drain_app_and_anomalous_device(spark, tmp_path):
    rates = [rate(n, 0.4 + n % 2 / 5, ["all", "hog"], "a") for n in range(30)]
    rates += [rate(n, 0.1 + n % 2 / 5, ["all"], "b") for n in range(30, 60)] + [
        rate(60, 7.0, ["hog"], "b")
    ]
    data_dir = make_data_dir(tmp_path, drain_rates=rates)
    margin = 1.96 * math.sqrt(2 * 0.01 / 29)
    assert_same_rows(
        QUERIES["app_drain_contrast"](spark, data_dir).collect(),
        [("hog", 30, 0.5, 0.2, margin, True)],
    )
    assert_same_rows(
        QUERIES["device_app_anomalies"](spark, data_dir).collect(),
        [("a", "all", 30, 0.5, 0.2, margin)],
    )


def test_os_upgrade_starts_registration_period_and_splits_drain_before_and_after(
    spark, tmp_path
):
    versions = [
        (1, 0, "1"),
        (2, 5, "1"),
        (3, 20, "overruled"),
        (4, 20, "2"),
        (5, 90, "3"),
    ]
    registrations = [
        make_registration(reg_id, "device", at(day * DAY), "m", version)
        for reg_id, day, version in versions
    ]
    rate_by_day = {5.9: 0.9, 6: 0.1, 19: 0.3, 20: 0.5, 33.9: 0.7, 34: 0.9, 91: 0.9}
    rates = [
        rate(rate_id, value, time=at(day * DAY))
        for rate_id, (day, value) in enumerate(rate_by_day.items())
    ]
    data_dir = make_data_dir(tmp_path, registrations=registrations, drain_rates=rates)
    assert_same_rows(
        QUERIES["os_change_drain"](spark, data_dir).collect(), [("1", "2", 1, 0.2, 0.6)]
    )
    v2_start, v3_start = at(20 * DAY), at(90 * DAY)
    periods = [
        (START, v2_start, 1, "m", "1"),
        (v2_start, v3_start, 4, "m", "2"),
        (v3_start, None, 5, "m", "3"),
    ]
    assert_same_rows(
        QUERIES["registration_history"](spark, data_dir).collect(),
        [("device", *row) for row in periods],
    )


def test_pairing_funnel_assigns_one_outcome_per_sample(spark, tmp_path):
    rows = [
        (0, 90.0, "full"),
        (0, 90.0, "full"),
        (1, 90.0, None),
        (2, 80.0, None),
        (3, 80.0, None),
        (4, 85.0, None),
    ]
    samples = [
        sample(n, "d", at(time), level, state or "discharging")
        for n, (time, level, state) in enumerate(rows)
    ]
    samples += [sample(6, "d", at(5), None), samples[3], sample(7, "seventeen letters")]
    counts = dict.fromkeys(
        [
            "not_android",
            "copy",
            "first",
            "same_time",
            "not_discharging",
            "no_level",
            "negative",
        ],
        1,
    )
    actual = QUERIES["pairing_funnel"](
        spark, make_data_dir(tmp_path, device_samples=samples)
    ).collect()
    assert_same_rows(
        actual,
        [(START.date(), *outcome) for outcome in (counts | {"usable": 2}).items()],
    )


def test_high_drain_counts_only_at_or_after_sequence_completion(spark, tmp_path):
    def make_app_start_rate(app, device, offset_seconds, value):
        row = rate(
            10 * device + offset_seconds,
            value,
            uuid=str(device),
            time=at(offset_seconds),
        )
        return row | {"s2": row["s2"] | {"apps": [app]}}

    rates = [
        make_app_start_rate("a", device, 1, 0.9 if device == 0 else 0.1)
        for device in range(5)
    ]
    rates += [
        make_app_start_rate("b", device, 2, 0.9 if device == 1 else 0.1)
        for device in range(5)
    ] + [make_app_start_rate("c", 0, 3, 0.1)]
    actual = QUERIES["high_drain_sequences"](
        spark, make_data_dir(tmp_path, drain_rates=rates)
    ).collect()
    assert_same_rows(actual, [("a", 5, 2), ("b", 5, 1), ("a > b", 5, 1)])
