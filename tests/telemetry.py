"""Builders for telemetry test data. All devices, apps and text lines, including corrupt ones, are synthetic."""

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from drainsift.sources import schemas

NAN, INF = math.nan, math.inf
START = datetime.datetime(2016, 8, 22)

SCHEMAS = {
    "device_samples": schemas.UPLOAD,
    "registrations": schemas.REGISTRATION,
    "sample_pairs": schemas.PAIR,
    "drain_rates": schemas.RATE,
    "reading_lines": schemas.TEXT_LINE,
    "mining_requests": schemas.MINING_REQUEST,
}

EDGE_CASE_NAMES = [
    "",
    " app.chat",
    "App.Chat",
    "a,b",
    "tab\tname",
    'it\'s "x"\\',
    "${x}",
    "{y}",
    "café",
    "\U0001f50b",
]


def at(seconds: float) -> datetime.datetime:
    return START + datetime.timedelta(seconds=seconds)


def sample(
    sample_id,
    uuid="device",
    time=START,
    level=50.0,
    state="discharging",
    apps=(),
    received=None,
    **readings,
):
    """Build an uploaded sample row. ``received_at`` is ignored if the target schema does not include it."""
    get_reading = readings.get
    return {
        "sample_id": sample_id,
        "uuid": uuid,
        "sample_time": time,
        "battery_level": level,
        "battery_state": state,
        "apps": apps,
        "distance_traveled": get_reading("distance"),
        "android_fields": (
            {
                "cpu_usage": get_reading("cpu"),
                "screen_brightness": get_reading("screen"),
                "battery": {
                    "temperature": get_reading("temperature"),
                    "voltage": get_reading("voltage"),
                },
                "network_info": {
                    "mobile_network_type": get_reading("mobile_network"),
                    "network_type": get_reading("network"),
                    "wifi_signal_strength": get_reading("wifi_strength"),
                    "wifi_link_speed": get_reading("wifi_speed"),
                },
            }
            if readings
            else None
        ),
        "received_at": received or time,
    }


def rate(rate_id, value, apps=("app.chat",), uuid="device", time=START, **readings):
    """Build a drain rate row for the five-minute interval ending at ``time``."""
    start = time and time - datetime.timedelta(minutes=5)
    s1 = sample(0, uuid, start)
    s2 = sample(1, uuid, time, **readings)
    return {"rate_id": rate_id, "s1": s1, "s2": s2, "rate": value, "apps": apps}


def make_registration(reg_id, uuid, time, model="model", os_version="1"):
    return {
        "reg_id": reg_id,
        "uuid": uuid,
        "reg_time": time,
        "model": model,
        "os_version": os_version,
    }


def make_df(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from rows given as dictionaries or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_table(rows, schema), schema)


def write(path: Path, rows, schema: StructType) -> str:
    """Write rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_table(rows, schema), path)
    return str(path)


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write one Parquet file per table to ``data_dir``. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def _table(rows, schema: StructType) -> pa.Table:
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_edge_case_tables() -> dict[str, list]:
    """Build small tables with a hot device key, many duplicates, tied timestamps and edge cases in every column."""
    rng = random.Random(7)
    devices = ["rig"] * 5 + ["", "a" * 16, "A" * 16, "b" * 17, "c", "d", "e", "f"]
    # Cutoff boundaries, incorrect device clocks, and local times skipped or repeated by DST transitions.
    edge_times = [
        "2016-06-22",
        "2016-07-22",
        "1970-01-01",
        "2016-03-13 02:30",
        "2016-03-13 03:10",
        "2015-11-01 01:30",
    ]

    def perturb(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.12 else value

    def make_reading(low, high):
        return perturb(
            round(rng.uniform(low, high), 1),
            None,
            NAN,
            INF,
            -INF,
            -1.0,
            0.0,
            low,
            high,
            high + 1,
        )

    def make_timestamp(first_day, day_offsets):
        timestamp = at(
            86400 * (first_day + rng.choice(day_offsets))
            + 600 * rng.randrange(40)
            + rng.choice([0, 0.25])
        )
        return perturb(
            timestamp,
            timestamp,
            timestamp,
            datetime.datetime.fromisoformat(rng.choice(edge_times)),
        )

    def make_apps():
        common_apps = [
            name
            for name in ["app.chat", "app.chat", "app.mail", "app.maps"]
            if rng.random() < 0.5
        ]
        offset = rng.randrange(24)
        chain_apps = (
            [f"chain.{(step * 7) % 15:02}" for step in range(offset, offset + 4)]
            if offset < 12
            else []
        )
        names = (
            common_apps
            + chain_apps
            + [name for name in EDGE_CASE_NAMES if rng.random() < 0.04]
        )
        return perturb(
            names,
            None,
            [],
            [None],
            names * 2 + [None],
            names + [f"long.{n}" for n in range(offset)],
        )

    def make_sample(sample_id, uuid, time):
        readings = {
            "cpu": make_reading(0, 100),
            "distance": make_reading(0, 150),
            "temperature": make_reading(5, 100),
            "voltage": make_reading(3, 4),
            "screen": perturb(make_reading(0, 255), -1.0, -0.5),
            "mobile_network": perturb("lte", None, "16", " 16", "null", "", "a;b"),
            "network": perturb(
                rng.choice(["wifi", "mobile"]),
                None,
                "null",
                "WIFI",
                "x=y",
                "two\nlines",
            ),
            "wifi_strength": make_reading(-100, 0),
            "wifi_speed": rng.choice([6.0, 54.0, 54.0, INF, INF, -1.0]),
        }
        state = perturb("discharging", None, "charging", "Discharging")
        received = at(86400 * rng.randrange(18))
        return sample(
            sample_id,
            uuid,
            time,
            make_reading(0, 100),
            state,
            make_apps(),
            received,
            **perturb(readings, readings, {}),
        )

    def make_pair(first_day, day_offsets):
        uuid = perturb(rng.choice(devices), None, "rig")
        end = make_timestamp(first_day, day_offsets)
        start = end - datetime.timedelta(seconds=perturb(rng.uniform(1, 4000), 0, -60))
        return {
            "s1": make_sample(1, uuid, perturb(start, start, None)),
            "s2": make_sample(2, uuid, perturb(end, end, None)),
        }

    def make_rate():
        samples = make_pair(-70, [0, 3, 10, 11, 30, 45, 69, 70])
        is_high_cpu = (
            (samples["s2"]["android_fields"] or {}).get("cpu_usage") or 0
        ) > 60
        value = perturb(
            rng.uniform(0.001, 0.004) * (1 + 2 * is_high_cpu),
            None,
            NAN,
            INF,
            -0.01,
            0.0,
            1.0,
            2.0,
        )
        metadata = {
            "model": perturb(rng.choice("xy"), None, "unknown"),
            "os_version": perturb("5.0", None, "6.0"),
        }
        return {**samples, "rate": value, "apps": make_apps(), **metadata}

    def make_line():
        fields = [
            rng.random(),
            *[rng.randrange(101) for _ in range(5)],
            "lte",
            "wifi",
            -50,
            rng.randrange(3),
        ]
        edge_cases = [
            "",
            "NaN",
            "-Infinity",
            "+NaN",
            "inf",
            " 1e2\t",
            "1,5",
            '"1"',
            ".5",
            "5.",
            "1d",
            "0x1p3",
            "١",
        ]
        fields[rng.randrange(10)] = perturb(rng.randrange(9), *edge_cases)
        text = ";".join(map(str, fields))
        return perturb(
            text,
            None,
            " \t",
            f"\t{text}\r",
            f"{text};more;",
            text[:20],
            ";" * 9,
            text.replace(";", ","),
        )

    ids = rng.sample(range(10_000), 460)
    samples = [
        make_sample(sample_id, rng.choice(devices), make_timestamp(0, [0, 1, 9, 30]))
        for sample_id in ids[:400]
    ]
    samples += [make_sample(sample_id, "stuck", at(0)) for sample_id in ids[400:]]
    samples += [
        {**row, "sample_id": 20_000 + n, "received_at": at(5)}
        for n, row in enumerate(samples[:15])
    ]
    samples += (
        samples[:20]
        + [sample(30_000, "rig", at(3001), 40.0, apps=["app.chat"], cpu=99.0)] * 250
    )

    registrations = [
        make_registration(
            reg_id,
            perturb(rng.choice(devices), None, "silent"),
            perturb(make_timestamp(-90, range(130)), None, at(0), at(86400 * -60)),
            perturb("x", None, "y"),
            perturb(rng.choice(["5.0", "6.0"]), None),
        )
        for reg_id in range(200)
    ]
    duplicate_rate = rate(
        0,
        0.002,
        ["app.chat", "app.mail"],
        "rig",
        at(86400 * -40),
        cpu=10.0,
        network="wifi",
    )
    high_drain_rates = [
        rate(0, 0.9 + n / 1000, ["app.maps"], "thirsty", at(-n)) for n in range(12)
    ]
    rates = (
        [make_rate() for _ in range(700)] + [duplicate_rate] * 300 + high_drain_rates
    )
    requests = [
        ("app.chat", None, None, None),
        ("app.chat", " 5E-2 ", ".9", " cpu, temp,temperature,screen "),
        ("app.mail", "0.1", "high", "rate,,voltage"),
        ("a,b", "0", "0", "cpu,distance,temp,voltage,screen,wifiSpeed"),
        ("app.never", "1", "1", ""),
        (None, "2", None, None),
        ("app.chat", "NaN", None, None),
        ("app.chat", None, "-Infinity", None),
    ]
    return {
        "device_samples": rng.sample(samples, len(samples)),
        "registrations": registrations
        + [make_registration(500, "rig", at(1200), "crowd")] * 100,
        "sample_pairs": [
            {"pair_id": n, **make_pair(-80, range(30))} for n in range(200)
        ],
        "drain_rates": [{**row, "rate_id": n} for n, row in enumerate(rates)],
        "reading_lines": [(n, f"file-{n % 3}", make_line()) for n in range(500)]
        + [(500, "good", "1;" * 9 + "1")],
        "mining_requests": [(n, START, *request) for n, request in enumerate(requests)],
    }
