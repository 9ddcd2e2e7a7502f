"""Tests for reading and writing delimited text files. All lines, including malformed ones, are synthetic."""

import gzip
import json

import pytest

from drainsift.plans.mining import mine_text_rules
from drainsift.plans.text import export_flat_samples, load_text_samples
from drainsift.sources import delimited, schemas
from tests.comparison import assert_same_rows
from tests.telemetry import INF, NAN, make_df, rate, write

VALID_LINE = "0.5;1;2;3;4;5;lte;wifi;-6;7"


def test_parse_lines_classifies_malformed_lines(spark):
    invalid_numbers = ["rate", "inf", "nan", "0,5", '"1"', "1d", "1e", ".", "1 2"]
    expected_faults = {
        VALID_LINE: None,
        f"\t {VALID_LINE}\r": None,
        f"{VALID_LINE};more;": None,
        '1e-3; +2. ;.5;-NaN;-Infinity;5;;"wifi";-6;7': None,
        None: "blank",
        " \t": "blank",
        VALID_LINE.rsplit(";", 1)[0]: "short",
        VALID_LINE.replace(";", ","): "short",
        VALID_LINE[:-1]: "bad_number",
        **{VALID_LINE.replace("0.5", value): "bad_number" for value in invalid_numbers},
    }
    parsed = delimited.parse_lines(
        make_df(spark, [(line,) for line in expected_faults], "line_text string"), ";"
    )
    assert {row.line_text: row.fault for row in parsed.collect()} == expected_faults


@pytest.mark.parametrize("separator", ["|", "\t", "::", "\\"])
def test_separator_is_treated_as_literal(spark, separator):
    lines = make_df(spark, [(VALID_LINE.replace(";", separator),)], "line_text string")
    samples = delimited.select_valid_lines(delimited.parse_lines(lines, separator))
    assert tuple(samples.first()) == (0.5, 1, 2, 3, 4, 5, "lte", "wifi", -6, 7)


def test_malformed_lines_are_quarantined_with_location_or_raise_in_strict_mode(
    spark, tmp_path
):
    source_dir = tmp_path / "exports"
    valid_line = VALID_LINE.replace(";", ",")
    source_dir.mkdir()
    (source_dir / "a.csv").write_text(f"rate,cpu\n{valid_line}\n\n{valid_line}\r\n")
    (source_dir / "b.csv.gz").write_bytes(gzip.compress(valid_line.encode()))

    assert load_text_samples(spark, str(source_dir), str(tmp_path / "out")).count() == 3
    quarantined_rows = spark.read.parquet(str(tmp_path / "out/quarantine")).collect()
    file_uri = f"file:{source_dir}/a.csv"
    assert_same_rows(
        quarantined_rows,
        [(file_uri, 1, "rate,cpu", "short"), (file_uri, 3, "", "blank")],
    )

    with pytest.raises(delimited.BadLineError, match="a.csv"):
        load_text_samples(spark, str(source_dir), str(tmp_path / "strict"), strict=True)
    assert not (tmp_path / "strict").exists()


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("".join(f"{n}\n\n\n" for n in range(700)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 257)
    lines = sorted(delimited.read_lines(session, str(tmp_path)).collect())
    assert [line.line_id for line in lines] == list(range(1, 2101))
    assert [line.line_text for line in lines] == [
        text for n in range(700) for text in (str(n), "", "")
    ]


def test_export_preserves_full_precision_and_can_be_mined(spark, tmp_path):
    rows = [
        rate(n, 0.1 + 0.2, cpu=5e-324, network="", wifi_speed=INF) for n in range(3)
    ]
    rows += [
        rate(3, 0.1, network="a;b"),
        rate(4, INF),
        rate(5, NAN),
        rate(6, 0.1, ["app.mail"]),
    ]
    rates_path = write(tmp_path / "rates.parquet", rows, schemas.RATE)
    exported = export_flat_samples(
        spark, rates_path, str(tmp_path / "export"), "app.chat"
    )
    assert_same_rows(
        exported.collect(),
        [(0.1 + 0.2, 5e-324, NAN, NAN, NAN, NAN, "null", "", NAN, INF)] * 3,
    )
    assert [
        row.rate_id
        for row in spark.read.parquet(str(tmp_path / "export/set_aside")).collect()
    ] == [3]

    lines_path = str(tmp_path / "export/lines")
    mine_text_rules(
        spark,
        lines_path,
        str(tmp_path / "mined"),
        0.5,
        0.5,
        excluded="cpu,wifiSpeed",
        strict=True,
    )
    report = json.loads((tmp_path / "mined/report.json").read_text())
    assert list(report) == ["minSupport", "minConfidence", "bins", "rules"]
    assert [rule["antecedents"] for rule in report["rules"]] == [
        ["mobileNetType=unknown"],
        ["netType="],
        ["mobileNetType=unknown", "netType="],
    ]
