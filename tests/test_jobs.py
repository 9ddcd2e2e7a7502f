"""Tests for batch job outputs, idempotency and recovery from failures."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from drainsift import cli
from drainsift.operators.cohort import Cohort
from drainsift.operators.itemsets import Thresholds
from drainsift.operators.records import filter_recent_rates
from drainsift.plans import archive, incremental, mining, rates, requests, usage
from drainsift.queries.inputs import APP, RECENT_CUTOFF, Tables
from drainsift.sources import schemas
from drainsift.sources.app_store import read_by_app
from drainsift.sources.batch_table import BatchTable
from tests.comparison import assert_same_rows
from tests.failures import Stop, fail_before_log_write
from tests.telemetry import EDGE_CASE_NAMES, at, make_df, rate, sample, write

WEEK = 7 * 86400


@pytest.fixture(scope="module")
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


def read_strict_json(path):
    return json.loads(path.read_text(), parse_constant=pytest.fail)


def test_direct_and_staged_jobs_produce_same_rates(spark, tables, tmp_path):
    pairs_path, direct_path, staged_path = (
        str(tmp_path / name) for name in ("pairs", "direct", "staged")
    )
    assert (
        rates.samples_to_pairs(spark, tables.samples_path, pairs_path).schema
        == schemas.PAIR
    )
    staged_df = rates.pairs_to_rates(
        spark, pairs_path, tables.registrations_path, staged_path
    )
    direct_df = rates.samples_to_rates(
        spark, tables.samples_path, tables.registrations_path, direct_path
    )
    assert (
        spark.read.parquet(direct_path).schema
        == spark.read.parquet(staged_path).schema
        == schemas.RATE
    )
    assert_same_rows(direct_df.collect(), staged_df.collect())


def test_recent_rates_is_idempotent_and_does_not_overwrite_output(
    spark, tables, tmp_path
):
    first_df = rates.recent_rates(
        spark, tables.rates_path, str(tmp_path / "once"), RECENT_CUTOFF
    )
    second_df = rates.recent_rates(
        spark, str(tmp_path / "once"), str(tmp_path / "twice"), RECENT_CUTOFF
    )
    with pytest.raises(AnalysisException, match="already exists"):
        rates.recent_rates(
            spark, tables.rates_path, str(tmp_path / "once"), "2030-01-01"
        )
    assert second_df.schema == schemas.RATE
    assert_same_rows(first_df.collect(), second_df.collect())


def test_count_reports_preserve_app_names_and_overwrite_only_their_output(
    spark, tmp_path
):
    names = [*EDGE_CASE_NAMES, "two\nlines", ",", "}", "x" * 60_000]
    old_path = write(tmp_path / "old.parquet", [rate(0, 0.1, ["gone"])], schemas.RATE)
    new_path = write(
        tmp_path / "new.parquet",
        [rate(0, 0.1, names * 2), rate(1, None, ["", None])],
        schemas.RATE,
    )
    for source in (old_path, new_path):
        counts_df = usage.app_counts_report(spark, source, str(tmp_path))
        usage.app_stats_report(spark, source, str(tmp_path))

    expected_counts = {name: 1 if name else 2 for name in names}
    assert (
        read_strict_json(tmp_path / "app_counts.json")
        == dict(counts_df.collect())
        == expected_counts
    )
    expected_lines = [
        f"{name}\t{expected_counts[name]}\n" for name in sorted(names, reverse=True)
    ]
    parts = (tmp_path / "app_stats/MANIFEST").read_text().split()
    assert "".join(
        (tmp_path / "app_stats" / part).read_text() for part in parts
    ) == "".join(expected_lines)
    assert (tmp_path / "old.parquet").exists()


def test_cli_writes_rule_report(spark, tables, tmp_path):
    arguments = [
        "mine_app_rules",
        "--rates",
        tables.rates_path,
        "--output",
        str(tmp_path),
        "--app",
        APP,
    ]
    with pytest.raises(SystemExit):
        cli.main(arguments)
    cli.main(
        [
            *arguments,
            "--min-support",
            "0.05",
            "--min-confidence",
            "0.6",
            "--excluded",
            "temperature,cpu",
        ]
    )

    report = read_strict_json(tmp_path / "report.json")
    assert list(report.items())[:3] == [
        ("applicationName", APP),
        ("minSupport", 0.05),
        ("minConfidence", 0.6),
    ]
    assert list(report["bins"]) == ["rate", "screen", "wifiSpeed", "wifiStrength"]
    assert report["bins"]["wifiSpeed"][-1] == "Infinity"
    assert list(report["rules"][0]) == ["antecedents", "consequents", "confidence"]
    confidences = [rule["confidence"] for rule in report["rules"]]
    assert confidences == sorted(confidences, reverse=True) and confidences[-1] >= 0.6


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_requires_path_arguments(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job.__name__])
    assert "--output" in capsys.readouterr().err.splitlines()[-1]


def test_mining_requests_match_standalone_runs_and_are_processed_once(
    spark, tables, tmp_path
):
    def process_requests():
        return requests.answer_mining_requests(
            spark, tables.requests_path, tables.rates_path, str(tmp_path)
        ).collect()

    def get_report_mtimes():
        return {
            path.name: path.stat().st_mtime_ns
            for path in (tmp_path / "reports").glob("[0-9]*.json")
        }

    pq.write_table(
        pq.read_table(tables.requests_path).slice(0, 2), tmp_path / "early.parquet"
    )
    requests.answer_mining_requests(
        spark, str(tmp_path / "early.parquet"), tables.rates_path, str(tmp_path)
    )
    initial_mtimes = get_report_mtimes()
    # Write a truncated report to simulate an interrupted copy.
    (tmp_path / "reports/2.json").write_text(
        '{"applicationName":"app.mail","rules":[\n'
    )
    results = process_requests()
    final_mtimes = get_report_mtimes()
    assert len(initial_mtimes) == 2 and initial_mtimes.items() < final_mtimes.items()
    assert sorted(final_mtimes) == [f"{n}.json" for n in range(5)]
    assert_same_rows(process_requests(), results)
    assert get_report_mtimes() == final_mtimes

    rejected = BatchTable(spark, str(tmp_path / "rejected")).read().collect()
    assert_same_rows(
        rejected, [(5, "missing_app"), (6, "bad_threshold"), (7, "bad_threshold")]
    )
    for request_id, parameters in {
        1: (APP, 0.05, 0.9, " cpu, temp,temperature,screen "),
        4: ("app.never", 1, 1),
    }.items():
        mining.mine_app_rules(
            spark, tables.rates_path, str(tmp_path / "single"), *parameters
        )
        assert read_strict_json(
            tmp_path / f"reports/{request_id}.json"
        ) == read_strict_json(tmp_path / "single/report.json")
    assert read_strict_json(tmp_path / "reports/2.json")["rules"]
    assert read_strict_json(tmp_path / "reports/4.json")["rules"] == []


def test_pipeline_reuses_completed_stages(spark, tables, tmp_path):
    def run_pipeline(samples_path, output_name):
        output_dir = str(tmp_path / output_name)
        mining.samples_to_rule_report(
            spark,
            samples_path,
            tables.registrations_path,
            output_dir,
            APP,
            RECENT_CUTOFF,
            0.05,
        )
        return read_strict_json(tmp_path / output_name / "report.json")

    with fail_before_log_write("recent/_log"), pytest.raises(Stop):
        run_pipeline(tables.samples_path, "resumed")
    resumed_report = run_pipeline(tables.samples_path, "resumed")
    assert len(BatchTable(spark, str(tmp_path / "resumed/rates")).batches) == 1
    assert resumed_report["rules"] and resumed_report == run_pipeline(
        tables.samples_path, "straight"
    )
    assert (
        run_pipeline(
            write(tmp_path / "other.parquet", [sample(1)], schemas.UPLOAD), "resumed"
        )["rules"]
        == []
    )


def test_text_mining_reuses_loaded_samples_until_input_changes(spark, tmp_path):
    def run_mining(min_support):
        mining.mine_text_rules(
            spark,
            f"{tmp_path}/lines.txt",
            f"{tmp_path}/out",
            min_support,
            0.5,
            "cpu,temp,screen",
        )
        return len(read_strict_json(tmp_path / "out/report.json")["rules"]), BatchTable(
            spark, str(tmp_path / "out/samples")
        )

    (tmp_path / "lines.txt").write_text(
        "0.1;1;1;9;4;9;lte;wifi;-9;9\n0.2;1;500;9;5;9;edge;mobile;-5;99\n"
    )
    (low_support_count, _), (high_support_count, samples) = run_mining(0.5), run_mining(
        1.0
    )
    assert low_support_count and not high_support_count and len(samples.batches) == 1
    (tmp_path / "lines.txt").write_text("0.1;1;1;9;4;9;lte;wifi;-9;9\n")
    assert run_mining(1.0)[0] == 2**6 - 1


def test_mining_accepts_cohort_store_and_rejects_wrong_schema(spark, tables, tmp_path):
    def run_mining(source):
        mining.mine_app_rules(spark, source, str(tmp_path), APP, 0.05, 0.5)
        return read_strict_json(tmp_path / "report.json")

    archive.app_cohort_store(
        spark, tables.rates_path, str(tmp_path / "store"), RECENT_CUTOFF, buckets=2
    )
    rates.recent_rates(
        spark, tables.rates_path, str(tmp_path / "recent"), RECENT_CUTOFF
    )
    report = run_mining(str(tmp_path / "store"))
    assert report["rules"] and report == run_mining(str(tmp_path / "recent"))
    with pytest.raises(ValueError, match="lacks the columns rate_id, s1, s2, rate"):
        run_mining(tables.samples_path)


def test_merges_additional_archive_into_existing_output(spark, tmp_path):
    other_schemas = {
        "pairs": schemas.PAIR,
        "samples": schemas.UPLOAD,
        "registrations": schemas.REGISTRATION,
    }
    empty_inputs = [
        write(tmp_path / f"{name}.parquet", [], schema)
        for name, schema in other_schemas.items()
    ]
    for number in (1, 2):
        source = write(
            tmp_path / f"{number}.parquet",
            [rate(number, 0.1, time=at(number))],
            schemas.RATE,
        )
        assert (
            archive.merge_rate_archive(
                spark, source, *empty_inputs, str(tmp_path / "merged")
            ).count()
            == number
        )


def test_per_app_stores_match_single_app_results(spark, tables, tmp_path):
    mining.mine_rules_per_app(
        spark, tables.rates_path, str(tmp_path / "all"), buckets=2
    )
    cohort = tables.app()
    columns = ["antecedents", "consequent", "confidence"]
    stored_rules = read_by_app(spark, str(tmp_path / "all/rules"), APP).select(*columns)
    assert_same_rows(
        stored_rules.collect(),
        cohort.rules(Thresholds(min_baskets=20)).select(*columns).collect(),
    )
    assert (
        read_by_app(spark, str(tmp_path / "all/bins"), APP).first().bins
        == cohort.bins().first().bins
    )

    archive.app_cohort_store(
        spark, tables.rates_path, str(tmp_path / "cohorts"), RECENT_CUTOFF, buckets=2
    )
    store_cohort = Cohort(read_by_app(spark, str(tmp_path / "cohorts"), APP))
    archive_cohort = Cohort.of_app(
        filter_recent_rates(tables.rates(), RECENT_CUTOFF), APP
    )
    assert_same_rows(store_cohort.baskets.collect(), archive_cohort.baskets.collect())


def test_merge_respects_origin_priority_and_is_idempotent(spark, tmp_path):
    def run_merge(**rows_by_origin):
        dfs_by_origin = {
            origin: make_df(spark, rows, schemas.RATE)
            for origin, rows in rows_by_origin.items()
        }
        return (
            archive.merge_rates(spark, dfs_by_origin, str(tmp_path))
            .select("origin", "rate_id")
            .collect()
        )

    run_merge(
        archive=[rate(9, None, time=at(0)), rate(8, 0.1, uuid=None)],
        samples=[rate(1, 0.1, time=at(WEEK))],
    )
    pairs = [
        rate(rate_id, 0.1, time=end_time)
        for rate_id, end_time in [(2, at(0)), (4, at(WEEK)), (3, at(WEEK)), (5, None)]
    ]
    for _ in range(2):
        assert_same_rows(run_merge(pairs=pairs), [("archive", 9), ("pairs", 3)])
    quarantine_df = (
        BatchTable(spark, str(tmp_path / "quarantine"))
        .read()
        .select("origin", "rate_id")
    )
    assert_same_rows(quarantine_df.collect(), [("archive", 8), ("pairs", 5)])


def test_sample_compaction_is_idempotent_and_output_is_usable_downstream(
    spark, tmp_path
):
    rows = [
        sample(2, received=at(1)),
        sample(1, received=at(9)),
        sample(1, received=at(9)),
        sample(3, time=at(WEEK)),
    ]
    samples_path = write(tmp_path / "samples.parquet", rows, schemas.UPLOAD)
    output_path = str(tmp_path / "compact")
    for _ in range(2):
        compacted_df = archive.compact_samples(spark, samples_path, output_path).select(
            "sample_id", "received_at", "copies"
        )
        assert_same_rows(compacted_df.collect(), [(1, at(9), 3), (3, at(WEEK), 1)])
    assert (
        rates.samples_to_pairs(spark, output_path, str(tmp_path / "pairs")).count() == 1
    )


def test_weekly_batches_resume_after_failure_and_pick_up_added_samples(
    spark, tables, tmp_path
):
    def make_upload(sample_id, seconds, arrival_week):
        return sample(
            sample_id,
            time=at(seconds),
            level=100.0 - sample_id,
            received=at(WEEK * arrival_week),
        )

    def run_incremental():
        rates_df = incremental.incremental_rates(
            spark, str(tmp_path / "in"), tables.registrations_path, str(tmp_path)
        )
        return sorted(
            map(tuple, rates_df.select("s1.sample_id", "s2.sample_id").collect())
        )

    initial_uploads = [
        make_upload(1, 0, 9),
        make_upload(2, 60, 9),
        make_upload(6, 8 * WEEK, 9),
        make_upload(4, 4 * WEEK, 10),
    ]
    write(tmp_path / "in/a.parquet", initial_uploads, schemas.UPLOAD)
    with fail_before_log_write("rates/_log/0000000001"), pytest.raises(Stop):
        run_incremental()
    write(tmp_path / "in/b.parquet", [make_upload(3, 2 * WEEK, 10)], schemas.UPLOAD)
    assert run_incremental() == [(1, 2), (2, 3), (3, 4), (4, 6)]
    batches = BatchTable(spark, str(tmp_path / "rates")).batches
    assert run_incremental() == [(1, 2), (2, 3), (3, 4), (4, 6)]
    assert BatchTable(spark, str(tmp_path / "rates")).batches == batches


def test_late_sample_reads_and_rewrites_few_partitions(
    spark, tables, tmp_path, monkeypatch
):
    table = incremental.IncrementalRates(spark, str(tmp_path), tables.registrations())
    uploads = [
        sample(n, f"device {n % 40}", at(n // 40 * 86400), level=100 - n / 40)
        for n in range(40 * 28)
    ]
    table.apply("history", make_df(spark, uploads, schemas.UPLOAD))
    files_before = set(tmp_path.rglob("*.parquet"))
    count_before = table.rates.read().count()

    scanned_folders = set()
    original_scan = BatchTable._scan
    monkeypatch.setattr(
        BatchTable,
        "_scan",
        lambda self, folders: scanned_folders.update(folders)
        or original_scan(self, folders),
    )
    table.apply(
        "late",
        make_df(spark, [sample(9999, "device 3", at(10.5 * 86400))], schemas.UPLOAD),
    )
    assert (
        len(files_before) == 3 * 4 * 8
        and len(set(tmp_path.rglob("*.parquet")) - files_before) == 3
        and len(scanned_folders) == 7
    )
    assert table.rates.read().count() == count_before + 1


def test_late_samples_do_not_shuffle_other_devices_or_unchanged_rates(
    strained, tmp_path, monkeypatch
):
    table = incremental.IncrementalRates(
        strained, str(tmp_path), make_df(strained, [], schemas.REGISTRATION), buckets=1
    )
    table.apply(
        "first",
        make_df(
            strained,
            [sample(n, f"device {n % 4}", at(n)) for n in range(200)],
            schemas.UPLOAD,
        ),
    )

    row_counts = []
    original_pairs = incremental.registered_pairs
    original_balanced = BatchTable.balanced
    monkeypatch.setattr(
        incremental,
        "registered_pairs",
        lambda *args: row_counts.append(args[0].count()) or original_pairs(*args),
    )
    monkeypatch.setattr(
        BatchTable,
        "balanced",
        lambda self, rows: row_counts.append(rows.count())
        or original_balanced(self, rows),
    )
    uploads = [
        sample(300, "device 0", at(42)),
        *(sample(400 + n, f"device {n}", at(WEEK)) for n in range(4)),
    ]
    table.apply("second", make_df(strained, uploads, schemas.UPLOAD))
    expected = [(n, n + 4) for n in range(196) if n != 40] + [
        (196 + n, 400 + n) for n in range(4)
    ]
    stored_pairs = table.rates.read().select("s1.sample_id", "s2.sample_id")
    assert_same_rows(stored_pairs.collect(), [*expected, (40, 300), (300, 44)])
    assert max(row_counts) == len(uploads) + 50 + 2 * 4
