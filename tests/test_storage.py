"""Test batch tables, app stores, document I/O and shared folder configuration."""

import datetime
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from drainsift.sources.app_store import read_by_app, write_by_app
from drainsift.sources.batch_table import BatchTable
from drainsift.sources.documents import load_cuts, save_cuts
from drainsift.sources.files import Files
from drainsift.sources.reports import read_counts_tsv, write_counts_tsv
from drainsift.workspace import CHECKPOINT_SETTING, scratch_path, get_shared_folder
from tests.comparison import assert_same_rows
from tests.failures import Stop, fail_before_log_write
from tests.telemetry import INF, EDGE_CASE_NAMES, make_df

MONDAY = datetime.date(2016, 8, 22)
TUESDAY = datetime.date(2016, 8, 23)


def make_daily_df(spark, *rows):
    return make_df(spark, rows, "day date, n long")


def summed(rows):
    return rows.groupBy("day").agg(F.sum("n").alias("n"))


def test_batch_writes_are_idempotent(spark, tmp_path):
    for _ in range(2):
        table = BatchTable(spark, str(tmp_path), "day")
        table.append("one", make_daily_df(spark, (MONDAY, 1), (None, 2)))
        table.merge("two", make_daily_df(spark, (None, 3), (TUESDAY, 4)), summed)
    assert table.batches == ["one", "two"]
    assert_same_rows(table.read().collect(), [(MONDAY, 1), (None, 5), (TUESDAY, 4)])
    assert_same_rows(table.read([str(MONDAY), "1999-01-01"]).collect(), [(MONDAY, 1)])


def test_merge_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "day")
    table.append("one", make_daily_df(spark, (MONDAY, 1), (TUESDAY, 1)))
    files_before = table.read([str(MONDAY)]).inputFiles()
    table.merge("two", make_daily_df(spark, (TUESDAY, 1)), summed)
    assert table.read([str(MONDAY)]).inputFiles() == files_before


def test_compaction_preserves_rows_and_reduces_file_count(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "day")
    for i in range(3):
        table.append(f"batch-{i}", make_daily_df(spark, (MONDAY, i)))
    table.compact(table.partitions)
    assert len(table.read().inputFiles()) == 1
    assert_same_rows(table.read().collect(), [(MONDAY, i) for i in range(3)])


def test_accumulate_rarely_rewrites_large_initial_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "tier")
    table.accumulate(
        "large",
        make_daily_df(
            spark, *[(MONDAY + datetime.timedelta(n), 1) for n in range(500)]
        ),
        summed,
        3,
    )
    rows_written = []
    for i in range(10):
        table.accumulate(f"small-{i}", make_daily_df(spark, (MONDAY, 1)), summed, 3)
        rows_written.append(table.read_batch(f"small-{i}").count())
    assert rows_written == [1, 500, 1, 1, 1, 1, 1, 500, 1, 1]
    assert summed(table.read()).filter("n > 1").collect() == [(MONDAY, 11)]


def test_most_log_entries_are_incremental(spark, tmp_path):
    BatchTable(spark, str(tmp_path), "n").append(
        "many", make_daily_df(spark, *[(MONDAY, n) for n in range(50)])
    )
    for i in range(5):
        BatchTable(spark, str(tmp_path)).append(
            f"few-{i}", make_daily_df(spark, (TUESDAY, 0)), dropping=[str(i + 1)]
        )
    assert (
        sum(
            "folders" in json.loads(entry.read_text())
            for entry in tmp_path.glob("_log/*.json")
        )
        == 2
    )
    assert sorted(
        row.n for row in BatchTable(spark, str(tmp_path)).read().collect()
    ) == [0] * 6 + [*range(6, 50)]


def test_uncommitted_write_is_not_visible(spark, tmp_path):
    BatchTable(spark, str(tmp_path)).append("one", make_daily_df(spark, (MONDAY, 1)))
    with fail_before_log_write("two.json"), pytest.raises(Stop):
        BatchTable(spark, str(tmp_path)).replace(
            "two", make_daily_df(spark, (MONDAY, 2))
        )
    table = BatchTable(spark, str(tmp_path))
    assert_same_rows(table.read().collect(), [(MONDAY, 1)])
    assert len(table.unused_folders()) == 1


def test_cleanup_removes_only_superseded_folders_from_current_run(spark, tmp_path):
    previous_table = BatchTable(spark, str(tmp_path))
    previous_table.append("earlier", make_daily_df(spark, (MONDAY, 0)))
    previous_folders = set(tmp_path.glob("data/write_id=*"))
    table = BatchTable(spark, str(tmp_path))
    for version in range(4):
        table.replace(f"version-{version}", make_daily_df(spark, (MONDAY, version)))
    folders = set(tmp_path.glob("data/write_id=*"))
    assert previous_folders < folders and len(folders) == 3
    assert previous_folders < set(map(Path, table.unused_folders()))


def test_concurrent_write_conflict_raises(spark, tmp_path):
    first_writer = BatchTable(spark, str(tmp_path))
    second_writer = BatchTable(spark, str(tmp_path))
    first_writer.append("one", make_daily_df(spark, (MONDAY, 1)))
    with pytest.raises(RuntimeError):
        second_writer.append("other", make_daily_df(spark, (MONDAY, 2)))


def test_empty_table_preserves_schema(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "day")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append("none", make_daily_df(spark))
    assert (table.read().dtypes, table.read().count()) == (
        [("day", "date"), ("n", "bigint")],
        0,
    )


def test_read_by_app_scans_only_matching_bucket(spark, tmp_path):
    names = [*EDGE_CASE_NAMES, "x" * 5000]
    store = tmp_path / "store"
    write_by_app(
        make_df(spark, list(zip(names, range(99))), "app string, n int"),
        str(store),
        buckets=4,
    )
    for i, name in enumerate(names):
        assert [
            tuple(row) for row in read_by_app(spark, str(store), name).collect()
        ] == [(name, i)]

    # Corrupt the files in all other buckets so that reading any of them would fail.
    app_file = read_by_app(spark, str(store), "").select(F.input_file_name()).first()[0]
    for part_file in store.glob("*/*.parquet"):
        if part_file.parent.name not in app_file:
            part_file.write_bytes(b"corrupted for the test")
    assert read_by_app(spark, str(store), "").count() == 1


def test_write_document_concatenates_parts_in_order(spark, tmp_path):
    path = tmp_path / "numbers.json"
    lines_df = (
        spark.range(300, numPartitions=12).filter("id >= 60").selectExpr("string(id)")
    )
    Files(spark, str(path)).write_document(str(path), lines_df, "[", ", ", "]")
    assert json.loads(path.read_text()) == list(range(60, 300))
    assert not list(tmp_path.glob("_staging*"))


def test_write_documents_preserves_line_order_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    lines_df = session.range(300).selectExpr(
        "int(id > 3) AS document", "-id AS line_no", "string(id) AS line"
    )
    Files(session, str(tmp_path)).write_documents(str(tmp_path), lines_df, ".txt")
    assert (tmp_path / "0.txt").read_text().split() == list("3210")
    assert (tmp_path / "1.txt").read_text().split() == [
        str(i) for i in range(299, 3, -1)
    ]


def test_write_parts_preserves_order_and_replaces_previous_parts(spark, tmp_path):
    files = Files(spark, str(tmp_path))
    for row_count, num_partitions in [(300, 12), (7, 2)]:
        files.write_parts(
            str(tmp_path),
            spark.range(row_count, numPartitions=num_partitions).selectExpr(
                "string(id)"
            ),
        )
        parts = [Path(part).read_text() for part in files.listed_parts(str(tmp_path))]
        assert len(parts) == num_partitions and "".join(parts).split() == [
            str(i) for i in range(row_count)
        ]


def test_escaped_counts_tsv_round_trips(spark, tmp_path):
    counts = [
        (name, i)
        for i, name in enumerate(
            [*EDGE_CASE_NAMES, "a\nb", "x\t1\ny", "\r", "%0A", "%250A"]
        )
    ]
    write_counts_tsv(
        make_df(spark, counts, "app string, records long"), str(tmp_path), escaped=True
    )
    assert_same_rows(read_counts_tsv(spark, str(tmp_path)).collect(), counts)


def test_write_document_does_not_overwrite_folder(spark, tmp_path):
    existing_file = tmp_path / "report/kept.txt"
    existing_file.parent.mkdir()
    existing_file.touch()
    with pytest.raises(Py4JJavaError):
        Files(spark, str(tmp_path)).write_document(
            str(existing_file.parent), spark.sql("SELECT 'line'")
        )
    assert existing_file.exists()


def test_saved_cuts_round_trip_and_cannot_be_overwritten(spark, tmp_path):
    cuts = {"rate": [-INF, 0.1 + 0.2, INF], "cpu": []}
    save_cuts(spark, str(tmp_path / "cuts.json"), cuts)
    with pytest.raises(FileExistsError):
        save_cuts(spark, str(tmp_path / "cuts.json"), {})
    assert load_cuts(spark, str(tmp_path / "cuts.json")) == cuts


def test_scratch_path_uses_session_checkpoint_setting(spark, tmp_path):
    session = SimpleNamespace(
        conf={CHECKPOINT_SETTING: f"{tmp_path}/"}, sparkContext=spark.sparkContext
    )
    assert scratch_path(session, "rates").startswith(f"{tmp_path}/rates-")


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
