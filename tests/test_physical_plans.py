"""Test the physical plan properties required to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from drainsift.operators.baskets import count_baskets
from drainsift.operators.cohort import Cohort
from drainsift.operators.itemsets import Thresholds
from drainsift.operators.rules import mine_target_rules
from drainsift.plans.archive import merge_rates
from drainsift.plans.rates import derive_from_samples
from drainsift.queries.catalog import QUERIES
from drainsift.queries.inputs import APP, Tables
from drainsift.session import TASK_ROWS_SETTING
from drainsift.sources import records
from drainsift.sources.schemas import RATE
from tests import telemetry


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_count_baskets_prunes_columns_and_preaggregates_before_single_shuffle(
    spark, small_dir, plan_of
):
    cohort = Cohort.of_app(
        Tables(spark, small_dir).rates(), APP, cuts={"cpu": [1, 2, 3]}
    )
    plan = plan_of(count_baskets(cohort.labelled, cohort.features))
    read_schema = re.search(r"ReadSchema: (.*)", plan)[1]
    assert "cpu_usage" in read_schema and not re.search(
        "s1|uuid|battery_state|model", read_schema
    )
    assert get_plan_operators(plan)[-4:] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "AdaptiveSparkPlan",
    ]
    assert get_plan_operators(plan).count("Exchange") == 1


def test_filter_recent_pushes_down_predicates(spark, small_dir, plan_of):
    pushed_filters = re.search(
        r"PushedFilters: (.*)", plan_of(QUERIES["filter_recent"](spark, small_dir))
    )[1]
    assert (
        "GreaterThan(s2.sample_time" in pushed_filters
        and "GreaterThanOrEqual(rate" in pushed_filters
    )


def test_pairing_and_registration_lookup_share_one_shuffle_and_sort(
    spark, small_dir, plan_of
):
    tables = Tables(spark, small_dir)
    operators = get_plan_operators(
        plan_of(
            derive_from_samples(spark, tables.samples_path, tables.registrations_path)
        )
    )
    assert (operators.count("Exchange"), operators.count("Sort")) == (1, 1)
    assert not [operator for operator in operators if "Join" in operator]


@pytest.mark.parametrize("rivals, shuffles", [(1, 1), (60, 2)])
def test_merge_adds_second_shuffle_only_to_deduplicate_skewed_keys(
    strained, tmp_path, monkeypatch, plan_of, rivals, shuffles
):
    plans, write_parquet = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(plan_of(writer._df))
        or write_parquet(writer, path),
    )
    rows = [
        telemetry.rate(n, 0.1, time=telemetry.at(min(n, 49) * 86400))
        for n in range(50 + rivals)
    ]
    merged_df = merge_rates(
        strained, {"pairs": telemetry.make_df(strained, rows, RATE)}, str(tmp_path)
    )
    assert sorted(row.rate_id for row in merged_df.collect()) == list(range(50))
    assert get_plan_operators(plans[-1]).count("Exchange") == shuffles


def test_cube_shuffles_only_in_first_step(spark, small_dir, plan_of):
    cohort = Tables(spark, small_dir).app()
    plan = plan_of(
        mine_target_rules(cohort.baskets, cohort.features, Thresholds())
    ).split("Subqueries")[0]
    assert get_plan_operators(plan).count("Exchange") == 2


@pytest.mark.parametrize("partitions, expected", [(None, 2000), (10, 10)])
def test_cube_uses_shuffle_partitions_unless_overridden(
    spark, small_dir, plan_of, partitions, expected
):
    session = spark.newSession()
    cohort = Tables(session, small_dir).app()
    baskets_df = cohort.baskets
    session.conf.set("spark.sql.shuffle.partitions", 2000)
    plan = plan_of(
        mine_target_rules(
            baskets_df, cohort.features, Thresholds(), partitions=partitions
        )
    )
    assert f", {expected}), REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize(
    "name", ["answer_mining_requests", "rule_stability", "sampled_rule_preview"]
)
def test_archive_is_scanned_once(spark, small_dir, monkeypatch, name):
    session = spark.newSession()
    rows_scanned = spark.sparkContext.accumulator(0)
    original_read = records.read_records
    session.conf.set(TASK_ROWS_SETTING, 50)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    def read_and_count(spark, path, schema):
        df = original_read(spark, path, schema)
        return df.mapInArrow(count_rows, schema) if schema == RATE else df

    row_count = Tables(session, small_dir).rates().count()
    monkeypatch.setattr(records, "read_records", read_and_count)
    assert (
        QUERIES[name](session, small_dir).collect() and rows_scanned.value == row_count
    )


def test_top_apps_applies_window_group_limit_before_shuffle(spark, small_dir, plan_of):
    assert (
        get_plan_operators(
            plan_of(QUERIES["top_apps_per_model"](spark, small_dir))
        ).count("WindowGroupLimit")
        == 2
    )


@pytest.mark.parametrize(
    "name",
    [
        "attach_registration",
        "os_change_drain",
        "prune_rules",
        "rule_app_contrast",
        "app_drain_contrast",
    ],
)
def test_queries_use_equi_joins_and_no_python_udfs(strained, small_dir, plan_of, name):
    assert not re.search(
        "NestedLoop|Cartesian|Python|Pandas",
        plan_of(QUERIES[name](strained, small_dir)),
    )
