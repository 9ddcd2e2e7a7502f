"""Validate models and estimates against holdout data and brute-force reference results."""

import collections
import itertools
import json
import math

import numpy as np
import pytest

from drainsift.functions.features import (
    CPU,
    HIGH_DRAIN,
    RATE,
    FeatureSet,
    NumericFeature,
    build_item_array,
)
from drainsift.learning import ridge
from drainsift.learning.attribution import fit_app_weights
from drainsift.learning.clusters import USAGE_SHARES, cluster_profiles
from drainsift.learning.diagnosis_trees import fit_diagnosis_trees
from drainsift.learning.drain_model import DrainModel
from drainsift.learning.supervised_cuts import find_optimal_cuts, fit_supervised_cuts
from drainsift.operators.cohort import Cohort
from drainsift.operators.records import flatten
from drainsift.operators.usage import estimate_distinct_devices
from drainsift.plans import models
from drainsift.queries import sql_parts
from drainsift.queries.inputs import APP, TRAINING_CUTOFF, Tables
from drainsift.sources import schemas
from tests.comparison import assert_same_rows, connect
from tests.telemetry import make_df, rate


@pytest.fixture(scope="module")
def tables(spark, medium_dir):
    return Tables(spark, medium_dir)


def mutual_information(pairs) -> float:
    def entropy(values):
        counts = collections.Counter(values).values()
        return -sum(
            count / len(pairs) * math.log2(count / len(pairs)) for count in counts
        )

    return (
        entropy(pair[0] for pair in pairs)
        + entropy(pair[1] for pair in pairs)
        - entropy(pairs)
    )


def binned_mutual_information(cuts, pairs) -> float:
    return mutual_information(
        [(sum(cut < value for cut in cuts), label) for value, label in pairs]
    )


def split_values_at_cutoff(data_dir, predicate):
    query = f"SELECT rate_id, rate, s2.sample_time > '{TRAINING_CUTOFF}' FROM drain_rates WHERE {predicate}"
    rows = connect(data_dir).sql(query).fetchall()
    return sorted(value for _, value, is_test in rows if is_test is False), {
        n: value for n, value, is_test in rows if is_test
    }


def test_classifier_beats_majority_class_baseline(spark, medium_dir, tables, tmp_path):
    predictions = models.drain_quartile_classifier(
        spark, tables.rates_path, str(tmp_path), TRAINING_CUTOFF
    ).collect()
    train_rates, test_rates = split_values_at_cutoff(medium_dir, "rate BETWEEN 0 AND 1")
    cuts = [train_rates[math.ceil(cut * len(train_rates) / 4) - 1] for cut in (1, 2, 3)]
    quartiles = [
        (rate_id, 1 + sum(cut < value for cut in cuts))
        for rate_id, value in test_rates.items()
    ]
    assert_same_rows([row[:2] for row in predictions], quartiles)

    accuracy = np.mean([row.predicted == row.actual for row in predictions])
    assert (
        accuracy
        >= max(collections.Counter(row.actual for row in predictions).values())
        / len(predictions)
        + 0.1
    )
    evaluation = json.loads((tmp_path / "evaluation.json").read_text())
    assert (evaluation["accuracy"], evaluation["coverage"]) == (
        pytest.approx(accuracy),
        1,
    )
    assert sum(cell["records"] for cell in evaluation["confusion"]) == len(predictions)


def test_regression_beats_median_baseline(spark, medium_dir, tables, tmp_path):
    predictions = models.drain_rate_regression(
        spark, tables.rates_path, str(tmp_path), TRAINING_CUTOFF
    ).collect()
    train_rates, test_rates = split_values_at_cutoff(
        medium_dir, "rate > 0 AND rate <= 1"
    )
    assert_same_rows([row[:2] for row in predictions], test_rates.items())
    assert all(0 <= row.predicted <= 1 for row in predictions)

    errors = {
        "model": np.median([abs(row.predicted - row.rate) for row in predictions]),
        "constant": np.median(
            [abs(np.median(train_rates) - row.rate) for row in predictions]
        ),
    }
    assert errors["model"] <= 0.8 * errors["constant"]
    reported = json.loads((tmp_path / "evaluation.json").read_text())[
        "median_absolute_error"
    ]
    assert reported == pytest.approx(errors, rel=0.02)


def test_classifier_scores_edge_case_records(strained, awkward_dir, tmp_path):
    rates_path = Tables(strained, awkward_dir).rates_path
    predictions = models.drain_quartile_classifier(
        strained, rates_path, str(tmp_path), TRAINING_CUTOFF
    ).collect()
    assert {row.rate_id for row in predictions} == set(
        split_values_at_cutoff(awkward_dir, "rate BETWEEN 0 AND 1")[1]
    )
    assert {row.predicted for row in predictions} <= {1, 2, 3, 4}


def test_regression_warns_and_predicts_zero_without_training_data(
    spark, tables, tmp_path
):
    with pytest.warns(UserWarning, match="no training record"):
        predictions_df = models.drain_rate_regression(
            spark, tables.rates_path, str(tmp_path), "1999-01-01"
        )
    assert {row.predicted for row in predictions_df.collect()} == {0.0}


def test_rule_classifier_reports_coverage_and_accuracy(spark, tables, tmp_path):
    predictions = models.rule_classifier_holdout(
        spark, tables.rates_path, str(tmp_path), APP, TRAINING_CUTOFF
    ).collect()
    covered = [row for row in predictions if row.predicted]
    evaluation = json.loads((tmp_path / "evaluation.json").read_text())
    assert evaluation["coverage"] == len(covered) / len(predictions)
    assert evaluation["accuracy"] == sum(
        row.predicted == row.actual for row in covered
    ) / len(covered)


def assert_minimizes_ridge_loss(rates_df, weight_rows):
    valid_rows = [
        row
        for row in rates_df.select("rate", "apps").collect()
        if row.rate is not None and 0 < row.rate <= 1
    ]
    app_sets = [set(row.apps or ()) - {None} for row in valid_rows]
    counts = collections.Counter(itertools.chain(*app_sets))
    assert {row.app: row.records for row in weight_rows} == {
        app: count for app, count in counts.items() if count >= 20
    }

    design = np.array(
        [[1.0, *[row.app in apps for row in weight_rows]] for apps in app_sets]
    )
    labels = np.log([row.rate for row in valid_rows])
    penalty = np.diag([0.0] + [10.0] * len(weight_rows))

    def loss(weights):
        return ((design @ weights - labels) ** 2).sum() + weights @ penalty @ weights

    (intercept,) = {row.intercept for row in weight_rows}
    min_loss = loss(np.linalg.solve(design.T @ design + penalty, design.T @ labels))
    assert (
        loss(np.array([intercept, *[row.weight for row in weight_rows]]))
        <= min_loss * 1.0001 + 1e-12
    )


def test_app_weights_minimize_ridge_loss(tables):
    assert_minimizes_ridge_loss(
        tables.rates(), fit_app_weights(tables.rates()).collect()
    )


@pytest.mark.parametrize("block_terms", [100, 3])
def test_app_weights_handle_collinear_and_constant_features(spark, block_terms):
    app_lists = [
        [
            "always",
            *["twin", "", None] * (n % 2),
            *["third"] * (n % 3 == 0),
            f"rare {n}",
        ]
        for n in range(90)
    ]
    rates_df = make_df(
        spark,
        [
            rate(n, 0.001 * len(apps) + n / 1e5, apps)
            for n, apps in enumerate(app_lists)
        ],
        schemas.RATE,
    )
    assert_minimizes_ridge_loss(
        rates_df, fit_app_weights(rates_df, block_terms=block_terms).collect()
    )


def many_apps(spark):
    """Generate rate records for 1,300 apps with app-specific effects. All records share the same rate_id."""
    return spark.range(12_000).selectExpr(
        "0L AS rate_id",
        "transform(sequence(1, 4), n -> string(pmod(xxhash64(id, n), if(n = 1, 10, 1300)))) AS apps",
        "exp(aggregate(apps, -7D, (total, app) -> total + int(app) % 7 / 10) + id % 5 / 10) AS rate",
    )


def test_app_weights_scale_beyond_1024_apps(spark):
    weight_rows = fit_app_weights(many_apps(spark)).collect()
    assert len(weight_rows) > 1024
    assert_minimizes_ridge_loss(many_apps(spark), weight_rows)


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(ridge, "_STEPS_PER_BLOCK", 1)
    monkeypatch.setattr(ridge, "_SWEEPS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        fit_app_weights(many_apps(spark))


def test_model_detects_rare_high_drain_app_among_common_apps(spark):
    train_rows = [rate(n, 0.001, [f"app {n % 600}"]) for n in range(30_000)] + [
        rate(0, 0.1, ["hog"])
    ] * 40
    model = DrainModel.fit(flatten(make_df(spark, train_rows, schemas.RATE)))
    test_rows = [
        rate(0, None, ["hog"]),
        rate(1, None, ["app 1"]),
        rate(2, None, ["unseen"]),
    ]
    high_drain, *others = (
        model.score(flatten(make_df(spark, test_rows, schemas.RATE)))
        .orderBy("rate_id")
        .collect()
    )
    assert high_drain.expected_rate > 0.03 and [
        row.expected_rate for row in others
    ] == pytest.approx([0.001] * 2, rel=0.05)


def test_clusters_are_compact_and_centroids_are_saved(
    spark, medium_dir, tables, tmp_path
):
    devices = models.device_usage_clusters(
        spark, tables.rates_path, str(tmp_path)
    ).collect()
    items = ["cpu=q4", "screen=q4", "netType=mobile", "distance=yes"]
    share_exprs = [f"avg(list_contains(items, '{item}')::INT)" for item in items]
    query = f"SELECT uuid, {', '.join(share_exprs)} FROM baskets WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(*) >= 10"
    expected = (
        connect(medium_dir)
        .sql(sql_parts.build_statement(sql_parts.FLEET_BASKETS, query))
        .fetchall()
    )
    assert_same_rows([row[:5] for row in devices], expected)

    points = np.array([row[1:5] for row in devices])
    cluster_ids = np.array([row.cluster_no for row in devices])
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.98
    assert ((points - centroids[cluster_ids]) ** 2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    saved = json.loads((tmp_path / "centres.json").read_text())
    assert np.array([list(centroid.values()) for centroid in saved]) == pytest.approx(
        centroids, abs=0.01
    )


@pytest.mark.parametrize("distinct", [0, 1, 2, 4])
def test_up_to_k_distinct_points_get_separate_clusters(spark, distinct):
    points = [
        (point / 4, 0.0, 0.0, 0.0)
        for point in range(distinct)
        for _ in range(1 if point else 200)
    ]
    clustered_df, _ = cluster_profiles(
        make_df(spark, points, ", ".join(f"{share} double" for share in USAGE_SHARES)),
        4,
        seed=0,
    )
    assert (
        clustered_df.select("cluster_no").distinct().count()
        == clustered_df.distinct().count()
        == distinct
    )


def test_optimal_cuts_match_exhaustive_search():
    for counts in np.random.default_rng(0).integers(1, 9, size=(5, 8, 3)):
        pairs = [
            (bin_index, label)
            for (bin_index, label), count in np.ndenumerate(counts)
            for _ in range(count)
        ]
        candidates = [
            cuts for size in range(4) for cuts in itertools.combinations(range(7), size)
        ]
        gains = {cuts: binned_mutual_information(cuts, pairs) for cuts in candidates}
        cuts, gain = find_optimal_cuts(counts.astype(float), 3)
        assert gain == pytest.approx(max(gains.values())) == gains[tuple(cuts)]
    assert find_optimal_cuts(np.array([[3.0, 4.0]]), 3) == ([], 0.0)


def test_supervised_cuts_are_near_optimal(tables):
    cohort = tables.app()
    rows_by_feature = {
        row.feature: row for row in fit_supervised_cuts(cohort).collect()
    }
    assert len(rows_by_feature) == 6 and rows_by_feature[CPU.name].bits > 0.1
    for feature in cohort.features.binned[1:]:
        pairs = (
            cohort.labelled.select(
                feature.binned_value().alias("value"), RATE.label_column
            )
            .dropna()
            .collect()
        )
        row = rows_by_feature[feature.name]
        cuts = [cut for cut in (row.cut1, row.cut2, row.cut3) if cut is not None]
        values, counts = sorted({value for value, _ in pairs}), collections.Counter(
            map(tuple, pairs)
        )
        assert row.n_values == len(pairs) and cuts == sorted(set(cuts) & set(values))
        assert row.bits == pytest.approx(binned_mutual_information(cuts, pairs))
        contingency = np.array(
            [[counts[value, label] for label in RATE.labels] for value in values],
            dtype=float,
        )
        assert row.bits >= find_optimal_cuts(contingency, 3)[1] - 0.003


def test_supervised_cuts_find_narrow_ranges_within_initial_histogram_bins(spark):
    df = spark.range(51_200).selectExpr(
        "id / 512 AS cpu",
        "if(id BETWEEN 150 AND 249 OR id >= 51150, 0.5D, 0.001D) AS rate",
    )
    (row,) = fit_supervised_cuts(Cohort(df, FeatureSet(RATE, (CPU,)))).collect()
    pairs = [tuple(record) for record in df.collect()]
    # Three cuts separate the labels perfectly, so the maximum information gain equals the label entropy.
    max_gain = mutual_information([(label, label) for _, label in pairs])
    assert binned_mutual_information(
        [149 / 512, 249 / 512, 51149 / 512], pairs
    ) == pytest.approx(max_gain)
    assert row.bits == pytest.approx(
        binned_mutual_information([row.cut1, row.cut2, row.cut3], pairs)
    )
    assert row.bits >= min(0.95 * max_gain, max_gain - 0.005)


def test_supervised_cuts_with_tight_tolerance_are_optimal_for_extreme_values(spark):
    values = [
        -math.inf,
        -1e300,
        -5e-324,
        0.0,
        1.0,
        math.nextafter(1, 2),
        1e300,
        math.inf,
    ]
    pairs = [(value, float(i in (1, 2, 5))) for i, value in enumerate(values)]
    pairs += [(2.0 + i, 0.0) for i in range(5000)]
    features = FeatureSet(RATE, (NumericFeature("cpu", "cpu"),))
    df = make_df(spark, pairs, "cpu double, rate double")
    (row,) = fit_supervised_cuts(
        Cohort(df, features), most_cuts=4, share=1, slack_bits=1e-9
    ).collect()
    assert row[2:6] == (-math.inf, -5e-324, 1.0, values[5])


def test_trees_report_node_counts_and_maximize_information_gain(tables):
    nodes = fit_diagnosis_trees(tables.rates(), min_share=0.2).collect()
    assert len({node.app for node in nodes}) > 2
    cohort = tables.app()
    baskets = [
        set(row[0])
        for row in cohort.labelled.select(
            build_item_array(cohort.features.all)
        ).collect()
    ]
    baskets_by_node = {
        1: [
            basket
            for basket in baskets
            if any(item.startswith("rate=") for item in basket)
        ]
    }
    min_leaf_size = max(20, len(baskets_by_node[1]) / 100)

    for node in sorted(node for node in nodes if node.app == APP):
        node_baskets = baskets_by_node.pop(node.node_no)
        assert (node.records, node.high_records) == (
            len(node_baskets),
            sum(HIGH_DRAIN in basket for basket in node_baskets),
        )
        if node.split_item:
            counts = collections.Counter(
                item
                for basket in node_baskets
                for item in basket
                if not item.startswith("rate=")
            )
            candidates = [
                item
                for item, count in counts.items()
                if min(count, len(node_baskets) - count) >= min_leaf_size
            ]
            gains = {
                item: mutual_information(
                    [(item in b, HIGH_DRAIN in b) for b in node_baskets]
                )
                for item in candidates
            }
            assert gains[node.split_item] == pytest.approx(max(gains.values()))
            baskets_by_node[2 * node.node_no] = [
                basket for basket in node_baskets if node.split_item in basket
            ]
            baskets_by_node[2 * node.node_no + 1] = [
                basket for basket in node_baskets if node.split_item not in basket
            ]
    assert not baskets_by_node and max(node.depth for node in nodes) == 3


def test_distinct_device_estimates_are_within_tolerance(spark):
    flat_df = spark.range(120_000).selectExpr(
        "if(id = 0, '', string(id % 50000)) AS uuid",
        "if(id < 30000, TIMESTAMP_NTZ '2016-06-30 23:59:59', TIMESTAMP_NTZ '2016-07-01 00:00:00') AS end_time",
        "array('wide', 'wide', if(id = 0, 'lone', NULL)) AS apps",
    )
    assert {
        (row.app, row.period): (row.records, row.devices)
        for row in estimate_distinct_devices(flat_df).collect()
    } == {
        ("lone", "2016-06"): (1, 1),
        ("lone", "all"): (1, 1),
        ("wide", "2016-06"): (30_000, pytest.approx(30_000, rel=0.05)),
        ("wide", "2016-07"): (90_000, pytest.approx(50_000, rel=0.05)),
        ("wide", "all"): (120_000, pytest.approx(50_001, rel=0.05)),
    }
