import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import randn

from logwarden.operators.features import FEATURES
from logwarden.operators.forest import ForestSettings, IsolationForest, sample_events
from logwarden.plans import detection
from logwarden.sources.store import Store
from tests.support import assert_same_rows, collect_by_key, collect_rows

SMALL_FOREST_SETTINGS = ForestSettings(trees=30, features=("x", "y", "constant"))


def average_path_length(size):
    if size <= 2:
        return size - 1
    return 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size


def reference_anomaly_score(nodes, event):
    """Compute an event's anomaly score by traversing each tree node by node."""
    roots = [node for (_, node_id), node in nodes.items() if node_id == 0]
    total = 0
    for node in roots:
        while node["feature"]:
            child_key = (
                "left_id" if event[node["feature"]] <= node["threshold"] else "right_id"
            )
            node = nodes[node["tree_id"], node[child_key]]
        total += node["depth"] + average_path_length(node["node_size"])
    return 2 ** (-total / len(roots) / average_path_length(roots[0]["node_size"]))


def reference_path_lengths(sample, rows, rng, depth=0):
    """Recursively build one isolation tree from `sample` and return each row's path length."""
    splittable_columns = np.flatnonzero(np.ptp(sample, axis=0))
    lengths = np.full(len(rows), float(depth + average_path_length(len(sample))))
    if depth < 8 and len(splittable_columns):
        column = rng.choice(splittable_columns)
        threshold = rng.uniform(sample[:, column].min(), sample[:, column].max())
        for compare in (np.less_equal, np.greater):
            subsample = sample[compare(sample[:, column], threshold)]
            mask = compare(rows[:, column], threshold)
            lengths[mask] = reference_path_lengths(
                subsample, rows[mask], rng, depth + 1
            )
    return lengths


def index_nodes_by_id(nodes):
    return {(node["tree_id"], node["node_id"]): node for node in collect_rows(nodes)}


def points(spark, count):
    return spark.range(count).selectExpr(
        "id AS event_id", "sin(id) AS x", "id % 3 AS y", "1 AS constant"
    )


@pytest.fixture(scope="module")
def nodes(spark, awkward_inputs):
    return index_nodes_by_id(detection.train_isolation_forest(spark, awkward_inputs))


@pytest.fixture(scope="module")
def scores(spark, awkward_inputs):
    scored_df = detection.forest_anomaly_scores(spark, awkward_inputs)
    return scored_df.toArrow().to_pandas().set_index("event_id").sort_index()


def test_forest_without_splits_has_zero_feature_contributions(spark):
    forest = IsolationForest.train(
        points(spark, 1), Store(spark), SMALL_FOREST_SETTINGS
    )

    attribution = forest.attribute(points(spark, 1)).first()

    assert (attribution.contributions, attribution.top_feature) == ([0, 0, 0], None)


def test_trees_are_well_formed(nodes):
    assert [nodes[tree, 0]["node_size"] for tree in range(200)] == [256] * 200
    for (tree, _), node in nodes.items():
        if node["feature"] is None:
            assert node["threshold"] is node["left_id"] is node["right_id"] is None
            continue
        children = nodes[tree, node["left_id"]], nodes[tree, node["right_id"]]
        assert node["feature"] in FEATURES and node["depth"] < 8
        assert sum(child["node_size"] for child in children) == node["node_size"]
        assert all(
            c["node_size"] > 0 and c["depth"] == node["depth"] + 1 for c in children
        )


def test_scores_above_90th_percentile_are_outliers(scores):
    expected = np.percentile(scores.anomaly_score, 90) - scores.anomaly_score
    assert np.allclose(scores.decision_value, expected, rtol=0, atol=1e-12)
    assert scores.is_outlier.eq(scores.decision_value < 0).all()


def test_scores_are_stable_across_seeds(spark, awkward_inputs, scores):
    reseeded_scores = detection.forest_anomaly_scores(
        spark, awkward_inputs, ForestSettings(seed=7)
    )
    reseeded_scores = pd.Series(
        collect_by_key(reseeded_scores, "event_id", "anomaly_score")
    ).sort_index()
    assert 0 < (reseeded_scores - scores.anomaly_score).abs().mean() <= 0.02
    assert reseeded_scores.rank().corr(scores.anomaly_score.rank()) >= 0.97


def test_saved_model_trained_on_sample_approximates_full_model(
    spark, awkward_inputs, scores, tmp_path
):
    result = detection.score_with_saved_model(spark, awkward_inputs, str(tmp_path))
    result = result.toArrow().to_pandas().set_index("event_id").sort_index()

    assert result.index.equals(scores.index) and result.in_sample.sum() == 1_200
    assert (result.anomaly_score - scores.anomaly_score).abs().mean() <= 0.03
    offset = np.percentile(result.anomaly_score[result.in_sample == 1], 90)
    assert np.allclose(
        result.ml_score, result.anomaly_score - offset, rtol=0, atol=1e-12
    )
    timings = collect_by_key(
        Store(spark, str(tmp_path)).read("stage_timings"), "stage", "events_per_second"
    )
    assert timings.keys() == {"features", "training", "scoring", "total"}


def test_approximate_risk_has_same_anomaly_scores_and_close_percentiles(
    spark, awkward_inputs, scores
):
    result = detection.approx_risk_scores(spark, awkward_inputs)
    result = result.toArrow().to_pandas().set_index("event_id").sort_index()

    assert result.anomaly_score.equals(scores.anomaly_score)
    assert (
        result.percentile - scores.anomaly_score.rank(pct=True)
    ).abs().max() <= 0.001
    risk_cap = np.where(result.is_routine, 45, 100)
    expected = np.minimum(
        100 * result.percentile**2.5 + result.boost, risk_cap
    ).round(1)
    assert result.risk_score.equals(expected)


def test_training_ignores_row_order_and_partitioning(spark):
    events = points(spark, 30_000)
    forests = (
        IsolationForest.train(df, Store(spark), SMALL_FOREST_SETTINGS)
        for df in (
            events.coalesce(1),
            events.repartition(7, "y").sortWithinPartitions("x"),
        )
    )
    first, second = (index_nodes_by_id(forest.nodes) for forest in forests)
    assert first == second
    assert {node["feature"] for node in first.values()} == {"x", "y", None}


def test_reloaded_forest_separates_held_out_outliers_from_inliers(spark, tmp_path):
    inliers = points(spark, 4_000).withColumns({"x": randn(1), "y": randn(2)})
    outliers = spark.range(40).selectExpr(
        "5 * cos(id) AS x", "5 * sin(id) AS y", "1 AS constant"
    )
    store = Store(spark, str(tmp_path))
    holdout_df = inliers.where("event_id >= 2000")
    settings = replace(SMALL_FOREST_SETTINGS, trees=200)
    trained_forest = IsolationForest.train(
        inliers.where("event_id < 2000"), store, settings
    )
    trained_forest.save_settings(store)

    loaded_forest = IsolationForest.load(store)

    assert_same_rows(loaded_forest.score(holdout_df), trained_forest.score(holdout_df))
    inlier_scores, outlier_scores = (
        loaded_forest.score(df).toArrow()["anomaly_score"].to_numpy()
        for df in (holdout_df, outliers)
    )
    roc_auc = np.mean(outlier_scores[:, np.newaxis] > inlier_scores)
    assert roc_auc > 0.99


@pytest.mark.parametrize("count", [2, 5, 700])
def test_scores_match_reference_traversal_for_any_sample_size(spark, count):
    events = points(spark, count)
    forest = IsolationForest.train(
        events, Store(spark), replace(SMALL_FOREST_SETTINGS, sample_size=600)
    )
    nodes = index_nodes_by_id(forest.nodes)

    assert max(node["depth"] for node in nodes.values()) == math.ceil(
        math.log2(min(count, 600))
    )
    for event in collect_rows(forest.score(events)):
        assert event["anomaly_score"] == pytest.approx(
            reference_anomaly_score(nodes, event), 1e-12
        )


@pytest.mark.parametrize("count", [1, 50])
def test_identical_events_get_neutral_anomaly_score(spark, count):
    events = points(spark, count)
    forest = IsolationForest.train(
        events, Store(spark), replace(SMALL_FOREST_SETTINGS, features=("constant",))
    )
    assert forest.nodes.count() == SMALL_FOREST_SETTINGS.trees
    scores = [row.anomaly_score for row in forest.score(events).collect()]
    assert scores == pytest.approx([0.5] * count)


def test_sampling_is_uniform_across_table(spark):
    sample = collect_by_key(
        sample_events(points(spark, 200_000), 2_000, seed=1), "event_id"
    )
    decile_counts = Counter(event_id // 20_000 for event_id in sample)
    assert len(sample) == 2_000
    assert all(140 < decile_counts[decile] < 260 for decile in range(10))
