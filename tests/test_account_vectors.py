"""Scores are joined to events by account, so scoring never sorts, shuffles or sends wide rows to Python."""

import pytest

from logwarden.operators import features
from logwarden.operators.detector import detect
from logwarden.operators.forest import ForestSettings, IsolationForest
from logwarden.plans.audit_data import AuditData
from logwarden.sources.store import Store
from tests.support import collect_by_key, get_operators_above_first_scan
from tests.tables import MIXED_EVENT_COUNT, write_mixed_inputs


@pytest.fixture(scope="module")
def data(strained_spark, tmp_path_factory):
    return AuditData(
        strained_spark, write_mixed_inputs(tmp_path_factory.mktemp("mixed"))
    )


def test_events_are_shuffled_and_sorted_once_without_broadcast_joins(data):
    store = Store(data.spark)
    scored_df = data.scored_in_full(store)

    operators = get_operators_above_first_scan(scored_df)
    assert (operators.count("Exchange"), operators.count("Sort")) == (1, 1)
    assert not {"ArrowEvalPython", "Union"} & set(operators)

    expected_df = detect(data.features, IsolationForest.load(store), Store(data.spark))
    assert scored_df.columns == expected_df.columns
    assert collect_by_key(scored_df, "event_id") == collect_by_key(
        expected_df, "event_id"
    )


def test_large_log_is_not_coalesced_into_few_partitions(spark, data, monkeypatch):
    monkeypatch.setattr(features, "EVENTS_PER_TASK", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", MIXED_EVENT_COUNT + 1)

    assert (
        AuditData(session, data.source).features.rdd.getNumPartitions()
        >= MIXED_EVENT_COUNT
    )


@pytest.mark.parametrize("inputs", [("export_deviation",), ("hour", "is_export")])
def test_forest_supports_custom_feature_columns(data, inputs):
    store = Store(data.spark)
    scored_df = data.scored_in_full(store, ForestSettings(trees=5, features=inputs))

    expected = collect_by_key(
        IsolationForest.load(store).score(data.features), "event_id", "anomaly_score"
    )
    assert collect_by_key(scored_df, "event_id", "anomaly_score") == expected
