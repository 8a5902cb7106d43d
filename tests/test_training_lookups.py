"""Tests that shuffles are limited to sampled accounts in training and packed labels in ranking."""

from logwarden.operators import features
from logwarden.operators.forest import ForestSettings
from logwarden.plans.audit_data import AuditData
from logwarden.sources.store import Store
from tests.support import assert_same_rows, record_calls
from tests.tables import make_event, write_inputs
from tests.traffic import sum_shuffle_metric

ACCOUNT_COUNT = 1_000


def test_training_shuffles_only_sampled_accounts_without_changing_forest(
    spark, tmp_path, monkeypatch
):
    user_ids = [*(f"u{n}" for n in range(ACCOUNT_COUNT)), *[None, ""] * 200]
    actions = ["login", "export_data", "sql_query"]
    log = [
        make_event(n, user_id=user_id, action=actions[n % 3])
        for n, user_id in enumerate(user_ids * 2)
    ]
    data = AuditData(spark, write_inputs(tmp_path, access_log=log))
    settings = ForestSettings(trees=2, sample_size=32)
    expected_forest = data.train_forest(Store(spark), settings)
    monkeypatch.setattr(features, "EVENTS_PER_TASK", len(log) // 2)
    write_calls = record_calls(monkeypatch, Store, "write")

    forest = data.train_forest(Store(spark), settings)

    ((_, _, nodes_df),) = write_calls
    assert 0 < sum_shuffle_metric(nodes_df, "_first_ids") < ACCOUNT_COUNT // 3
    assert 0 < sum_shuffle_metric(nodes_df, "pct_export") < ACCOUNT_COUNT // 3
    assert_same_rows(forest.nodes, expected_forest.nodes)
