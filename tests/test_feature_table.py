"""Tests that the feature table derives first accesses and full baselines in one aggregation."""

from logwarden.operators.baselines import build_user_baselines
from logwarden.plans.audit_data import AuditData
from logwarden.plans.baselining import event_features
from logwarden.sources import store
from tests.support import assert_same_rows, record_calls
from tests.tables import write_mixed_inputs


def test_log_is_aggregated_once_and_joined_once(spark, tmp_path, monkeypatch):
    data = AuditData(spark, write_mixed_inputs(tmp_path / "in"))
    write_calls = record_calls(monkeypatch, store, "write_table")

    event_features(spark, data.source, f"{tmp_path}/out")

    log_files = set(data.log.inputFiles())
    assert sum(log_files <= set(df.inputFiles()) for df, _ in write_calls) == 2
    expected_df = build_user_baselines(data.log, data.profiles).drop(
        "resource_set", "log_rows"
    )
    actual_df = spark.read.parquet(f"{tmp_path}/out/features").select(
        *expected_df.columns
    )
    assert_same_rows(actual_df.dropna(how="all").distinct(), expected_df)
