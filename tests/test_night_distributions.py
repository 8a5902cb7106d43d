"""Tests that a nightly snapshot computes both score distributions in one pass over the log."""

from logwarden.plans.audit_data import AuditData
from logwarden.plans.publication import build_snapshot
from logwarden.sources.nights import SnapshotStore
from logwarden.sources.store import Store
from tests.support import collect_by_key
from tests.tables import make_random_events, write_inputs


def test_snapshot_computes_deviation_counts_without_extra_pass(
    spark, tmp_path, monkeypatch
):
    data = AuditData(
        spark, write_inputs(tmp_path / "in", access_log=make_random_events(60, seed=2))
    )
    expected = collect_by_key(data.deviation_counts(), "raw_score", "events")
    monkeypatch.delattr(AuditData, "deviation_counts")
    snapshots = SnapshotStore(Store(spark, f"{tmp_path}/out"))

    build_snapshot(data, snapshots, 1)

    assert (
        collect_by_key(
            snapshots.serve().store.read("raw_score_counts"), "raw_score", "events"
        )
        == expected
    )
