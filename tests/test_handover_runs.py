"""Tests for the nightly audit runs triggered by the handover job."""

import pytest

from logwarden.streaming import live_feed
from tests.support import Stopped


def test_second_run_does_not_start_until_first_completes(spark, tmp_path, monkeypatch):
    started_runs = []

    def record_and_fail(session, history, folder):
        started_runs.append(folder.rpartition("/")[2])
        raise Stopped

    monkeypatch.setattr(live_feed, "nightly_audit_run", record_and_fail)
    monkeypatch.setattr(
        live_feed, "_with_feed_in_log", lambda job, source, until: source
    )
    with pytest.raises(Stopped):
        live_feed.stream_nightly_handover(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    assert started_runs == ["run_1"]
