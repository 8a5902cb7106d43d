"""Tests for stored profiles and baselines with late, replayed and interrupted batches."""

import pytest

from logwarden.operators.baselines import IncrementalBaselines
from logwarden.operators.standardise import standardise_log
from logwarden.plans.baselining import incremental_baselines
from logwarden.sources.batch_tables import KeyedTable
from logwarden.sources.inputs import Inputs
from logwarden.sources.store import Store
from tests.support import (
    Stopped,
    fail_once,
    make_input_df,
    collect_by_key,
)
from tests.tables import (
    make_event,
    make_random_events,
    update,
    write_inputs,
    write_csv_log,
)


def test_overlapping_replays_after_failure_count_events_exactly_once(
    spark, tmp_path, monkeypatch
):
    log = standardise_log(
        make_input_df(spark, "access_log", make_random_events(300, seed=11))
    )
    baselines = IncrementalBaselines(Store(spark, str(tmp_path)))

    def count_by_user(events):
        return collect_by_key(
            events.dropna(subset="user_id").groupBy("user_id").count(),
            "user_id",
            "count",
        )

    baselines.merge(log.filter("event_id <= 100"))
    fail_once(
        monkeypatch, KeyedTable, "apply", lambda table, *_: table.keys == ["user_id"]
    )
    with pytest.raises(Stopped):
        baselines.merge(log.filter("event_id BETWEEN 101 AND 200"))
    assert collect_by_key(baselines.read(), "user_id", "log_rows") == count_by_user(
        log.filter("event_id <= 100")
    )

    for replay_filter in ("event_id BETWEEN 50 AND 150", "event_id > 150", "true"):
        baselines.merge(log.filter(replay_filter))
    assert collect_by_key(baselines.read(), "user_id", "log_rows") == count_by_user(log)


def test_merging_nightly_logs_without_ids_is_idempotent(spark, tmp_path):
    def merge_log(filename, user_id, count):
        log = write_csv_log(
            tmp_path / filename, [make_event(0, user_id=user_id)] * count
        )
        merged_df = incremental_baselines(
            spark, Inputs(access_log=log), f"{tmp_path}/out", batches=1
        )
        return collect_by_key(merged_df, "user_id", "total_events")

    assert merge_log("night1.csv", "a", 10) == {"a": 10}
    assert (
        merge_log("night2.csv", "b", 8)
        == merge_log("night1.csv", "a", 10)
        == {"a": 10, "b": 8}
    )
    assert merge_log("night1.csv", "c", 2) == {"a": 10, "b": 8, "c": 2}
    with pytest.raises(ValueError, match="event_id in every run or in none"):
        source_with_ids = write_inputs(
            tmp_path / "numbered", access_log=[make_event(1)]
        )
        incremental_baselines(spark, source_with_ids, f"{tmp_path}/out")
