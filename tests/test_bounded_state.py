"""Tests that streaming state size and per-batch work stay bounded as history grows."""

import random
from copy import deepcopy
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row

from logwarden.functions.dates import epoch_micros
from logwarden.operators.activity import aggregate_by_window
from logwarden.operators.standardise import standardise_log
from logwarden.sources.batch_tables import AppendTable
from logwarden.sources.inputs import Inputs
from logwarden.streaming import watermarked
from logwarden.streaming.activity import stream_user_sessions
from logwarden.streaming.processors import SessionMerger
from logwarden.streaming.state import clock
from logwarden.streaming.watermarked import (
    stream_bounded_dedup,
    stream_closed_sliding_windows,
)
from tests.support import fail_once, make_input_df, collect_by_key
from tests.tables import MONDAY, at, make_event, minutes_since_monday

MINUTES_PER_HOUR = 60


def duplicate_event(row, event_id):
    return row | {"event_id": event_id}


def read_state_store(spark, job_folder, **options):
    return spark.read.load(f"{job_folder}/checkpoint", "statestore", **options)


def test_deduplicates_without_data_loss_after_state_eviction(
    run_after, spark, tmp_path
):
    null_ts_event = make_event(1_000, timestamp=None)
    folder = f"{tmp_path}/out/bounded_dedup"
    run_after(
        stream_bounded_dedup, [at(0), duplicate_event(at(0), 1), null_ts_event, at(500)]
    )
    assert read_state_store(spark, folder).count() == 1

    duplicates = [
        duplicate_event(row, 2_000 + n)
        for n, row in enumerate([at(0), at(7), at(500), null_ts_event])
    ]
    events = run_after(stream_bounded_dedup, [at(7), at(440), at(441), *duplicates])

    states = collect_by_key(events, "timestamp", "state")
    assert states.pop(None) == "late"
    assert {minutes_since_monday(ts): state for ts, state in states.items()} == {
        0: "timely",
        7: "late",
        440: "late",
        441: "timely",
        500: "timely",
    }
    late_events = spark.read.parquet(f"{folder}/late_events")
    assert sorted(collect_by_key(late_events, "event_id")) == [7, 440, 1_000]


def test_event_one_microsecond_after_watermark_is_timely(run_after):
    def event_at(event_id, micros):
        return make_event(event_id, timestamp=MONDAY + timedelta(microseconds=micros))

    run_after(stream_bounded_dedup, [event_at(1, 1_000_500)], lateness="1 second")
    events = run_after(
        stream_bounded_dedup, [event_at(2, 500), event_at(3, 501)], lateness="1 second"
    )

    assert [e.state for e in events.orderBy("timestamp").collect()] == [
        "late",
        "timely",
        "timely",
    ]


@pytest.mark.parametrize("table", ["events", "late_rows"])
def test_deduplication_recovers_from_failed_append_to_either_table(
    table, run_after, monkeypatch
):
    run_after(stream_bounded_dedup, [at(5), at(200)])
    fail_once(
        monkeypatch,
        AppendTable,
        "append",
        lambda target, *_: target.path.endswith(table),
    )
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_after(stream_bounded_dedup, [at(6), at(201), duplicate_event(at(200), 202)])

    states = collect_by_key(
        run_after(stream_bounded_dedup, [duplicate_event(at(201), 203)]),
        "timestamp",
        "state",
    )

    assert [states[ts] for ts in sorted(states)] == [
        "timely",
        "late",
        "timely",
        "timely",
    ]


def test_row_is_late_only_for_closed_windows(run_after, spark, tmp_path):
    def run_batch(*rows):
        windows = run_after(
            stream_closed_sliding_windows, list(rows), hours=2, every_hours=1
        )
        return sorted(
            (
                minutes_since_monday(w.window_start),
                w.state,
                w.events,
                w.expected_exports,
            )
            for w in windows.collect()
        )

    run_batch(at(5, action="export_data"), at(125))

    assert run_batch(at(6)) == [
        (-60, "closed", 1, 0.5),
        (-60, "late", 1, 0.5),
        (0, "open", 2, 1.0),
        (60, "open", 1, 0.5),
        (120, "open", 1, 0.5),
    ]
    assert (
        read_state_store(spark, f"{tmp_path}/out/closed_sliding_windows").count() == 3
    )
    with pytest.raises(ValueError, match="another hours"):
        run_after(stream_closed_sliding_windows, [], hours=3, every_hours=1)


def test_streaming_window_totals_match_batch_aggregation(run_after, spark):
    log = [
        at(minute)
        for minute in random.Random(3).sample(range(100 * MINUTES_PER_HOUR), 80)
    ]
    run_after(stream_closed_sliding_windows, log[:40], hours=10, every_hours=7)
    windows = run_after(
        stream_closed_sliding_windows, log[40:], hours=10, every_hours=7
    )

    expected_df = aggregate_by_window(
        standardise_log(make_input_df(spark, "access_log", log)), 10, 7
    )
    totals = dict(windows.groupBy("window_start").sum("events").collect())
    assert totals == dict(expected_df.select("window_start", "events").collect())
    assert {window.state for window in windows.collect()} == {"closed", "open", "late"}


@pytest.mark.parametrize(("hours", "every_hours"), [(24, 6), (10, 7)])
def test_lateness_cutoff_per_event_is_its_earliest_window_end(
    spark, hours, every_hours
):
    log = [at(minute) for minute in range(0, 15 * MINUTES_PER_HOUR, 20)]
    events = standardise_log(make_input_df(spark, "access_log", log))
    flow = watermarked._build_window_aggregation(
        None, events, "1 hour", {"n": "count(*)"}, hours, every_hours
    ).flow

    cutoffs = flow.rows.selectExpr("event_id", f"unix_micros({flow.late_at}) AS micros")

    end_expr = f"unix_micros({clock(epoch_micros('window_end'))}) AS micros"
    window_ends = (
        flow.missed(flow.rows, 2**62)
        .selectExpr("event_id", end_expr)
        .groupBy("event_id")
    )
    assert collect_by_key(cutoffs, "event_id", "micros") == dict(
        window_ends.min("micros").collect()
    )


def test_rejects_slide_longer_than_window(spark):
    with pytest.raises(ValueError, match="at most their length"):
        stream_closed_sliding_windows(spark, Inputs(), hours=1, every_hours=2)


class FakeState:
    """In-memory ValueState or MapState for one account that counts the sessions read."""

    def __init__(self):
        self.values, self.sessions_read = {}, 0

    def get(self):
        return self.getValue(()) if self.values else None

    def update(self, value):
        self.updateValue((), value)

    def getValue(self, key):
        self.sessions_read += len(self.values[key][0])
        return deepcopy(self.values[key])

    def updateValue(self, key, value):
        self.values[key] = deepcopy(value)

    def removeKey(self, key):
        del self.values[key]


class SessionMergerHarness:
    """Runs a SessionMerger for one account and applies its emitted changes to `sessions`."""

    def __init__(self, gap, stretch_size):
        self.newest = FakeState()
        self.older = FakeState()
        self.sessions = set()
        self._merger = SessionMerger(gap, stretch_size)
        state_getters = {
            "getValueState": lambda *_: self.newest,
            "getMapState": lambda *_: self.older,
        }
        self._merger.init(SimpleNamespace(**state_getters))

    def receive(self, times):
        input_rows = (Row(piece=[time, time, 1]) for time in times)
        for change in self._merger.handleInputRows(("a",), input_rows, None):
            apply_change = (
                self.sessions.remove if change.is_outdated else self.sessions.add
            )
            apply_change(tuple(change.session))


def reference_sessions(times, gap):
    times = sorted(times)
    starts = [n for n, time in enumerate(times) if n == 0 or time - times[n - 1] > gap]
    return {
        (times[a], times[b - 1], b - a)
        for a, b in zip(starts, [*starts[1:], len(times)])
    }


@pytest.mark.parametrize("stretch_size", [1, 2, 5, 128])
def test_sessions_match_reference_after_each_out_of_order_batch(stretch_size):
    for seed in range(30):
        rng, harness, seen = (
            random.Random(seed),
            SessionMergerHarness(3, stretch_size),
            [],
        )
        for _ in range(40):
            times = rng.choices(range(-150, 150), k=rng.randrange(1, 12))
            harness.receive(times)
            seen += times
            assert harness.sessions == reference_sessions(seen, gap=3)

        stored_chunks = [
            value[0]
            for s in (harness.newest, harness.older)
            for value in s.values.values()
        ]
        assert max(map(len, stored_chunks)) <= stretch_size
        assert sum(map(len, stored_chunks)) == len(harness.sessions)


def test_batch_reads_only_sessions_near_its_events():
    harness = SessionMergerHarness(gap=5, stretch_size=16)
    harness.receive(range(0, 100_000, 10))

    harness.receive([5, 50_015, 100_000])

    assert harness.newest.sessions_read + harness.older.sessions_read <= 3 * 16
    assert {(0, 10, 3), (50_010, 50_020, 3), (100_000, 100_000, 1)} <= harness.sessions
