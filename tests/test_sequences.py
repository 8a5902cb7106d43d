"""Tests for first-use and export-after-failure detection across batches, restarts and redeliveries."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from logwarden.sources.batch_tables import AppendTable
from logwarden.sources.inputs import Inputs
from logwarden.streaming import sequences
from logwarden.streaming.processors import summarise_preceding_failures
from logwarden.streaming.runner import Pace
from tests.support import (
    Stopped,
    assert_same_rows,
    run_reference_query,
    connect_duckdb,
    collect_by_key,
)
from tests.tables import make_feed_event, make_event, make_message, write_inputs

NOON = datetime(2026, 5, 3, 12)
MICROSECOND = timedelta(microseconds=1)


def make_timed_message(message_id, received_offset, *events):
    return make_message(message_id, list(events)) | {
        "received_at": NOON + received_offset
    }


def happened(after, **changes):
    return make_feed_event(timestamp=(NOON + after).isoformat(), **changes)


def failure(after, **changes):
    return happened(after, status="failure", **changes)


def export(after, **changes):
    return happened(after, action="export_data", **changes)


def make_skewed_feed():
    """Build a feed with each message duplicated and about half the events on one (user, resource) key."""
    random_choice = random.Random(8).choice

    def make_random_event():
        user_id = random_choice(["hot"] * 3 + ["u1", "u2", None])
        resource = "Wiki" if user_id == "hot" else random_choice(["Wiki", "HRIS", None])
        event_offset = timedelta(minutes=random_choice(range(0, 120, 5)))
        return random_choice([failure, export])(
            event_offset, user_id=user_id, resource=resource
        )

    offsets = (timedelta(hours=i // 2 * 3) for i in range(50))
    return [
        make_timed_message(n, offset, *(make_random_event() for _ in range(6)))
        for n, offset in enumerate(offsets)
    ] * 2


def test_first_use_state_contains_only_keys_seen_in_stream(spark, tmp_path):
    log = [make_event(n, resource=f"r{n}") for n in range(30)] + [
        make_event(30, user_id=None)
    ]
    feed = [
        make_message(n, [make_feed_event(resource="r1"), make_feed_event(user_id=None)])
        for n in (1, 2)
    ]
    inputs = write_inputs(tmp_path / "in", access_log=log, api_messages=feed)

    flags_df = sequences.stream_first_use_flags(
        spark, inputs, str(tmp_path), Pace(batches=2)
    )

    rows = flags_df.orderBy("message_id", "record_no").collect()
    assert [row.earlier_uses for row in rows] == [1, 1, 2, 2]
    checkpoint = f"{tmp_path}/first_use_flags/checkpoint"
    state_metadata_df = spark.read.load(checkpoint, "state-metadata")
    agg_operator_id = (
        state_metadata_df.filter("operatorName = 'stateStoreSave'").first().operatorId
    )
    assert (
        spark.read.load(checkpoint, "statestore", operatorId=agg_operator_id).count()
        == 2
    )


def test_flags_only_first_streamed_use_of_new_user_resource_pair(
    spark, tmp_path, monkeypatch
):
    new_access = make_feed_event(resource="HRIS")
    empty_event = {}
    original_append = AppendTable.append
    feed = [
        make_message(1, [new_access, make_feed_event(), new_access, empty_event]),
        make_message(2, [empty_event, new_access]),
        make_message(3, [new_access]),
    ]

    def run_stream(messages, with_log=False):
        input_dir = write_inputs(
            tmp_path / "in", api_messages=messages, access_log=[make_event(1)] * 2
        )
        source = (
            input_dir
            if with_log
            else Inputs(api_messages=f"{input_dir}/api_messages.parquet")
        )
        return sequences.stream_first_use_flags(
            spark, source, f"{tmp_path}/out", Pace(batches=1)
        )

    def append_then_fail(table, *args):
        original_append(table, *args)
        raise Stopped

    run_stream(feed[:1], with_log=True)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(AppendTable, "append", append_then_fail)
        run_stream(feed[:2])
    rows = run_stream(feed + feed).orderBy("message_id", "record_no").collect()

    assert [row.earlier_uses for row in rows] == [0, 2, 1, 0, 1, 2, 3]
    assert [row.is_first_time_resource for row in rows] == [1, 0, 0, 1, 0, 0, 0]


@pytest.mark.parametrize(
    "job", [sequences.stream_first_use_flags, sequences.stream_export_after_failure]
)
def test_hot_key_splitting_matches_reference_query(strained_spark, tmp_path, job):
    source = write_inputs(
        tmp_path / "in", api_messages=make_skewed_feed(), access_log=[make_event(1)]
    )

    result_df = job(strained_spark, source, str(tmp_path))

    assert_same_rows(
        result_df, run_reference_query(connect_duckdb(source), job.__name__)
    )
    for grid_path in tmp_path.glob("*/grid_sides"):
        assert strained_spark.read.parquet(str(grid_path)).filter("side > 1").count()


def test_time_bounds_are_inclusive_and_watermark_evicts_state(spark, tmp_path):
    half_hour = timedelta(minutes=30)
    day = timedelta(days=1)
    zero = timedelta()
    initial_events = [
        failure(-half_hour - MICROSECOND),
        failure(-half_hour),
        failure(zero),
        export(zero),
    ]
    feed = [
        make_timed_message(
            1, zero, *initial_events, failure(-MICROSECOND, user_id="U1")
        )
    ]
    feed += [
        make_timed_message(2, day, export(day, user_id="u2")),
        make_timed_message(3, day, failure(-MICROSECOND)),
    ]
    feed += [
        make_timed_message(4, day + MICROSECOND, failure(-2 * MICROSECOND)),
        make_timed_message(5, 9 * day, export(9 * day)),
    ]

    def run_stream(num_messages, **limits):
        source = write_inputs(tmp_path / "in", api_messages=feed[:num_messages])
        job = sequences.stream_export_after_failure
        return job(spark, source, str(tmp_path), Pace(batches=1), **limits)

    assert collect_by_key(run_stream(2), "message_id", "failures") == {1: 1}
    (match,) = run_stream(5).collect()

    assert (match.record_no, match.timestamp, match.failures) == (4, NOON, 2)
    assert (match.first_failure, match.last_failure) == (
        NOON - half_hour,
        NOON - MICROSECOND,
    )
    checkpoint = f"{tmp_path}/export_after_failure/checkpoint"
    assert spark.read.load(checkpoint, "statestore", stateVarName="cell").count() == 1
    with pytest.raises(ValueError, match="began with another within"):
        run_stream(5, within="10 minutes")


@pytest.mark.parametrize(("gap", "apart"), [(0, 5), (7, 0), (20, 9), (500, 500)])
def test_preceding_failure_summaries_match_brute_force(gap, apart):
    exports, failures = np.random.default_rng(gap).integers(-40, 40, (2, 300, 2))

    summaries = summarise_preceding_failures(exports, failures, gap, apart)

    for (event_time, received_at), (count, first, last) in zip(exports, summaries):
        failure_times = [
            t
            for t, r in failures
            if 0 < event_time - t <= gap and abs(received_at - r) <= apart
        ]
        assert count == len(failure_times)
        assert not failure_times or (first, last) == (
            min(failure_times),
            max(failure_times),
        )
