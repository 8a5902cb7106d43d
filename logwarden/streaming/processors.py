"""Stateful processors for ``transformWithState``. Timestamps are in Unix epoch microseconds."""

import sys
from bisect import bisect_right
from collections.abc import Iterator
from itertools import pairwise
from operator import add

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

# Pickle the processors by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SessionMerger(StatefulProcessor):
    """Merge partial sessions into an account's state, emitting new and outdated sessions.

    Both ``piece`` (a partial session) and ``session`` have the form ``[start, end, *counts]``.

    An account's timeline is split at the ``edges`` boundaries into chunks of at most
    ``stretch_size`` sessions. The latest chunk is kept in value state with the boundaries. Older
    chunks are kept in map state and loaded only when a partial session overlaps them, so the cost
    of a batch scales with its row count rather than with the account's history.
    """

    OUTPUT = "user_id string, session array<long>, is_outdated boolean"
    _SESSIONS = "sessions array<array<long>>"

    def __init__(self, gap: int, stretch_size: int = 128):
        self._gap, self._stretch_size = gap, stretch_size

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._newest = handle.getValueState(
            "newest", f"{self._SESSIONS}, edges array<long>"
        )
        self._older = handle.getMapState("older", "edge long", self._SESSIONS)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        latest_chunk, boundaries = self._newest.get() or ([], [-(2**63)])
        affected_ranges = _group_by_session_range(
            sorted(row.piece for row in rows), boundaries, self._gap
        )
        changes = []
        # Iterate in reverse, so splitting a chunk does not shift the indices of unprocessed chunks.
        for low, high, partial_sessions in reversed(affected_ranges):
            includes_latest = high == len(boundaries)
            stored_sessions = [
                session
                for boundary in boundaries[:-1][low:high]
                for session in self._take(boundary)
            ]
            stored_sessions += latest_chunk if includes_latest else []
            merged = merge_sessions(stored_sessions + partial_sessions, self._gap)

            chunks = _split_evenly(merged, self._stretch_size)
            boundaries[low + 1 : high] = [chunk[0][0] for chunk in chunks[1:]]
            if includes_latest:
                latest_chunk = chunks.pop()
            for boundary, chunk in zip(boundaries[low:], chunks):
                self._older.updateValue((boundary,), (chunk,))

            before, after = set(map(tuple, stored_sessions)), set(map(tuple, merged))
            changes += [
                (list(session), session in before) for session in before ^ after
            ]
        self._newest.update((latest_chunk, boundaries))

        for session, is_outdated in changes:
            yield Row(user_id=key[0], session=session, is_outdated=is_outdated)

    def _take(self, boundary: int) -> list[list[int]]:
        (sessions,) = self._older.getValue((boundary,))
        self._older.removeKey((boundary,))
        return sessions


class FailureMatcher(StatefulProcessor):
    """Match exports to preceding failures per grouping key, emitting each batch's new matches.

    A failure matches an export that occurred up to ``gap`` after it and was received within
    ``arrival_tolerance`` of it. A timer clears the key's state once the watermark shows that no
    further matches are possible. The watermark's clock is ``clock_offset`` ahead of arrival time.
    """

    OUTPUT = (
        "user_id string, message_id long, record_no int, resource string, sensitivity_score int,"
        " happened long, failures long, first_failure long, last_failure long"
    )
    _STATE = (
        "expiry long, failures array<array<long>>, exports array<struct<happened long,"
        " received long, message_id long, record_no int, resource string, sensitivity_score int>>"
    )

    def __init__(self, gap: int, arrival_tolerance: int, clock_offset: int):
        self._gap = gap
        self._apart = arrival_tolerance
        self._lead = clock_offset

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._timers = handle
        self._cell = handle.getValueState("cell", self._STATE)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        expiry_ms, stored_failures, stored_exports = self._cell.get() or (None, [], [])
        new_failures, new_exports = [], []
        for row in rows:
            if row.is_failure:
                new_failures.append([row.happened, row.received])
            else:
                details = (
                    row.message_id,
                    row.record_no,
                    row.resource,
                    row.sensitivity_score,
                )
                new_exports.append((row.happened, row.received, *details))

        failures = stored_failures + new_failures
        exports = [*map(tuple, stored_exports), *new_exports]
        latest_arrival = max(arrival_time for _, arrival_time, *_ in failures + exports)
        new_expiry_ms = (latest_arrival + self._apart + self._lead) // 1_000 + 1
        if new_expiry_ms != expiry_ms:
            self._timers.registerTimer(new_expiry_ms)
            if expiry_ms is not None:
                self._timers.deleteTimer(expiry_ms)
        self._cell.update((new_expiry_ms, failures, exports))

        yield from self._matches(key[0], new_exports, failures)
        yield from self._matches(key[0], stored_exports, new_failures)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        self._cell.clear()
        return iter(())

    def _matches(self, user_id: str, exports: list, failures: list) -> Iterator[Row]:
        if not exports or not failures:
            return
        export_times = np.array([export[:2] for export in exports])
        failure_stats = summarise_preceding_failures(
            export_times, np.array(failures), self._gap, self._apart
        )
        make_row = Row(*(column.split()[0] for column in self.OUTPUT.split(",")))
        for (event_time, _, *details), (count, first, last) in zip(
            exports, failure_stats.tolist()
        ):
            if count:
                yield make_row(user_id, *details, event_time, count, first, last)


def merge_sessions(sessions: list[list[int]], gap: int) -> list[list[int]]:
    """Sort sessions by time and merge those at most ``gap`` apart, summing their counts."""
    merged = []
    for start, end, *counts in sorted(sessions):
        if merged and start <= merged[-1][1] + gap:
            prev_start, prev_end, *totals = merged[-1]
            merged[-1] = [prev_start, max(prev_end, end), *map(add, totals, counts)]
        else:
            merged.append([start, end, *counts])
    return merged


def _group_by_session_range(
    partial_sessions: list[list[int]], boundaries: list[int], gap: int
) -> list[list]:
    """Group sorted partial sessions by the range of chunks they can affect.

    Each group is ``[low, high, sessions]`` and affects only ``boundaries[low:high]``. Every
    boundary but the first is a session start, so a partial session that starts at or after it
    cannot merge with an earlier session.
    """
    groups = []
    for session in partial_sessions:
        low = bisect_right(boundaries, session[0]) - 1
        high = bisect_right(boundaries, session[1] + gap)
        if not groups or low >= groups[-1][1]:
            groups.append([low, high, []])
        groups[-1][1] = max(groups[-1][1], high)
        groups[-1][2].append(session)
    return groups


def _split_evenly(sessions: list, max_size: int) -> list[list]:
    num_chunks = -(-len(sessions) // max_size)
    offsets = (len(sessions) * i // num_chunks for i in range(num_chunks + 1))
    return [sessions[start:end] for start, end in pairwise(offsets)]


def summarise_preceding_failures(
    exports: np.ndarray, failures: np.ndarray, gap: int, arrival_tolerance: int
) -> np.ndarray:
    """Return the count and the first and last event times of each export's preceding failures.

    Both inputs have rows of (event time, arrival time). To avoid a cross join, failures are
    bisected by arrival time until a segment is entirely inside or outside an export's
    ``arrival_tolerance``. Segments inside it are then binary searched by event time.
    """
    limits = np.iinfo(np.int64)
    count, first, last = (
        np.full(len(exports), fill_value) for fill_value in (0, limits.max, limits.min)
    )
    event_times, arrival_times = exports.T
    stack = [(np.arange(len(exports)), failures[np.argsort(failures[:, 1])])]
    while stack:
        indices, segment = stack.pop()
        since_earliest, since_latest = (
            arrival_times[indices] - bound for bound in segment[[0, -1], 1]
        )
        full_overlap = (since_earliest <= arrival_tolerance) & (
            since_latest >= -arrival_tolerance
        )
        partial_overlap = (
            (since_latest <= arrival_tolerance)
            & (since_earliest >= -arrival_tolerance)
            & ~full_overlap
        )
        if partial_overlap.any():
            stack += [
                (indices[partial_overlap], half) for half in np.array_split(segment, 2)
            ]

        indices, failure_times = indices[full_overlap], np.sort(segment[:, 0])
        low, high = failure_times.searchsorted(
            [event_times[indices] - gap, event_times[indices]]
        )
        indices, low, high = (values[low < high] for values in (indices, low, high))
        count[indices] += high - low
        first[indices] = np.minimum(first[indices], failure_times[low])
        last[indices] = np.maximum(last[indices], failure_times[high - 1])
    return np.column_stack([count, first, last])
