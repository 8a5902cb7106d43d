"""Streaming jobs with watermark-bounded state: windows, sessions and deduplication.

The watermark is the maximum event time seen so far minus the allowed ``lateness``. Spark keeps
state only for data ahead of it; when an interval closes, it is emitted once as final and evicted.
Spark would silently drop late rows, so a copy of the input bypasses the stateful operator and rows
behind the micro-batch's watermark are stored. Closed, open and late counts add up to the input.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, make_interval, session_window

from logwarden.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    epoch_micros,
    from_epoch_micros,
)
from logwarden.functions.sql import with_columns, alias_expressions
from logwarden.operators.activity import (
    EVENT_COUNT_AGGREGATES,
    SESSION_GAP_MICROS,
    SESSION_AGGREGATES,
    WINDOW_AGGREGATES,
    count_in_sessions,
)
from logwarden.operators.history import ATTRIBUTABLE
from logwarden.operators.skew import fits_broadcast, key_hash
from logwarden.operators.standardise import pack_labels, standardise_log, unpack_labels
from logwarden.schemas import LOG_FIELDS
from logwarden.session import default_setting
from logwarden.sources.inputs import Source
from logwarden.sources.store import materialise, run_concurrently
from logwarden.streaming.activity import build_export_comparison
from logwarden.streaming.runner import Pace, StreamJob
from logwarden.streaming.state import (
    CLOCK_OFFSET_MICROS,
    EVENT_DIGEST,
    clock,
    duration_micros,
    deduplicate_locally,
)

_DEFAULT_TRIGGER = Pace(batches=8)
# By default Spark filters late rows with the previous micro-batch's watermark, so a row could still
# be added to an interval that the current watermark has closed.
_SINGLE_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}
# Tracking the state row count costs an extra read on every put or eviction.
_DISABLE_STATE_ROW_TRACKING = (
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows",
    "false",
)
_EVENT_TIME_MICROS = epoch_micros("timestamp")
_TWO_CENTURIES_MICROS = 200 * 365 * MICROS_PER_DAY

_Transform = Callable[[DataFrame], DataFrame]


class _StatefulFlow(NamedTuple):
    """A stateful stream, ``emitted``, computed from ``rows`` and written to the table ``name``.

    An input row is late once the watermark reaches its ``late_at``. ``missed`` takes the late rows
    and the watermark, and returns the rows to write to ``late_rows``.
    """

    name: str
    emitted: DataFrame
    rows: DataFrame
    late_at: str
    missed: Callable[[DataFrame, int], DataFrame] = lambda df, watermark: df


class _IntervalAggregation(NamedTuple):
    """``still_open`` reads open intervals from state; ``of_rows`` aggregates the late rows."""

    flow: _StatefulFlow
    still_open: Callable[[], DataFrame]
    of_rows: _Transform


def stream_closed_windows(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = _DEFAULT_TRIGGER,
    lateness: str = "1 hour",
) -> DataFrame:
    """Append each user's hourly counts to ``windows`` when the window closes.

    Rows for a window that has already closed go to ``late_rows``. Returns the counts for all
    windows with their ``state``: closed, open or late.
    """
    job = StreamJob(spark, "closed_windows", output, pace)
    aggregation = _build_window_aggregation(
        job, _events(job, source), lateness, WINDOW_AGGREGATES, hours=1, every_hours=1
    )
    return _publish_when_closed(job, aggregation)


def stream_closed_sliding_windows(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = _DEFAULT_TRIGGER,
    lateness: str = "1 hour",
    hours: int = 24,
    every_hours: int = 6,
) -> DataFrame:
    """Append each user's activity and expected exports to ``windows`` as sliding windows close.

    Windows overlap, so a row can be late for some of its windows and still count in the others.
    It goes to ``late_rows`` once per missed window. Returns all windows with their ``state``:
    closed, open or late. Summed across states, the results match ``stream_sliding_windows``.
    """
    if not 0 < every_hours <= hours:
        raise ValueError(
            "Windows must start at least an hour and at most their length apart"
        )
    job = StreamJob(spark, "closed_sliding_windows", output, pace)
    job.hold_fixed(hours=hours, every_hours=every_hours)
    compare_exports = build_export_comparison(job, source)
    aggregation = _build_window_aggregation(
        job, _events(job, source), lateness, EVENT_COUNT_AGGREGATES, hours, every_hours
    )
    return _publish_when_closed(job, aggregation, compare_exports)


def stream_closed_sessions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = _DEFAULT_TRIGGER,
    lateness: str = "1 hour",
) -> DataFrame:
    """Append each session to ``sessions`` once no on-time event can extend it.

    Rows at or behind the watermark go to ``late_rows`` and are sessionised separately.
    Returns all sessions with their ``state``: closed, open or late.
    """
    job = StreamJob(spark, "closed_sessions", output, pace)
    events = _events(job, source)
    scaled_time = _scale_for_watermark(_EVENT_TIME_MICROS)
    gap_expr = f"{_scale_for_watermark(f'{_EVENT_TIME_MICROS} + {SESSION_GAP_MICROS}')} - {scaled_time}"
    sessions = (
        _with_exact_watermark(events, lateness)
        # Drop rows behind the watermark; session_window alone accepts them for one more gap.
        .dropDuplicates(["event_id", "clock"])
        .groupBy(
            "user_id", session_window("clock", make_interval(secs=expr(gap_expr) / 1e6))
        )
        .agg(*alias_expressions(**SESSION_AGGREGATES))
    )
    aggregation = _IntervalAggregation(
        _StatefulFlow(
            "sessions",
            sessions.drop("session_window"),
            events,
            late_at=clock(scaled_time),
        ),
        still_open=lambda: (
            job.read_state("user_id", "window", *SESSION_AGGREGATES)
            .select("value.*")
            .drop("window")
        ),
        of_rows=count_in_sessions,
    )
    return _publish_when_closed(job, aggregation)


def stream_bounded_dedup(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = _DEFAULT_TRIGGER,
    lateness: str = "1 hour",
) -> DataFrame:
    """Append deduplicated on-time events to ``events``, using watermark-bounded state.

    Duplicates share a timestamp, so one that arrives after its key is evicted is behind the
    watermark. These rows, and rows with a null timestamp, go to ``late_rows``. When the stream
    stops, events found only in ``late_rows`` are written to ``late_events`` with their lowest ID.

    No duplicate is emitted and no event is lost, although state spans only twice the ``lateness``.
    Returns the nine log fields of each distinct event with its ``state``: timely or late.
    """
    job = StreamJob(spark, "bounded_dedup", output, pace)
    log_df = _read_access_log(job, source).select(*LOG_FIELDS, "event_id")
    packed_df = pack_labels(
        deduplicate_locally(log_df.filter("timestamp IS NOT NULL"), EVENT_DIGEST).drop(
            "_key"
        )
    )
    # The fields are shuffled anyway, so use them as the key; a digest would add 50% more data.
    dedup_key = [*LOG_FIELDS, "_labels"]
    deduped_df = _with_exact_watermark(
        packed_df, lateness
    ).dropDuplicatesWithinWatermark(dedup_key)
    deduped_df = unpack_labels(deduped_df)
    late_at = f"coalesce({clock(_scale_for_watermark(_EVENT_TIME_MICROS))}, timestamp_micros(0))"
    on_time_df, late_rows = _run_flow(
        job,
        _StatefulFlow("events", deduped_df.select(*log_df.columns), log_df, late_at),
    )

    distinct_late_df = late_rows.groupBy(*LOG_FIELDS).agg(
        *alias_expressions(event_id="min(event_id)")
    )
    # Prefilter to events whose hash matches a late row, then confirm duplicates by digest.
    hash_expr = key_hash(list(LOG_FIELDS))
    late_hashes = late_rows.select(*alias_expressions(_hash=hash_expr))
    candidates = on_time_df
    if fits_broadcast(late_hashes):
        candidates = with_columns(on_time_df, _hash=hash_expr).join(
            late_hashes.hint("broadcast"), "_hash", "left_semi"
        )
    emitted_digests = candidates.select(*alias_expressions(digest=EVENT_DIGEST))
    late_only_df = (
        with_columns(distinct_late_df, digest=EVENT_DIGEST)
        .join(emitted_digests, "digest", "left_anti")
        .drop("digest")
    )
    events = _union_with_state_labels(
        timely=on_time_df, late=job.store.write("late_events", late_only_df)
    )
    return events.select(*LOG_FIELDS, "state")


def _read_access_log(job: StreamJob, source: Source) -> DataFrame:
    return standardise_log(job.read(source, "access_log", order=["event_id"]))


def _events(job: StreamJob, source: Source) -> DataFrame:
    return _read_access_log(job, source).filter(ATTRIBUTABLE)


def _scale_for_watermark(micros_expr: str) -> str:
    """Scale each microsecond from 1970 to 2169 to a millisecond, Spark's watermark precision."""
    return f"({micros_expr} + 999 * least(greatest({micros_expr}, 0), {_TWO_CENTURIES_MICROS}))"


def _with_exact_watermark(events: DataFrame, lateness: str) -> DataFrame:
    delay = f"{duration_micros(events.sparkSession, lateness)} milliseconds"
    return with_columns(
        events, clock=clock(_scale_for_watermark(_EVENT_TIME_MICROS))
    ).withWatermark("clock", delay)


def _build_window_aggregation(
    job: StreamJob,
    events: DataFrame,
    lateness: str,
    totals: Mapping[str, str],
    hours: int,
    every_hours: int,
) -> _IntervalAggregation:
    # Compensate for the clock offset so that window boundaries align with unshifted event time.
    offset = CLOCK_OFFSET_MICROS // MICROS_PER_HOUR % every_hours
    window = F.window(
        "clock", *(f"{count} hours" for count in (hours, every_hours, offset))
    )
    start, end = (
        from_epoch_micros(f"unix_micros(window.{bound}) - {CLOCK_OFFSET_MICROS}")
        for bound in ("start", "end")
    )
    bounds = alias_expressions(window_start=start, window_end=end)
    agg_exprs = alias_expressions(**totals)

    def explode_missed_windows(late_df: DataFrame, watermark: int) -> DataFrame:
        windowed_df = with_columns(late_df, clock=clock(_EVENT_TIME_MICROS)).select(
            "*", window
        )
        closed_df = windowed_df.filter(f"unix_micros(window.end) <= {watermark}")
        return closed_df.select(*events.columns, *bounds)

    # The bypass carries one row per event, which is late as soon as its earliest window closes.
    window_micros = hours * MICROS_PER_HOUR
    slide_micros = every_hours * MICROS_PER_HOUR
    first_window_end = f"{_EVENT_TIME_MICROS} + {slide_micros} - pmod({_EVENT_TIME_MICROS} - {window_micros}, {slide_micros})"
    shifted_df = with_columns(events, clock=clock(_EVENT_TIME_MICROS))
    aggregated_df = (
        shifted_df.withWatermark("clock", lateness)
        .groupBy("user_id", window)
        .agg(*agg_exprs)
    )
    flow = _StatefulFlow(
        "windows",
        emitted=aggregated_df.select("user_id", *bounds, *totals),
        rows=events,
        late_at=clock(first_window_end),
        missed=explode_missed_windows,
    )
    return _IntervalAggregation(
        flow,
        still_open=lambda: (
            job.read_state(*totals)
            .select("key.*", "value.*")
            .select("user_id", *bounds, *totals)
        ),
        of_rows=lambda df: df.groupBy("user_id", "window_start", "window_end").agg(
            *agg_exprs
        ),
    )


def _publish_when_closed(
    job: StreamJob,
    aggregation: _IntervalAggregation,
    postprocess: _Transform = lambda df: df,
) -> DataFrame:
    closed_df, late_rows = _run_flow(job, aggregation.flow, postprocess)
    open_df = job.store.write(
        f"open_{aggregation.flow.name}", postprocess(aggregation.still_open())
    )
    late_df = postprocess(aggregation.of_rows(late_rows))
    user_id, start, end, *agg_columns = closed_df.columns
    labelled_df = _union_with_state_labels(closed=closed_df, open=open_df, late=late_df)
    return labelled_df.select(user_id, start, end, "state", *agg_columns)


def _run_flow(
    job: StreamJob, flow: _StatefulFlow, postprocess: _Transform = lambda df: df
) -> tuple[DataFrame, DataFrame]:
    """Run the stream and return the full contents of its output and ``late_rows`` tables."""
    output_table = job.append_table(flow.name)
    late_table = job.append_table("late_rows")
    emitted_df = flow.emitted.selectExpr("struct(*) AS emitted")
    bypass_df = flow.rows.selectExpr(
        "struct(*) AS row", f"unix_micros({flow.late_at}) AS late_at"
    )

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        watermark = job.watermark_micros(batch_id)
        emitted_or_late_df = materialise(
            batch_df.filter(f"row IS NULL OR late_at <= {watermark}")
        )
        late_df = flow.missed(
            emitted_or_late_df.filter("row IS NOT NULL").select("row.*"), watermark
        )
        run_concurrently(
            job.spark,
            lambda: output_table.append(
                batch_id,
                postprocess(
                    emitted_or_late_df.filter("row IS NULL").select("emitted.*")
                ),
            ),
            lambda: late_table.append(batch_id, late_df),
        )

    combined_df = emitted_df.unionByName(bypass_df, allowMissingColumns=True)
    with default_setting(job.spark, *_DISABLE_STATE_ROW_TRACKING):
        job.run(combined_df, write_batch, settings=_SINGLE_WATERMARK_SETTINGS)
    return output_table.read(), late_table.read()


def _union_with_state_labels(**dfs_by_state: DataFrame) -> DataFrame:
    labelled_dfs = (
        with_columns(df, state=f"'{state}'") for state, df in dfs_by_state.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
