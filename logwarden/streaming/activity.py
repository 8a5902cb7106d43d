"""Streaming jobs that maintain exact account activity records, even with arbitrarily late events.

No watermark is set, so Spark's on-disk state is never evicted, and each micro-batch only accesses
state for its own keys. Changes are written to the output tables, which are never used for lookups.
See ``logwarden.streaming.watermarked`` for variants that evict each interval once it is emitted.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logwarden.functions.dates import epoch_micros, from_epoch_micros
from logwarden.functions.sql import with_columns, alias_expressions
from logwarden.operators.activity import (
    EVENT_INCREMENTS,
    SESSION_GAP_MICROS,
    SESSION_SLOT,
    aggregate_by_window,
)
from logwarden.operators.baselines import compute_account_baselines
from logwarden.operators.history import ATTRIBUTABLE
from logwarden.operators.standardise import standardise_log
from logwarden.schemas import LOG_FIELDS
from logwarden.sources.batch_tables import KeyedTable
from logwarden.sources.buckets import BucketedTable
from logwarden.sources.inputs import Source, read_input
from logwarden.sources.store import materialise
from logwarden.streaming.processors import SessionMerger
from logwarden.streaming.runner import Pace, StreamJob
from logwarden.streaming.state import (
    EVENT_DIGEST,
    aggregate_locally,
    deduplicate_by_key,
)


def stream_dedup_events(
    spark: SparkSession, source: Source, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Append deduplicated events to ``events``, each with the id of one of its earliest copies."""
    job = StreamJob(spark, "dedup_events", output, pace)
    table = job.append_table("events")
    events = standardise_log(job.read(source, "access_log")).select(
        *LOG_FIELDS, "event_id"
    )
    job.run(
        deduplicate_by_key(events, EVENT_DIGEST, pace.forget_after),
        table.append,
        table.has,
    )
    return table.read()


def stream_first_access(
    spark: SparkSession, source: Source, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Track the first access and the access count for each account and resource."""
    job = StreamJob(spark, "first_access", output, pace)
    table = job.keyed_table("first_accesses", ["user_id", "resource"])
    first_access_expr = "min(struct(timestamp IS NULL, timestamp, event_id))"
    first_accesses = (
        job.read(source, "access_log")
        .groupBy("user_id", "resource")
        .agg(*alias_expressions(first=first_access_expr, accesses="count(*)"))
        .select("first.event_id", "user_id", "resource", "first.timestamp", "accesses")
    )
    job.run(first_accesses, table.apply, table.has, mode="update")
    return table.read()


def stream_hourly_windows(
    spark: SparkSession, source: Source, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Count each account's exports, failures and off-hours accesses in hourly tumbling windows."""
    job = StreamJob(spark, "hourly_windows", output, pace)
    table = _create_daily_table(job, "windows", "window_start")
    windows = aggregate_by_window(
        _read_attributable_events(job, source), hours=1, every_hours=1
    )
    job.run(windows, table.apply, table.has, mode="update")
    return table.read()


def stream_sliding_windows(
    spark: SparkSession, source: Source, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Compare account activity with stored export baselines in 24-hour windows sliding by 6 hours."""
    job = StreamJob(spark, "sliding_windows", output, pace)
    table = _create_daily_table(job, "windows", "window_start")
    add_expected_exports = build_export_comparison(job, source)
    windows = aggregate_by_window(
        _read_attributable_events(job, source), hours=24, every_hours=6
    )
    windows = windows.drop("max_sensitivity")
    job.run(
        windows,
        lambda batch_id, batch_df: table.apply(
            batch_id, add_expected_exports(batch_df)
        ),
        table.has,
        mode="update",
    )
    return table.read()


def stream_user_sessions(
    spark: SparkSession, source: Source, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Sessionize each account's accesses using a 30-minute inactivity gap.

    A late event can extend a stored session or merge two, in which case the outdated rows are
    deleted. Spark's session window cannot retract emitted rows, so a stateful processor merges the
    sessions instead.
    """
    job = StreamJob(spark, "user_sessions", output, pace)
    table = _create_daily_table(job, "sessions", "session_start")
    event_micros = epoch_micros("timestamp")
    count_cols = list(EVENT_INCREMENTS)
    events = _read_attributable_events(job, source).select(
        "user_id",
        *alias_expressions(slot=SESSION_SLOT, first=event_micros, last=event_micros),
        *alias_expressions(
            **{name: f"bigint({expr})" for name, expr in EVENT_INCREMENTS.items()}
        ),
    )
    sum_aggs = dict.fromkeys(count_cols, "sum")
    merger = SessionMerger(SESSION_GAP_MICROS)
    session_changes = (
        aggregate_locally(
            events, ["user_id", "slot"], first="min", last="max", **sum_aggs
        )
        .select(
            "user_id",
            *alias_expressions(piece=f"array(first, last, {', '.join(count_cols)})"),
        )
        .groupBy("user_id")
        .transformWithState(merger, merger.OUTPUT, "update", "none")
        .select(
            "user_id",
            *alias_expressions(session_start=from_epoch_micros("session[0]")),
            *alias_expressions(session_end=from_epoch_micros("session[1]")),
            *alias_expressions(
                **{
                    name: f"session[{index}]"
                    for index, name in enumerate(count_cols, start=2)
                }
            ),
            "is_outdated",
        )
    )

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        sessions = materialise(batch_df.hint("rebalance"))
        upserts = sessions.filter("NOT is_outdated").drop("is_outdated")
        table.apply(batch_id, upserts, removals=sessions.filter("is_outdated"))

    job.run(session_changes, write_batch, mode="update")
    return table.read()


def build_export_comparison(
    job: StreamJob, source: Source
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds ``expected_exports`` to windows from each account's baseline.

    Baselines are stored on the job's first run and bucketed to avoid shuffling them in each batch.
    """
    baselines = BucketedTable(job.store, "export_habits", ["user_id"])
    if not baselines.exists():
        access_log = standardise_log(read_input(job.spark, source, "access_log"))
        baselines.write(
            compute_account_baselines(access_log).select("user_id", "pct_export")
        )

    def add_expected_exports(windows: DataFrame) -> DataFrame:
        joined = baselines.aligned(windows).join(baselines.rows, "user_id", "left")
        return with_columns(joined, expected_exports="events * pct_export").drop(
            "pct_export"
        )

    return add_expected_exports


def _read_attributable_events(job: StreamJob, source: Source) -> DataFrame:
    return standardise_log(job.read(source, "access_log")).filter(ATTRIBUTABLE)


def _create_daily_table(job: StreamJob, name: str, start: str) -> KeyedTable:
    return job.keyed_table(name, ["user_id", start], f"unix_date(date({start}))")
