"""Streaming jobs that evaluate each feed event against the events that preceded it."""

import math

from pyspark.sql import DataFrame, SparkSession

from logwarden.functions.dates import epoch_micros, from_epoch_micros
from logwarden.functions.numeric import flag
from logwarden.functions.sql import with_columns, alias_expressions, translate
from logwarden.operators.features import ACCESS_PAIR
from logwarden.operators.history import ATTRIBUTABLE
from logwarden.operators.ordering import (
    sum_before,
    sum_overall,
    with_running_aggregates,
)
from logwarden.operators.skew import key_hash, salt, salt_counts
from logwarden.operators.standardise import standardise_log
from logwarden.sources.buckets import BucketedTable
from logwarden.sources.feed import parse_messages
from logwarden.sources.inputs import Source, read_input
from logwarden.sources.records import get_accepted_records
from logwarden.sources.store import materialise
from logwarden.streaming.processors import FailureMatcher
from logwarden.streaming.runner import Pace, StreamJob
from logwarden.streaming.state import CLOCK_OFFSET_MICROS, clock, duration_micros

_RECORD_KEY = ("message_id", "record_no")
_USER_RESOURCE_KEY = ("user_id", "resource")
_RECORD_ORDER = f"cast(message_id AS decimal(19)) * {2**31} + record_no"
_FAILURE_OR_EXPORT = "is_failure = 1 OR is_export = 1 AND status = 'success'"


def stream_first_use_flags(
    spark: SparkSession, source: Source, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Append each feed event to ``flags`` with the user's prior access count for that resource.

    The count covers the access log, aggregated once before the first run, and earlier feed events
    in message and record order. A null user or resource is treated as a regular key value.

    The access log counts are stored in a bucketed table, so micro-batches never shuffle them. The
    state store holds one total per (user, resource) pair in the feed. Running counts are computed
    from both in slices, so even a single hot key is spread across tasks.
    """
    job = StreamJob(spark, "first_use_flags", output, pace)
    flags_table = job.append_table("flags")

    history_table = BucketedTable(job.store, "logged_uses", ["pair"])
    if not history_table.exists():
        historical_counts = (
            read_input(spark, source, "access_log").groupBy(*_USER_RESOURCE_KEY).count()
        )
        history_table.write(
            historical_counts.select(
                *alias_expressions(pair=ACCESS_PAIR, logged="count")
            )
        )

    events = get_accepted_records(
        parse_messages(job.read_messages(source, order=["message_id"]))
    )
    events = events.select(*_RECORD_KEY, "timestamp", *_USER_RESOURCE_KEY)
    totals = events.groupBy(*_USER_RESOURCE_KEY).agg(
        *alias_expressions(total="count(*)")
    )

    def append_flags(batch_id: int, batch_df: DataFrame) -> None:
        keyed_df = with_columns(materialise(batch_df), pair=ACCESS_PAIR)
        pair_totals = history_table.aligned(
            keyed_df.filter("total IS NOT NULL").select("pair", "total")
        )
        # Seed each pair's running sum with a row that holds its total and sorts before its events.
        seed_rows = pair_totals.join(history_table.rows, "pair", "left").select(
            "pair",
            *alias_expressions(
                uses="total + coalesce(logged, 0)",
                message_id=f"{-(2**63)}L",
                record_no="0",
            ),
        )
        event_rows = with_columns(
            keyed_df.filter("total IS NULL").drop("total"), uses="1L"
        )
        running_counts = with_running_aggregates(
            event_rows.unionByName(materialise(seed_rows), allowMissingColumns=True),
            _RECORD_ORDER,
            ["pair"],
            before=sum_before("uses"),
            in_batch=sum_overall(flag("record_no > 0")),
        )
        # Subtract this batch's events because the total already includes them.
        running_counts = with_columns(running_counts, earlier_uses="before - in_batch")
        flagged_df = with_columns(
            running_counts, is_first_time_resource=flag("earlier_uses = 0")
        )
        flagged_df = flagged_df.filter("record_no > 0").select(
            *_RECORD_KEY,
            "timestamp",
            *_USER_RESOURCE_KEY,
            "earlier_uses",
            "is_first_time_resource",
        )
        flags_table.append(batch_id, flagged_df)

    job.run(
        events.unionByName(totals, allowMissingColumns=True),
        append_flags,
        mode="update",
    )
    return flags_table.read()


def stream_export_after_failure(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = Pace(),
    within: str = "30 minutes",
    received_within: str = "24 hours",
) -> DataFrame:
    """Detect successful exports that occur at most ``within`` after the same user's failed access.

    The two events may arrive in either order, at most ``received_within`` apart. Each micro-batch
    appends an export's newly matched failures to ``matches``; the result aggregates them by export.
    Messages are expected in order of receipt. An out-of-order message is still matched, but only
    against events that the watermark has not yet evicted from state.

    State is keyed by user and time bucket. Users that are hot keys on the first run are also salted
    across a grid, in which each export shares exactly one cell with each failure.
    """
    job = StreamJob(spark, "export_after_failure", output, pace)
    event_gap = duration_micros(spark, within)
    arrival_gap = duration_micros(spark, received_within)
    job.hold_fixed(within=event_gap, received_within=arrival_gap)
    matches_table = job.append_table("matches")

    def compute_grid_sizes() -> DataFrame:
        salts_by_user = salt_counts(
            _select_failures_and_exports(read_input(spark, source, "api_messages")),
            ["user_id"],
        )
        size_rows = [
            (user_hash, math.ceil(math.sqrt(count)))
            for user_hash, count in salts_by_user.items()
        ]
        return spark.createDataFrame(size_rows, "account long, side int").coalesce(1)

    grid_sizes = dict(
        job.store.read_or_write("grid_sides", compute_grid_sizes).collect()
    )
    candidates = _select_failures_and_exports(
        job.read_messages(source, order=["received_at"])
    )
    matcher = FailureMatcher(event_gap, arrival_gap, CLOCK_OFFSET_MICROS)
    match_stream = (
        # With its column dropped, the watermark still fires timers but does not drop late rows.
        with_columns(
            _assign_grid_cells(candidates, event_gap, grid_sizes),
            clock=clock("received"),
        )
        .withWatermark("clock", "0 seconds")
        .drop("clock")
        .groupBy("user_id", "slot", "cell")
        .transformWithState(matcher, matcher.OUTPUT, "append", "eventTime")
    )
    job.run(match_stream, matches_table.append, matches_table.has)

    export_columns = (
        *_RECORD_KEY,
        "timestamp",
        "user_id",
        "resource",
        "sensitivity_score",
    )
    agg_exprs = alias_expressions(
        failures="sum(failures)",
        first_failure=from_epoch_micros("min(first_failure)"),
        last_failure=from_epoch_micros("max(last_failure)"),
    )
    matches_df = with_columns(
        matches_table.read(), timestamp=from_epoch_micros("happened")
    )
    return matches_df.groupBy(*export_columns).agg(*agg_exprs)


def _select_failures_and_exports(messages: DataFrame) -> DataFrame:
    events = standardise_log(get_accepted_records(parse_messages(messages))).filter(
        ATTRIBUTABLE
    )
    time_columns = alias_expressions(
        happened=epoch_micros("timestamp"), received=epoch_micros("received_at")
    )
    event_columns = (
        *_RECORD_KEY,
        "user_id",
        "resource",
        "sensitivity_score",
        "is_failure",
    )
    return events.filter(_FAILURE_OR_EXPORT).select(*event_columns, *time_columns)


def _assign_grid_cells(
    events: DataFrame, gap: int, grid_sizes: dict[int, int]
) -> DataFrame:
    """Replicate exports across a grid row and failures down a column, also in the next bucket."""
    bucket_micros = max(gap, 1)
    grid_size = translate(key_hash(["user_id"]), grid_sizes, 1)
    bucket_start = f"happened - pmod(happened, {bucket_micros})"
    buckets_expr = f"explode(sequence({bucket_start}, {bucket_start} + is_failure * {bucket_micros}L, {bucket_micros}L))"
    salted_df = with_columns(
        with_columns(events, slot=buckets_expr),
        side=grid_size,
        line=salt(events, grid_size),
    )
    salted_df = with_columns(salted_df, across="explode(sequence(0, side - 1))")
    cell_expr = "if(is_failure = 1, across * side + line, line * side + across)"
    return with_columns(salted_df, cell=cell_expr).drop("side", "line", "across")
