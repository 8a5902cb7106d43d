"""Aggregate account activity by time window and session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.dates import MICROS_PER_SECOND, epoch_micros, micros_between
from logwarden.functions.sql import with_columns, alias_expressions

SESSION_GAP_MICROS = 30 * 60 * MICROS_PER_SECOND

# Maps each window and session count to its per-event increment.
EVENT_INCREMENTS = {
    "events": "1",
    "exports": "is_export",
    "failures": "is_failure",
    "offhours_events": "is_offhours",
}

EVENT_COUNT_AGGREGATES = {
    name: f"sum({value})" for name, value in EVENT_INCREMENTS.items()
}
WINDOW_AGGREGATES = {
    **EVENT_COUNT_AGGREGATES,
    "max_sensitivity": "max(sensitivity_score)",
}
SESSION_AGGREGATES = {
    "session_start": "min(timestamp)",
    "session_end": "max(timestamp)",
    **EVENT_COUNT_AGGREGATES,
}

_MICROS = epoch_micros("timestamp")
# Slots are as long as the session gap, so an account's events in one slot always share a session.
SESSION_SLOT = f"{_MICROS} - pmod({_MICROS}, {SESSION_GAP_MICROS})"


def aggregate_by_window(events: DataFrame, hours: int, every_hours: int) -> DataFrame:
    """Aggregate batch or streaming events by account and sliding window, omitting empty windows."""
    window = F.window("timestamp", f"{hours} hours", f"{every_hours} hours")
    totals = events.groupBy("user_id", window).agg(
        *alias_expressions(**WINDOW_AGGREGATES)
    )
    window_bounds = alias_expressions(
        window_start="window.start", window_end="window.end"
    )
    return totals.select("user_id", *window_bounds, *WINDOW_AGGREGATES)


def count_in_sessions(events: DataFrame) -> DataFrame:
    """Sessionise a batch of events and return each session's bounds and event counts.

    Events are pre-aggregated by time slot, so each account has at most 48 rows per day to sort.
    """
    slot_totals = events.groupBy("user_id", *alias_expressions(slot=SESSION_SLOT)).agg(
        *alias_expressions(**SESSION_AGGREGATES)
    )
    account_window = "OVER (PARTITION BY user_id ORDER BY slot)"
    gap_micros = micros_between(f"lag(session_end) {account_window}", "session_start")
    flagged_slots = with_columns(
        slot_totals, opens=f"{gap_micros} > {SESSION_GAP_MICROS}"
    )
    session_bounds = alias_expressions(
        session_start="min(session_start)", session_end="max(session_end)"
    )
    return (
        with_columns(flagged_slots, session=f"count_if(opens) {account_window}")
        .groupBy("user_id", "session")
        .agg(
            *session_bounds,
            *alias_expressions(**{name: f"sum({name})" for name in EVENT_INCREMENTS}),
        )
        .drop("session")
    )
