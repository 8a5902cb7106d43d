"""Point-in-time views of the log, computed without look-ahead."""

from pyspark.sql import DataFrame

from logwarden.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    micros_between,
    year_month,
)
from logwarden.functions.numeric import flag
from logwarden.functions.sql import with_columns, literal, alias_expressions
from logwarden.operators.features import (
    DEFAULT_BASELINE,
    DEVIATIONS,
    BASELINE_SOURCE_COLUMNS,
    MIN_HISTORY_EVENTS,
    admin_operation_by_nonadmin,
    privilege_mismatch,
    with_deviations,
)
from logwarden.operators.ordering import (
    max_through,
    sum_before,
    sum_through,
    with_running_aggregates,
)
from logwarden.operators.skew import Lookup
from logwarden.sources.store import materialise

ATTRIBUTABLE = "user_id IS NOT NULL AND timestamp IS NOT NULL"


def compute_point_in_time_deviations(log: DataFrame) -> DataFrame:
    """Compute each event's deviations from a baseline of its account's strictly earlier events."""
    events = with_running_aggregates(
        log.filter(ATTRIBUTABLE),
        epoch_micros("timestamp"),
        ["user_id"],
        prior_events=sum_before("1"),
        **{
            metric: sum_before(source)
            for metric, source in BASELINE_SOURCE_COLUMNS.items()
        },
    )
    insufficient_history = f"prior_events < {MIN_HISTORY_EVENTS}"
    baseline_exprs = {
        metric: f"if({insufficient_history}, {literal(default)}, {metric} / prior_events)"
        for metric, default in DEFAULT_BASELINE.items()
    }
    return with_deviations(with_columns(events, **baseline_exprs)).select(
        "event_id", "user_id", "timestamp", "prior_events", *baseline_exprs, *DEVIATIONS
    )


def trailing_day_activity(log: DataFrame) -> DataFrame:
    """Compute per-account rolling counts over the 24 hours ending at each event.

    Each event emits +1 at its timestamp and -1 a day later, so the rolling count is a running sum.
    This takes linear time, whereas a sliding window frame is quadratic in a busy day's events.
    """
    deltas = with_columns(log.filter(ATTRIBUTABLE), _sign="explode(array(1, -1))")
    count_exprs = {
        "events_24h": sum_through("_sign"),
        "exports_24h": sum_through("_sign * is_export"),
        "failures_24h": sum_through("_sign * is_failure"),
        "offhours_24h": sum_through("_sign * is_offhours"),
    }
    effective_time = f"{epoch_micros('timestamp')} + if(_sign = 1, 0, {MICROS_PER_DAY})"
    rolling_counts = with_running_aggregates(
        deltas, effective_time, ["user_id"], **count_exprs
    ).filter("_sign = 1")
    return rolling_counts.select("event_id", "user_id", "timestamp", *count_exprs)


def month_end_baselines(log: DataFrame) -> DataFrame:
    """Compute each account's cumulative baseline as of the end of every month it was active."""
    events = log.filter(ATTRIBUTABLE)
    sum_exprs = {
        metric: f"sum({source})" for metric, source in BASELINE_SOURCE_COLUMNS.items()
    }
    monthly = events.groupBy("user_id", "year_month").agg(
        *alias_expressions(month_events="count(*)", **sum_exprs)
    )
    new_resource_counts = (
        events.filter("resource IS NOT NULL")
        .groupBy("user_id", "resource")
        .agg(*alias_expressions(year_month=year_month("min(timestamp)")))
        .groupBy("user_id", "year_month")
        .agg(*alias_expressions(new_resources="count(*)"))
    )
    monthly = monthly.join(
        new_resource_counts, ["user_id", "year_month"], "left"
    ).fillna(0, "new_resources")

    def running_sum_sql(column: str) -> str:
        return f"sum({column}) OVER (PARTITION BY user_id ORDER BY year_month)"

    return monthly.select(
        "user_id",
        "year_month",
        "month_events",
        *alias_expressions(
            total_events=running_sum_sql("month_events"),
            new_resources="new_resources",
            n_unique_resources=running_sum_sql("new_resources"),
            **{
                metric: f"{running_sum_sql(metric)} / {running_sum_sql('month_events')}"
                for metric in sum_exprs
            },
        ),
    )


def late_arrivals(log: DataFrame, max_lag_hours: float = 1) -> DataFrame:
    """Count events per day that arrived over ``max_lag_hours`` behind the latest timestamp seen."""
    timestamped = log.filter("timestamp IS NOT NULL")
    events = with_running_aggregates(
        timestamped, "event_id", newest=max_through("timestamp")
    )
    events = with_columns(
        events, lag=micros_between("timestamp", "newest"), event_date="date(timestamp)"
    )
    is_late = f"lag > {int(max_lag_hours * MICROS_PER_HOUR)}"
    return events.groupBy("event_date").agg(
        *alias_expressions(
            events="count(*)",
            late_events=f"count_if({is_late})",
            late_exports=f"count_if({is_late} AND is_export = 1)",
            max_lag_seconds=f"max(lag) DIV {MICROS_PER_SECOND}",
        )
    )


def with_as_of_and_current_roles(
    events: DataFrame, profiles: DataFrame, updates: DataFrame
) -> DataFrame:
    """Add the account's event-time and current privilege levels, with a violation flag for each.

    This is an as-of join: role changes are merged into each account's timeline, and every event
    takes the latest change at or before its timestamp. ``events`` is read several times.
    """
    role_changes = materialise(
        updates.filter("user_id IS NOT NULL")
        .groupBy("user_id", *alias_expressions(timestamp="changed_at"))
        .agg(
            *alias_expressions(
                _change="max(struct(changed_at, update_id, privilege_level))"
            )
        )
    )
    timeline = events.filter(ATTRIBUTABLE).unionByName(
        role_changes, allowMissingColumns=True
    )
    timeline = with_running_aggregates(
        timeline, epoch_micros("timestamp"), ["user_id"], _then=max_through("_change")
    )
    accounts = (
        role_changes.groupBy("user_id")
        .agg(*alias_expressions(_now="max(_change)"))
        .join(
            profiles.select("user_id", *alias_expressions(_listed="privilege_level")),
            "user_id",
            "full",
        )
    )
    key_counts = events.groupBy("user_id").agg(*alias_expressions(load="count(*)"))
    account_lookup = Lookup(materialise(accounts), ["user_id"], loads=key_counts)
    enriched = with_columns(
        account_lookup.attach(timeline.filter("_change IS NULL")),
        privilege_then="if(_then IS NULL, _listed, _then.privilege_level)",
        privilege_now="if(_now IS NULL, _listed, _now.privilege_level)",
    )
    flagged = with_columns(
        enriched,
        violation_then=_violation_flag_sql("privilege_then"),
        violation_now=_violation_flag_sql("privilege_now"),
    )
    return flagged.drop("_change", "_then", "_now", "_listed")


def _violation_flag_sql(level: str) -> str:
    return flag(f"{privilege_mismatch(level)} OR {admin_operation_by_nonadmin(level)}")
