"""Behavioural baselines per account and privilege level.

Baselines are derived from totals that can be merged in any order. Partial aggregation can therefore
reduce even the busiest account to one row per task before the shuffle, and a nightly job can update
the stored totals incrementally.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from logwarden.functions.dates import MICROS_PER_DAY, micros_between
from logwarden.functions.numeric import round_half_even, stable_mean
from logwarden.functions.sql import alias_expressions
from logwarden.sources.batch_tables import KeyedTable
from logwarden.sources.store import Store, materialise

PROFILE_CONTEXT = (
    "department",
    "job_title",
    "privilege_level",
    "days_inactive",
    "stale_account",
    "is_active",
    "tenure_months",
)

BASELINE_COLUMNS = (
    "user_id",
    "total_events",
    "n_unique_resources",
    "pct_offhours",
    "pct_weekend",
    "pct_export",
    "pct_failure",
    "mean_sensitivity",
    "max_sensitivity",
    "first_seen",
    "last_seen",
    "active_days",
    "avg_daily_events",
    "top_resource",
    "resource_set",
)

# Maps each account baseline column used by the features to its role baseline column.
ROLE_BASELINE_COLUMNS = {
    "pct_offhours": "role_pct_offhours",
    "pct_export": "role_pct_export",
    "mean_sensitivity": "role_mean_sens",
    "pct_failure": "role_pct_failure",
}

# Baseline columns included in scored events.
SCORING_BASELINE_COLUMNS = (
    "user_id",
    "log_rows",
    "total_events",
    *ROLE_BASELINE_COLUMNS,
    "max_sensitivity",
    "department",
    "job_title",
    "privilege_level",
    "days_inactive",
    "stale_account",
)

# Maps each total to its aggregate function and per-event input expression.
_TOTALS = {
    "log_rows": ("sum", "1"),
    "total_events": ("sum", "int(timestamp IS NOT NULL)"),
    "offhours": ("sum", "is_offhours"),
    "weekends": ("sum", "is_weekend"),
    "exports": ("sum", "is_export"),
    "failures": ("sum", "is_failure"),
    "sensitivity": ("sum", "sensitivity_score"),
    "max_sensitivity": ("max", "sensitivity_score"),
    "first_seen": ("min", "timestamp"),
    "last_seen": ("max", "timestamp"),
}
EVENT_TOTALS = {
    name: f"{agg_func}({expr})" for name, (agg_func, expr) in _TOTALS.items()
}


def compute_account_baselines(log: DataFrame) -> DataFrame:
    """Compute the per-account rates and activity span needed for scoring in one aggregation.

    ``log_rows`` counts all of the account's rows; ``total_events`` counts those with a timestamp.
    """
    return _habits(aggregate_event_totals(log, "user_id"), "user_id")


def aggregate_event_totals(log: DataFrame, *keys: str) -> DataFrame:
    """Aggregate mergeable totals by ``keys``, excluding events with a null ``user_id``."""
    return (
        log.filter("user_id IS NOT NULL")
        .groupBy(*keys)
        .agg(*alias_expressions(**EVENT_TOTALS))
    )


def baselines_from_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up finer-grained ``aggregate_event_totals`` output into baselines by ``keys``."""
    return _habits(totals.groupBy(*keys).agg(*_merge_totals_exprs()), *keys)


def aggregate_resource_totals(log: DataFrame) -> DataFrame:
    """Aggregate mergeable totals by account and resource."""
    return aggregate_event_totals(log, "user_id", "resource")


def baselines_from_resource_totals(totals: DataFrame) -> DataFrame:
    """Roll up ``aggregate_resource_totals`` output into account baselines.

    Returns the ``compute_account_baselines`` columns plus the resources used and the most used one.
    """
    top_resource_expr = (
        "min(if(resource IS NULL, NULL, struct(-log_rows, resource))).resource"
    )
    account_totals = totals.groupBy("user_id").agg(
        *_merge_totals_exprs(),
        *alias_expressions(
            n_unique_resources="count(resource)",
            top_resource=top_resource_expr,
            resource_set="sort_array(collect_list(resource))",
        ),
    )
    baselines = _habits(
        account_totals, "user_id", "n_unique_resources", "top_resource", "resource_set"
    )
    return baselines.select(*BASELINE_COLUMNS, "log_rows")


def with_profiles(baselines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left-join the directory profile columns, which are null for accounts without a profile."""
    return baselines.join(
        profiles.select("user_id", *PROFILE_CONTEXT), "user_id", "left"
    )


def build_user_baselines(
    log: DataFrame, profiles: DataFrame, resource_totals: DataFrame | None = None
) -> DataFrame:
    """Build the full baseline for every account in the log.

    To avoid aggregating the log again, pass precomputed ``EVENT_TOTALS`` by account and resource
    as ``resource_totals``.
    """
    totals = (
        aggregate_resource_totals(log)
        if resource_totals is None
        else resource_totals.filter("user_id IS NOT NULL")
    )
    return with_profiles(baselines_from_resource_totals(totals), profiles)


def build_role_baselines(
    user_baselines: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Average baselines by privilege level, weighting accounts equally so that none dominates."""
    mean_exprs = {
        role_column: stable_mean(column)
        for column, role_column in ROLE_BASELINE_COLUMNS.items()
    }
    return (
        user_baselines.filter("privilege_level IS NOT NULL")
        .groupBy(*by, "privilege_level")
        .agg(*alias_expressions(users="count(*)", **mean_exprs))
    )


class IncrementalBaselines:
    """Stored account baselines, updated incrementally from log batches in ``event_id`` order.

    Each batch's highest ``event_id`` is recorded as a high-water mark. Events at or below it are
    never counted again, so replays are idempotent even if the batch boundaries change.
    """

    def __init__(self, store: Store):
        keys = ["user_id", "resource"]
        self._totals = KeyedTable(store.spark, store.path("resource_totals"), keys)
        self._habits = KeyedTable(
            store.spark, store.path("account_habits"), ["user_id"]
        )

    def is_empty(self) -> bool:
        return self._habits.last_batch() is None

    def highest_id(self) -> int | None:
        """Return the highest ``event_id`` included in the stored totals."""
        return self._totals.last_batch()

    def unmerged(self, events: DataFrame) -> DataFrame:
        """Return the events not yet merged into the baselines that ``read`` returns."""
        return _filter_after_event_id(events, self._habits.last_batch())

    def read(self) -> DataFrame:
        return self._habits.read()

    def merge(self, batch: DataFrame) -> None:
        """Upsert the totals and baselines of the accounts in a batch of standardised events."""
        batch = self.unmerged(batch)
        max_event_id = batch.selectExpr("max(event_id)").collect()[0][0]
        if max_event_id is None:
            return

        def filter_to_batch_accounts(df: DataFrame) -> DataFrame:
            return df.join(batch.select("user_id").distinct(), "user_id", "left_semi")

        # If a run stopped between the two writes, the totals are ahead of the baselines.
        last_counted_id = self._totals.last_batch()
        updated_totals = aggregate_resource_totals(
            _filter_after_event_id(batch, last_counted_id)
        ).selectExpr("*", "true AS changed")
        if last_counted_id is not None:
            existing_totals = self._totals.read(filter_to_batch_accounts).selectExpr(
                "*", "false AS changed"
            )
            updated_totals = (
                updated_totals.unionByName(existing_totals)
                .groupBy("user_id", "resource")
                .agg(
                    *_merge_totals_exprs(),
                    *alias_expressions(changed="bool_or(changed)"),
                )
            )
        totals = materialise(updated_totals)
        self._totals.apply(max_event_id, totals.filter("changed").drop("changed"))
        self._habits.apply(max_event_id, baselines_from_resource_totals(totals))


def _filter_after_event_id(events: DataFrame, event_id: int | None) -> DataFrame:
    return events if event_id is None else events.filter(f"event_id > {event_id}")


def _merge_totals_exprs() -> list[Column]:
    return alias_expressions(
        **{name: f"{agg_func}({name})" for name, (agg_func, _) in _TOTALS.items()}
    )


def _habits(totals: DataFrame, *passthrough_columns: str) -> DataFrame:
    # Elapsed 24-hour periods, not calendar days: 23:00 to 01:00 is one active day.
    active_days = (
        f"({micros_between('first_seen', 'last_seen')} DIV {MICROS_PER_DAY} + 1)"
    )
    return totals.select(
        *passthrough_columns,
        "log_rows",
        "total_events",
        "max_sensitivity",
        "first_seen",
        "last_seen",
        *alias_expressions(
            pct_offhours="offhours / log_rows",
            pct_weekend="weekends / log_rows",
            pct_export="exports / log_rows",
            pct_failure="failures / log_rows",
            mean_sensitivity="sensitivity / log_rows",
            active_days=active_days,
            avg_daily_events=round_half_even(f"total_events / {active_days}", 2),
        ),
    )
