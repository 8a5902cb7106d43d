"""Jobs that build baselines and compare events against them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logwarden.operators import history
from logwarden.operators.baselines import (
    EVENT_TOTALS,
    BASELINE_COLUMNS,
    PROFILE_CONTEXT,
    IncrementalBaselines,
    compute_account_baselines,
    build_role_baselines,
    build_user_baselines,
    baselines_from_resource_totals,
    aggregate_resource_totals,
    with_profiles,
)
from logwarden.operators.features import (
    FEATURE_CONTEXT,
    FEATURES,
    FirstAccesses,
    BaselineLookup,
    build_log_features,
)
from logwarden.operators.ordering import split_into_arrival_batches
from logwarden.operators.profiles import DEFAULT_AS_OF
from logwarden.operators.scaling import apply_scaling, fit_scaling
from logwarden.operators.standardise import standardise_log
from logwarden.plans.audit_data import AuditData
from logwarden.sources.batch_tables import AppendTable
from logwarden.sources.deliveries import with_stable_ids
from logwarden.sources.inputs import Source, open_input
from logwarden.sources.store import Store, materialise, run_concurrently


def user_baselines(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build each account's baseline from its full history and write it to ``user_baselines``."""
    data = AuditData(spark, source, as_of)
    baselines = build_user_baselines(data.log, data.profiles)
    stored_df = Store(spark, output).write("user_baselines", baselines)
    return stored_df.select(*BASELINE_COLUMNS, *PROFILE_CONTEXT)


def role_baselines(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build each privilege level's baseline and write it to ``role_baselines``."""
    data = AuditData(spark, source)
    baselines = build_role_baselines(
        with_profiles(compute_account_baselines(data.log), data.profiles)
    )
    return Store(spark, output).write("role_baselines", baselines)


def incremental_baselines(
    spark: SparkSession, source: Source, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the events that arrived since the last run, in batches, into the stored baselines.

    If the log has no event ids, new events are assigned ids once and persisted in ``numbered_log``.
    """
    store = Store(spark, output)
    baselines = IncrementalBaselines(store)
    numbered_log = AppendTable(spark, store.path("numbered_log"))
    raw_log = open_input(spark, source, "access_log")
    log = standardise_log(
        with_stable_ids(raw_log, numbered_log, above=baselines.highest_id() or 0)
    )
    for batch in split_into_arrival_batches(
        baselines.unmerged(log), "event_id", batches
    ):
        baselines.merge(batch)
    if baselines.is_empty():
        return baselines_from_resource_totals(
            aggregate_resource_totals(log.limit(0))
        ).select(*BASELINE_COLUMNS)
    return baselines.read().select(*BASELINE_COLUMNS)


def event_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the fifteen features to ``features``, along with log, baseline and profile columns."""
    data = AuditData(spark, source, as_of)

    def build_history_lookups() -> tuple[FirstAccesses, BaselineLookup]:
        first_accesses = FirstAccesses(data.log, **EVENT_TOTALS)
        baselines = build_user_baselines(data.log, data.profiles, first_accesses.pairs)
        account_baselines = materialise(baselines.drop("resource_set"))
        return first_accesses, BaselineLookup(
            account_baselines, build_role_baselines(account_baselines)
        )

    data.validate()
    (first_accesses, baseline_lookup), expected_systems = run_concurrently(
        spark, build_history_lookups, lambda: data.systems
    )
    features = build_log_features(
        data.log, first_accesses, baseline_lookup, expected_systems
    )
    stored_df = Store(spark, output).write("features", features)
    return stored_df.select("event_id", *FEATURE_CONTEXT, *FEATURES)


def standardised_features(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Scale features to zero mean and unit variance, saving ``feature_scaling`` for new data."""
    features = materialise(
        AuditData(spark, source).features.select("event_id", *FEATURES)
    )
    scaling_params = Store(spark, output).write(
        "feature_scaling", fit_scaling(features)
    )
    return apply_scaling(features, scaling_params)


def point_in_time_deviations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each event's deviations using only its account's prior events."""
    return history.compute_point_in_time_deviations(AuditData(spark, source).log)


def baseline_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """Return month-end snapshots of each account's baseline to track behavioural drift."""
    return history.month_end_baselines(AuditData(spark, source).log)


def trailing_user_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each event with its account's activity over a trailing 24-hour window."""
    return history.trailing_day_activity(AuditData(spark, source).log)
