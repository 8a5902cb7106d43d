"""Standardise, deduplicate and upsert profiles in the account directory."""

from datetime import date

from pyspark.sql import DataFrame

from logwarden.functions.dates import DATE_PATTERN
from logwarden.functions.numeric import flag, round_half_even
from logwarden.functions.sql import with_columns, case_when, literal, alias_expressions
from logwarden.functions.text import strict_cast
from logwarden.schemas import INPUT_TABLES, PROFILE_FIELDS
from logwarden.sources.batch_tables import KeyedTable

DEFAULT_AS_OF = date(2026, 6, 14)
STALE_AFTER_DAYS = 30
DAYS_PER_MONTH = 30

PROFILE_COLUMNS = (*PROFILE_FIELDS, "stale_account", "tenure_months")


def standardise_profiles(
    directory: DataFrame, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return one typed row per account, so that joining the directory cannot duplicate events.

    Deduplication keeps the latest login, breaking ties by the smallest values in column order.
    """
    tie_breakers = [
        name for name in PROFILE_FIELDS if name not in ("user_id", "last_login")
    ]
    order = ", ".join(
        f"{term} NULLS LAST" for term in ("last_login DESC", *tie_breakers)
    )
    return _cast_and_enrich_profiles(_deduplicate_by_account(directory, order), as_of)


def init_profile_table(table: KeyedTable, profiles: DataFrame) -> None:
    """Initialise the table from standardised profiles. An existing table is left unchanged."""
    rows = profiles.select(*PROFILE_COLUMNS)
    initial_rows = with_columns(
        rows,
        update_id="bigint(NULL)",
        changed_at="cast(NULL AS timestamp_ntz)",
        outcome="'kept'",
    )
    table.apply(0, initial_rows)


def merge_profile_updates(
    table: KeyedTable, updates: DataFrame, as_of: date = DEFAULT_AS_OF
) -> None:
    """Upsert each account's latest update if it is newer than the stored version.

    Late and replayed updates therefore have no effect.
    """
    latest_updates = _get_latest_updates(updates, as_of)
    stored_versions = table.read().select(
        "user_id",
        *alias_expressions(
            held_version="struct(changed_at, update_id)", held_outcome="outcome"
        ),
    )
    newer_updates = latest_updates.join(stored_versions, "user_id", "left").filter(
        "held_version.update_id IS NULL OR struct(changed_at, update_id) > held_version"
    )
    outcome = "if(held_outcome IN ('kept', 'updated'), 'updated', 'inserted')"
    changes = newer_updates.select(
        *PROFILE_COLUMNS, "update_id", "changed_at", *alias_expressions(outcome=outcome)
    )
    table.apply(table.last_batch() + 1, changes)


def apply_profile_updates(
    profiles: DataFrame, updates: DataFrame, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the standardised profiles with all updates applied, without writing to storage."""
    latest_updates = _get_latest_updates(updates, as_of).select(*PROFILE_COLUMNS)
    return latest_updates.union(
        profiles.join(latest_updates, "user_id", "left_anti").select(*PROFILE_COLUMNS)
    )


def audit_profile_join(log: DataFrame, directory: DataFrame) -> DataFrame:
    """Report, per account in either raw table, whether a naive join drops or duplicates events."""
    log_counts = log.groupBy("user_id").agg(*alias_expressions(log_rows="count(*)"))
    profile_counts = (
        directory.groupBy(*directory.columns)
        .agg(*alias_expressions(copies="count(*)"))
        .groupBy("user_id")
        .agg(
            *alias_expressions(profile_rows="sum(copies)", profile_versions="count(*)")
        )
    )
    has_user_id = "user_id IS NOT NULL"
    accounts = (
        log_counts.filter(has_user_id)
        .join(profile_counts.filter(has_user_id), "user_id", "full")
        .fillna(0)
    )
    findings = [
        ("profile_rows = 0", "'no_profile'"),
        ("profile_versions > 1", "'conflicting'"),
        ("profile_rows > 1", "'repeated'"),
        ("log_rows = 0", "'no_events'"),
    ]
    return with_columns(
        accounts,
        surplus_rows="log_rows * greatest(profile_rows - 1, 0)",
        finding=case_when(findings, "'ok'"),
    )


def _get_latest_updates(updates: DataFrame, as_of: date) -> DataFrame:
    updates = updates.select(*INPUT_TABLES["profile_updates"])
    return _cast_and_enrich_profiles(
        _deduplicate_by_account(updates, "changed_at DESC, update_id DESC"), as_of
    )


def _deduplicate_by_account(rows: DataFrame, order: str) -> DataFrame:
    """Keep the first row in ``order`` for each non-null ``user_id``.

    Spark also applies the top-1 limit before the shuffle, so duplicate rows do not cause skew.
    """
    row_number = f"row_number() OVER (PARTITION BY user_id ORDER BY {order})"
    ranked = with_columns(rows.filter("user_id IS NOT NULL"), _place=row_number)
    return ranked.filter("_place = 1").drop("_place")


def _cast_and_enrich_profiles(rows: DataFrame, as_of: date) -> DataFrame:
    typed = with_columns(
        rows,
        systems_access="array_remove(transform(split(systems_access, '[|]'), s -> trim(s)), '')",
        is_active="coalesce(is_active, true)",
        hire_date=strict_cast("hire_date", DATE_PATTERN, "date"),
    )
    months = f"datediff({literal(as_of)}, hire_date) / {DAYS_PER_MONTH}"
    return with_columns(
        typed,
        stale_account=flag(f"days_inactive > {STALE_AFTER_DAYS}"),
        tenure_months=round_half_even(months, 1),
    )
