"""Audit and investigation jobs that do not require risk scores."""

from pyspark.sql import DataFrame, SparkSession

from logwarden.operators import access_reviews
from logwarden.operators.access_reviews import REGULATED_SYSTEMS
from logwarden.operators.account_history import HISTORY_COLUMNS, AccountHistory
from logwarden.operators.history import late_arrivals, with_as_of_and_current_roles
from logwarden.operators.links import group_probed_accounts
from logwarden.plans.audit_data import AuditData
from logwarden.sources.inputs import Source
from logwarden.sources.store import Store, materialise


def account_history_lookup(
    spark: SparkSession, source: Source, history: str | None = None
) -> DataFrame:
    """Enrich each incoming event with its account's usage counts for that system and IP address.

    Incoming events are read from the source's uploads and feed, whichever are available. They are
    looked up in the ``history`` folder without modifying an existing account history. The access
    log is read only if the folder has no account history yet, to build and store one there.
    """
    data = AuditData(spark, source)
    account_history = AccountHistory(Store(spark, history))
    if not account_history.exists():
        account_history.store(data.log)
    event_columns = (
        "origin",
        "origin_id",
        "record_no",
        "timestamp",
        "user_id",
        "resource",
        "source_ip",
    )
    return account_history.look_up(
        materialise(data.deliveries().select(*event_columns))
    ).select(*event_columns, *HISTORY_COLUMNS)


def cross_department_access(spark: SparkSession, source: Source) -> DataFrame:
    """Report each department's volume of access outside its expected systems."""
    data = AuditData(spark, source)
    return access_reviews.review_unexpected_systems(
        data.log, data.profiles, data.systems
    )


def stale_account_activity(spark: SparkSession, source: Source) -> DataFrame:
    """List stale accounts with their logged activity."""
    data = AuditData(spark, source)
    return access_reviews.review_stale_accounts(data.log, data.profiles)


def regulated_system_audit(
    spark: SparkSession, source: Source, regulated: tuple[str, ...] = REGULATED_SYSTEMS
) -> DataFrame:
    """Report monthly users of regulated systems and whether their department is expected to use them."""
    data = AuditData(spark, source)
    return access_reviews.review_regulated_systems(
        data.log, data.profiles, data.systems, regulated
    )


def entitlement_review(spark: SparkSession, source: Source) -> DataFrame:
    """Compare entitlements with actual usage to find unused grants and access without a grant."""
    data = AuditData(spark, source)
    return access_reviews.review_entitlements(data.log, data.profiles)


def role_change_review(spark: SparkSession, source: Source) -> DataFrame:
    """Check feed events against the account's role at event time and its current role."""
    data = AuditData(spark, source)
    event_columns = ("message_id", "record_no", "user_id", "timestamp")
    feed = materialise(data.feed.select(*event_columns, "action", "sensitivity_score"))
    events_with_roles = with_as_of_and_current_roles(
        feed, data.profiles, data.read("profile_updates")
    )
    return events_with_roles.select(
        *event_columns,
        "privilege_then",
        "privilege_now",
        "violation_then",
        "violation_now"
    )


def linked_account_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group probed accounts into cases, linked directly or transitively by shared source IPs."""
    return group_probed_accounts(AuditData(spark, source).log)


def late_event_reconciliation(
    spark: SparkSession, source: Source, allowed_hours: float = 1
) -> DataFrame:
    """Count the events per day that a stream allowing ``allowed_hours`` of lateness would drop."""
    return late_arrivals(AuditData(spark, source).log, allowed_hours)
