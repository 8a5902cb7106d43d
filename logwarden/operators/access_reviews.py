"""Access review reports. Each aggregates the log before joining it to the user profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logwarden.functions.sql import with_columns, case_when, literals, alias_expressions
from logwarden.operators.features import SENSITIVE, ExpectedSystems
from logwarden.operators.skew import Lookup
from logwarden.sources.store import materialise

# The general ledger and HR systems, where all access is subject to audit.
REGULATED_SYSTEMS = ("GL_System", "HRIS")

_STALE_ACCOUNT_COLUMNS = (
    "user_id",
    "department",
    "privilege_level",
    "days_inactive",
    "is_active",
)


def review_unexpected_systems(
    log: DataFrame, profiles: DataFrame, expected_systems: ExpectedSystems
) -> DataFrame:
    """Report each department's usage of systems outside its expected set."""
    usage = log.groupBy("user_id", "resource").agg(
        *alias_expressions(
            events="count(*)",
            sensitive=f"count_if({SENSITIVE})",
            exports="sum(is_export)",
        )
    )
    usage = Lookup(profiles.select("user_id", "department"), ["user_id"]).attach(usage)
    dept_usage = materialise(
        usage.filter("department IS NOT NULL")
        .groupBy("department", "resource")
        .agg(
            *alias_expressions(
                events="sum(events)",
                users="count(*)",
                sensitive_events="sum(sensitive)",
                exports="sum(exports)",
            )
        )
    )
    dept_totals = dept_usage.groupBy("department").agg(
        *alias_expressions(department_events="sum(events)")
    )
    cross_dept_usage = expected_systems.flag_cross_department(dept_usage).filter(
        "cross_dept_access = 1"
    )
    report = Lookup(dept_totals, ["department"]).attach(cross_dept_usage)
    report = with_columns(report, department_share="events / department_events")
    return report.drop("cross_dept_access", "department_events")


def review_stale_accounts(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Report every stale account's activity, both overall and since its last login."""
    daily_activity = (
        with_columns(log, day="date(timestamp)")
        .groupBy("user_id", "day")
        .agg(
            *alias_expressions(
                events="count(*)",
                exports="sum(is_export)",
                admin_operations="count_if(action = 'admin_operation')",
                last_seen="max(timestamp)",
            )
        )
    )
    return (
        profiles.filter("stale_account = 1")
        .select(*_STALE_ACCOUNT_COLUMNS, "last_login")
        .join(daily_activity, "user_id", "left")
        .groupBy(*_STALE_ACCOUNT_COLUMNS)
        .agg(
            *alias_expressions(
                events="coalesce(sum(events), 0)",
                exports="coalesce(sum(exports), 0)",
                admin_operations="coalesce(sum(admin_operations), 0)",
                events_after_login="sum(if(day > last_login, events, 0))",
                last_seen="max(last_seen)",
            )
        )
    )


def review_regulated_systems(
    log: DataFrame,
    profiles: DataFrame,
    expected_systems: ExpectedSystems,
    regulated_systems: Sequence[str] = REGULATED_SYSTEMS,
) -> DataFrame:
    """Report monthly usage of regulated systems per account, including unattributed usage."""
    keys = ("resource", "year_month", "user_id")
    aggregates = {
        "events": "count(*)",
        "exports": "sum(is_export)",
        "failures": "sum(is_failure)",
        "offhours_events": "sum(is_offhours)",
        "first_access": "min(timestamp)",
        "last_access": "max(timestamp)",
    }
    usage = (
        log.filter(f"resource IN ({literals(regulated_systems)})")
        .groupBy(*keys)
        .agg(*alias_expressions(**aggregates))
    )
    usage = usage.join(profiles.select("user_id", "department"), "user_id", "left")
    flagged = expected_systems.flag_cross_department(usage)
    return flagged.select(*keys, "department", "cross_dept_access", *aggregates)


def review_entitlements(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Reconcile grants with usage, returning a finding for each (account, system) pair in either."""
    join_keys = ["user_id", "resource"]
    usage = (
        log.dropna(subset=join_keys)
        .groupBy(join_keys)
        .agg(
            *alias_expressions(
                events="count(*)",
                successes="count_if(status = 'success')",
                last_success="max(if(status = 'success', timestamp, NULL))",
            )
        )
    )
    grants = profiles.selectExpr(
        "user_id",
        "explode(array_distinct(systems_access)) AS resource",
        "true AS granted",
    )
    usage_and_grants = materialise(
        usage.join(grants, join_keys, "full").fillna(0, ["events", "successes"])
    )
    accounts = profiles.selectExpr(
        "user_id",
        "department",
        "privilege_level",
        "systems_access IS NOT NULL AS grants_known",
    )
    finding_rules = [
        ("grants_known IS NOT TRUE", "'grants_unknown'"),
        ("granted AND successes > 0", "'used'"),
        ("granted", "'unused'"),
        ("successes > 0", "'ungranted_access'"),
    ]
    finding = alias_expressions(finding=case_when(finding_rules, "'ungranted_attempt'"))
    report_columns = (
        "department",
        "privilege_level",
        "events",
        "successes",
        "last_success",
    )
    return (
        Lookup(accounts, ["user_id"])
        .attach(usage_and_grants)
        .select(*join_keys, *report_columns, *finding)
    )
