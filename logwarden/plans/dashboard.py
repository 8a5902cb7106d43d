"""Jobs that build the analyst dashboard tables from the full detector's scores.

``dashboard_refresh`` builds all tables from one scoring run; the other jobs each build one. With
``Inputs(scored_events=...)`` any of them reads a stored run instead of rescoring.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logwarden.operators import alerts, evaluation, policy, risk_reports
from logwarden.operators.alerts import ALERT_DETAIL_COLUMNS, AlertFilter
from logwarden.operators.features import FEATURE_CONTEXT
from logwarden.operators.narratives import NARRATIVE_INPUTS
from logwarden.operators.policy import HELD_EXPORT, POLICY_INPUTS
from logwarden.operators.risk import ALERT_THRESHOLD
from logwarden.plans.audit_data import AuditData
from logwarden.plans.detection import score_events
from logwarden.sources.inputs import Inputs, Source, as_inputs
from logwarden.sources.store import Store, materialise, run_concurrently

_MAX_INCIDENTS = 20

# The only event columns that the aggregate panels read.
_AGGREGATION_COLUMNS = (
    *("user_id", "department", "year_month", "is_export", "y_true_pseudo"),
    *("risk_score", "severity", "is_anomaly", "dlp_policy_rule", "dlp_action"),
)


def dashboard_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    filters: AlertFilter = AlertFilter(),
) -> DataFrame:
    """Rebuild every dashboard table from the raw inputs and return the dashboard KPIs.

    Aggregations use a narrow projection of all events. Full rows are materialised only for events
    that can appear in a detail table.
    """
    detail_columns = (
        "source_ip",
        "year_month",
        *FEATURE_CONTEXT,
        *NARRATIVE_INPUTS,
        *POLICY_INPUTS,
    )
    scored = AuditData(spark, source).scored_by_forest(*detail_columns)
    events = evaluation.with_label(policy.with_decision(scored))
    alert_condition = f"risk_score >= {ALERT_THRESHOLD}"
    detail_condition = f"{alert_condition} OR is_anomaly = 1 OR ({filters.condition}) OR ({HELD_EXPORT})"
    aggregation_input, detail_events = run_concurrently(
        spark,
        lambda: materialise(events.select(*_AGGREGATION_COLUMNS)),
        lambda: materialise(events.filter(detail_condition)),
    )
    # If too few events reach the alert threshold, select the incidents from all events.
    candidates = (
        detail_events
        if detail_events.filter(alert_condition).count() >= _MAX_INCIDENTS
        else events
    )
    detail_builders = {
        "filtered_alerts": lambda: alerts.rank_alerts(detail_events, filters),
        "review_queues": lambda: policy.review_queues(detail_events),
        "incidents": lambda: alerts.build_incidents(candidates, _MAX_INCIDENTS),
        "investigation_records": lambda: alerts.build_case_files(
            detail_events, filters
        ),
    }
    return Store(spark, output).write_all(
        detail_builders | _panel_builders(aggregation_input, detail_events)
    )["headline_figures"]


def reports_from_stored_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    filters: AlertFilter = AlertFilter(),
) -> DataFrame:
    """Write the analyst ``work_lists`` and panel tables using only the source's ``scored_events``.

    Changing a filter therefore never triggers training or scoring. If the source has no such
    table, the events are scored and stored first.
    """
    if not as_inputs(source).scored_events:
        run_store = Store(spark)
        score_events(spark, source, run_store.folder)
        source = Inputs(scored_events=run_store.path("scored_events"))
    required_columns = (
        "user_id",
        "year_month",
        "y_true_pseudo",
        *ALERT_DETAIL_COLUMNS,
        *POLICY_INPUTS,
    )
    events = policy.with_decision(
        AuditData(spark, source).stored_run(*required_columns)
    )
    builders = {
        "work_lists": lambda: policy.work_lists(events, filters)
    } | _panel_builders(events, events)
    return (
        Store(spark, output).write_all(builders)["work_lists"].drop("dlp_justification")
    )


def risk_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the flagged event volume and risk scores of a scoring run."""
    return risk_reports.summarise_risk(AuditData(spark, source).scored_by_forest())


def severity_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count the events in each of the four severity bands."""
    return risk_reports.count_by_severity(AuditData(spark, source).scored_by_forest())


def risk_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Build a 50-bin histogram of risk scores, labelled by severity."""
    return risk_reports.bin_risk(AuditData(spark, source).scored_by_forest())


def department_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Rank departments by the mean risk score of their events."""
    return risk_reports.rank_departments(
        AuditData(spark, source).scored_by_forest("department")
    )


def monthly_risk_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean risk score per month."""
    return risk_reports.risk_by_month(
        AuditData(spark, source).scored_by_forest("year_month")
    )


def department_severity_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Report alert volume by department and severity, with subtotals and a grand total."""
    scored = AuditData(spark, source).scored_by_forest("user_id", "department")
    return risk_reports.roll_up_departments(scored)


def user_risk_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate scores and policy decisions per account and rank accounts for department review."""
    scored = AuditData(spark, source).scored_by_forest(
        "user_id", "department", *POLICY_INPUTS
    )
    return risk_reports.rank_accounts(policy.with_decision(scored))


def _panel_builders(
    events: DataFrame, detail_events: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Return builders for the tables that do not depend on the alert filter.

    ``events`` must have scores, policy decisions and labels. ``detail_events`` must contain at
    least the flagged events, with their detail columns.
    """
    return {
        "department_risk": lambda: risk_reports.rank_departments(events),
        "flagged_timeline": lambda: alerts.get_flagged_events(detail_events),
        "headline_figures": lambda: risk_reports.compute_dashboard_kpis(events),
        "severity_distribution": lambda: risk_reports.count_by_severity(events),
        "monthly_risk": lambda: risk_reports.risk_by_month(events),
        "policy_summary": lambda: policy.summarise_decisions(events),
        "policy_rule_ranking": lambda: policy.rank_export_rules(events),
        "detection_metrics": lambda: evaluation.compute_metrics(events),
        "threshold_sweep": lambda: evaluation.sweep_thresholds(events),
    }
