"""Filter and rank scored events for analyst review."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, asc_nulls_last, desc, row_number

from logwarden.functions.sql import literal, literals
from logwarden.operators.narratives import (
    with_alert_label,
    with_narrative,
    with_prompt,
    with_recommendation,
    with_signal_list,
)
from logwarden.operators.ordering import with_row_number

# Event columns shown alongside the score in alert lists.
ALERT_DETAIL_COLUMNS = (
    "timestamp",
    "username",
    "department",
    "action",
    "resource",
    "resource_sensitivity",
    "time_classification",
)


@dataclass(frozen=True)
class AlertFilter:
    """Alert filter criteria. Leaving severities or departments empty disables that filter."""

    min_risk: float = 50
    severities: tuple[str, ...] = ("CRITICAL", "HIGH")
    departments: tuple[str, ...] = ()

    @property
    def condition(self) -> str:
        conditions = [f"risk_score >= {literal(self.min_risk)}"]
        if self.severities:
            conditions.append(f"severity IN ({literals(self.severities)})")
        if self.departments:
            conditions.append(f"department IN ({literals(self.departments)})")
        return " AND ".join(conditions)

    def apply(self, scored: DataFrame) -> DataFrame:
        return scored.filter(self.condition)


def risk_sort_order() -> list[Column]:
    """Return the alert sort order, breaking all ties because many events share the top score."""
    return [
        desc("risk_score"),
        desc("ml_score"),
        asc_nulls_last("timestamp"),
        asc("event_id"),
    ]


def get_top_risk_events(scored: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` events with ``alert_rank``; only these move to one partition."""
    sort_order = risk_sort_order()
    top_events = scored.orderBy(*sort_order).limit(limit)
    return top_events.withColumn(
        "alert_rank", row_number().over(Window.orderBy(*sort_order))
    )


def get_top_risk_candidates(scored_groups: DataFrame, limit: int) -> DataFrame:
    """Return the scored event groups that could contain the ``limit`` highest-risk events.

    All groups tied at the cutoff are kept, since breaking the tie requires event-level columns.
    """
    sort_key = "array(risk_score, ml_score)"
    top_scores = (
        scored_groups.selectExpr(f"{sort_key} AS standing")
        .orderBy(desc("standing"))
        .limit(limit)
    )
    cutoff = top_scores.selectExpr("min(standing)").collect()[0][0]
    return scored_groups.filter(
        f"{sort_key} >= array({literals(cutoff)})" if cutoff else "false"
    )


def rank_alerts(scored: DataFrame, filters: AlertFilter = AlertFilter()) -> DataFrame:
    """Rank all events that match the filters by descending risk."""
    display_columns = (*ALERT_DETAIL_COLUMNS, "risk_score", "severity")
    alerts = filters.apply(scored).select("event_id", "ml_score", *display_columns)
    ranked = with_row_number(alerts, "alert_rank", risk_sort_order())
    return ranked.select("event_id", "alert_rank", *display_columns)


def get_flagged_events(scored: DataFrame) -> DataFrame:
    """Return the events at or above the alert threshold, for plotting on a timeline."""
    flagged = scored.filter("is_anomaly = 1")
    return flagged.select("event_id", *ALERT_DETAIL_COLUMNS, "risk_score", "severity")


def build_incidents(scored: DataFrame, limit: int = 20) -> DataFrame:
    """Return the highest-risk events with a narrative, recommendation and prompt."""
    return with_prompt(with_narrative(get_top_risk_events(scored, limit)))


def build_case_files(
    scored: DataFrame, filters: AlertFilter = AlertFilter(), limit: int = 50
) -> DataFrame:
    """Return the top alerts with their signals and the baselines they were scored against."""
    top_alerts = get_top_risk_events(filters.apply(scored), limit)
    return with_alert_label(
        with_recommendation(with_signal_list(top_alerts))
    ).selectExpr(
        "event_id",
        "bigint(alert_rank) AS alert_rank",
        "alert_label",
        "user_id",
        "status",
        "source_ip",
        "signals",
        "recommendation",
        "days_inactive",
        "total_events",
        "pct_offhours",
        "pct_export",
        "pct_failure",
        "mean_sensitivity",
        "offhours_deviation",
        "export_deviation",
    )
