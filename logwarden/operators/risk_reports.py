"""Aggregate scored events into metrics for the analyst dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from logwarden.functions.numeric import mean_of_tenths, ratio, tenths
from logwarden.functions.sql import (
    with_columns,
    inline,
    literal,
    alias_expressions,
    struct,
    translate,
)
from logwarden.operators.ordering import with_row_number
from logwarden.operators.risk import MAX_RISK, SEVERITY_THRESHOLDS, severity_of
from logwarden.operators.statistics import fill_missing_keys

HISTOGRAM_BIN_WIDTH = 2


def summarise_risk(scored: DataFrame) -> DataFrame:
    """Return one row with event counts, the flagged share, and mean, median and maximum risk.

    There are only 1,001 possible scores, so the exact median is computed from their frequencies.
    """
    counts = scored.groupBy("risk_score").agg(
        *alias_expressions(n="count(*)", flagged="sum(is_anomaly)")
    )
    return counts.select(
        *alias_expressions(
            events="coalesce(sum(n), 0)",
            flagged_events="coalesce(sum(flagged), 0)",
            flagged_share="sum(flagged) / sum(n)",
            mean_risk=f"sum({tenths('risk_score')} * n) / (10 * sum(n))",
            median_risk="percentile(risk_score, 0.5, n)",
            max_risk="max(risk_score)",
        )
    )


def count_by_severity(scored: DataFrame) -> DataFrame:
    """Count events per severity band, including empty bands.

    The unpartitioned window is safe because it covers only four rows.
    """
    counts = scored.groupBy("severity").agg(*alias_expressions(events="count(*)"))
    band_numbers = {
        severity: number for number, severity in enumerate(SEVERITY_THRESHOLDS, start=1)
    }
    total = "sum(events) OVER ()"
    return fill_missing_keys(
        counts, "severity", list(SEVERITY_THRESHOLDS), "events"
    ).select(
        *alias_expressions(
            severity="severity",
            band_no=translate("severity", band_numbers),
            events="events",
            total_events=total,
            share=ratio("events", total),
        )
    )


def bin_risk(scored: DataFrame) -> DataFrame:
    """Build a 50-bin histogram of risk scores. A score of 100 falls in the last bin.

    The unpartitioned window is safe because it covers only one row per bin.
    """
    num_bins = MAX_RISK // HISTOGRAM_BIN_WIDTH
    counts = (
        with_columns(
            scored,
            bin=f"least(int(risk_score / {HISTOGRAM_BIN_WIDTH}), {num_bins - 1})",
        )
        .groupBy("bin")
        .agg(*alias_expressions(events="count(*)"))
    )
    lower_edge = f"bin * {HISTOGRAM_BIN_WIDTH}"
    return fill_missing_keys(counts, "bin", range(num_bins), "events").select(
        *alias_expressions(
            bin="bin",
            lower_edge=lower_edge,
            upper_edge=f"{lower_edge} + {HISTOGRAM_BIN_WIDTH}",
            severity=severity_of(lower_edge),
            events="events",
            total_events="sum(events) OVER ()",
        )
    )


def risk_by_month(scored: DataFrame) -> DataFrame:
    """Return the event count and mean risk for each calendar month."""
    return _mean_risk_by(scored, "year_month")


def rank_departments(scored: DataFrame) -> DataFrame:
    """Rank departments by the mean risk of their events, highest first."""
    department_risk = _mean_risk_by(scored, "department")
    ranked = with_row_number(
        department_risk, "risk_rank", [desc("avg_risk"), "department"]
    )
    return with_columns(ranked, risk_rank="int(risk_rank)")


def roll_up_departments(scored: DataFrame) -> DataFrame:
    """Roll up event counts, account counts and mean risk by department and severity.

    The result includes department subtotals and a grand total. Each account belongs to one
    department, so pre-aggregating to one row per account makes distinct account counts additive
    at every level.
    """
    band_conditions = {
        **{band: f"severity = {literal(band)}" for band in SEVERITY_THRESHOLDS},
        "ANY": "true",
    }
    accounts = scored.groupBy("department", "user_id").agg(
        *alias_expressions(
            **{
                f"cell_{band}": struct(
                    events=f"count_if({condition})",
                    risk=f"sum(if({condition}, {tenths('risk_score')}, 0))",
                )
                for band, condition in band_conditions.items()
            }
        )
    )

    def build_metrics_struct(row_level: str, severity: str | None) -> str:
        band_column = f"cell_{severity or 'ANY'}"
        return struct(
            row_level=literal(row_level),
            severity=f"string({literal(severity)})",
            events=f"coalesce(sum({band_column}.events), 0)",
            users=f"count_if({band_column}.events > 0 AND user_id IS NOT NULL)",
            avg_risk=ratio(
                f"sum({band_column}.risk)", f"10 * sum({band_column}.events)"
            ),
        )

    row_structs = [
        *(build_metrics_struct("detail", band) for band in SEVERITY_THRESHOLDS),
        build_metrics_struct("subtotal", None),
    ]
    departments = accounts.groupBy("department").agg(expr(inline(row_structs)))
    grand_total = accounts.agg(expr(inline([build_metrics_struct("total", None)])))
    return departments.unionByName(grand_total, allowMissingColumns=True).select(
        "row_level", "department", "severity", "events", "users", "avg_risk"
    )


def rank_accounts(dlp_decisions: DataFrame) -> DataFrame:
    """Summarise each account's alerts and blocked exports, ranked by risk within its department."""
    accounts = (
        dlp_decisions.filter("user_id IS NOT NULL")
        .groupBy("user_id", "department")
        .agg(
            *alias_expressions(
                events="count(*)",
                exports="sum(is_export)",
                flagged_events="sum(is_anomaly)",
                critical_events="count_if(severity = 'CRITICAL')",
                blocked_exports="count_if(dlp_action = 'BLOCK')",
                max_risk="max(risk_score)",
                avg_risk=mean_of_tenths("risk_score"),
            )
        )
    )
    order = [desc("max_risk"), desc("critical_events"), "user_id"]
    return with_row_number(accounts, "department_rank", order, by=["department"])


def compute_dashboard_kpis(dlp_decisions: DataFrame) -> DataFrame:
    """Return one row with the dashboard KPIs and the options for the department filter."""
    accounts = dlp_decisions.groupBy("department", "user_id").agg(
        *alias_expressions(
            events="count(*)",
            flagged="sum(is_anomaly)",
            critical="count_if(severity = 'CRITICAL')",
            blocked="count_if(dlp_action = 'BLOCK')",
        )
    )
    return accounts.select(
        *alias_expressions(
            total_events="coalesce(sum(events), 0)",
            flagged_events="coalesce(sum(flagged), 0)",
            flagged_share="sum(flagged) / sum(events)",
            critical_events="coalesce(sum(critical), 0)",
            blocked_events="coalesce(sum(blocked), 0)",
            users_monitored="count(DISTINCT user_id)",
            departments="sort_array(collect_set(department))",
        )
    )


def _mean_risk_by(scored: DataFrame, key: str) -> DataFrame:
    aggregates = alias_expressions(
        events="count(*)", avg_risk=mean_of_tenths("risk_score")
    )
    return scored.filter(f"{key} IS NOT NULL").groupBy(key).agg(*aggregates)
