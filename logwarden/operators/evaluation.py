"""Evaluate a detector on unlabelled events using pseudo-labels.

Strict analyst rules serve as a proxy for ground truth. They use the same features as the detector,
so the metrics measure agreement with those rules rather than with confirmed incidents.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from logwarden.functions.numeric import flag, ratio, ratio_or_zero
from logwarden.functions.sql import (
    with_columns,
    inline,
    literal,
    alias_expressions,
    struct,
)
from logwarden.operators.features import FEATURES, SENSITIVE, INSUFFICIENT_HISTORY
from logwarden.operators.narratives import signal_codes
from logwarden.operators.risk import ALERT_THRESHOLD, BOOST_RULES, BoostRule

# Analyst rules; an event that matches any of them is labelled anomalous.
LABEL_RULES = {
    "rule_a": f"is_failure = 1 AND {SENSITIVE} AND is_offhours = 1",
    "rule_b": "is_export = 1 AND stale_account_active = 1 AND is_offhours = 1",
    "rule_c": f"action = 'admin_operation' AND {SENSITIVE} AND privilege_level = 'user'",
    "rule_d": f"is_first_time_resource = 1 AND {SENSITIVE} AND is_offhours = 1",
    "rule_e": f"is_export = 1 AND is_offhours = 1 AND {SENSITIVE}",
    "rule_f": f"cross_dept_access = 1 AND {SENSITIVE}"
    " AND (is_offhours = 1 OR is_first_time_resource = 1)",
    "rule_g": "admin_op_by_nonadmin = 1",
}
LABEL_INPUTS = ("action", "privilege_level", *FEATURES)

# Cohorts of legitimate activity that the detector should tolerate.
COHORTS = {
    "month_end_export": "is_export = 1 AND datediff(last_day(timestamp), timestamp) < 3",
    "on_call": "is_offhours = 1 AND pct_offhours >= 0.5",
    "thin_history": INSUFFICIENT_HISTORY,
    "service_account": "privilege_level = 'service-account'",
    "routine_export": "is_export = 1 AND is_routine = 1",
    "all_events": "true",
}
COHORT_INPUTS = (
    "timestamp",
    "is_export",
    "is_offhours",
    "pct_offhours",
    "total_events",
    "privilege_level",
)

SWEEP_THRESHOLDS = tuple(range(20, 81, 5))


def with_label_rules(
    features: DataFrame, rules: Mapping[str, str] = LABEL_RULES
) -> DataFrame:
    """Add one 0/1 column per analyst rule."""
    return with_columns(
        features, **{name: flag(condition) for name, condition in rules.items()}
    )


def with_label(
    features: DataFrame, rules: Mapping[str, str] = LABEL_RULES
) -> DataFrame:
    """Add ``y_true_pseudo``, which is 1 if any analyst rule matches."""
    return with_columns(
        features, y_true_pseudo=flag(" OR ".join(f"({c})" for c in rules.values()))
    )


def with_outcome(labelled: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Add the prediction ``y_pred`` and its ``outcome``: TP, FP, FN or TN."""
    predictions = with_columns(
        labelled, y_pred=flag(f"risk_score >= {literal(threshold)}")
    )
    outcome = "if(y_pred = y_true_pseudo, 'T', 'F') || if(y_pred = 1, 'P', 'N')"
    return with_columns(predictions, outcome=outcome)


def explain_errors(evaluated: DataFrame) -> DataFrame:
    """Return false positives and negatives with matching risk rules, analyst rules and signals."""

    def build_fired_rules_expr(conditions: Mapping[str, str]) -> str:
        name_exprs = (
            f"if({condition}, {literal(name)}, NULL)"
            for name, condition in conditions.items()
        )
        return f"array_compact(array({', '.join(name_exprs)}))"

    return with_columns(
        evaluated.filter("outcome IN ('FP', 'FN')"),
        fired_boosts=build_fired_rules_expr(
            {rule.name: rule.condition for rule in BOOST_RULES}
        ),
        fired_labels=build_fired_rules_expr(LABEL_RULES),
        signal_codes=signal_codes(),
    )


def compute_metrics(
    labelled: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return one row with the confusion matrix, precision, recall, F1 and CRITICAL precision."""
    is_critical = "severity = 'CRITICAL'"
    counts = with_outcome(labelled, threshold).select(
        *alias_expressions(
            **{
                outcome: f"count_if(outcome = '{outcome.upper()}')"
                for outcome in ("tp", "fp", "fn", "tn")
            },
            critical_precision=ratio_or_zero(
                f"count_if({is_critical} AND y_true_pseudo = 1)",
                f"count_if({is_critical})",
            ),
        )
    )
    metric_columns = alias_expressions(
        **metric_exprs("tp", flagged="tp + fp", labelled="tp + fn")
    )
    return counts.select("tp", "fp", "fn", "tn", *metric_columns, "critical_precision")


def sweep_thresholds(
    labelled: DataFrame, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Compute metrics for all thresholds in one pass and flag the lowest one with the best F1."""
    metrics = _conditional_counts(
        labelled,
        "threshold",
        {threshold: f"risk_score >= {threshold}" for threshold in thresholds},
        flagged="{}",
        tp="{} AND y_true_pseudo = 1",
        positives="y_true_pseudo = 1",
    )
    metrics = with_columns(metrics, **metric_exprs("tp", "flagged", "positives")).drop(
        "tp", "positives"
    )
    # Unpartitioned windows are safe here because there is only one row per threshold.
    preceding_window = (
        "ORDER BY threshold ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    metrics = with_columns(
        metrics,
        improves=f"f1_score > coalesce(max(f1_score) OVER ({preceding_window}), 0)",
    )
    best_threshold = (
        f"coalesce(max(if(improves, threshold, NULL)) OVER (), {ALERT_THRESHOLD})"
    )
    return with_columns(metrics, is_best=f"threshold = {best_threshold}")


def precision_by_severity(labelled: DataFrame) -> DataFrame:
    """Compute positive and negative label counts and precision for each severity."""
    return labelled.groupBy("severity").agg(
        *alias_expressions(
            tp="count_if(y_true_pseudo = 1)",
            fp="count_if(y_true_pseudo = 0)",
            precision_score="avg(y_true_pseudo)",
        )
    )


def precision_by_boost_rule(
    labelled: DataFrame, rules: Sequence[BoostRule] = BOOST_RULES
) -> DataFrame:
    """Compute each risk rule's precision and recall, and how often it fires in total and alone."""
    events_with_counts = with_columns(
        labelled, rules_fired=" + ".join(flag(rule.condition) for rule in rules)
    )
    rule_counts = _conditional_counts(
        events_with_counts,
        "rule_name",
        {rule.name: rule.condition for rule in rules},
        fired="{}",
        fired_alone="{} AND rules_fired = 1",
        labelled="{} AND y_true_pseudo = 1",
        positives="y_true_pseudo = 1",
    )
    metrics = with_columns(
        rule_counts, **metric_exprs("labelled", "fired", "positives")
    )
    return metrics.drop("positives", "f1_score")


def false_positives_by_cohort(
    labelled: DataFrame, cohorts: Mapping[str, str] = COHORTS
) -> DataFrame:
    """Compute the false positive rate for each cohort. An event may belong to several cohorts."""
    cohort_counts = _conditional_counts(
        labelled,
        "cohort",
        cohorts,
        events="{}",
        negatives="{} AND y_true_pseudo = 0",
        flagged="{} AND is_anomaly = 1",
        false_positives="{} AND is_anomaly = 1 AND y_true_pseudo = 0",
    )
    return with_columns(
        cohort_counts, false_positive_rate=ratio("false_positives", "negatives")
    )


def metric_exprs(tp: str, flagged: str, labelled: str) -> dict[str, str]:
    """Build SQL for precision, recall and F1 from three counts; undefined metrics evaluate to 0."""
    return {
        "precision_score": ratio_or_zero(tp, flagged),
        "recall_score": ratio_or_zero(tp, labelled),
        "f1_score": ratio_or_zero(f"2 * {tp}", f"{flagged} + {labelled}"),
    }


def _conditional_counts(
    df: DataFrame, key_column: str, groups: Mapping, **count_templates: str
) -> DataFrame:
    """Count overlapping groups in one aggregation, returning one row per group, even if empty.

    ``groups`` maps each key value to a SQL condition, which replaces the ``{}`` placeholder in
    each of the ``count_templates``.
    """
    structs = {
        f"_group_{i}": struct(
            **{key_column: literal(value)},
            **{
                name: f"count_if({template.format(f'({condition})')})"
                for name, template in count_templates.items()
            },
        )
        for i, (value, condition) in enumerate(groups.items())
    }
    return df.select(*alias_expressions(**structs)).selectExpr(inline(structs))
