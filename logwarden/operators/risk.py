"""Convert anomaly percentiles into risk scores and severities.

The detector identifies rare events. Rules boost the score of known dangerous patterns, even
common ones, and cap the score of routine activity that only looks anomalous.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from logwarden.functions.numeric import flag, round_half_even
from logwarden.functions.sql import (
    with_columns,
    case_when,
    literal,
    add_codegen_barrier,
)
from logwarden.operators.features import DEVIATIONS, SENSITIVE


class BoostRule(NamedTuple):
    """A rule that adds risk points to every event matching a SQL condition."""

    name: str
    points: int
    condition: str


# Known dangerous patterns. Rules are evaluated independently and their points are summed.
BOOST_RULES = (
    BoostRule(
        "offhours_export", 20, f"is_offhours = 1 AND is_export = 1 AND {SENSITIVE}"
    ),
    BoostRule(
        "stale_action",
        15,
        "stale_account_active = 1 AND action IN ('export_data', 'admin_operation')",
    ),
    BoostRule("nonadmin_operation", 12, "admin_op_by_nonadmin = 1"),
    BoostRule("failed_access", 10, "is_failure = 1"),
    BoostRule("first_sensitive", 10, f"is_first_time_resource = 1 AND {SENSITIVE}"),
    BoostRule("cross_sensitive", 8, f"cross_dept_access = 1 AND {SENSITIVE}"),
    BoostRule("privilege_mismatch", 8, "priv_mismatch = 1"),
)

ROUTINE_WORK = (
    f"time_classification = 'business_hours' AND NOT {SENSITIVE} AND"
    " greatest(is_failure, admin_op_by_nonadmin, is_first_time_resource, cross_dept_access) = 0"
)

# Minimum risk score for each severity, then the alert threshold and caps, on a 0-100 scale.
SEVERITY_THRESHOLDS = {"CRITICAL": 80, "HIGH": 60, "MEDIUM": 40, "LOW": 0}
ALERT_THRESHOLD = 40
ROUTINE_CAP = 45
MAX_RISK = 100

RISK_COLUMNS = ("ml_score", "risk_score", "severity", "is_anomaly")

# A convex curve keeps the scores of most normal events near 0.
RISK_CURVE_POWER = 2.5


def with_rule_points(
    features: DataFrame, rules: Sequence[BoostRule] = BOOST_RULES
) -> DataFrame:
    """Add one column per rule, holding its points where it matches and 0 otherwise."""
    return with_columns(features, **{rule.name: _points(rule) for rule in rules})


def with_boost(
    features: DataFrame, rules: Sequence[BoostRule] = BOOST_RULES
) -> DataFrame:
    """Add ``boost``, the total points of all matching rules, and the ``is_routine`` flag."""
    boost = " + ".join(map(_points, rules)) or "0"
    return with_columns(features, boost=boost, is_routine=flag(ROUTINE_WORK))


def with_deviation_score(features: DataFrame) -> DataFrame:
    """Add ``raw_score``, the sum of the four deviation features. No training is required."""
    return with_columns(features, raw_score=round_half_even(" + ".join(DEVIATIONS), 4))


def with_risk(events: DataFrame) -> DataFrame:
    """Add ml_score, risk_score, severity and is_anomaly from percentile, boost and is_routine.

    Events with a null percentile are scored by the rules alone.
    """
    base_score = (
        f"coalesce(pow(percentile, {literal(RISK_CURVE_POWER)}) * {MAX_RISK}, 0D)"
    )
    score_cap = f"if(is_routine = 1, {ROUTINE_CAP}, {MAX_RISK})"
    scored = with_columns(
        events,
        ml_score=round_half_even(base_score, 2),
        risk_score=round_half_even(f"least({base_score} + boost, {score_cap})", 1),
    )
    is_anomaly = flag(f"risk_score >= {ALERT_THRESHOLD}")
    return add_codegen_barrier(
        with_columns(scored, severity=severity_of("risk_score"), is_anomaly=is_anomaly)
    )


def severity_of(score: str) -> str:
    """Build a SQL expression that maps a risk score to its severity band."""
    *upper_bands, (lowest_severity, _) = SEVERITY_THRESHOLDS.items()
    branches = (
        (f"{score} >= {threshold}", literal(severity))
        for severity, threshold in upper_bands
    )
    return case_when(branches, literal(lowest_severity))


def _points(rule: BoostRule) -> str:
    return f"if({rule.condition}, {rule.points}, 0)"
