"""Tests for percentiles, risk scores, threshold evaluation and alerts."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from logwarden.operators import evaluation
from logwarden.operators.alerts import AlertFilter
from logwarden.operators.percentiles import (
    ScoreDistribution,
    score_counts,
    with_approximate_percentile,
)
from logwarden.operators.risk import BoostRule, with_boost, with_risk
from logwarden.plans.audit_data import AuditData
from tests.support import collect_by_key
from tests.tables import make_event, write_inputs

_rng = np.random.default_rng(6)
SCORES = {
    "all distinct": _rng.standard_cauchy(20_000),
    "heavily tied": _rng.geometric(0.6, 20_000).astype(float),
    "tiny": np.array([0.3, 0.1, 0.3]),
}


def make_scores_df(spark, scores):
    return spark.createDataFrame(
        pa.table({"event_id": range(len(scores)), "score": scores})
    )


def build_score_distribution(events_df):
    return ScoreDistribution(score_counts(events_df, "score"), "score")


def collect_percentiles(ranked_df):
    return ranked_df.toArrow().sort_by("event_id")["percentile"].to_numpy()


@pytest.mark.parametrize("scores", SCORES.values(), ids=SCORES)
def test_exact_percentiles_match_average_ranks(either_spark, scores):
    events_df = make_scores_df(either_spark, scores)
    ranked_df = build_score_distribution(events_df).rank(events_df)
    assert np.array_equal(
        collect_percentiles(ranked_df), pd.Series(scores).rank(pct=True)
    )


@pytest.mark.parametrize("scores", SCORES.values(), ids=SCORES)
def test_approximate_percentiles_are_within_tolerance_and_monotonic(spark, scores):
    estimates = collect_percentiles(
        with_approximate_percentile(make_scores_df(spark, scores), "score")
    )
    assert np.abs(estimates - pd.Series(scores).rank(pct=True)).max() <= 0.001
    assert np.all(np.diff(estimates[np.argsort(scores)]) >= 0)
    assert 0 < estimates.min() and estimates.max() <= 1


def test_null_scores_get_null_percentiles_and_do_not_affect_ranks(spark):
    events_df = make_scores_df(spark, [None, 1.0, float("inf"), None])
    ranked_df = build_score_distribution(events_df).rank(events_df)
    assert collect_by_key(ranked_df, "event_id", "percentile") == {
        0: None,
        1: 0.5,
        2: 1.0,
        3: None,
    }


def test_new_scores_are_ranked_against_fixed_reference_distribution(either_spark):
    reference_distribution = build_score_distribution(
        make_scores_df(either_spark, [1.0, 2.0, 2.0, 3.0])
    )
    ranked_df = reference_distribution.place(
        make_scores_df(either_spark, [0.0, 2.0, 2.0, 2.5, 9.0, None])
    )
    expected = [0.125, 0.625, 0.625, 0.875, 1.0, None]
    assert collect_by_key(ranked_df, "event_id", "percentile") == dict(
        enumerate(expected)
    )


def test_severity_uses_rounded_score_and_caps_apply_after_boosts(spark):
    cases = [
        (39.94, 0, 0, 39.9, "LOW"),
        (39.96, 0, 0, 40.0, "MEDIUM"),
        (49.96, 10, 0, 60.0, "HIGH"),
        (79.94, 0, 0, 79.9, "HIGH"),
        (79.96, 0, 0, 80.0, "CRITICAL"),
        (95.0, 83, 0, 100.0, "CRITICAL"),
        (40.0, 15, 1, 45.0, "MEDIUM"),
    ]
    events_df = spark.createDataFrame(
        [
            ((base_score / 100) ** 0.4, boost, is_routine)
            for base_score, boost, is_routine, _, _ in cases
        ],
        "percentile double, boost int, is_routine int",
    )
    scored_rows = with_risk(events_df).collect()
    assert [(row.risk_score, row.severity) for row in scored_rows] == [
        case[3:] for case in cases
    ]
    assert [row.is_anomaly for row in scored_rows] == [0] + [1] * 6


def test_applies_custom_boost_rules(spark, tmp_path):
    source = write_inputs(
        tmp_path, access_log=[make_event(1), make_event(2, source_ip=None)]
    )
    rules = [BoostRule("lab_network", 7, "source_ip LIKE '192.0.2.%'")]
    boosted_df = with_boost(AuditData(spark, source).features, rules)
    assert collect_by_key(boosted_df, "event_id", "boost") == {1: 7, 2: 0}


@pytest.mark.parametrize(("label", "best"), [(1, 35), (0, 40)])
def test_selects_lowest_threshold_with_max_f1(spark, label, best):
    events_df = spark.createDataFrame(
        [(30.0, 0), (50.0, label)], ["risk_score", "y_true_pseudo"]
    )
    assert list(
        collect_by_key(
            evaluation.sweep_thresholds(events_df).where("is_best"), "threshold"
        )
    ) == [best]


def test_alert_filter_ignores_empty_criteria(spark):
    events_df = spark.createDataFrame(
        [
            (1, 90.0, "CRITICAL", "HR"),
            (2, 65.0, "HIGH", None),
            (3, 55.0, "MEDIUM", "O'Hare"),
        ],
        "event_id long, risk_score double, severity string, department string",
    )

    def get_matching_ids(**filters):
        return sorted(
            collect_by_key(AlertFilter(**filters).apply(events_df), "event_id")
        )

    assert get_matching_ids() == [1, 2]
    assert get_matching_ids(min_risk=65.1) == [1]
    assert get_matching_ids(severities=(), departments=("HR", "O'Hare")) == [1, 3]
