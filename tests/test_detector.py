"""Tests for ranking distinct feature vectors instead of individual events."""

import random

import pandas as pd
import pytest
from pyspark.sql.functions import expr

from logwarden.operators.detector import RULE_OUTCOMES, RankedVectors, count_vectors
from logwarden.operators.features import FEATURES
from logwarden.operators.risk import with_boost
from logwarden.sources.store import Store, materialise


@pytest.fixture(scope="module")
def events() -> pd.DataFrame:
    """Return events with many tied scores and their expected risk. Only failures are boosted."""
    rng = random.Random(3)
    cardinalities = {"time_risk_score": 4, "is_failure": 2, "sensitivity_above_base": 3}
    pdf = pd.DataFrame(
        dict.fromkeys(FEATURES, 0)
        | {name: rng.randrange(n) for name, n in cardinalities.items()}
        for _ in range(300)
    )
    scores = pdf.time_risk_score // 2 + pdf.sensitivity_above_base
    base_risk = scores.rank(pct=True) ** 2.5 * 100
    return pdf.assign(
        event_id=range(len(pdf)),
        action="login",
        time_classification="night",
        expected_risk=(base_risk + 10 * pdf.is_failure).clip(upper=100).round(1),
    )


def build_features_and_ranks(spark, events):
    features = materialise(spark.createDataFrame(events))
    score = expr("double(time_risk_score DIV 2 + sensitivity_above_base)")
    vectors = count_vectors(with_boost(features), (*FEATURES, *RULE_OUTCOMES))
    scored_df = materialise(vectors.withColumn("anomaly_score", score))
    return features, RankedVectors(scored_df, Store(spark))


def collect_risk_scores(scored_df):
    return dict(scored_df.select("event_id", "risk_score").collect())


def test_vector_risk_scores_match_per_event_ranking(spark, events):
    features, vectors = build_features_and_ranks(spark, events)

    assert collect_risk_scores(vectors.rate(features)) == events.expected_risk.to_dict()


def test_top_k_candidates_include_riskiest_events_and_all_ties(either_spark, events):
    features, vectors = build_features_and_ranks(either_spark, events)

    for k, max_candidates in ((1, 100), (40, 200), (1000, 300)):
        candidates = collect_risk_scores(
            vectors.rate_contenders(features, lambda df: df, k)
        )

        top_k = events.expected_risk.nlargest(k, keep="all")
        assert (
            top_k.to_dict().items()
            <= candidates.items()
            <= events.expected_risk.to_dict().items()
        )
        assert len(candidates) <= max_candidates
