"""Tests that feature vector counts use column-pruned, unsorted events and match per-event features."""

import pytest

from logwarden.operators import features
from logwarden.operators.detector import count_vectors
from logwarden.operators.features import FEATURES
from logwarden.plans import audit_data
from logwarden.plans.audit_data import AuditData
from logwarden.sources.store import Store
from tests.support import (
    assert_same_rows,
    record_calls,
    get_shuffle_columns,
    get_operators_above_first_scan,
)
from tests.tables import write_mixed_inputs


@pytest.fixture(scope="module")
def data(strained_spark, tmp_path_factory):
    return AuditData(
        strained_spark, write_mixed_inputs(tmp_path_factory.mktemp("mixed"))
    )


def test_scoring_aggregates_column_pruned_events_without_sorting(data, monkeypatch):
    materialise_calls = record_calls(monkeypatch, audit_data, "materialise")

    data.scored_in_full(Store(data.spark))

    (vectors_df,) = (df for (df,) in materialise_calls if "load" in df.columns)
    operators = get_operators_above_first_scan(vectors_df)
    assert (
        operators.count("Exchange") == 1
        and "Sort" not in operators[operators.index("HashAggregate") :]
    )
    (event_columns,) = (
        columns for columns in get_shuffle_columns(vectors_df) if "event_id" in columns
    )
    assert len(event_columns) == 5


@pytest.mark.parametrize(
    "inlined", [features.MAX_INLINED_PAIRS, 0], ids=["inlined", "joined"]
)
def test_vector_counts_match_per_event_features(data, monkeypatch, inlined):
    monkeypatch.setattr(features, "MAX_INLINED_PAIRS", inlined)
    lookups = data.firsts, data.habits, features.ExpectedSystems(data.dept_resources)

    features_df = features.build_log_features(data.firsts.with_part(data.log), *lookups)

    expected_df = count_vectors(features_df, ("user_id", "_part", *FEATURES))
    assert_same_rows(features.count_account_vectors(data.log, *lookups), expected_df)
