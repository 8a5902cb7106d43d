"""Tests that top-N pruning, which shuffles fewer full-width events, leaves case files unchanged."""

import pytest

from logwarden.operators.alerts import AlertFilter, build_case_files
from logwarden.operators.detector import RULE_OUTCOMES, count_vectors
from logwarden.operators.features import FEATURES, count_account_event_types
from logwarden.operators.risk import with_boost
from logwarden.plans.audit_data import AuditData
from tests.support import assert_same_rows
from tests.tables import MIXED_EVENT_COUNT, write_mixed_inputs


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return AuditData(spark, write_mixed_inputs(tmp_path_factory.mktemp("mixed")))


def test_aggregated_event_types_match_per_event_rule_outcomes(data):
    columns = ("user_id", "department", *FEATURES, *RULE_OUTCOMES)
    event_types_df = with_boost(
        count_account_event_types(data.log, data.firsts, data.habits, data.systems)
    )

    counts_df = event_types_df.groupBy(*columns).sum("load").toDF(*columns, "load")

    assert_same_rows(counts_df, count_vectors(with_boost(data.features), columns))


@pytest.mark.parametrize(
    "top",
    [
        (AlertFilter(), 7),
        (AlertFilter(0, ("MEDIUM", "LOW"), ("Legal",)), 5),
        (AlertFilter(0, ()), MIXED_EVENT_COUNT + 1),
        (AlertFilter(101), 5),
    ],
    ids=["usual", "lower bands", "all", "none"],
)
def test_top_n_pruning_matches_full_scoring(data, top):
    case_files_df = build_case_files(data.scored_by_deviation(top=top), *top)

    assert_same_rows(case_files_df, build_case_files(data.scored_by_deviation(), *top))
