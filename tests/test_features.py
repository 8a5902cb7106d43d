"""Tests for baselines and features, using cases small enough to verify by hand."""

from datetime import timedelta

import pytest

from logwarden.operators import features
from logwarden.operators.baselines import build_role_baselines, build_user_baselines
from logwarden.operators.features import ExpectedSystems, first_accesses
from logwarden.operators.profiles import standardise_profiles
from logwarden.operators.scaling import apply_scaling, fit_scaling
from logwarden.operators.standardise import standardise_log
from logwarden.plans.baselining import event_features
from tests.support import make_input_df, collect_by_key
from tests.tables import MONDAY, make_event, make_profile, write_inputs


def make_baselines(spark, events, profiles=()):
    return build_user_baselines(
        standardise_log(make_input_df(spark, "access_log", events)),
        standardise_profiles(make_input_df(spark, "user_profiles", list(profiles))),
    )


def test_active_days_are_elapsed_periods_not_calendar_days(spark):
    spans = {"almost": timedelta(days=1, microseconds=-1), "exactly": timedelta(days=1)}
    events = [
        make_event(0, user_id=user, timestamp=ts)
        for user, span in spans.items()
        for ts in (MONDAY, MONDAY + span)
    ]
    days = collect_by_key(make_baselines(spark, events), "user_id", "active_days")
    assert days == {"almost": 1, "exactly": 2}


def test_top_resource_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    events = [
        make_event(0, resource=name)
        for name in (None, None, None, "b", "b", "B", "B", "A")
    ]
    baseline = make_baselines(spark, events).first()
    assert (baseline.top_resource, baseline.resource_set) == ("B", ["A", "B", "b"])


def test_role_baseline_weights_accounts_equally(spark):
    events = [make_event(0, user_id="busy", action="export_data")] * 99 + [
        make_event(0, user_id="quiet")
    ]
    profiles = [make_profile("busy"), make_profile("quiet"), make_profile("absent")]
    role = build_role_baselines(make_baselines(spark, events, profiles)).first()
    assert (role.users, role.role_pct_export) == (2, 0.5)


def test_insufficient_history_falls_back_to_role_baseline_then_defaults(
    spark, tmp_path
):
    event_counts = {"five": 5, "four": 4, "unlisted": 4, None: 5}
    accesses = [(user, i) for user, count in event_counts.items() for i in range(count)]
    events = [
        make_event(event_id, user_id=user, action="login" if i else "export_data")
        for event_id, (user, i) in enumerate(accesses)
    ]
    profiles = [make_profile("five"), make_profile("four")]
    source = write_inputs(tmp_path, access_log=events, user_profiles=profiles)

    exports = event_features(spark, source).filter("is_export = 1")

    assert collect_by_key(exports, "user_id", "export_deviation") == {
        "five": 0.8,
        "four": 0.775,
        "unlisted": 0.85,
        None: 0.85,
    }


def test_first_access_is_selected_by_timestamp_then_event_id(spark):
    events = [
        make_event(1, resource="late"),
        make_event(2, resource="late", timestamp=MONDAY - timedelta(microseconds=1)),
        make_event(-4, resource="tied"),
        make_event(3, resource="tied"),
        make_event(5, resource=None, timestamp=None),
        make_event(6, resource=None, timestamp=MONDAY.replace(year=9999)),
        make_event(7, user_id=None, timestamp=None),
        make_event(8, user_id=None, timestamp=None),
    ]
    first_access_df = first_accesses(make_input_df(spark, "access_log", events))
    assert sorted(collect_by_key(first_access_df, "event_id")) == [-4, 2, 6, 7]


@pytest.mark.parametrize("inlined_pairs", [0, 10], ids=["joined", "inlined"])
def test_cross_department_flag_applies_only_to_listed_departments(
    spark, monkeypatch, inlined_pairs
):
    monkeypatch.setattr(features, "MAX_INLINED_PAIRS", inlined_pairs)
    systems = ExpectedSystems(
        make_input_df(
            spark, "dept_resources", [{"department": "R&D 'Ü'", "resource": 'a\\"b'}]
        )
    )
    cases = [
        ("R&D 'Ü'", 'a\\"b', 0),
        ("R&D 'Ü'", "other", 1),
        ("R&D 'Ü'", None, 1),
        ("r&d 'ü'", "other", 0),
        (None, "other", 0),
    ]
    df = spark.createDataFrame(
        cases, "department string, resource string, expected int"
    )

    flagged = systems.flag_cross_department(df).collect()

    assert [row.cross_dept_access for row in flagged] == [
        row.expected for row in flagged
    ]
    assert len(flagged) == len(cases)


def test_fitted_scaling_applies_to_new_data(spark):
    train_df = spark.range(4).selectExpr("id % 2 * 4 AS varying", "0.1D AS constant")
    new_df = spark.range(1).selectExpr("8 AS varying", "5D AS constant")
    scaled_df = apply_scaling(new_df, fit_scaling(train_df, ["varying", "constant"]))
    assert tuple(scaled_df.first()) == (3.0, 0.0)
