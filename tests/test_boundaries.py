"""Boundary-condition tests for jobs, using small inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logwarden.operators.features import FEATURES
from logwarden.plans import baselining, dashboard, exploration, investigation
from logwarden.sources.inputs import Inputs
from logwarden.streaming import activity
from tests.tables import (
    MONDAY,
    make_feed_event,
    make_event,
    make_message,
    make_profile,
    update,
    write_inputs,
)

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
EXPORT = {"action": "export_data"}


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, **tables):
        return {
            tuple(row) for row in job(spark, write_inputs(tmp_path, **tables)).collect()
        }

    return run_job


@pytest.fixture
def run_on_scores(spark, tmp_path):
    """Run a report on synthetic scored events, each built from benign defaults plus overrides."""
    defaults = (
        dict.fromkeys(FEATURES, 0)
        | make_profile("u1")
        | {"severity": "LOW", "total_events": 5}
    )
    defaults |= dict.fromkeys(["anomaly_score", "ml_score", "risk_score"], 0.0)
    defaults |= dict.fromkeys(["pct_offhours", "pct_export"], 0.0)
    defaults |= dict.fromkeys(["boost", "is_routine", "is_anomaly", "is_weekend"], 0)

    def run_report(job, *row_overrides):
        rows = [
            make_event(event_id) | defaults | overrides
            for event_id, overrides in enumerate(row_overrides)
        ]
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / "scored.parquet")
        source = Inputs(scored_events=f"{tmp_path}/scored.parquet")
        return {tuple(row) for row in job(spark, source).collect()}

    return run_report


def test_trailing_window_excludes_events_exactly_one_day_old(run):
    day = 24 * HOUR
    events = [
        make_event(1, **EXPORT),
        make_event(2, timestamp=MONDAY + day - MICROSECOND, status="failure"),
    ]
    events += [make_event(event_id, timestamp=MONDAY + day) for event_id in (3, 4)]

    assert run(baselining.trailing_user_activity, access_log=events) == {
        (1, "u1", MONDAY, 1, 1, 0, 0),
        (2, "u1", MONDAY + day - MICROSECOND, 2, 1, 1, 0),
        (3, "u1", MONDAY + day, 3, 0, 1, 0),
        (4, "u1", MONDAY + day, 3, 0, 1, 0),
    }


def test_lag_of_exactly_one_hour_is_not_late(run):
    lags = [timedelta(), HOUR, HOUR + MICROSECOND, 24 * HOUR]
    events = [
        make_event(event_id, timestamp=MONDAY - lag, **EXPORT)
        for event_id, lag in enumerate(lags)
    ]

    assert run(investigation.late_event_reconciliation, access_log=events) == {
        (date(2026, 3, 2), 3, 1, 1, 3_600),
        (date(2026, 3, 1), 1, 1, 1, 86_400),
    }


def test_role_change_effective_timestamp_is_inclusive(run):
    timestamps = (MONDAY - MICROSECOND, MONDAY, MONDAY + HOUR)
    feed_events = [
        make_feed_event(timestamp=ts.isoformat(), action="admin_operation")
        for ts in timestamps
    ]
    updates = [
        update(1, MONDAY, "u1", privilege_level="service-account"),
        update(2, MONDAY, "u1", privilege_level="admin"),
        update(3, MONDAY + HOUR, "u1", privilege_level=None),
    ]

    assert run(
        investigation.role_change_review,
        api_messages=[make_message(1, feed_events)],
        user_profiles=[make_profile("u1")],
        profile_updates=updates,
    ) == {
        (1, 1, "u1", timestamps[0], "user", None, 1, 1),
        (1, 2, "u1", timestamps[1], "admin", None, 0, 1),
        (1, 3, "u1", timestamps[2], None, None, 1, 1),
    }


def test_monthly_snapshot_ends_at_last_microsecond_of_month(run):
    april = datetime(2026, 4, 1)
    events = [
        make_event(1, timestamp=april, resource="HRIS", resource_sensitivity="high"),
        make_event(2, timestamp=april, resource=None, status="failure"),
        make_event(3, timestamp=april),
        make_event(4, timestamp=april - MICROSECOND, **EXPORT),
        make_event(5, timestamp=None, resource="SIEM"),
    ]

    assert run(baselining.baseline_snapshots, access_log=events) == {
        ("u1", "2026-03", 1, 1, 1, 1, 0.0, 1.0, 0.0, 1.0),
        ("u1", "2026-04", 3, 4, 1, 2, 0.0, 0.25, 0.25, 1.5),
    }


def test_entitlement_review_reports_each_finding_type(run):
    grants = {"u1": "Wiki|AD|AD|VPN", "u2": "", "u3": None}
    events = [
        make_event(1),
        make_event(2, resource="AD", status="failure"),
        make_event(3, resource="wiki"),
    ]
    events += [
        make_event(4, user_id="u2", status=None),
        make_event(5, user_id="u3"),
        make_event(6, resource=None),
    ]

    profiles = [
        make_profile(user_id, systems_access=systems)
        for user_id, systems in grants.items()
    ]

    assert run(
        investigation.entitlement_review, access_log=events, user_profiles=profiles
    ) == {
        ("u1", "Wiki", "Legal", "user", 1, 1, MONDAY, "used"),
        ("u1", "AD", "Legal", "user", 1, 0, None, "unused"),
        ("u1", "VPN", "Legal", "user", 0, 0, None, "unused"),
        ("u1", "wiki", "Legal", "user", 1, 1, MONDAY, "ungranted_access"),
        ("u2", "Wiki", "Legal", "user", 1, 0, None, "ungranted_attempt"),
        ("u3", "Wiki", "Legal", "user", 1, 1, MONDAY, "grants_unknown"),
    }


def test_feature_drift_is_the_kolmogorov_smirnov_statistic(run):
    levels = ["low", "low", "medium", "restricted"]
    events = [
        make_event(event_id, resource_sensitivity=level)
        for event_id, level in enumerate(levels)
    ]
    messages = [make_message(1, [make_feed_event(resource_sensitivity="high")] * 2)] * 2

    assert run(exploration.feature_drift, access_log=events, api_messages=messages) >= {
        ("sensitivity_score", 4, 2, 2.0, 3.0, 0.75),
        ("action_risk_score", 4, 2, 1.0, 1.0, 0.0),
    }


def test_rollup_counts_distinct_accounts_at_every_level(run_on_scores):
    rows = run_on_scores(
        dashboard.department_severity_rollup,
        {"risk_score": 10.0},
        {"risk_score": 90.0, "severity": "CRITICAL"},
        {"risk_score": 20.0, "user_id": None, "department": None},
    )

    assert rows == {
        ("detail", "Legal", "LOW", 1, 1, 10.0),
        ("detail", "Legal", "CRITICAL", 1, 1, 90.0),
        *(("detail", "Legal", severity, 0, 0, None) for severity in ("MEDIUM", "HIGH")),
        ("subtotal", "Legal", None, 2, 1, 50.0),
        ("detail", None, "LOW", 1, 0, 20.0),
        *(
            ("detail", None, severity, 0, 0, None)
            for severity in ("MEDIUM", "HIGH", "CRITICAL")
        ),
        ("subtotal", None, None, 1, 0, 20.0),
        ("total", None, None, 3, 1, 40.0),
    }


def test_accounts_rank_by_max_risk_then_critical_events_then_id(run_on_scores):
    critical = {"risk_score": 80.0, "severity": "CRITICAL", "is_anomaly": 1}

    assert run_on_scores(
        dashboard.user_risk_ranking,
        {"user_id": "a", **critical},
        {"user_id": "a", "is_export": 1},
        {"user_id": "B", **critical},
        {"user_id": "c", **critical},
        {"user_id": "c", **critical, "is_export": 1},
        {"user_id": "d", "department": None},
        {"user_id": None, **critical},
    ) == {
        ("c", "Legal", 2, 1, 2, 2, 1, 80.0, 80.0, 1),
        ("B", "Legal", 1, 0, 1, 1, 0, 80.0, 80.0, 2),
        ("a", "Legal", 2, 1, 1, 1, 0, 80.0, 40.0, 3),
        ("d", None, 1, 0, 0, 0, 0, 0.0, 0.0, 1),
    }


def test_point_in_time_baseline_requires_five_strictly_earlier_events(run):
    events = [make_event(n, **EXPORT) for n in range(2)] + [
        make_event(n) for n in range(2, 5)
    ]
    events += [make_event(n, timestamp=MONDAY + MICROSECOND, **EXPORT) for n in (5, 6)]

    rows = run(baselining.point_in_time_deviations, access_log=events)

    assert {(row[0], row[3], row[5], row[9]) for row in rows if row[9]} == {
        *((n, 0, 0.15, 0.85) for n in (0, 1)),
        *((n, 5, 0.4, 0.6) for n in (5, 6)),
    }


@pytest.fixture
def three_events():
    """Return inputs with a first sensitive export at night, a daytime repeat and a failed admin operation."""
    sensitive_export = {"resource_sensitivity": "high", **EXPORT}
    events = [
        make_event(1, time_classification="night", **sensitive_export),
        make_event(2, **sensitive_export),
    ]
    events += [make_event(3, action="admin_operation", status="failure")]
    return {"access_log": events, "user_profiles": [make_profile("u1")]}


def test_sliding_window_includes_start_and_excludes_end(run):
    noon = MONDAY + 2 * HOUR
    events = [
        make_event(1, timestamp=noon - MICROSECOND, **EXPORT),
        make_event(2, timestamp=noon),
    ]
    expected_counts = {-24: (1, 1), -18: (2, 1), -12: (2, 1), -6: (2, 1), 0: (1, 0)}

    assert run(activity.stream_sliding_windows, access_log=events) == {
        (
            "u1",
            noon + start * HOUR,
            noon + (start + 24) * HOUR,
            event_count,
            export_count,
            0,
            0,
            event_count / 2,
        )
        for start, (event_count, export_count) in expected_counts.items()
    }
