"""Tests that wide log rows are shuffled once, in compact form, regardless of log size."""

import pyarrow.parquet as pq
import pytest

from logwarden.operators.features import FIRST_ACCESSES_PER_SALT
from logwarden.operators.percentiles import ScoreDistribution, score_counts
from logwarden.operators.standardise import (
    compact_events,
    restore_events,
    standardise_log,
)
from logwarden.plans.audit_data import AuditData
from logwarden.session import BROADCAST_BYTES, HOT_GROUP_ROWS
from logwarden.sources.store import Store, materialise
from tests.support import (
    assert_same_rows,
    make_input_df,
    collect_by_key,
    get_shuffle_columns,
)
from tests.tables import make_event, make_profile, write_inputs


@pytest.fixture(scope="module")
def log():
    """Return events for a hot account with many resources, plus empty, null and normal user IDs."""
    accounts = ["wide", "wide", "", None, "u1"]
    actions = ["login", "export_data", "Other", None]
    return [
        make_event(
            n, user_id=accounts[n % 5], resource=f"r{n // 7}", action=actions[n % 4]
        )
        for n in range(16 * FIRST_ACCESSES_PER_SALT)
    ]


@pytest.fixture(scope="module")
def inputs(log, tmp_path_factory):
    folder = tmp_path_factory.mktemp("accounts")
    return write_inputs(
        folder, access_log=log, user_profiles=[make_profile("u1"), make_profile("")]
    )


def test_compact_events_round_trip(spark):
    nonstandard_event = make_event(
        2, action=" Sync", status=None, resource_sensitivity="", timestamp=None
    )
    standard_event = make_event(
        3, action="EXPORT_DATA", status="failure", time_classification="night"
    )
    events = standardise_log(
        make_input_df(
            spark, "access_log", [make_event(1), nonstandard_event, standard_event]
        )
    )

    assert_same_rows(restore_events(compact_events(events)), events)


def test_scoring_shuffles_events_once_and_without_derived_columns(spark, log, inputs):
    # The broadcast limit fits the distinct scores, but not the feature vectors.
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, "600")
    session.conf.set(HOT_GROUP_ROWS, "100")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    scored_df = AuditData(session, inputs).scored_in_full(Store(session))

    (shuffled_columns,) = (
        columns for columns in get_shuffle_columns(scored_df) if "source_ip" in columns
    )
    assert not shuffled_columns & {
        "year_month",
        "sensitivity_score",
        "pct_export",
        "export_deviation",
    }

    first_access_ids = {
        (row["user_id"], row["resource"]): row["event_id"] for row in reversed(log)
    }
    rows = collect_by_key(scored_df, "event_id")
    assert {n for n, row in rows.items() if row["is_first_time_resource"]} == set(
        first_access_ids.values()
    )
    assert {row["user_id"] for row in rows.values() if row["department"]} == {"u1", ""}
    assert rows == collect_by_key(
        AuditData(spark, inputs).scored_in_full(Store(spark)), "event_id"
    )


def test_frequent_scores_are_broadcast_when_distribution_exceeds_limit(spark, capsys):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, "240")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    score_expr = "double(CASE WHEN id = 0 THEN NULL WHEN id % 4 = 0 THEN id ELSE id % 5 END) AS score"
    events = session.range(200).selectExpr("id AS event_id", score_expr)

    ranked_df = ScoreDistribution(
        materialise(score_counts(events, "score")), "score"
    ).rank(events)

    ranked_df.explain()
    assert "BroadcastHashJoin [knownfloatingpointnormalized" in capsys.readouterr().out
    expected = events.toPandas().set_index("event_id").score.rank(
        pct=True
    ).to_dict() | {0: None}
    assert collect_by_key(ranked_df, "event_id", "percentile") == expected


def test_stored_tables_are_compressed_with_zstd(spark, tmp_path):
    Store(spark, str(tmp_path)).write("numbers", spark.range(5).coalesce(1))

    (part_file,) = (tmp_path / "numbers").glob("part-*")
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "ZSTD"
