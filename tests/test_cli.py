import csv

import pytest

from logwarden.cli import discover_jobs, main
from logwarden.operators.scale_up import replicate_directory, replicate_log
from tests.support import make_input_df, collect_by_key
from tests.tables import make_event, make_profile


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


@pytest.mark.usefixtures("spark")
def test_missing_input_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["hourly_activity", "--folder", str(tmp_path)])
    assert exc_info.value.code == 1
    assert "access_log not found" in capsys.readouterr().err


def test_measure_capacity_scores_requested_event_count(spark, sample_inputs, tmp_path):
    main(
        [
            "measure_capacity",
            f"--folder={sample_inputs}",
            "--events=9001",
            f"--output={tmp_path}",
        ]
    )
    event_counts = collect_by_key(
        spark.read.parquet(f"{tmp_path}/stage_timings"), "stage", "events"
    )
    stages = ("generation", "baselines", "features", "training", "scoring", "total")
    assert event_counts == dict.fromkeys(stages, 9_001)


def test_replicated_events_have_matching_profiles(spark):
    log = replicate_log(
        make_input_df(
            spark, "access_log", [make_event(50), make_event(70, user_id="u2")]
        ),
        events=25,
    )
    profiles = replicate_directory(
        make_input_df(spark, "user_profiles", [make_profile("u1"), make_profile("u2")])
    )

    users = collect_by_key(log, "event_id", "user_id")

    assert sorted(users) == list(range(1, 26))
    assert set(users.values()) == set(collect_by_key(profiles, "user_id"))
