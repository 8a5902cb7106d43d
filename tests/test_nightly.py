from datetime import date, datetime, timedelta, timezone

import pytest
from logwarden.plans.detection import score_events, score_new_batch
from logwarden.plans.nightly import STAGES, nightly_audit_run
from logwarden.sources.batch_tables import AppendTable
from logwarden.sources.inputs import Inputs
from logwarden.sources.store import Store
from logwarden.streaming import live_feed
from logwarden.streaming.runner import Pace
from tests.support import (
    Stopped,
    assert_same_rows,
    fail_once,
    list_data_files,
)


def find_rewritten_tables(output_dir, files_before):
    return {
        table
        for table, files in list_data_files(output_dir).items()
        if files != files_before.get(table)
    }


@pytest.fixture(scope="module")
def resumed_run(spark, awkward_inputs, tmp_path_factory):
    """Interrupt a nightly run during training, then resume it."""
    output_dir = tmp_path_factory.mktemp("nightly")
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(Stopped):
        fail_once(
            monkeypatch, Store, "write", lambda _, table, __: table == "forest_settings"
        )
        nightly_audit_run(spark, awkward_inputs, str(output_dir))
    files_before = list_data_files(output_dir)
    report = nightly_audit_run(spark, awkward_inputs, str(output_dir)).collect()
    return (
        output_dir,
        report,
        find_rewritten_tables(output_dir, files_before) & files_before.keys(),
    )


def test_resume_reruns_only_incomplete_stage(resumed_run):
    _, report, rewritten_tables = resumed_run
    assert rewritten_tables == {"forest_nodes"}
    assert [(row.stage_no, row.stage) for row in report] == [
        (stage_no, stage.name) for stage_no, stage in enumerate(STAGES, start=1)
    ]


def test_rerun_skips_completed_stages_unless_requested(
    spark, awkward_inputs, resumed_run
):
    output_dir, report, _ = resumed_run
    files_before = list_data_files(output_dir)

    assert nightly_audit_run(spark, awkward_inputs, str(output_dir)).collect() == report
    assert find_rewritten_tables(output_dir, files_before) == set()
    nightly_audit_run(
        spark, awkward_inputs, str(output_dir), stages=("role_baselines",)
    )
    assert find_rewritten_tables(output_dir, files_before) == {"role_baselines"}


def test_output_from_another_date_is_not_treated_as_complete(
    spark, awkward_inputs, resumed_run
):
    output_dir, _, _ = resumed_run
    with pytest.raises(RuntimeError, match="needs finished user_baselines"):
        nightly_audit_run(
            spark,
            awkward_inputs,
            str(output_dir),
            date(2027, 1, 1),
            ("role_baselines",),
        )


def test_streams_bootstrap_from_nightly_output_without_access_log(
    spark, sample_inputs, resumed_run, tmp_path
):
    history_dir = resumed_run[0]
    files_before = list_data_files(resumed_run[0])
    feed_inputs = Inputs(api_messages=f"{sample_inputs}/api_messages.parquet")
    started_at = datetime.now(timezone.utc).replace(tzinfo=None)

    for job in (live_feed.stream_alerts, live_feed.stream_dlp_audit):
        assert job(
            spark, feed_inputs, str(tmp_path), Pace(batches=1), str(history_dir)
        ).count()

    audit_log_df, review_queue_df = (
        AppendTable(spark, f"{tmp_path}/dlp_audit/{name}").read()
        for name in ("audit_log", "review_queue")
    )
    assert list_data_files(history_dir) == files_before
    assert review_queue_df.count()
    assert_same_rows(review_queue_df, audit_log_df.filter("dlp_action = 'QUARANTINE'"))
    assert (
        timedelta()
        < audit_log_df.first().dlp_evaluated_at - started_at
        < timedelta(minutes=10)
    )


def test_missing_input_fails_before_writing_output(spark, sample_inputs, tmp_path):
    source = Inputs(sample_inputs, dept_resources=f"{tmp_path}/absent.parquet")
    with pytest.raises(FileNotFoundError, match="dept_resources"):
        nightly_audit_run(spark, source, str(tmp_path))
    assert not list(tmp_path.iterdir())
