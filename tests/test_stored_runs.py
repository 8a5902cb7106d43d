"""Tests for reports built from the stored output of a scoring run."""

import pytest
from logwarden.operators.forest import IsolationForest
from logwarden.plans import dashboard, detection
from logwarden.sources.inputs import Inputs
from tests.support import list_data_files


@pytest.fixture(scope="module")
def run(spark, sample_inputs, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("run")
    detection.score_events(spark, sample_inputs, str(output_dir))
    return output_dir


@pytest.fixture
def stored(run, monkeypatch):
    """Yield inputs containing only scored events, with forest training and scoring disabled."""
    monkeypatch.delattr(IsolationForest, "train")
    monkeypatch.delattr(IsolationForest, "score")
    files_before = list_data_files(run)
    yield Inputs(scored_events=f"{run}/scored_events")
    assert list_data_files(run) == files_before


def test_error_identifies_missing_table_or_column(spark, stored, tmp_path):
    spark.read.parquet(stored.scored_events).drop("pct_export").write.parquet(
        f"{tmp_path}/short"
    )

    with pytest.raises(FileNotFoundError, match="scored_events"):
        dashboard.reports_from_stored_run(
            spark, Inputs(scored_events=f"{tmp_path}/absent")
        )
    with pytest.raises(ValueError, match="pct_export"):
        dashboard.reports_from_stored_run(
            spark, Inputs(scored_events=f"{tmp_path}/short")
        )
