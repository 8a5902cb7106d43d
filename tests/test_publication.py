"""Tests that nightly snapshots are published atomically, so scoring never mixes two snapshots."""

import shutil

import pytest
from logwarden.plans.detection import score_new_batch
from logwarden.plans.nightly import STAGES, nightly_audit_run
from logwarden.plans.publication import publish_night
from logwarden.sources.nights import SnapshotStore
from logwarden.sources.store import Store
from tests.support import collect_by_key, list_data_files
from tests.tables import make_event, make_profile, write_inputs


def write_event_inputs(input_dir, num_events):
    log = [make_event(event_id) for event_id in range(num_events)]
    return write_inputs(input_dir, access_log=log, user_profiles=[make_profile("u1")])


@pytest.fixture(scope="module")
def first_night(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("nights")
    publish_night(
        spark, write_event_inputs(tmp_path_factory.mktemp("monday"), 2), str(output_dir)
    )
    return output_dir


def test_published_snapshot_is_immutable(spark, first_night, tmp_path):
    snapshots = SnapshotStore(Store(spark, str(first_night)))
    files_before = list_data_files(first_night)

    published_df = publish_night(
        spark, write_event_inputs(tmp_path, 9), str(first_night)
    )

    assert collect_by_key(published_df, "user_id", "total_events") == {"u1": 2}
    assert list_data_files(first_night) == files_before
    with pytest.raises(ValueError, match="Night 1 .* cannot be written"):
        snapshots.draft(1)
