"""Tests for incremental nightly updates to the audit trail."""

from datetime import datetime

import pytest
from logwarden.plans.detection import score_new_batch
from logwarden.plans.trail import dlp_trail_by_night, extend_dlp_trail
from tests.tables import LOG_HEADER, make_upload, write_inputs

NEW_ACCESS = (
    "2026-05-01 10:00:00,u1,ada,export_data,Vault,high,success,192.0.2.1,business_hours"
)


def write_daily_uploads(input_dir, *days):
    content = f"{LOG_HEADER}\n{NEW_ACCESS}"
    files = [
        make_upload(n, content) | {"arrived_at": datetime(2026, 5, day)}
        for n, day in enumerate(days)
    ]
    return write_inputs(input_dir, landing_files=files)


def test_audit_trail_is_empty_without_history(spark, tmp_path):
    assert extend_dlp_trail(spark, write_daily_uploads(tmp_path, 1)).collect() == []
