"""Tests that long-running jobs clean up scratch tables and shuffle files incrementally."""

import time
from pathlib import Path

from logwarden.sources.filesystem import Location
from logwarden.sources.store import materialise, tidy_scope


def list_shuffle_files(spark):
    local_dirs = spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir.toString()).glob("*/shuffle_*.data")
    }


def test_tidy_scope_removes_scratch_tables_and_shuffle_files(spark):
    files_before = list_shuffle_files(spark)
    with tidy_scope(spark):
        scratch_file, *_ = materialise(
            spark.range(100).repartition(2, "id")
        ).inputFiles()

    # Spark removes shuffle files asynchronously.
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not list_shuffle_files(spark) - files_before
    assert not Location(spark, scratch_file).exists()
