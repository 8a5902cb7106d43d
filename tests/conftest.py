import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from logwarden.schemas import INPUT_TABLES
from logwarden.session import HOT_GROUP_ROWS, build_session
from logwarden.sources.inputs import Inputs
from logwarden.streaming.runner import Pace
from tests.tables import make_edge_case_rows, append_stream_file, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a daylight saving time zone, which must not affect any result."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Create a session that simulates large tables: no auto-broadcast, a low hot-key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(HOT_GROUP_ROWS, "10")
    return session


@pytest.fixture(scope="session", params=["spark", "strained_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_inputs() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_inputs(sample_inputs, tmp_path_factory) -> str:
    """Write the sample tables with edge-case rows appended and return their directory."""
    edge_case_rows = make_edge_case_rows()
    tables = {
        table: pq.read_table(f"{sample_inputs}/{table}.parquet").to_pylist()
        + edge_case_rows.get(table, [])
        for table in INPUT_TABLES
    }
    return write_inputs(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(scope="session")
def empty_inputs(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def run_after(spark, tmp_path):
    """Return a helper that appends log rows and restarts a streaming job on the same output."""

    def append_and_run(job, rows, **options):
        source = Inputs(
            access_log=append_stream_file(tmp_path / "log", "access_log", rows)
        )
        return job(spark, source, f"{tmp_path}/out", Pace(batches=1), **options)

    return append_and_run
