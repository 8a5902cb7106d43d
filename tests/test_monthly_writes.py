"""Tests for writing month-partitioned tables without a shuffle."""

import pyarrow.parquet as pq

from logwarden.session import default_setting
from logwarden.sources.store import MIN_ROWS_PER_FILE, Store


def make_two_month_df(spark, num_rows):
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "'2026-0' || id % 2 AS year_month", "id"
    )


def count_rows_per_file(table_dir):
    return [pq.read_metadata(path).num_rows for path in table_dir.glob("*/part-*")]


def test_skips_shuffle_when_tasks_have_enough_rows_per_month(spark, tmp_path):
    Store(spark, str(tmp_path)).write_by_month(
        "log", make_two_month_df(spark, 4 * MIN_ROWS_PER_FILE)
    )

    assert count_rows_per_file(tmp_path / "log") == [MIN_ROWS_PER_FILE] * 4


def test_skips_repartition_by_month_when_disabled(spark, tmp_path):
    Store(spark, str(tmp_path)).write_by_month(
        "log", make_two_month_df(spark, 40), gather=False
    )

    assert count_rows_per_file(tmp_path / "log") == [10] * 4


def test_default_setting_is_reference_counted_and_preserves_session_config(spark):
    session = spark.newSession()
    key = "spark.sql.maxConcurrentOutputFileWriters"
    first_context, second_context = (
        default_setting(session, key, "3") for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert session.conf.get(key) == "3"
    assert session.conf.get(key, None) is None

    session.conf.set(key, "5")
    with default_setting(session, key, "3"):
        assert session.conf.get(key) == "5"
    assert session.conf.get(key) == "5"
