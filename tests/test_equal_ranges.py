"""Tests for splitting a table into equal-sized batches for stream replay."""

import pytest

from logwarden.operators.ordering import split_into_equal_ranges
from logwarden.sources.store import materialise
from tests.support import get_shuffle_columns


def test_ranges_are_exact_and_filter_source_files_without_shuffle(spark):
    ts_expr = "if(id < 5, NULL, TIMESTAMP_NTZ '2026-03-08 02:30:00' + id DIV 4 * INTERVAL 1 SECOND)"
    df = materialise(spark.range(11).selectExpr("id", f"{ts_expr} AS moment"))

    ranges = split_into_equal_ranges(df, ["moment", "id"], 3)

    ids = [sorted(row.id for row in range_df.collect()) for range_df in ranges]
    assert ids == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9, 10]]
    for range_df in ranges:
        assert not get_shuffle_columns(range_df) and set(range_df.inputFiles()) == set(
            df.inputFiles()
        )


@pytest.mark.parametrize(
    ("total", "sizes"), [(0, [0, 0, 0]), (1, [1, 0, 0]), (7, [3, 2, 2])]
)
def test_rows_with_duplicate_sort_keys_are_split_evenly(spark, total, sizes):
    df = spark.range(total, numPartitions=1).selectExpr("1L AS id")

    assert [
        range_df.count() for range_df in split_into_equal_ranges(df, ["id"], 3)
    ] == sizes
