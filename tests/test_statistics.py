"""Tests for sketch accuracy and for exact statistics on degenerate input."""

import bisect

import pytest
from logwarden.operators.log_reports import bin_inactivity, estimate_monthly_reach
from logwarden.operators.statistics import correlations
from logwarden.plans import exploration
from tests.support import collect_by_key


def assert_near_quantile(estimate, values, quantile):
    """Assert that the estimate is one of the values and its rank is within 0.1% of the target."""
    sorted_values = sorted(values)
    min_rank = bisect.bisect_left(sorted_values, estimate) + 1
    max_rank = bisect.bisect_right(sorted_values, estimate)
    tolerance = 0.001 * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_approx_distinct_counts_are_accurate_and_ignore_duplicates_and_order(spark):
    log_df = spark.range(0, 200_000, numPartitions=1).selectExpr(
        "'2026-03' AS year_month",
        "string(id) AS user_id",
        "'' AS resource",
        "NULL AS source_ip",
    )
    estimates, estimates_with_duplicates = (
        collect_by_key(estimate_monthly_reach(df).drop("events"), "year_month")
        for df in (log_df, log_df.union(log_df).repartition(5))
    )
    assert estimates == estimates_with_duplicates
    assert estimates["all"]["users"] == pytest.approx(200_000, rel=0.02)
    assert (estimates["all"]["resources"], estimates["all"]["addresses"]) == (1, 0)


def test_fixed_size_reports_return_all_rows_for_empty_input(spark, empty_inputs):
    def collect_column(job, column):
        return [row[column] for row in job(spark, empty_inputs).collect()]

    assert collect_column(exploration.approx_monthly_reach, "users") == [0]
    assert collect_column(exploration.baseline_statistics, "users") == [0] * 4
    assert collect_column(exploration.feature_statistics, "median_value") == [None] * 15
    assert (
        collect_column(exploration.approx_feature_quartiles, "estimate") == [None] * 45
    )
    assert (
        collect_column(exploration.feature_correlation, "correlation") == [None] * 225
    )


def test_constant_column_has_null_correlation(spark):
    df = (
        spark.range(999)
        .repartition(7)
        .selectExpr("id AS up", "-id AS down", "0.1D AS flat")
    )
    correlations_df = correlations(df, ["up", "down", "flat"]).filter("column_b = 'up'")
    expected = {"up": 1.0, "down": pytest.approx(-1.0), "flat": None}
    assert collect_by_key(correlations_df, "column_a", "correlation") == expected


def test_identical_inactivity_values_fall_into_first_bin(spark):
    accounts_df = spark.range(3).selectExpr("40 AS days_inactive", "1 AS stale_account")
    assert collect_by_key(
        bin_inactivity(accounts_df, bins=2), "bin", "stale_users"
    ) == {0: 3, 1: 0}
