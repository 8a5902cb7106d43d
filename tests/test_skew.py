"""Tests that joins and running aggregates match brute force and stay balanced under key skew."""

import random

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from logwarden.operators.ordering import (
    max_through,
    sum_before,
    sum_overall,
    sum_through,
    with_row_number,
    with_running_aggregates,
)
from logwarden.operators.skew import Lookup, fits_broadcast, find_hot_keys, salt_counts
from logwarden.session import BROADCAST_BYTES
from tests.support import assert_same_rows

ROW_COUNT = 12_000


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_shuffled_lookup_matches_left_join_and_distributes_hot_key(
    strained_spark, hot_key
):
    key_expr = f"if(id % 10 < 9, {hot_key}, id) AS key"
    events_df = strained_spark.range(ROW_COUNT).selectExpr("id AS event_id", key_expr)
    lookup_df = strained_spark.range(ROW_COUNT // 2).selectExpr(
        "id AS key", "-id AS value"
    )

    joined_df = Lookup(lookup_df, ["key"]).attach(events_df)

    assert_same_rows(joined_df, events_df.join(lookup_df, "key", "left"))
    assert largest_task_share(joined_df) < 0.6


def test_hot_key_detection_uses_relative_frequency(strained_spark):
    events_df = strained_spark.range(ROW_COUNT).selectExpr(
        "if(id % 3 = 0, -1, id % 100) AS key"
    )
    assert list(find_hot_keys(events_df, ["key"]).values()) == [ROW_COUNT // 3]


def test_salt_count_is_proportional_to_key_frequency(strained_spark):
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN -1 WHEN id % 10 = 1 THEN -2 ELSE id END AS key"
    )

    salts_per_key = salt_counts(
        strained_spark.range(ROW_COUNT).selectExpr(key_expr), ["key"]
    )

    assert sorted(salts_per_key.values()) == [2, 8]


def test_broadcast_size_check_includes_string_bytes(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, "10000")
    assert fits_broadcast(session.range(20).selectExpr("id", "'short' AS text"))
    assert not fits_broadcast(
        session.range(20).selectExpr("id", "repeat('x', 2000) AS text")
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_aggregates_match_brute_force(either_spark, by):
    rng = random.Random(5)
    rows = [
        (
            n,
            rng.choice("aaaabbcd"),
            rng.choice([0, rng.randint(-40, 40)]),
            n * 7 % 11 - 5,
        )
        for n in range(400)
    ]
    rows += [(400 + n, f"quiet{n % 3}", n % 4, n) for n in range(20)]

    result = with_running_aggregates(
        either_spark.createDataFrame(
            rows, "event_id long, key string, at long, value long"
        ),
        "at",
        by,
        before=sum_before("value"),
        through=sum_through("value"),
        overall=sum_overall("value"),
        latest=max_through("event_id"),
    ).collect()

    assert len(result) == len(rows)
    for row in result:
        group = [other for other in result if not by or other.key == row.key]
        assert row.before == sum(other.value for other in group if other.at < row.at)
        assert row.through == sum(other.value for other in group if other.at <= row.at)
        assert row.overall == sum(other.value for other in group)
        assert row.latest == max(
            other.event_id for other in group if other.at <= row.at
        )


@pytest.mark.parametrize(
    "at", ["id", "if(id % 10 < 9, 500, id)"], ids=["busy key", "busy instant"]
)
def test_running_aggregates_distribute_hot_key(strained_spark, at):
    columns = ("id AS event_id", f"id DIV {ROW_COUNT} AS key", f"{at} AS at")
    events_df = strained_spark.range(ROW_COUNT).selectExpr(*columns)
    result_df = with_running_aggregates(
        events_df, "at", ["key"], before=sum_before("1")
    )
    assert largest_task_share(result_df.filter("before >= 0")) < 0.6


def test_row_numbers_are_consecutive_within_each_group(either_spark):
    df = either_spark.range(500).selectExpr(
        "id", "if(id % 4 = 0, string(id % 3), NULL) AS team", "id % 7 AS score"
    )
    window_expr = (
        "bigint(row_number() OVER (PARTITION BY team ORDER BY score DESC, id)) AS place"
    )

    numbered_df = with_row_number(df, "place", [desc("score"), "id"], by=["team"])

    assert_same_rows(numbered_df, df.selectExpr("*", window_expr))
