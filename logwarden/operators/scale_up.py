"""Replicate a real log to a target size for load testing a cluster."""

import math

from pyspark.sql import DataFrame

from logwarden.functions.sql import with_columns
from logwarden.operators.ordering import with_row_number

ACCOUNT_POOLS = 10
DAYS_BETWEEN_COPIES = 30


def replicate_log(log: DataFrame, events: int) -> DataFrame:
    """Replicate the log to exactly ``events`` rows.

    Each copy is shifted later than the previous one and assigned to an account pool round-robin.
    """
    row_count = log.count()
    if not row_count:
        raise ValueError("An empty log cannot be scaled up")
    numbered = with_row_number(log, "_number", ["event_id"])
    copies = with_columns(
        numbered, _copy=f"explode(sequence(0, {math.ceil(events / row_count) - 1}))"
    )
    replicated = with_columns(
        copies,
        event_id=f"_copy * {row_count}L + _number",
        timestamp=f"timestamp + _copy * INTERVAL {DAYS_BETWEEN_COPIES} DAYS",
        user_id=_pooled_user_id_sql(f"_copy % {ACCOUNT_POOLS}"),
    )
    return replicated.filter(f"event_id <= {events}").select(*log.columns)


def replicate_directory(directory: DataFrame) -> DataFrame:
    """Copy the directory once per account pool so that replicated events have matching profiles."""
    copies = with_columns(directory, _pool=f"explode(sequence(0, {ACCOUNT_POOLS - 1}))")
    return with_columns(copies, user_id=_pooled_user_id_sql("_pool")).drop("_pool")


def _pooled_user_id_sql(pool: str) -> str:
    return f"concat('C', lpad(string({pool}), 2, '0'), user_id)"
