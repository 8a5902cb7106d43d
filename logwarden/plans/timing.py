"""Timing utilities for job stages."""

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from logwarden.functions.sql import with_columns, inline, literal, struct


class Stopwatch:
    """Records the wall-clock duration of each named stage, in seconds."""

    def __init__(self):
        self.seconds: dict[str, float] = {}

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        start_time = time.perf_counter()
        yield
        self.seconds[name] = time.perf_counter() - start_time

    def as_table(self, spark: SparkSession, event_count: int) -> DataFrame:
        """Return each stage's duration and throughput in events per second, plus a total row."""
        durations = {**self.seconds, "total": sum(self.seconds.values())}
        rows = (
            struct(stage=literal(name), seconds=literal(elapsed))
            for name, elapsed in durations.items()
        )
        timings = spark.sql(f"SELECT {inline(rows)}")
        return with_columns(
            timings,
            events=f"{event_count}L",
            events_per_second=f"{event_count} / seconds",
        )
