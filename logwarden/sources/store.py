"""Parquet storage for output tables and for scratch tables that truncate lineage."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from logwarden.functions.sql import with_columns, alias_expressions
from logwarden.session import default_setting
from logwarden.sources.filesystem import Location, TemporaryFolder

CONCURRENT_JOBS = 6
MIN_ROWS_PER_FILE = 10_000

_PARQUET_OPTIONS = {"partitionOverwriteMode": "static", "compression": "zstd"}
# Each task keeps one writer open per month up to this limit, then falls back to sorting its rows.
# Each open writer buffers one row group in memory.
_CONCURRENT_WRITERS_CONF = ("spark.sql.maxConcurrentOutputFileWriters", "16")
_SMALL_ROW_GROUPS = {"parquet.block.size": str(16 * 1024 * 1024)}
# Without this, Spark keeps the shuffle files of completed actions until the driver runs GC.
_SHUFFLE_CLEANUP_CONF = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "true",
)

_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


class Store:
    """A directory of named Parquet tables. Defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else scratch_path(spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table was fully written, based on its ``_SUCCESS`` marker."""
        return Location(self.spark, f"{self.path(name)}/_SUCCESS").exists()

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        # Spark infers partition column types from directory names; an all-null column becomes void.
        if ("year_month", "void") in df.dtypes:
            return with_columns(df, year_month="string(year_month)")
        return df

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table and return a DataFrame that reads it."""
        return write_table(rows, self.path(name))

    def read_or_write(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, building and writing it first if it does not exist."""
        return self.read(name) if self.has(name) else self.write(name, build())

    def write_by_month(
        self, name: str, events: DataFrame, gather: bool = True
    ) -> DataFrame:
        """Like ``write``, but partitioned by ``year_month`` to enable partition pruning.

        Rows are written without a shuffle unless a count shows that this would produce small files.
        In that case they are first rebalanced by month, which also splits large months. Disable
        ``gather`` if the input is expensive to recompute and already partitioned to suit its size.
        """
        if gather and _would_write_small_files(events):
            events = events.hint("rebalance", "year_month")
        with default_setting(events.sparkSession, *_CONCURRENT_WRITERS_CONF):
            stored_df = write_table(
                events, self.path(name), "year_month", **_SMALL_ROW_GROUPS
            )
        # An empty partitioned write produces no file to infer the schema from.
        return (
            self.write(name, stored_df.limit(0)) if stored_df.isEmpty() else stored_df
        )

    def write_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently."""
        stored_dfs = map_concurrently(
            self.spark, lambda name: self.write(name, builders[name]()), builders
        )
        return dict(zip(builders, stored_dfs))


def write_table(
    rows: DataFrame, path: str, *partition_by: str, **options: str
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it."""
    writer = rows.write.mode("overwrite").options(**(_PARQUET_OPTIONS | options))
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and write it to a scratch table that survives executor loss."""
    return write_table(rows, scratch_path(rows.sparkSession))


def map_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run one Spark action per item in a bounded thread pool so small jobs share the cluster."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions with ``map_concurrently`` and return their results."""
    return map_concurrently(spark, lambda action: action(), actions)


def scratch_path(spark: SparkSession) -> str:
    """An unused path below ``spark.checkpoint.dir``.

    It is valid until the enclosing ``scratch_scope`` ends, or without one, the application.
    """
    return f"{_scratch_folder(spark).path}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. Intended for long-running applications."""
    folder = TemporaryFolder(spark, _checkpoint_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


@contextmanager
def tidy_scope(spark: SparkSession) -> Iterator[None]:
    """Open a ``scratch_scope`` in which Spark also cleans up shuffle files after each action."""
    with scratch_scope(spark), default_setting(spark, *_SHUFFLE_CLEANUP_CONF):
        yield


def _would_write_small_files(events: DataFrame) -> bool:
    task_months = events.select(
        "year_month", *alias_expressions(task="spark_partition_id()")
    )
    rows_per_file = task_months.groupBy("task", "year_month").count()
    return (
        rows_per_file.selectExpr("coalesce(avg(count), 0)").collect()[0][0]
        < MIN_ROWS_PER_FILE
    )


def _scratch_folder(spark: SparkSession) -> TemporaryFolder:
    return _scoped_folder.get() or _application_folder(spark, _checkpoint_folder(spark))


@cache
def _application_folder(spark: SparkSession, shared: str) -> TemporaryFolder:
    return TemporaryFolder(spark, shared)


def _checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
