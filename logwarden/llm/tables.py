"""Helpers for materializing intermediate tables and joining lookup tables to large text tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from logwarden.functions.sql import identifier, alias_expressions
from logwarden.operators.skew import Lookup, fits_broadcast, coalesce_partitions
from logwarden.sources.store import scratch_path, scratch_scope, write_table

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Text batches are copied off-heap several times when they are transferred to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
# Per-row overhead in a broadcast hash table. It dominates the size of ID-only rows.
_HASH_ENTRY_BYTES = 48


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write the DataFrame to the shared scratch directory so Spark can clean up its shuffle files.

    A multi-step job then needs disk space only for its largest step, not for all steps combined.
    """
    with _apply_step_settings(df.sparkSession):
        return write_table(
            df, path or scratch_path(df.sparkSession), compression="zstd"
        )


def materialize_narrow(df: DataFrame) -> DataFrame:
    """Coalesce and ``materialize`` narrow rows (IDs, counts), which need far fewer files than text."""
    return materialize(coalesce_partitions(df))


def materialize_aggregate(df: DataFrame) -> DataFrame:
    """Materialize a large aggregation's small result in few files without reducing parallelism."""
    return materialize(df.hint("rebalance"))


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it wrote."""
    path = scratch_path(spark)
    with scratch_scope(spark):
        return materialize(coalesce_partitions(build_df()), path)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a materialized lookup table, broadcasting it if it fits to avoid shuffling wide rows.

    The column order of ``df`` is preserved.
    """
    hinted = (
        lookup_df.hint("broadcast")
        if fits_broadcast(lookup_df, _HASH_ENTRY_BYTES)
        else lookup_df
    )
    joined = df.join(hinted, list(keys), how)
    return joined.selectExpr(
        *map(identifier, dict.fromkeys(df.columns + joined.columns))
    )


def skew_aware_inner_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Like ``skew_aware_left_join``, but keep only rows with a match in ``lookup_df``."""
    return skew_aware_left_join(df, lookup_df, key).filter("n IS NOT NULL")


def skew_aware_left_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join ``df`` to the materialized ``lookup_df`` on ``key``.

    Column ``n`` of ``lookup_df`` holds each key's row count in ``df``. If the lookup table is too
    large to broadcast, ``n`` identifies the hot keys that must be split.
    """
    key_counts = lookup_df.select(key, *alias_expressions(load="n"))
    return Lookup(
        lookup_df, [key], fits_broadcast(lookup_df, _HASH_ENTRY_BYTES), key_counts
    ).attach(df)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Materialize rows that duplicate a lower ``doc_id``'s ``content``; ``first_id`` is the lowest.

    The first IDs are materialized before the join so Spark can split a skewed group of duplicates.
    """
    id_ranges = docs.groupBy("content").agg(
        *alias_expressions(first_id="min(doc_id)", last="max(doc_id)")
    )
    first_ids = materialize_narrow(id_ranges.filter("first_id < last").drop("last"))
    return materialize(
        join_lookup(docs, first_ids, ["content"], "inner").filter("doc_id != first_id")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


@contextmanager
def _apply_step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``_STEP_SETTINGS``. Only the thread that changed a setting restores it."""
    current = {key: spark.conf.get(key) for key in _STEP_SETTINGS}
    overridden = {
        key: value for key, value in current.items() if value != _STEP_SETTINGS[key]
    }
    for key in overridden:
        spark.conf.set(key, _STEP_SETTINGS[key])
    try:
        yield
    finally:
        for key, value in overridden.items():
            spark.conf.set(key, value)
