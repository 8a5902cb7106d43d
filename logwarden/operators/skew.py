"""Utilities for mitigating data skew, especially in joins with hot keys."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from logwarden.functions.sql import (
    with_columns,
    case_when,
    identifier,
    literals,
    alias_expressions,
)
from logwarden.schemas import EVENT_ID_COLUMNS
from logwarden.session import broadcast_bytes, hot_group_rows, split_count
from logwarden.sources.store import materialise

_NARROW_PARTITIONS_PER_TASK = 16


def key_hash(keys: Sequence[str]) -> str:
    """Return a SQL expression for a 64-bit hash of the key columns."""
    return f"xxhash64({', '.join(map(identifier, keys))})"


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], loads: DataFrame | None = None
) -> dict[int, int]:
    """Map each hot key's ``key_hash`` to its row count, using the counts in ``loads`` if given.

    A key is hot if it exceeds ``hot_group_rows`` and holds more than 1/``split_count`` of all
    rows, so there are fewer than ``split_count`` hot keys.
    """
    return _hot_keys_and_total(df, keys, loads)[0]


def salt_counts(
    df: DataFrame, keys: Sequence[str], loads: DataFrame | None = None
) -> dict[int, int]:
    """Return the number of salt buckets per hot key: a power of two based on its share of rows.

    The total across all hot keys is less than twice ``split_count``.
    """
    hot_keys, total_rows = _hot_keys_and_total(df, keys, loads)
    num_splits = split_count(df.sparkSession)
    return {
        key: 1 << ((count * num_splits - 1) // total_rows).bit_length()
        for key, count in hot_keys.items()
    }


def _hot_keys_and_total(
    df: DataFrame, keys: Sequence[str], loads: DataFrame | None
) -> tuple[dict[int, int], int]:
    spark = df.sparkSession
    key_exprs = alias_expressions(key=key_hash(keys))
    if loads is None:
        loads = df.select(*key_exprs, *alias_expressions(load="1"))
        key_counts = loads.groupBy("key").agg(*alias_expressions(load="sum(load)"))
    else:
        key_counts = loads.select(*key_exprs, "load")
    large_keys = key_counts.filter(f"load > {hot_group_rows(spark)}")
    top_keys = large_keys.orderBy(expr("-load")).take(split_count(spark))
    total_rows = loads.selectExpr("sum(load)").collect()[0][0] if top_keys else 0
    return {
        key: count for key, count in top_keys if count * split_count(spark) > total_rows
    }, total_rows


def salt(df: DataFrame, num_buckets: str | None = None) -> str:
    """Return SQL for a uniform, retry-safe salt over ``num_buckets`` (default ``split_count``)."""
    id_columns = [name for name in EVENT_ID_COLUMNS if name in df.columns] or df.columns
    return (
        f"pmod({key_hash(id_columns)}, {num_buckets or split_count(df.sparkSession)})"
    )


def coalesce_partitions(ids_df: DataFrame) -> DataFrame:
    """Coalesce a narrow table of ids into fewer partitions while still using every core.

    The shuffle partition count is tuned for wide rows and would split such a table into many tiny
    partitions.
    """
    spark = ids_df.sparkSession
    num_tasks = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        // _NARROW_PARTITIONS_PER_TASK
    )
    return ids_df.coalesce(max(num_tasks, spark.sparkContext.defaultParallelism))


def fits_broadcast(df: DataFrame, overhead_per_row: int = 0) -> bool:
    """Check the in-memory size against the broadcast limit; compressed size is a poor estimate."""
    max_bytes = broadcast_bytes(df.sparkSession)
    size_exprs = [str(8 * (len(df.columns) + 1) + overhead_per_row)]
    for name, sql_type in df.dtypes:
        if sql_type.startswith(("string", "binary", "array", "map", "struct")):
            size_exprs.append(f"coalesce(octet_length(string({identifier(name)})), 0)")
    size_df = df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")
    return max_bytes > 0 and size_df.collect()[0][0] <= max_bytes


class KeyFilter:
    """A null-safe semi-join filter that drops rows with unmatched keys ahead of a shuffle.

    False positives are possible: it compares key hashes, and only if they can be broadcast.
    """

    def __init__(self, keys_df: DataFrame, keys: Sequence[str]):
        self._hashed = key_hash(keys)
        self._wanted = materialise(
            keys_df.select(*alias_expressions(_wanted=self._hashed)).distinct()
        )
        self._small = fits_broadcast(self._wanted)

    def apply(self, df: DataFrame) -> DataFrame:
        if not self._small:
            return df
        join_condition = expr(f"{self._hashed} = _wanted")
        return df.join(self._wanted.hint("broadcast"), join_condition, "left_semi")


class Lookup:
    """A lookup table with at most one row per key, to be left-joined to much larger tables.

    Its size is measured once, and it is broadcast if small enough. Otherwise both sides are
    shuffled, with hot keys salted and their lookup rows replicated for each salt value.

    Two optional arguments avoid recomputation. ``small`` is the result of ``fits_broadcast`` on a
    table of the same size. ``loads`` holds the row count (``load``) of each join key on the large
    side.
    """

    def __init__(
        self,
        lookup_df: DataFrame,
        join_keys: Sequence[str],
        small: bool | None = None,
        loads: DataFrame | None = None,
    ):
        self._table = lookup_df
        self._keys = list(join_keys)
        self._small = small
        self._loads = loads

    def attach(self, df: DataFrame) -> DataFrame:
        """Left-join the lookup columns to ``df``, replacing non-key columns of the same name."""
        overlapping_columns = set(df.columns) & set(self._table.columns) - set(
            self._keys
        )
        df = df.drop(*overlapping_columns) if overlapping_columns else df
        if self._small is None:
            self._small = fits_broadcast(self._table)
        if self._small:
            return df.join(self._table.hint("broadcast"), self._keys, "left")
        return self._salted_join(df)

    def _salted_join(self, df: DataFrame) -> DataFrame:
        hash_expr = key_hash(self._keys)
        hashes_by_bucket_count = defaultdict(list)
        for key, num_buckets in salt_counts(df, self._keys, self._loads).items():
            hashes_by_bucket_count[num_buckets].append(key)
        cases = (
            (f"{hash_expr} IN ({literals(hashes)})", str(n))
            for n, hashes in hashes_by_bucket_count.items()
        )
        num_buckets = case_when(cases, "1")
        replicated_df = with_columns(
            self._table, _slot=f"explode(sequence(0, {num_buckets} - 1))"
        )
        # A hash as the first join key also lets a sort-merge join compare numbers, not strings.
        replicated_df = with_columns(replicated_df, _slot=f"{hash_expr} ^ _slot")
        # Salt null keys too: they never match, but would all be shuffled to the same partition.
        has_null_key = " OR ".join(f"{identifier(key)} IS NULL" for key in self._keys)
        num_buckets = (
            f"if({has_null_key}, {split_count(df.sparkSession)}, {num_buckets})"
        )
        salted_df = with_columns(df, _slot=f"{hash_expr} ^ {salt(df, num_buckets)}")
        return salted_df.join(replicated_df, ["_slot", *self._keys], "left").drop(
            "_slot"
        )
