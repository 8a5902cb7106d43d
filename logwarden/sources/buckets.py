"""Tables bucketed by join key so that downstream joins do not shuffle them."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from logwarden.functions.sql import identifier, literal
from logwarden.operators.skew import fits_broadcast
from logwarden.sources.filesystem import Location
from logwarden.sources.store import Store, materialise

T = TypeVar("T")

_BUCKET_METADATA_NAME = "_BUCKETS_"


class BucketedTable:
    """A table in a ``Store`` with one bucket per shuffle partition of the writing session.

    Spark keeps bucketing metadata in its catalog, which may not outlive the session. The bucket
    count is therefore recorded in the name of an empty marker file next to the data, and the table
    is registered in the catalog only while it is being written or opened. A table without the
    marker is read as unbucketed.
    """

    def __init__(self, store: Store, name: str, keys: Sequence[str]):
        self.keys = list(keys)
        self._store = store
        self._name = name
        self._path = Location(store.spark, store.path(name)).qualified()

    def exists(self) -> bool:
        return self._store.has(self._name)

    def write(self, df: DataFrame) -> None:
        """Overwrite the table with one sorted file per bucket."""
        spark = df.sparkSession
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        writer = df.repartition(num_buckets, *self.keys).write.bucketBy(
            num_buckets, self.keys
        )
        with _temporary_table_name(spark) as table_name:
            writer.sortBy(self.keys).saveAsTable(
                table_name, "parquet", "overwrite", path=self._path
            )
        if Location(spark, self._path).holds("part-*"):
            Location(
                spark, f"{self._path}/{_BUCKET_METADATA_NAME}{num_buckets}"
            ).touch()
        else:
            # An empty bucketed write produces no file to infer the schema from.
            self._store.write(self._name, df.limit(0))

    @cached_property
    def rows(self) -> DataFrame:
        """The table as a DataFrame, with its bucketing visible to the query planner."""
        spark = self._store.spark
        unbucketed_df = self._store.read(self._name)
        if self._buckets is None:
            return unbucketed_df
        keys = ", ".join(map(identifier, self.keys))
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({unbucketed_df.schema.toDDL()}) USING parquet"
                f" CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self._buckets} BUCKETS"
                f" LOCATION {literal(self._path)}"
            )
            return spark.table(table_name)

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the buckets so a join does not shuffle the table.

        ``df`` should have few rows per key.
        """
        return (
            df if self._buckets is None else df.repartition(self._buckets, *self.keys)
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Semi-join the table to ``df``, broadcasting or shuffling only the distinct join keys."""
        keys_df = df.select(*self.keys).dropna().distinct()
        keys_df = (
            keys_df.hint("broadcast")
            if fits_broadcast(keys_df)
            else self.aligned(keys_df)
        )
        return self.rows.join(keys_df, self.keys, "left_semi")

    def narrowing(self, prepare: Callable[[DataFrame], T]) -> Callable[[DataFrame], T]:
        """Return a function that applies ``prepare`` to the table rows matching a batch's keys.

        If the table is small enough to broadcast, it is prepared once in full and reused.
        """
        if fits_broadcast(self.rows):
            prepared_table = prepare(self.rows)
            return lambda _: prepared_table
        return lambda batch_df: prepare(materialise(self.matching(batch_df)))

    @cached_property
    def _buckets(self) -> int | None:
        markers = Location(self._store.spark, self._path).matches(
            f"{_BUCKET_METADATA_NAME}*"
        )
        return next(
            (int(name.removeprefix(_BUCKET_METADATA_NAME)) for (name,) in markers), None
        )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its files intact."""
    name = f"logwarden_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
