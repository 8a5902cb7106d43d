"""Incremental tables with atomic batch commits on plain Parquet.

Each batch is written to its own directories and becomes visible only once its commit marker exists.
Committed files are immutable, so a failed job leaves the table unchanged. Replayed batches are
detected by batch ID, which makes writes idempotent.
"""

import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from logwarden.functions.sql import with_columns, literals
from logwarden.sources.filesystem import Location
from logwarden.sources.store import Store, write_table

CHANGES_PER_SNAPSHOT = 16


class AppendTable:
    """An append-only table that writes each batch ID exactly once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schema = None

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        folders = Location(self.spark, self.path).subfolders_holding("_SUCCESS")
        return sorted(int(folder.removeprefix("batch=")) for folder in folders)

    def has(self, batch_id: int) -> bool:
        return Location(self.spark, f"{self.folder(batch_id)}/_SUCCESS").exists()

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write the batch unless it is already committed, and return its stored rows."""
        if self.has(batch_id):
            return self.read([batch_id])
        stored_df = write_table(rows, self.folder(batch_id))
        if not self.has(batch_id):
            raise RuntimeError(
                f"{self.path} needs an output committer that writes _SUCCESS files"
            )
        self._schema = stored_df.schema
        return stored_df

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batches = self.batches() if batches is None else batches
        if not batches:
            raise FileNotFoundError(f"No batch has been committed to {self.path}")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*map(self.folder, batches))

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


class _PartitionWrite(NamedTuple):
    """The snapshot or delta written to one partition by one batch attempt."""

    batch: int
    attempt: str
    is_whole: bool
    partition: int
    folder: str


class KeyedTable:
    """A merge-on-read table with one row per key, updated by batches of upserts and deletes.

    Each batch writes a delta containing only the changed rows. A partition is compacted into a new
    snapshot once it has more than ``CHANGES_PER_SNAPSHOT`` deltas and their total size reaches that
    of its last snapshot, which bounds write amplification. Superseded directories are retained for
    another ``CHANGES_PER_SNAPSHOT`` batches so in-flight readers can finish. Cleanup then deletes
    only those written by this instance.

    ``partition`` is an integer SQL expression that must depend only on the key columns. Batch IDs
    must be increasing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition: str | None = None,
    ):
        self.keys = list(keys)
        self._partition = partition
        self._store = Store(spark, path)
        self._committed: set[str] = set()
        self._written_here: set[str] = set()
        self._superseded: list[_PartitionWrite] = []

    def has(self, batch_id: int) -> bool:
        return self._at("commits").holds(f"{batch_id}/*")

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if there are no commits."""
        return max(
            (int(batch_id) for batch_id, _ in self._at("commits").matches("*/*")),
            default=None,
        )

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Read the current rows. ``key_filter`` may filter by key before versions are merged."""
        partitions = self._current_loads().values()
        df = key_filter(self._versions(chain.from_iterable(partitions)))
        if any(len(loads) > 1 for loads in partitions):
            df = self._newest(df)
        return df.filter("NOT _removed").drop("_batch", "_removed")

    def apply(
        self, batch_id: int, upserts: DataFrame, removals: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``removals``, then insert or replace the rows in ``upserts``."""
        if self.has(batch_id):
            return
        changes = with_columns(upserts, _removed="false")
        if removals is not None:
            tombstones = with_columns(removals.select(*self.keys), _removed="true")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = with_columns(changes, _batch=f"bigint({batch_id})")
        if not self._store.has("columns"):
            self._store.write("columns", changes.limit(0))

        to_compact = {}
        if len(self._written_here) % (CHANGES_PER_SNAPSHOT + 1) == 0:
            self._remove_superseded()
            to_compact = {
                part: loads
                for part, loads in self._current_loads().items()
                if self._is_due(loads)
            }
        if to_compact:
            existing_df = self._versions(chain.from_iterable(to_compact.values()))
            # Keep this batch's tombstones so a partition it empties still gets a new snapshot.
            keep_condition = f"NOT _removed OR _batch = {batch_id}"
            changes = self._newest(existing_df.unionByName(changes)).filter(
                keep_condition
            )
        self._commit(batch_id, changes, whole=to_compact.keys())
        self._superseded += chain.from_iterable(to_compact.values())

    def _commit(self, batch_id: int, rows: DataFrame, whole: Collection[int]) -> None:
        attempt_id = uuid.uuid4().hex[:12]
        kind_expr = (
            f"if(_part IN ({literals(whole)}), 'whole', 'more')" if whole else "'more'"
        )
        output_df = with_columns(rows, _part=self._partition or "0")
        output_df = with_columns(
            output_df, _load=f"'{batch_id}_{attempt_id}_' || {kind_expr}"
        )
        if self._partition:
            output_df = output_df.hint("rebalance", "_part")
        output_df.write.parquet(self._store.path("data"), "append", ["_part", "_load"])
        self._at(f"commits/{batch_id}/{attempt_id}").touch()
        self._written_here.add(attempt_id)

    def _current_loads(self) -> dict[int, list[_PartitionWrite]]:
        """Return each partition's committed writes back to its latest snapshot, newest first."""
        all_loads = []
        for part_dir, load_dir in self._at("data").matches("_part=*/_load=*"):
            batch_id, attempt_id, kind = load_dir.removeprefix("_load=").split("_")
            partition_id = int(part_dir.removeprefix("_part="))
            all_loads.append(
                _PartitionWrite(
                    int(batch_id),
                    attempt_id,
                    kind == "whole",
                    partition_id,
                    f"data/{part_dir}/{load_dir}",
                )
            )

        current_loads = {}
        for load in sorted(all_loads, reverse=True):
            newer_loads = current_loads.get(load.partition)
            if not (newer_loads and newer_loads[-1].is_whole) and self._is_committed(
                load
            ):
                current_loads.setdefault(load.partition, []).append(load)
        return current_loads

    def _is_committed(self, load: _PartitionWrite) -> bool:
        marker = f"commits/{load.batch}/{load.attempt}"
        if load.attempt not in self._committed and self._at(marker).exists():
            self._committed.add(load.attempt)
        return load.attempt in self._committed

    def _is_due(self, loads: list[_PartitionWrite]) -> bool:
        if len(loads) <= CHANGES_PER_SNAPSHOT + 1:
            return False
        *delta_sizes, snapshot_size = (
            self._at(load.folder).signature()[1] for load in loads
        )
        return sum(delta_sizes) >= snapshot_size

    def _remove_superseded(self) -> None:
        for load in self._superseded:
            if load.attempt in self._written_here:
                self._at(load.folder).remove()
        self._superseded = []

    def _versions(self, loads: Iterable[_PartitionWrite]) -> DataFrame:
        empty_df = self._store.read("columns")
        paths = [self._store.path(load.folder) for load in loads]
        return (
            self._store.spark.read.schema(empty_df.schema).parquet(*paths)
            if paths
            else empty_df
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        keys = ", ".join(self.keys)
        order_by = "ORDER BY _batch DESC, _removed"
        rank_expr = (
            f"row_number() OVER (PARTITION BY xxhash64({keys}), {keys} {order_by})"
        )
        return with_columns(versions, _age=rank_expr).filter("_age = 1").drop("_age")

    def _at(self, relative_path: str) -> Location:
        return Location(self._store.spark, self._store.path(relative_path))
