"""Nightly storage: versioned history snapshots and incremental tables partitioned by night."""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame

from logwarden.sources.filesystem import Location
from logwarden.sources.store import Store

_PUBLISHED_MARKER = "_PUBLISHED"
_SNAPSHOT_PATH_PATTERN = re.compile(r"(.+)/night=(\d+)")


class Night(NamedTuple):
    number: int
    store: Store


class SnapshotStore:
    """Versioned snapshots of a set of tables, each in its own ``night=N`` directory.

    A snapshot is published atomically with a single marker file and is immutable afterwards. Only
    published snapshots are served, so readers are unaffected while the next one is being written.
    """

    def __init__(self, store: Store):
        self._store = store
        self._root = Location(store.spark, store.folder)

    def numbers(self) -> list[int]:
        """Return the published snapshot versions in ascending order."""
        markers = self._root.matches(f"night=*/{_PUBLISHED_MARKER}")
        return sorted(int(folder.removeprefix("night=")) for folder, _ in markers)

    def is_begun(self) -> bool:
        return self._root.holds("night=*")

    def draft(self, version: int) -> Store:
        """Return the store for writing the tables of an unpublished snapshot."""
        if version < 0 or version in self.numbers():
            raise ValueError(
                f"Night {version} of {self._store.folder} cannot be written"
            )
        return self._folder(version)

    def publish(self, version: int) -> None:
        Location(
            self._store.spark, self._folder(version).path(_PUBLISHED_MARKER)
        ).touch()

    def serve(self, version: int | None = None) -> Night:
        """Return the requested snapshot, or the latest published one by default.

        Raises FileNotFoundError if the snapshot has not been published.
        """
        published_versions = self.numbers()
        if version is None and published_versions:
            version = published_versions[-1]
        if version not in published_versions:
            requested = "any night" if version is None else f"night {version}"
            raise FileNotFoundError(
                f"History {self._store.folder} has not published {requested}"
            )
        return Night(version, self._folder(version))

    def _folder(self, version: int) -> Store:
        return Store(self._store.spark, self._store.path(f"night={version}"))


def resolve_serving_store(store: Store) -> Store:
    """Return the store to read tables from.

    A ``night=N`` path resolves to that snapshot, and a snapshot root to its latest published
    snapshot. An unversioned store is returned unchanged.
    """
    if path_match := _SNAPSHOT_PATH_PATTERN.fullmatch(store.folder):
        return (
            SnapshotStore(Store(store.spark, path_match[1]))
            .serve(int(path_match[2]))
            .store
        )
    snapshots = SnapshotStore(store)
    return snapshots.serve().store if snapshots.is_begun() else store


def overwrite_night_partitions(df: DataFrame, path: str) -> DataFrame:
    """Overwrite only the ``night`` partitions present in ``df`` and return the full table.

    Dynamic partition overwrite stages the new files and then swaps them in, without reading or
    modifying other partitions. If the write fails during the swap, rerun it to recover.
    """
    writer = df.hint("rebalance", "night").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, "overwrite", "night")
    return df.sparkSession.read.schema(df.schema).parquet(path)
