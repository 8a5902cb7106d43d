"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import re
import uuid
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._fs, self._path = _resolve(spark, path)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def touch(self) -> None:
        """Create an empty file at this path if none exists."""
        self._fs.createNewFile(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._fs.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def remove(self) -> None:
        """Recursively delete this path.

        Use only for uniquely named directories that the caller wrote during the current run.
        """
        self._fs.delete(self._path, True)

    def subfolders_holding(self, file_name: str) -> list[str]:
        """Return the names of the immediate subdirectories that contain ``file_name``."""
        return [
            status.getPath().getParent().getName()
            for status in self._glob(f"*/{file_name}")
        ]

    def matches(self, pattern: str) -> list[tuple[str, ...]]:
        """Return the glob matches under this directory as tuples of relative path components."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._glob(pattern))
        return [tuple(path.split("/")[-depth:]) for path in paths]

    def holds(self, pattern: str) -> bool:
        """Return whether any path under this directory matches the glob pattern."""
        return len(self._glob(pattern)) > 0

    def file_count(self, pattern: str) -> int:
        """Count the glob matches, falling back to a recursive file count if there are none."""
        return len(self._glob(pattern)) or self.signature()[0]

    def signature(self) -> tuple[int, int, int]:
        """Return the file count, total bytes and modification time, for change detection."""
        summary = self._fs.getContentSummary(self._path)
        modified_at = self._fs.getFileStatus(self._path).getModificationTime()
        return summary.getFileCount(), summary.getLength(), modified_at

    def _glob(self, pattern: str) -> Sequence[JavaObject]:
        _, glob_path = _resolve(self._spark, f"{escape_glob(self._text)}/{pattern}")
        return self._fs.globStatus(glob_path) or []


class TemporaryFolder:
    """A uniquely named temporary directory, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self.path = f"{parent_dir.rstrip('/')}/logwarden-{uuid.uuid4().hex}"
        self._fs, self._made = _resolve(spark, self.path)
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def remove(self) -> None:
        self._fs.delete(self._made, True)
        self._fs.cancelDeleteOnExit(self._made)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return _GLOB_CHARACTERS.sub(r"\\\g<0>", path)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
