"""Spark session defaults and job tuning settings.

These defaults are optional: jobs also run in an externally created session with any time zone.
"""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.logwarden.broadcastBytes"
HOT_GROUP_ROWS = "spark.logwarden.hotGroupRows"

_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_DEFAULT_HOT_GROUP_ROWS = 10_000

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A detection run generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_default_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the launcher's setting is used."""
    builder = SparkSession.builder.appName("logwarden")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a config value unless the session already defines it.

    The setting is reference counted and is unset when the last thread using it exits the block.
    """
    with _default_lock:
        uses_default = (
            _default_ref_counts[spark, key] > 0 or spark.conf.get(key, None) is None
        )
        if uses_default:
            spark.conf.set(key, value)
            _default_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        if uses_default:
            with _default_lock:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured table size to broadcast, or 0 if broadcasts are disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(BROADCAST_BYTES, str(_DEFAULT_BROADCAST_BYTES)))


def hot_group_rows(spark: SparkSession) -> int:
    """Return the row count up to which a key is never split, regardless of skew."""
    return int(spark.conf.get(HOT_GROUP_ROWS, str(_DEFAULT_HOT_GROUP_ROWS)))


def split_count(spark: SparkSession) -> int:
    """Return the number of splits per hot key, sized to balance the shuffle partitions."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
