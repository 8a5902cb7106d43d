"""Read inputs as streams and run streaming jobs on them."""

import json
import math
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from logwarden.operators.ordering import split_into_equal_ranges
from logwarden.operators.standardise import pack_labels, unpack_labels
from logwarden.schemas import INPUT_TABLES, struct_type
from logwarden.sources.batch_tables import AppendTable, KeyedTable
from logwarden.sources.deliveries import has_ids, get_new_rows
from logwarden.sources.exports import CSV_READ_OPTIONS
from logwarden.sources.filesystem import Location
from logwarden.sources.inputs import Source, conform, file_format, locate, open_input
from logwarden.sources.store import Store, materialise, scratch_scope, write_table
from logwarden.streaming.state import deduplicate_by_key

MAX_FILES_PER_BATCH = 2_000

# Keep state on disk in RocksDB rather than on the heap, and merge a high-volume account's sessions
# locally before the shuffle.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# Spark disables adaptive query execution (AQE) for stateful queries. The batch handlers are
# stateless and need AQE to split skewed joins and size their output files.
_AQE_SETTINGS = {"spark.sql.adaptive.enabled": "true"}
_settings_lock = threading.Lock()

_ROWS_PER_STAGED_FILE = 40_000
_STAGED_SPLITS_GLOB = "cuts/cut-*"


@dataclass(frozen=True)
class Pace:
    """Trigger and state retention settings for a stream.

    By default, the stream processes the available files in about ``batches`` micro-batches and
    stops. With ``interval`` (e.g. "1 minute"), it keeps running on a processing-time trigger.

    Duplicate messages and events are detected no matter how late they arrive. Setting
    ``forget_after`` (e.g. "7 days") bounds the state, so duplicates that arrive later than that may
    be missed. It cannot be added or removed once a stream has started.
    """

    batches: int = 3
    interval: str | None = None
    forget_after: str | None = None


class StreamJob:
    """A streaming query whose checkpoint and tables are stored under ``output/name``."""

    def __init__(
        self, spark: SparkSession, name: str, output: str | None, trigger_config: Pace
    ):
        self.spark = spark
        self.store = Store(spark, Store(spark, output).path(name))
        self._pace = trigger_config

    def append_table(self, name: str) -> AppendTable:
        return AppendTable(self.spark, self.store.path(name))

    def keyed_table(
        self, name: str, keys: Sequence[str], partition_expr: str | None = None
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.store.path(name), keys, partition_expr)

    def hold_fixed(self, **settings: int) -> None:
        """Record the settings, raising ``ValueError`` if the state was built with other values."""
        settings_path = self.store.path("settings")
        for name, value in settings.items():
            recorded = Location(self.spark, settings_path).matches(f"{name}=*")
            if any(entry != f"{name}={value}" for (entry,) in recorded):
                raise ValueError(
                    f"The stream in {self.store.folder} began with another {name}"
                )
            Location(self.spark, f"{settings_path}/{name}={value}").touch()

    def read_messages(self, source: Source, order: Sequence[str] = ()) -> DataFrame:
        """Read the feed as a stream, deduplicated by ``message_id``."""
        messages = self.read(source, "api_messages", order)
        return deduplicate_by_key(messages, "message_id", self._pace.forget_after)

    def read(self, source: Source, table: str, order: Sequence[str] = ()) -> DataFrame:
        """Read an input table as a stream with its declared schema.

        A folder of Parquet, CSV or JSON files whose rows have ids is streamed directly as files
        arrive, unless the job requires an ``order`` and has no trigger interval. Otherwise, rows
        not staged by an earlier run are replayed, sorted by ``order`` and then by id: row r of n
        is assigned to batch ``floor(batches * r / n)``.
        """
        can_stream_directly = self._pace.interval or not order
        fields = INPUT_TABLES[table]
        raw_df = open_input(self.spark, source, table)
        path = locate(self.spark, source, table)
        if (
            can_stream_directly
            and has_ids(raw_df, table)
            and Location(self.spark, path).is_folder()
        ):
            input_format = file_format(path)
            reader = self._reader(
                raw_df.schema,
                Location(self.spark, path).file_count(f"*.{input_format}"),
            )
            options = CSV_READ_OPTIONS if input_format == "csv" else {}
            return conform(reader.load(path, input_format, **options), table).select(
                *fields
            )
        latest_load = Location(self.spark, self._stage_new_rows(raw_df, table, order))
        schema = StructType.fromDDL(struct_type(fields))
        reader = self._reader(
            schema, latest_load.file_count(f"{_STAGED_SPLITS_GLOB}/*.parquet")
        )
        return reader.parquet(self.store.path(f"replay/*/{_STAGED_SPLITS_GLOB}"))

    def run(
        self,
        stream: DataFrame,
        batch_handler: Callable[[int, DataFrame], object],
        is_stored: Callable[[int], bool] = lambda batch_id: False,
        mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Pass each micro-batch's id and DataFrame to ``batch_handler``, which must be idempotent.

        Evaluating the DataFrame updates Spark's state, so the handler must evaluate it exactly
        once. It may skip evaluation for a batch where ``is_stored`` returns true.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if is_stored(batch_id):
                batch_df.write.format("noop").mode("append").save()
            with scratch_scope(self.spark), _override_settings(
                batch_df.sparkSession, _AQE_SETTINGS
            ):
                batch_handler(batch_id, batch_df)

        interval = self._pace.interval
        writer = (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode(mode)
            .option("checkpointLocation", self.store.path("checkpoint"))
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        # A query copies the session's settings when it starts.
        with _settings_lock:
            state_settings = {
                key: self.spark.conf.get(key, default)
                for key, default in _STATE_DEFAULTS.items()
            }
            with _override_settings(self.spark, {**state_settings, **(settings or {})}):
                query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def watermark_micros(self, batch_id: int) -> int:
        """Return the watermark that Spark writes to the offset log before running a micro-batch."""
        offset_entry = Location(
            self.spark, self.store.path(f"checkpoint/offsets/{batch_id}")
        ).read_text()
        return json.loads(offset_entry.splitlines()[1])["batchWatermarkMs"] * 1_000

    def read_state(self, *field_names: str) -> DataFrame:
        """Read the current ``key`` and ``value`` state of the query's last aggregation.

        Spark names the value fields after their aggregate functions, which can produce duplicate
        names, so they are renamed to ``field_names``.
        """
        state = self.spark.read.load(self.store.path("checkpoint"), "statestore")
        field_types = (
            field.dataType.simpleString() for field in state.schema["value"].dataType
        )
        value_schema = struct_type(dict(zip(field_names, field_types, strict=True)))
        return state.selectExpr("key", f"cast(value AS {value_schema}) AS value")

    def _reader(self, schema: StructType, num_files: int) -> DataStreamReader:
        files_per_batch = (
            math.inf
            if self._pace.interval
            else math.ceil(num_files / self._pace.batches)
        )
        reader = self.spark.readStream.schema(schema)
        return reader.option(
            "maxFilesPerTrigger", min(files_per_batch, MAX_FILES_PER_BATCH)
        )

    def _stage_new_rows(
        self, raw_df: DataFrame, table: str, order: Sequence[str]
    ) -> str:
        """Append new rows to ``replay`` as one incremental load; return the latest load's path."""
        replay_table = self.append_table("replay")
        num_splits = self._pace.batches
        load_paths = [
            replay_table.folder(load_id) for load_id in replay_table.batches()
        ]
        staged_df = (
            self.spark.read.parquet(
                *(f"{path}/{_STAGED_SPLITS_GLOB}" for path in load_paths)
            )
            if load_paths
            else None
        )
        new_df = get_new_rows(raw_df, table, staged_df)
        new_load_path = replay_table.folder(len(load_paths))
        row_count = new_df.count()
        if load_paths and not row_count:
            return load_paths[-1]

        max_files = min(self.spark.sparkContext.defaultParallelism, MAX_FILES_PER_BATCH)
        num_files = max(
            1, min(math.ceil(row_count / num_splits / _ROWS_PER_STAGED_FILE), max_files)
        )
        with scratch_scope(self.spark):
            id_column, *_ = INPUT_TABLES[table]
            # A stored table is cheap to rescan for each split and cannot change between scans.
            stored_df = (
                new_df
                if has_ids(raw_df, table) and not load_paths
                else materialise(new_df)
            )
            splits = split_into_equal_ranges(
                stored_df, list(dict.fromkeys([*order, id_column])), num_splits
            )
            # Overwrite any partial output of this load left by an interrupted run.
            write_table(new_df.limit(0), f"{new_load_path}/cuts")
            # Write sequentially, because the file source processes the oldest files first.
            for split_index, split_df in enumerate(splits):
                _write_files(
                    split_df,
                    f"{new_load_path}/cuts/cut-{split_index}",
                    num_files,
                    id_column,
                )
        Location(self.spark, f"{new_load_path}/_SUCCESS").touch()
        return new_load_path


def _write_files(df: DataFrame, path: str, num_files: int, id_column: str) -> None:
    """Write exactly ``num_files`` files, since micro-batch boundaries depend on the file count.

    Hash partitioning by id avoids a sort and preserves row locality, but may leave a partition
    empty when there are few ids. In that case, fall back to round-robin partitioning.
    """
    write_table(unpack_labels(pack_labels(df).repartition(num_files, id_column)), path)
    if Location(df.sparkSession, path).file_count("*.parquet") < num_files:
        write_table(df.repartition(num_files), path)


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
