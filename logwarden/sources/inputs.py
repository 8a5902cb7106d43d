"""Locate, read and validate the input tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from logwarden.functions.sql import with_columns
from logwarden.schemas import INPUT_TABLES, required_columns
from logwarden.sources.exports import read_csv
from logwarden.sources.filesystem import Location
from logwarden.sources.store import materialise
from logwarden.sources.uploads import list_upload_folder

_EXTENSIONS = (".parquet", ".csv", ".json", "")
_MAX_JSON_COLUMNS = 10_000


@dataclass(frozen=True)
class Inputs:
    """Paths to the input tables.

    A table without an explicit path is looked up by name in ``folder``, as Parquet, CSV or JSON
    Lines. Each path may be a file or a directory. ``upload_folder`` points to a directory of
    uploaded CSV files to read instead of the ``landing_files`` table.

    ``scored_events`` points to the table of that name from an earlier scoring run. When it is set,
    reports read only that table and skip training and scoring.
    """

    folder: str | None = None
    access_log: str | None = None
    user_profiles: str | None = None
    dept_resources: str | None = None
    profile_updates: str | None = None
    api_messages: str | None = None
    landing_files: str | None = None
    upload_folder: str | None = None
    scored_events: str | None = None


Source = str | Inputs


def as_inputs(source: Source) -> Inputs:
    return source if isinstance(source, Inputs) else Inputs(folder=str(source))


def locate(spark: SparkSession, source: Source, table: str) -> str | None:
    """Return the path of an input table, or None if the source does not provide it."""
    inputs = as_inputs(source)
    if getattr(inputs, table):
        return str(getattr(inputs, table))
    if not inputs.folder:
        return None
    candidates = (f"{inputs.folder}/{table}{extension}" for extension in _EXTENSIONS)
    return next((path for path in candidates if Location(spark, path).exists()), None)


def read_input(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read an input table with its declared types, keeping any extra columns.

    Raises FileNotFoundError for a missing table and ValueError for missing required columns.
    """
    if table == "landing_files" and isinstance(source, Inputs) and source.upload_folder:
        return list_upload_folder(spark, source.upload_folder)
    return conform(open_input(spark, source, table), table)


def open_input(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a raw input table without schema validation or casting."""
    path = locate(spark, source, table)
    if path is None:
        raise FileNotFoundError(f"Input {table} not found in {source}")
    try:
        return _read_by_extension(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"Input {table} not found at {path}") from error


def require_columns(df: DataFrame, table: str, columns: Sequence[str]) -> None:
    if missing := [name for name in dict.fromkeys(columns) if name not in df.columns]:
        raise ValueError(f"Input {table} lacks required columns: {', '.join(missing)}")


def file_format(path: str) -> str:
    """Infer the format (csv, json or parquet) from the path's extension."""
    extension = path.rstrip("/").removesuffix(".gz").rpartition(".")[2]
    return {"csv": "csv", "json": "json", "jsonl": "json"}.get(extension, "parquet")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Validate an input's required columns and cast all declared columns to their types.

    Invalid values become null, except in ``timestamp``, where they fail the job so that a log in an
    unexpected time format is not loaded with all-null timestamps.

    A log without ``event_id`` is assigned IDs in file order and materialised so that the IDs cannot
    change on recomputation. They restart in each run; incremental jobs use ``deliveries`` instead.
    """
    fields = INPUT_TABLES[table]
    actual_types = dict(df.dtypes)
    require_columns(df, table, required_columns(fields))

    casts = {}
    for name, sql_type in fields.items():
        if actual_types.get(name) != sql_type:
            cast_func = "cast" if name == "timestamp" else "try_cast"
            casts[name] = (
                f"{cast_func}({name if name in actual_types else 'NULL'} AS {sql_type})"
            )
    if "event_id" in fields and "event_id" not in actual_types:
        return materialise(
            with_columns(df, **{**casts, "event_id": "monotonically_increasing_id()"})
        )
    return with_columns(df, **casts) if casts else df


def _read_by_extension(spark: SparkSession, path: str) -> DataFrame:
    if file_format(path) == "csv":
        return read_csv(spark, path)
    if file_format(path) == "json":
        return _read_json(spark, path)
    return spark.read.parquet(path, mergeSchema=True)


def _read_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines with one string column per top-level key. Nested values stay as JSON text."""
    keys_df = (
        spark.read.text(path).selectExpr("explode(json_object_keys(value))").distinct()
    )
    columns = sorted(key for (key,) in keys_df.take(_MAX_JSON_COLUMNS + 1))
    if len(columns) > _MAX_JSON_COLUMNS:
        raise ValueError(
            f"{path} has over {_MAX_JSON_COLUMNS} keys, too many to be columns"
        )
    return spark.read.json(
        path, StructType([StructField(name, StringType()) for name in columns])
    )
