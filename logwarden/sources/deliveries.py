"""Incremental ingestion: deduplicate input rows against those loaded by earlier runs.

Rows with an ID are matched on it, regardless of arrival order. Events without IDs are matched on
source file, content hash and occurrence number among identical rows in that file. As a result, a
replayed file adds nothing, an appended file adds only its new records, and new content under an
existing file name is ingested. These events are assigned IDs once, above all earlier IDs.
"""

from pyspark.sql import DataFrame

from logwarden.functions.sql import with_columns
from logwarden.schemas import INPUT_TABLES
from logwarden.sources.batch_tables import AppendTable
from logwarden.sources.inputs import conform


def has_ids(raw_df: DataFrame, table: str) -> bool:
    return next(iter(INPUT_TABLES[table])) in raw_df.columns


def get_new_rows(
    raw_df: DataFrame, table: str, ingested_df: DataFrame | None, above: int = -1
) -> DataFrame:
    """Return the conformed input rows missing from ``ingested_df``, the output of earlier calls."""
    id_col, *value_cols = INPUT_TABLES[table]
    needs_ids = not has_ids(raw_df, table)
    if ingested_df is not None and needs_ids != ("delivery" in ingested_df.columns):
        raise ValueError(f"Input {table} must have {id_col} in every run or in none")
    if not needs_ids:
        df = conform(raw_df, table).select(id_col, *value_cols)
        return df if ingested_df is None else df.join(ingested_df, id_col, "left_anti")

    df = conform(with_columns(raw_df, _file="_metadata.file_path"), table)
    df = with_columns(df, _content=f"xxhash64(string(struct({', '.join(value_cols)})))")
    df = with_columns(
        df, _copy=f"row_number() OVER (PARTITION BY _file, _content ORDER BY {id_col})"
    )
    df = df.selectExpr(
        "struct(_file, _content, _copy) AS delivery", id_col, *value_cols
    )
    if ingested_df is not None:
        above = ingested_df.selectExpr(f"greatest(max({id_col}), {above})").collect()[
            0
        ][0]
        df = df.join(ingested_df, "delivery", "left_anti")
    return with_columns(df, **{id_col: f"{id_col} + {above + 1}"})


def with_stable_ids(
    raw_log: DataFrame, ingested_table: AppendTable, above: int
) -> DataFrame:
    """Return the log with event IDs that are stable across runs.

    Uses the log's own IDs if present, otherwise generated IDs persisted in ``ingested_table``.
    """
    committed_batches = ingested_table.batches()
    if has_ids(raw_log, "access_log") and not committed_batches:
        return conform(raw_log, "access_log")
    new_df = get_new_rows(
        raw_log,
        "access_log",
        ingested_table.read(committed_batches) if committed_batches else None,
        above,
    )
    if not committed_batches or not new_df.isEmpty():
        ingested_table.append(len(committed_batches), new_df)
    return ingested_table.read().drop("delivery")
