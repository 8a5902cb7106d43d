"""Pack tokenized documents into training sequences with hierarchical best-fit bin packing.

Only documents longer than a sequence are split. The pieces are hash-partitioned into groups of
bounded size, and each group is packed with best-fit-decreasing. Nearly full bins are final;
underfull bins become items in the next round, which merges several groups, as in a tree reduction.

Null text is treated as empty, so its only token is the end id. Every row is packed, including
duplicate rows and rows with a null id. Columns other than ``doc_id`` and ``text`` are ignored.
Empty input produces empty output.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from logwarden.llm.kernels.best_fit import pack_group
from logwarden.llm.kernels.tokens import tokenize_and_split
from logwarden.llm.tables import materialize, unique_column_name

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_BIN_SCHEMA = "group long, length long, members array<struct<item: long, offset: long>>, is_open boolean"


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    Each task packs about ``group_items`` items. Later rounds merge ``fan_in`` groups at a time.
    """

    capacity: int = 1024
    nearly_full: float = 0.99
    group_items: int = 32_768
    fan_in: int = 16

    def __post_init__(self):
        if self.capacity < 1 or not 2 <= self.fan_in <= self.group_items:
            raise ValueError(
                "capacity must be positive, and fan_in from 2 to group_items"
            )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces that fit a sequence.

    Only the first piece of a document may be partial. Returns ``doc_id``, ``piece`` (zero-based),
    ``start``, ``length`` and ``ids`` as little-endian 32-bit integers. ``tokenizer_file`` is a
    ``tokenizers`` definition and only needs to exist on the driver.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    capacity = config.capacity

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return tokenize_and_split(batches, tokenizer_broadcast.value, end_id, capacity)

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


def assign_sequences(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows whose ``length`` is between 1 and the capacity."""
    return DataFrame.unionByName(*_assign_full_and_partial_pieces(pieces, config))


def pack_sequences(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack pieces into one row per sequence.

    Returns ``sequence_id``, ``length``, ``ids``, ``doc_ids`` and ``offsets``. Full-length pieces,
    which make up most of a typical corpus, are never shuffled.
    """
    full_pieces, partial_pieces = _assign_full_and_partial_pieces(pieces, config)
    part = struct("offset", "doc_id", "length", "ids")
    grouped = partial_pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(part)).alias("parts")
    )
    sequences = grouped.union(full_pieces.select("sequence_id", array(part)))
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(parts.length, 0L, (total, more) -> total + more) AS length",
        "aggregate(parts.ids, X'', (joined, more) -> concat(joined, more)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _assign_full_and_partial_pieces(
    pieces: DataFrame, config: PackingConfig
) -> tuple[DataFrame, DataFrame]:
    """Assign pieces to sequences and return the full and partial pieces separately.

    Each sequence takes the id of its first piece.
    """
    pieces = pieces.drop("sequence_id", "offset")
    item_col = unique_column_name(pieces, "item")
    # Materialize so that the generated ids are stable across task retries.
    indexed = materialize(pieces.withColumn(item_col, monotonically_increasing_id()))
    is_full = col("length") >= config.capacity
    full_pieces = indexed.filter(is_full).selectExpr(
        "*", f"{item_col} AS sequence_id", "0L AS offset"
    )

    partial_pieces = indexed.filter(~is_full)
    members = array(
        struct(col(item_col).alias("item"), lit(0).cast("long").alias("offset"))
    )
    items = partial_pieces.select(col("length").cast("long"), members.alias("members"))
    assignments = _pack_in_rounds(items, config).selectExpr(
        "members[0].item AS sequence_id", f"inline(members) AS ({item_col}, offset)"
    )
    return full_pieces.drop(item_col), partial_pieces.join(assignments, item_col).drop(
        item_col
    )


def _pack_in_rounds(items: DataFrame, config: PackingConfig) -> DataFrame:
    capacity = config.capacity
    fill_threshold = math.ceil(config.nearly_full * config.capacity)
    # Cap open bins so that groups in later rounds stay as small as in the first. Best fit leaves at
    # most one bin per group half empty, so the fuller open bins are not needed for merging.
    max_open_bins = config.group_items // config.fan_in

    def pack(group: pa.Table) -> pa.Table:
        return pack_group(group, capacity, fill_threshold, max_open_bins)

    num_groups = max(1, math.ceil(items.count() / config.group_items))
    items = items.withColumn("group", pmod(xxhash64("members"), lit(num_groups)))
    closed_bins = []
    while True:
        bins = materialize(items.groupBy("group").applyInArrow(pack, _BIN_SCHEMA))
        if num_groups == 1:
            return reduce(DataFrame.union, closed_bins, bins)
        closed_bins.append(bins.filter("NOT is_open"))
        items = bins.filter("is_open").withColumn(
            "group", expr(f"group DIV {config.fan_in}")
        )
        num_groups = math.ceil(num_groups / config.fan_in)
