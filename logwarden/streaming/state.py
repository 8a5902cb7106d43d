"""Shared helpers for stateful streaming jobs: deduplication, partial aggregation and event time.

Only streaming aggregations do a map-side combine. Spark's other stateful operators would shuffle
every row of a hot key to one task, so their input is reduced locally first.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from logwarden.functions.dates import MICROS_PER_DAY, interval_to_micros
from logwarden.functions.sql import with_columns
from logwarden.schemas import LOG_FIELDS

# Spark's watermark starts at 1970 and would drop older events, so event time is shifted forward.
CLOCK_OFFSET_MICROS = 2_000 * 365 * MICROS_PER_DAY

# Hashing keeps the state key at 32 bytes per event, regardless of field length.
_FIELDS_AS_STRINGS = ", ".join(f"string({name})" for name in LOG_FIELDS)
EVENT_DIGEST = f"unhex(sha2(to_json(array({_FIELDS_AS_STRINGS})), 256))"


def deduplicate_by_key(
    stream: DataFrame, key_expr: str, state_ttl: str | None = None
) -> DataFrame:
    """Emit one row per value of the SQL ``key_expr``, in the micro-batch where it first appears.

    Keys stay in state indefinitely, or for at least ``state_ttl`` if it is set. The TTL is measured
    in processing time, so rows are never dropped as late.
    """
    keyed_df = deduplicate_locally(stream, key_expr)
    if state_ttl is None:
        return keyed_df.dropDuplicates(["_key"]).drop("_key")
    watermarked_df = with_columns(
        keyed_df, _taken_at="current_timestamp()"
    ).withWatermark("_taken_at", state_ttl)
    return watermarked_df.dropDuplicatesWithinWatermark(["_key"]).drop(
        "_key", "_taken_at"
    )


def deduplicate_locally(stream: DataFrame, key_expr: str) -> DataFrame:
    """Add the SQL ``key_expr`` as ``_key`` and keep the first row per key in each Arrow batch."""

    @arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(keys, keys), np.arange(len(keys)))

    return with_columns(stream, _key=key_expr).filter(
        is_first_in_batch.asNondeterministic()("_key")
    )


def aggregate_locally(
    stream: DataFrame, keys: Sequence[str], /, **aggregations: str
) -> DataFrame:
    """Apply "sum", "min" or "max" to bigint columns per key and Arrow batch, without a shuffle."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(list(keys), use_threads=False)
            aggregated = groups.aggregate(list(aggregations.items()))
            yield from aggregated.rename_columns(batch.column_names).to_batches()

    projected_df = stream.select(*keys, *aggregations)
    return projected_df.mapInArrow(
        aggregate_batches, projected_df.schema.simpleString()
    )


def clock(micros_expr: str) -> str:
    """Return SQL that shifts epoch microseconds of any year to a timestamp safe to watermark."""
    return f"timestamp_micros({micros_expr} + {CLOCK_OFFSET_MICROS})"


def duration_micros(spark: SparkSession, duration: str) -> int:
    """Convert a duration such as "30 minutes" to microseconds."""
    micros = spark.sql(f"SELECT {interval_to_micros(f'INTERVAL {duration}')}").first()[
        0
    ]
    if micros < 0:
        raise ValueError(f"A duration cannot be negative, like {duration}")
    return micros
