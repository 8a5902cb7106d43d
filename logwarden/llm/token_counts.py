"""Exact token counts, with long documents distributed across tasks as overlapping chunks.

A chunk starts at an arbitrary byte, so its first tokens may be wrong, but tokenizers resynchronize
quickly. Each chunk is encoded with offsets, including its overlap with the next, and the two
encodings are spliced at a shared token boundary that is proven stable (see ``kernels.seams``). If
an overlap has no such boundary, e.g. inside a very long word, only that splice is retried with a
wider overlap. Task memory is therefore bounded by a few chunks, or by a small multiple of the
longest span that the tokenizer cannot split.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, least, substring, transform

from logwarden.functions.sql import with_columns, alias_expressions
from logwarden.llm.expressions import let, null_to_empty
from logwarden.llm.kernels import seams
from logwarden.llm.tables import join_lookup, materialize_and_clean_up, materialize

_DOCUMENT_KEYS = ("row_key", "doc_id", "n_bytes")


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk and overlap sizes in bytes, and the overlap multiplier per retry. None affects counts."""

    size: int = 16_384
    overlap: int = 256
    widening: int = 8

    def __post_init__(self):
        if self.size < 4 or self.overlap < 4 or self.widening < 2:
            raise ValueError(
                "Chunks and overlaps must hold any character, and overlaps must widen"
            )


def count_tokens(
    docs: DataFrame, tokenizer_file: str, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row of ``docs``.

    The tokenizer is a ``tokenizers`` definition (.json) or a ``sentencepiece`` model (.model), read
    on the driver. Counts match encoding the whole text at once, without BOS/EOS tokens, truncation
    or padding.

    Null or empty text has zero bytes and tokens. Rows with a null or duplicate ``doc_id`` are
    counted separately. Other columns are ignored. Empty input returns an empty result.
    """
    path = Path(tokenizer_file)
    if path.suffix not in seams.ENCODERS:
        raise ValueError(
            f"A tokenizer file ends in {' or '.join(seams.ENCODERS)}, unlike {path}"
        )
    spark = docs.sparkSession
    make_encoder = seams.ENCODERS[path.suffix]
    tokenizer_broadcast = spark.sparkContext.broadcast(path.read_bytes())

    def tokenize(df: DataFrame, count_fn: Callable) -> DataFrame:
        schema = with_columns(df.drop("bytes"), n_tokens="bigint(NULL)").schema
        return df.mapInArrow(
            lambda batches: count_fn(batches, make_encoder(tokenizer_broadcast.value)),
            schema,
        )

    texts = docs.select("doc_id", null_to_empty("text").cast("binary").alias("bytes"))
    texts = with_columns(texts, n_bytes="bigint(length(bytes))")
    is_long = col("n_bytes") > chunking.size
    long_counts = materialize_and_clean_up(
        spark, lambda: _count_in_chunks(texts.filter(is_long), tokenize, chunking)
    )
    return tokenize(texts.filter(~is_long), seams.count_texts).unionByName(long_counts)


def _count_in_chunks(
    texts: DataFrame, tokenize: Callable, chunking: ChunkingConfig
) -> DataFrame:
    texts = materialize(with_columns(texts, row_key="monotonically_increasing_id()"))
    span_expr = f"struct(s AS start, least(s + {chunking.size}, n_bytes) AS end)"
    starts_expr = f"sequence(0L, n_bytes - 1, {chunking.size}L)"
    pending = with_columns(texts, spans=f"transform({starts_expr}, s -> {span_expr})")

    attempts, overlap = [], chunking.overlap
    while True:
        attempts.append(
            materialize(tokenize(_cut(pending, overlap), seams.count_chunks))
        )
        failed_chunks = attempts[-1].filter("n_tokens IS NULL")
        if failed_chunks.isEmpty():
            break
        overlap *= chunking.widening
        pending = join_lookup(
            texts,
            materialize(_plan_retry_spans(failed_chunks, overlap)),
            ["row_key"],
            "inner",
        )

    chunk_counts = reduce(DataFrame.unionByName, attempts)
    return (
        chunk_counts.groupBy(*_DOCUMENT_KEYS)
        .agg(*alias_expressions(n_tokens="sum(n_tokens)"))
        .drop("row_key")
    )


def _cut(texts: DataFrame, overlap: int) -> DataFrame:
    """Explode each text's ``spans`` into one row per chunk, with its bytes including the overlap."""

    def split_into_chunks(text_bytes):
        def extract_chunk(span):
            length = least(span["end"] + overlap, col("n_bytes")) - span["start"]
            return span.withField(
                "bytes", substring(text_bytes, span["start"] + 1, length)
            )

        return transform("spans", extract_chunk)

    chunks = texts.select(*_DOCUMENT_KEYS, inline(let(col("bytes"), split_into_chunks)))
    return chunks.repartition("row_key", "start")


def _plan_retry_spans(failed_chunks: DataFrame, overlap: int) -> DataFrame:
    """Return the ``spans`` to re-encode for each text.

    Once the overlap exceeds the chunk size, adjacent failed chunks are merged into spans of roughly
    the overlap's length. Otherwise each of them would re-read the same bytes.
    """
    cumulative_length = "sum(end - start) OVER (PARTITION BY row_key ORDER BY start)"
    keyed_chunks = with_columns(
        failed_chunks, run=f"end - {cumulative_length}", stretch=f"start DIV {overlap}"
    )
    merged = keyed_chunks.groupBy("row_key", "run", "stretch").agg(
        *alias_expressions(start="min(start)", end="max(end)")
    )
    return merged.groupBy("row_key").agg(
        *alias_expressions(spans="collect_list(struct(start, end))")
    )
