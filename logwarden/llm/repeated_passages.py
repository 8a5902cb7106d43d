"""Remove passages that occur earlier in the corpus, using prefix-partitioned suffix trees.

The word-level suffix tree of the corpus is never built in full. As in Mansour et al., "ERA" (2011),
prefixes are extended until the suffixes under each one fit in memory, and each task builds the
subtrees for a subset of prefixes. An internal node at depth ``min_words`` is a passage that occurs
more than once, and every maximal repeat lies at or below such a node. The later occurrences of
maximal repeats cover exactly the same words as the later leaves of those nodes, so removal stops at
that depth. ``find_maximal_repeats`` completes the trees and lists each repeat at its full length.

To avoid shuffling twenty copies of the corpus, two kinds of suffix are excluded from the trees:
those of exact duplicate documents, and those that a unique anchor already proves to be leaves.
Neither can be the first occurrence of a repeat. The trees compare actual words, so the result is
exact.

Words are split on ASCII whitespace and compared without normalization; null text has no words.
"Earlier" means a smaller ``doc_id``, or an earlier start in the same document. Rows with the same
id and text are one document. Rows with a null id, or an id shared by different texts, cannot be
ordered: they are left unchanged and are not matched against other rows. Other columns pass through,
whatever their names. Empty input produces empty output.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    get,
    inline,
    posexplode,
    size,
    sort_array,
    struct,
    substring_index,
    when,
    xxhash64,
    zip_with,
)

from logwarden.functions.sql import with_columns, alias_expressions
from logwarden.llm.deep_subtrees import find_left_diverse_nodes
from logwarden.llm.expressions import count_spaced_words, let, normalize_whitespace
from logwarden.llm.kernels import suffix_trees
from logwarden.llm.tables import (
    join_lookup,
    materialize_and_clean_up,
    find_exact_duplicates,
    materialize,
    materialize_narrow,
    materialize_aggregate,
    unique_column_name,
)
from logwarden.session import split_count
from logwarden.sources.store import Store, scratch_scope

_ANCHOR_SCHEMA = (
    "doc_id long, content binary, n_words long, bytes long, "
    "anchors array<struct<anchor: long, start: int, count: int, recurs: boolean>>"
)
_EXCERPT_SCHEMA = "doc_id long, start int, excerpt binary, likeness long"
_SUFFIX_SCHEMA = "path binary, leaves array<struct<doc_id: long, start: int>>"
_LATER_LEAF_SCHEMA = "doc_id long, starts array<int>"
_DEEP_LEAF_SCHEMA = "node binary, doc_id long, start int"
_LEAF_BYTES = 32
# Use enough subtrees to balance the tasks, even when memory would allow fewer.
_LEAST_SUBTREES = 400
_SMALL_SUBTREE_BYTES = 256 << 10
# Maximum size of the suffixes shuffled in one wave, as a multiple of the corpus size in bytes.
_WAVE_TO_CORPUS_RATIO = 2


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for repeated passage detection.

    Each task holds about ``group_bytes`` of suffixes at a time, which does not affect the result.
    """

    min_words: int = 20
    group_bytes: int = 8 << 20


def find_repeated_spans(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return each ``doc_id`` with repeats and its ``spans`` as (``start``, ``length``) in words.

    Word offsets are zero-based. Each span extends as long as every window of ``min_words`` in it
    also occurs earlier. A span is a chain of overlapping maximal repeats, so it need not recur as
    a whole, and two spans may overlap by less than a window.
    """
    suffixes, duplicates, corpus_bytes = _materialize_suffixes_and_copies(
        _select_texts(docs), config
    )
    later_leaves = _map_subtrees(
        suffixes,
        suffix_trees.repeats_in_subtrees,
        _LATER_LEAF_SCHEMA,
        corpus_bytes,
        config,
    )
    spans = _merge_into_spans(later_leaves, config.min_words)
    return spans.union(
        duplicates.selectExpr("doc_id", "array(struct(0, int(n_words)))")
    )


def find_maximal_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return every maximal repeat of at least ``min_words`` words.

    A repeat is maximal if extending it by a word on either side reduces its occurrence count. Each
    row has the ``doc_id`` and ``start`` of the earliest occurrence, the ``length`` in words and the
    number of ``occurrences``. Occurrences may overlap and include those in duplicate documents.
    Repeats never cross a document boundary.
    """
    return materialize_and_clean_up(
        docs.sparkSession, lambda: _find_maximal_repeats(_select_texts(docs), config)
    )


def with_deduplicated_text(
    docs: DataFrame, output_col: str, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Add ``output_col``, the text with the spans from ``find_repeated_spans`` removed.

    Texts without repeated spans are copied unchanged.
    """
    spans_col = unique_column_name(docs, "spans")
    repeated_spans = materialize_and_clean_up(
        docs.sparkSession, lambda: find_repeated_spans(docs, config)
    )
    affected_text = when(col(spans_col).isNotNull(), col("text"))
    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for a downstream filter.
    remove_spans_udf = arrow_udf(
        suffix_trees.without_spans, "string"
    ).asNondeterministic()
    deduplicated_text = remove_spans_udf(
        affected_text, f"{spans_col}.start", f"{spans_col}.length"
    )
    joined = join_lookup(
        docs, repeated_spans.toDF("doc_id", spans_col), ["doc_id"], "left"
    )
    return joined.withColumn(output_col, coalesce(deduplicated_text, "text")).drop(
        spans_col
    )


def remove_repeated_passages(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove repeats from ``text`` and update ``n_chars`` if present, keeping the same columns.

    Documents that consist entirely of repeats are dropped.
    """
    output_col = unique_column_name(docs, "kept_text")
    deduplicated = with_deduplicated_text(docs, output_col, config)
    is_changed = ~col(output_col).eqNullSafe(col("text"))
    updates = {"text": col(output_col)}
    if "n_chars" in docs.columns:
        length = F.length(output_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(is_changed, length).otherwise(col("n_chars"))
    return (
        deduplicated.filter(~is_changed | (col(output_col) != ""))
        .withColumns(updates)
        .drop(output_col)
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")


def _materialize_suffixes_and_copies(
    texts: DataFrame, config: RepeatSearchConfig
) -> tuple[DataFrame, DataFrame, int]:
    """Materialize the candidate suffixes and the exact duplicates excluded from the trees.

    Returns both DataFrames and the corpus size in bytes.
    """
    store = Store(texts.sparkSession)
    with scratch_scope(texts.sparkSession):
        anchored = materialize(
            _map_batches(texts, suffix_trees.mark_anchors, _ANCHOR_SCHEMA, config)
        )
        corpus_bytes = anchored.selectExpr("sum(bytes)").first()[0] or 1
        duplicates, excluded_ids = _find_exact_copies(anchored)
        duplicates = store.write(
            "copies", duplicates.filter(col("n_words") >= config.min_words)
        )
        unique_docs = join_lookup(anchored, excluded_ids, ["doc_id"], "left_anti")
        suffixes = materialize(
            _find_candidate_suffixes(texts, unique_docs, config), store.path("suffixes")
        )
    return suffixes, duplicates, corpus_bytes


def _find_maximal_repeats(texts: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    suffixes, duplicates, corpus_bytes = _materialize_suffixes_and_copies(texts, config)
    leaves = _map_subtrees(
        suffixes,
        suffix_trees.leaves_of_deep_nodes,
        _DEEP_LEAF_SCHEMA,
        corpus_bytes,
        config,
    )
    doc_refs = leaves.selectExpr("doc_id", "0 AS later").union(
        duplicates.selectExpr("first_id", "1")
    )
    copy_counts = materialize_aggregate(
        doc_refs.groupBy("doc_id").agg(*alias_expressions(copies="1 + sum(later)"))
    )
    candidate_texts = join_lookup(texts, copy_counts, ["doc_id"], "inner").distinct()
    with_word_counts = candidate_texts.withColumn(
        "n_words", let(normalize_whitespace("text"), count_spaced_words)
    )
    return materialize_aggregate(
        find_left_diverse_nodes(leaves, materialize(with_word_counts), config.min_words)
    )


def _map_batches(
    df: DataFrame, step: Callable, schema: str, config: RepeatSearchConfig
) -> DataFrame:
    return df.mapInArrow(partial(step, depth=config.min_words), schema)


def _find_exact_copies(anchored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return exact duplicates of earlier documents, and all ids to exclude from the trees."""
    doc_summaries = materialize_narrow(
        anchored.groupBy("doc_id").agg(
            when(F.min("content") == F.max("content"), F.min("content")).alias(
                "content"
            ),
            F.min("n_words").alias("n_words"),
        )
    )
    duplicates = find_exact_duplicates(doc_summaries)
    ambiguous = doc_summaries.filter("content IS NULL")
    return duplicates, duplicates.select("doc_id").union(ambiguous.select("doc_id"))


def _find_candidate_suffixes(
    texts: DataFrame, anchored: DataFrame, config: RepeatSearchConfig
) -> DataFrame:
    """Return ``path``, ``leaves``, ``prefix`` and ``load`` for suffixes with a non-unique anchor.

    Adjacent paths overlap in all but one word, so they compress well when stored.
    """
    anchors = anchored.select("doc_id", inline("anchors"))
    anchor_counts = anchors.groupBy("anchor").agg(expr("sum(1 + int(recurs)) AS n"))
    shared_anchors = materialize_aggregate(
        anchor_counts.filter("n > 1").select("anchor")
    )
    # The shared anchors grow with the corpus, so use a sort-merge join, which can spill to disk.
    runs = anchors.join(shared_anchors.hint("merge"), "anchor", "left_semi").groupBy(
        "doc_id"
    )
    boundaries = runs.agg(
        *alias_expressions(
            starts="collect_list(start)", ends="collect_list(start + count)"
        )
    )
    # Merge adjacent runs by dropping the boundaries they share.
    merged_runs = materialize_narrow(
        with_columns(
            boundaries,
            starts="array_except(starts, ends)",
            ends="array_except(ends, starts)",
        )
    )
    candidate_texts = join_lookup(texts, merged_runs, ["doc_id"], "inner")
    excerpts = _map_batches(
        candidate_texts, suffix_trees.cut_excerpts, _EXCERPT_SCHEMA, config
    )
    # Co-locate duplicate passages in one batch so that their suffixes can share a row.
    excerpts = excerpts.hint("rebalance", "likeness").sortWithinPartitions("likeness")
    return _map_batches(
        excerpts, suffix_trees.list_suffixes, _SUFFIX_SCHEMA, config
    ).withColumns(
        {
            "prefix": _prefix_hash(1),
            "load": F.length("path") + _LEAF_BYTES * size("leaves"),
        }
    )


def _map_subtrees(
    suffixes: DataFrame,
    step: Callable,
    schema: str,
    corpus_bytes: int,
    config: RepeatSearchConfig,
) -> DataFrame:
    """Build all subtrees in waves to bound the shuffle size, however repetitive the corpus is."""
    depth = config.min_words

    def build_subtrees(group: pa.Table) -> pa.Table:
        return step(group, depth)

    first_word_loads = materialize_narrow(
        suffixes.groupBy("prefix").agg(F.sum("load").alias("load"))
    )
    total_load = first_word_loads.selectExpr("sum(load)").first()[0] or 1
    num_waves = math.ceil(total_load / (_WAVE_TO_CORPUS_RATIO * corpus_bytes))
    num_groups = max(
        math.ceil(total_load / config.group_bytes), split_count(suffixes.sparkSession)
    )
    max_load = min(
        config.group_bytes // 2,
        max(total_load // _LEAST_SUBTREES, _SMALL_SUBTREE_BYTES),
    )
    grouped = _lengthen_prefixes(
        suffixes, first_word_loads, depth, max_load
    ).selectExpr(f"pmod(prefix, {num_groups}) AS group", "path", "leaves")
    waves = (
        grouped.filter(f"group % {num_waves} = {wave_index}")
        for wave_index in range(num_waves)
    )
    results = (
        materialize(wave.groupBy("group").applyInArrow(build_subtrees, schema))
        for wave in waves
    )
    return reduce(DataFrame.union, results)


def _lengthen_prefixes(
    suffixes: DataFrame, first_word_loads: DataFrame, depth: int, max_load: int
) -> DataFrame:
    """Extend each ``prefix`` until the total load of its suffixes is at most ``max_load``.

    A prefix that is still oversized at full depth is a single node, so its leaves can be spread
    across all groups as long as the earliest leaf is replicated to each part.
    """
    prefix_lengths = suffix_trees.level_depths(depth)
    is_oversized = col("load") > max_load
    oversized_prefixes = materialize_narrow(
        join_lookup(
            suffixes, first_word_loads.filter(is_oversized), ["prefix"], "left_semi"
        )
        .select(
            "load",
            posexplode(array(*map(_prefix_hash, prefix_lengths))).alias(
                "level", "prefix"
            ),
        )
        .groupBy("level", "prefix")
        .agg(F.sum("load").alias("load"))
        .filter(is_oversized)
    )
    num_levels = oversized_prefixes.selectExpr("coalesce(max(level) + 1, 0)").first()[0]
    for level in range(num_levels):
        oversized_flags = oversized_prefixes.filter(f"level = {level}").selectExpr(
            "prefix", "true AS is_crowded"
        )
        suffixes = join_lookup(
            suffixes.select("path", "leaves", "prefix"),
            oversized_flags,
            ["prefix"],
            "left",
        )
        next_prefix = _prefix_hash(
            prefix_lengths[min(level + 1, len(prefix_lengths) - 1)]
        )
        suffixes = suffixes.withColumn(
            "prefix", coalesce(when(col("is_crowded"), next_prefix), "prefix")
        )
    if num_levels < len(prefix_lengths):
        return suffixes

    oversized_nodes = suffixes.filter("is_crowded").groupBy("path")
    earliest_leaves = materialize_narrow(
        oversized_nodes.agg(F.min(array_min("leaves")).alias("earliest"))
    )
    return join_lookup(suffixes, earliest_leaves, ["path"], "left").selectExpr(
        "path",
        "if(is_crowded, array_append(leaves, earliest), leaves) AS leaves",
        "if(is_crowded, xxhash64(leaves[0]), prefix) AS prefix",
    )


def _prefix_hash(words: int) -> Column:
    return xxhash64(substring_index(col("path").cast("string"), " ", words))


def _merge_into_spans(leaves: DataFrame, depth: int) -> DataFrame:
    """Merge each document's consecutive leaves into spans."""

    def build_spans(starts: Column) -> Column:
        def find_boundaries(step: int) -> Column:
            return F.filter(
                starts, lambda start, i: ~get(starts, i + step).eqNullSafe(start + step)
            )

        def make_span(first: Column, last: Column) -> Column:
            return struct(first.alias("start"), (last - first + depth).alias("length"))

        return zip_with(find_boundaries(-1), find_boundaries(1), make_span)

    starts = sort_array(array_distinct(flatten(collect_list("starts")))).alias("starts")
    starts_by_doc = leaves.repartition("doc_id").groupBy("doc_id").agg(starts)
    return starts_by_doc.select(
        "doc_id", let(col("starts"), build_spans).alias("spans")
    )
