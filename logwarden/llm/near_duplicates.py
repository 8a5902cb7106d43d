"""Near-duplicate document clustering with ProbMinHash, LSH banding and exact verification.

1. Sketch each text once. Texts with identical shingles are linked, and only the first is processed
   further.
2. Documents that match on a whole band share a bucket. Buckets with the same smallest document id,
   the pivot, form one candidate group, so a text is shuffled once however many bands match.
3. Each task verifies one cell, a bounded subset of a group, and emits a spanning forest of the
   pairs that meet the threshold. Large groups are split into blocks that each include the pivot.
4. A split group that still contains multiple clusters, such as pages built from one template, is
   unresolved. Its members are regrouped by their rarest shingles, one of which any two similar
   texts must share, and verified again. This replicates each text a few times.
5. Only if such a group is itself split and still unresolved are the members outside its largest
   cluster compared with all others, one block pair at a time. No edge is skipped at any step.
6. The clusters are the connected components of all edges.

Null and blank texts are duplicates of each other. Rows with the same id are one document. Rows with
a null id belong to no cluster and are never dropped. Other columns, whatever their names, are
neither read nor modified. Empty input produces no clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    row_number,
    struct,
)

from logwarden.functions.sql import with_columns, alias_expressions
from logwarden.llm.kernels.probminhash import (
    DOUBLE_PRECISION_SLACK,
    shingle_batches,
    sketch_documents,
    find_spanning_edges,
)
from logwarden.llm.tables import (
    skew_aware_inner_join,
    join_lookup,
    materialize_and_clean_up,
    find_exact_duplicates,
    materialize,
    materialize_narrow,
    materialize_aggregate,
    unique_column_name,
)
from logwarden.operators.links import connected_components

_SKETCH_SCHEMA = "doc_id long, content binary, bytes long, buckets array<long>"
_SHINGLE_SCHEMA = (
    "doc_id long, node long, shingles array<struct<shingle: long, share: double>>"
)
_HAS_MULTIPLE_CLUSTERS = "min(node) < max(node)"


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Settings for near-duplicate detection.

    Texts are linked if the probability Jaccard similarity of their shingles is at least
    ``threshold``. When no shingle repeats within a text, this is the ordinary Jaccard similarity.
    A pair with similarity s shares no bucket with probability ``(1 - s ** rows) ** bands``, by
    default three in a million at the threshold. The block sizes bound task memory and do not
    affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 42
    rows: int = 6
    block_bytes: int = 2 << 20
    block_documents: int = 512


def cluster_near_duplicates(
    docs: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id``, the smallest id in its cluster.

    ``kept`` is true for the document with that id.
    """
    doc_ids = _select_texts(docs).select("doc_id").distinct()
    clustered = doc_ids.join(_get_duplicate_ids(docs, settings), "doc_id", "left")
    return clustered.selectExpr(
        "doc_id", "coalesce(class_id, doc_id) AS class_id", "class_id IS NULL AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep the first row of each cluster, ordered by id and then text, with all its columns."""
    deduplicated = join_lookup(
        docs,
        _get_duplicate_ids(docs, settings).select("doc_id"),
        ["doc_id"],
        "left_anti",
    )
    repeated_ids = materialize_narrow(
        _select_texts(docs).groupBy("doc_id").count().filter("count > 1")
    )
    if not repeated_ids.isEmpty():
        row_number_col = unique_column_name(docs, "place")
        ranked = join_lookup(
            deduplicated, repeated_ids, ["doc_id"], "left_semi"
        ).withColumn(
            row_number_col,
            row_number().over(Window.partitionBy("doc_id").orderBy("text")),
        )
        unique_rows = join_lookup(deduplicated, repeated_ids, ["doc_id"], "left_anti")
        deduplicated = unique_rows.union(
            ranked.filter(f"{row_number_col} = 1").drop(row_number_col)
        )
    return deduplicated


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")


def _get_duplicate_ids(docs: DataFrame, settings: NearDuplicateConfig) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for every document except the first in each cluster."""
    return materialize_and_clean_up(
        docs.sparkSession, lambda: _find_duplicates(_select_texts(docs), settings)
    )


def _find_duplicates(texts: DataFrame, settings: NearDuplicateConfig) -> DataFrame:
    exact_duplicates, members = _find_copies_and_candidates(texts, settings)
    candidate_ids = materialize_narrow(members.select("doc_id").distinct())
    candidates = materialize(
        join_lookup(texts, candidate_ids, ["doc_id"], "left_semi").distinct()
    )

    singletons = members.withColumn("node", col("doc_id"))
    edges, unresolved = _link_within_blocks(singletons, candidates, settings)
    if not unresolved.isEmpty():
        regrouped = _regroup_by_prefix_filter(unresolved, candidates, settings)
        edges, unresolved = _link_within_blocks(regrouped, candidates, settings, edges)
    if not unresolved.isEmpty():
        edges = edges.union(
            _verify(_cells_across_blocks(unresolved), candidates, settings)
        )
    clusters = connected_components(edges.union(exact_duplicates)).toDF(
        "doc_id", "class_id"
    )
    return clusters.filter("doc_id != class_id")


def _find_copies_and_candidates(
    texts: DataFrame, settings: NearDuplicateConfig
) -> tuple[DataFrame, DataFrame]:
    """Return edges from exact duplicates to their first occurrence, and candidate group members.

    Member rows are (``pivot``, ``doc_id``, ``load``), where ``load`` is the fraction of a block
    that the document occupies.
    """
    shingle_words = settings.shingle_words
    bands = settings.bands
    rows_per_band = settings.rows

    def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sketch_documents(batches, shingle_words, bands, rows_per_band)

    sketches = materialize(texts.mapInArrow(sketch_texts, _SKETCH_SCHEMA))
    exact_duplicates = find_exact_duplicates(sketches.select("doc_id", "content"))

    load = greatest(
        col("bytes") / settings.block_bytes, lit(1 / settings.block_documents)
    )
    unique_sketches = join_lookup(
        sketches, exact_duplicates.drop("first_id"), ["doc_id", "content"], "left_anti"
    )
    bucket_entries = unique_sketches.select(
        "doc_id",
        least(load, lit(1)).cast("decimal(9, 8)").alias("load"),
        explode("buckets").alias("bucket"),
    )
    buckets = bucket_entries.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("n")
    )
    shared_buckets = materialize_aggregate(buckets.filter("n > 1"))
    members = skew_aware_inner_join(bucket_entries, shared_buckets, "bucket").select(
        "pivot", "doc_id", "load"
    )
    return exact_duplicates.drop("content"), materialize_narrow(members.distinct())


def _assign_cells_with_pivot(members: DataFrame, split_groups: DataFrame) -> DataFrame:
    """Assign members to one cell per block.

    The pivot is replicated to every block, which connects most of a large group.
    """
    with_block_counts = join_lookup(members, split_groups, ["pivot"], "left").fillna(
        {"blocks": 1}
    )
    blocks_expr = "if(doc_id = pivot, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
    assigned = with_block_counts.withColumn("block", explode(expr(blocks_expr)))
    return assigned.selectExpr("struct(pivot, block) AS cell", "doc_id", "node")


def _link_within_blocks(
    members: DataFrame,
    texts: DataFrame,
    settings: NearDuplicateConfig,
    known_edges: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Verify each block and return the accumulated edges and the members of unresolved groups.

    A member's ``node`` is its current cluster id.
    """
    block_counts = members.groupBy("pivot").agg(
        _num_blocks(F.sum("load")).alias("blocks")
    )
    split_groups = materialize_narrow(block_counts.filter("blocks > 1"))
    edges = _verify(_assign_cells_with_pivot(members, split_groups), texts, settings)
    edges = edges if known_edges is None else edges.union(known_edges)
    if split_groups.isEmpty():
        return edges, members.limit(0)

    clusters = materialize_narrow(connected_components(edges)).toDF("doc_id", "node")
    clustered = (
        members.drop("node")
        .join(split_groups, "pivot", "left_semi")
        .join(clusters, "doc_id", "left")
    )
    clustered = materialize_narrow(
        clustered.withColumn("node", coalesce("node", "doc_id"))
    )
    pivots = (
        clustered.groupBy("pivot")
        .agg(*alias_expressions(is_mixed=_HAS_MULTIPLE_CLUSTERS))
        .filter("is_mixed")
    )
    return clusters.toDF("a", "b"), join_lookup(
        clustered, materialize_narrow(pivots), ["pivot"], "left_semi"
    )


def _regroup_by_prefix_filter(
    unresolved: DataFrame, texts: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Regroup unresolved members with an exact weighted prefix filter and materialize the result.

    Take the rarest shingle that two texts share, and let a and b be the fractions of their weight
    in that shingle and more frequent ones. Their similarity is at most ab / (a + b - ab). To meet
    a threshold t, both must therefore be at least t, and one at least 2t / (1 + t).
    """
    shingle_words = settings.shingle_words
    threshold = settings.threshold - DOUBLE_PRECISION_SLACK

    def shingle_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return shingle_batches(batches, shingle_words)

    members = materialize_narrow(unresolved.select("doc_id", "load", "node").distinct())
    member_texts = join_lookup(
        texts, members.drop("load").distinct(), ["doc_id"], "inner"
    )
    shingled = member_texts.mapInArrow(shingle_texts, _SHINGLE_SCHEMA)
    doc_shingles = shingled.select("doc_id", "node", inline("shingles"))
    counts = doc_shingles.groupBy("shingle").agg(
        *alias_expressions(n="count(*)", is_mixed=_HAS_MULTIPLE_CLUSTERS)
    )
    shared_shingles = materialize_aggregate(counts.filter("is_mixed").drop("is_mixed"))

    remaining_weight = "sum(share) OVER (PARTITION BY doc_id ORDER BY n DESC, shingle)"
    weighted = with_columns(
        skew_aware_inner_join(doc_shingles, shared_shingles, "shingle"),
        rest=remaining_weight,
    )
    prefixes = materialize(weighted.filter(col("rest") >= threshold).drop("n", "share"))
    agg_exprs = alias_expressions(
        pivot="min(doc_id)",
        n="count(*)",
        most="max(rest)",
        is_mixed=_HAS_MULTIPLE_CLUSTERS,
    )
    buckets = prefixes.groupBy("shingle").agg(*agg_exprs).filter("is_mixed")
    eligible = buckets.filter(col("most") >= 2 * threshold / (1 + threshold)).drop(
        "most", "is_mixed"
    )
    assigned = skew_aware_inner_join(
        prefixes, materialize_aggregate(eligible), "shingle"
    ).select("pivot", "doc_id")
    return materialize_aggregate(assigned.distinct().join(members, "doc_id"))


def _cells_across_blocks(classed: DataFrame) -> DataFrame:
    """Build one cell per pair of blocks, unless both belong to the group's largest cluster.

    Blocks in the largest cluster are numbered from -1 down, and all other blocks from 0 up.
    """
    layouts = (
        classed.groupBy("pivot", "node")
        .agg(F.sum("load").alias("load"))
        .groupBy("pivot")
        .agg(
            F.max(struct("load", "node"))["node"].alias("largest"),
            _num_blocks(F.max("load")).alias("inside"),
            _num_blocks(F.sum("load") - F.max("load")).alias("outside"),
        )
    )
    block_expr = "if(node = largest, ~pmod(xxhash64(doc_id), inside), pmod(xxhash64(doc_id), outside))"
    paired_blocks_expr = (
        "array_remove(sequence(if(block < 0, 0, -inside), outside - 1), block)"
    )
    return (
        join_lookup(
            classed,
            materialize_narrow(layouts.filter("outside > 0")),
            ["pivot"],
            "inner",
        )
        .withColumn("block", expr(block_expr))
        .withColumn("partner", explode(expr(paired_blocks_expr)))
        .selectExpr(
            "struct(pivot, least(block, partner), greatest(block, partner)) AS cell",
            "doc_id",
            "node",
        )
    )


def _verify(
    cells: DataFrame, texts: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    shingle_words = settings.shingle_words
    threshold = settings.threshold

    def verify_cell(cell: pa.Table) -> pa.Table:
        return find_spanning_edges(cell, shingle_words, threshold)

    return (
        cells.join(texts, "doc_id")
        .groupBy("cell")
        .applyInArrow(verify_cell, "a long, b long")
    )


def _num_blocks(load: Column) -> Column:
    return ceil(load).cast("long")
