"""Build the suffix subtrees below deep nodes to find where repeated passages branch.

Suffixes can be as long as a document, so they are never materialized. Instead, the subtrees are
refined iteratively, as in Apostolico et al., "Parallel Construction of a Suffix Tree with
Applications" (1988). Each leaf starts as a direct child of its deep node. In each iteration,
sibling edges that share their next ``step`` words move under a new node, and ``step`` halves down
to one word. This needs one join with the texts per bit of the maximum text length, even for a text
that repeats a single word. A node's edges are only aggregated and joined, so no task holds them
all in memory.

Each edge row contains its parent ``node`` and that node's ``depth``, its earliest descendant leaf
(``doc_id``, ``start``), the total ``occurrences`` of its leaves, and their common preceding word,
``before``, which is null if the preceding words differ or a leaf starts a text. Words are compared
by 64-bit hash, and only between sibling edges.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, arrow_udf, collect_list, inline, struct

from logwarden.functions.sql import with_columns, alias_expressions
from logwarden.llm.kernels import suffix_trees
from logwarden.llm.tables import (
    skew_aware_inner_join,
    skew_aware_left_join,
    materialize,
    materialize_aggregate,
)
from logwarden.sources.store import scratch_path, scratch_scope

_EDGE_COLUMNS = ("node", "depth", "doc_id", "start", "occurrences", "before")
_SUBTREE_AGGREGATES = {
    "n": "count(*)",
    "earliest": "min(struct(doc_id, start))",
    "occurrences": "sum(occurrences)",
    "before": "if(count(before) = count(*) AND min(before) = max(before), min(before), NULL)",
}


def find_left_diverse_nodes(
    leaves_df: DataFrame, texts_df: DataFrame, depth: int
) -> DataFrame:
    """Find internal nodes at ``depth`` or deeper whose leaves have no common preceding word.

    ``leaves_df`` has the ``node``, ``doc_id`` and ``start`` of each leaf below a node at ``depth``.
    ``texts_df`` is materialized and has ``doc_id``, ``text``, ``n_words`` and a ``copies`` count.
    Returns each node's earliest ``doc_id`` and ``start``, its ``length`` and its ``occurrences``.
    """
    edges_df = _find_left_diverse_roots(leaves_df, texts_df, depth)
    max_words = texts_df.selectExpr("max(n_words)").first()[0] or depth
    for bit in reversed(range((max_words - depth).bit_length())):
        path = scratch_path(edges_df.sparkSession)
        with scratch_scope(edges_df.sparkSession):
            edges_df = materialize(
                _refine_edges(edges_df, texts_df, 1 << bit).hint("rebalance"), path
            )

    branching_nodes_df = (
        edges_df.groupBy("node", "depth")
        .agg(*alias_expressions(**_SUBTREE_AGGREGATES))
        .filter("n > 1")
    )
    # Duplicate texts branch only at their end. That node already exists if another text contains
    # the duplicated text.
    prefix_nodes_df = edges_df.filter("start = 0").select(
        "doc_id", *alias_expressions(n_words="depth")
    )
    duplicates_df = texts_df.filter("copies > 1").join(
        prefix_nodes_df, ["doc_id", "n_words"], "left_anti"
    )
    return branching_nodes_df.selectExpr(
        "earliest.*", "depth AS length", "occurrences"
    ).union(duplicates_df.selectExpr("doc_id", "0", "int(n_words)", "copies"))


def _find_left_diverse_roots(
    leaves_df: DataFrame, texts_df: DataFrame, depth: int
) -> DataFrame:
    """Return the initial edges of the left-diverse deep nodes.

    Most deep nodes fall inside a longer repeat and are pruned along with their subtrees.
    """
    distinct_leaves_df = with_columns(leaves_df.distinct(), depth=str(depth))
    edges_df = materialize(
        _with_label(distinct_leaves_df, texts_df, "start - 1", 1).withColumnRenamed(
            "label", "before"
        )
    )
    nodes_df = edges_df.groupBy("node").agg(
        *alias_expressions(n="count(*)", before=_SUBTREE_AGGREGATES["before"])
    )
    left_diverse_df = materialize_aggregate(
        nodes_df.filter("before IS NULL").drop("before")
    )
    root_edges_df = skew_aware_inner_join(
        edges_df, left_diverse_df, "node"
    ).withColumnRenamed("copies", "occurrences")
    return materialize_aggregate(root_edges_df.select(*_EDGE_COLUMNS))


def _refine_edges(edges_df: DataFrame, texts_df: DataFrame, step: int) -> DataFrame:
    """Group sibling edges that share their next ``step`` words under a new node.

    Siblings share fewer than ``2 * step`` words on input and fewer than ``step`` on output.
    """
    child_id = "unhex(md5(concat(node, binary(string(label)))))"
    labelled_df = materialize(
        with_columns(
            _with_label(edges_df, texts_df, "start + depth", step), child=child_id
        )
    )
    edges_by_child = labelled_df.filter("child IS NOT NULL").groupBy(
        "node", "depth", "child"
    )
    merged_df = materialize_aggregate(
        edges_by_child.agg(*alias_expressions(**_SUBTREE_AGGREGATES)).filter("n > 1")
    )

    children_df = merged_df.select(
        "child", "n", *alias_expressions(is_diverse="before IS NULL")
    )
    # Prune subtrees whose leaves all have the same preceding word: they have no left-diverse nodes.
    reparented_df = with_columns(
        skew_aware_left_join(labelled_df, children_df, "child").filter(
            "is_diverse IS NOT FALSE"
        ),
        node="if(is_diverse, child, node)",
        depth=f"if(is_diverse, depth + {step}, depth)",
    )
    return reparented_df.select(*_EDGE_COLUMNS).union(
        merged_df.select("*", "earliest.*").select(*_EDGE_COLUMNS)
    )


def _with_label(
    edges_df: DataFrame, texts_df: DataFrame, offset_expr: str, window_size: int
) -> DataFrame:
    """Add the text's ``copies`` and a ``label`` hashing ``window_size`` words at ``offset_expr``.

    The label is null if the window is out of bounds.
    """

    @arrow_udf("array<long>")
    def hash_windows(text: pa.Array, offsets: pa.Array) -> pa.Array:
        return suffix_trees.window_labels(text, offsets, window_size)

    edge_cols = [name for name in edges_df.columns if name != "doc_id"]
    edge = struct(*edge_cols, *alias_expressions(place=offset_expr))
    doc_edges_df = edges_df.groupBy("doc_id").agg(collect_list(edge).alias("edges"))
    labelled_df = texts_df.join(doc_edges_df, "doc_id").withColumn(
        "label", hash_windows("text", "edges.place")
    )
    exploded_df = labelled_df.select(
        "doc_id", "copies", inline(arrays_zip("edges", "label"))
    )
    return exploded_df.select(
        "doc_id", "copies", "label", *(f"edges.{name}" for name in edge_cols)
    )
