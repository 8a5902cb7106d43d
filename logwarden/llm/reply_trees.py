"""Flatten reply trees into linear conversations using only joins.

A message has a ``conv_id``, a ``message_id`` within that conversation, the ``parent_id`` it replies
to, a ``role``, a ``text`` and a ``score``. A message with a null or unknown parent is a root.
Messages with a null ``conv_id`` or ``message_id``, and those whose ancestors form a cycle, belong
to no path. Rows with the same id are deduplicated to the minimum parent, maximum score and minimum
(role, text) pair. Other columns are ignored. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    desc_nulls_last,
    expr,
    inline,
    struct,
    when,
)

from logwarden.llm.expressions import null_to_empty
from logwarden.llm.tables import (
    join_lookup,
    materialize_and_clean_up,
    materialize,
    materialize_narrow,
)
from logwarden.operators.skew import find_hot_keys

_NODE_KEYS = ["conv_id", "message_id"]
_BRANCH_KEYS = ["conv_id", "branch_id"]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert flat rows (``conv_id``, ``turn``, ``role``, ``text``) into chains of replies.

    All rows are kept: null turns sort last, and ties are broken by role and text. Only
    conversations with null, duplicate or missing turns are sorted. In the rest, the parent is
    derived directly from the integer ``turn``.
    """
    df = turns.select("conv_id", col("turn").cast("long"), "role", "text")
    is_consecutive = expr(
        "count(*) = count(DISTINCT turn) AND count(*) - 1 <=> try_subtract(max(turn), min(turn))"
    )
    conversations = df.groupBy("conv_id").agg(is_consecutive.alias("consecutive"))
    irregular_ids = materialize_narrow(
        conversations.filter("NOT consecutive").select("conv_id")
    )
    if not irregular_ids.isEmpty():
        sort_keys = (
            col("turn").asc_nulls_last(),
            col("role").asc_nulls_last(),
            null_to_empty("text"),
        )
        row_number = F.row_number().over(
            Window.partitionBy("conv_id").orderBy(*sort_keys)
        )
        renumbered = join_lookup(
            df, irregular_ids, ["conv_id"], "left_semi"
        ).withColumn("turn", row_number)
        df = join_lookup(df, irregular_ids, ["conv_id"], "left_anti").union(renumbered)
    messages = df.withColumnRenamed("turn", "message_id")
    return messages.selectExpr(
        "*", "try_subtract(message_id, 1) AS parent_id", "0D AS score"
    )


def select_top_branches(
    messages: DataFrame, per_conversation: int | None = 1
) -> DataFrame:
    """Return the turns of each conversation's top-ranked root-to-leaf paths.

    Pass ``per_conversation=None`` to keep all paths. Paths are ranked by the mean of their non-null
    message scores, then by length, then by smallest leaf id, which is also the ``branch_id``.
    Returns ``conv_id``, ``branch_id``, ``branch_rank``, ``branch_score``, ``turn`` (zero-based),
    ``role`` and ``text``. The search uses only ids and scores; texts are shuffled once, to join
    them to the selected paths.
    """
    messages = messages.dropna(subset=_NODE_KEYS)
    steps = materialize_and_clean_up(
        messages.sparkSession,
        lambda: _select_top_branch_steps(messages, per_conversation),
    )
    turns = _with_message_content(
        steps, messages.select(*_NODE_KEYS, struct("role", "text").alias("said"))
    )
    return turns.select(*_BRANCH_KEYS, "branch_rank", "branch_score", "turn", "said.*")


def enumerate_paths(nodes: DataFrame) -> DataFrame:
    """Return (``conv_id``, ``branch_id``, ``message_id``, ``height``) per message on each path.

    ``height`` is the distance from the leaf. Each join with a jump table doubles the known part of
    every path (binary lifting), so a thread of a million replies takes twenty rounds and no row
    holds a whole path. The longest jumps are applied first, so a short path stays a single row
    until the last few rounds.
    """
    parents = nodes.selectExpr("conv_id", "message_id AS ancestor")
    replies = nodes.selectExpr(*_NODE_KEYS, "parent_id AS ancestor")
    jump_tables, cyclic_nodes = _build_jump_tables(
        materialize(replies.join(parents, ["conv_id", "ancestor"], "left_semi"))
    )

    internal_nodes = nodes.selectExpr("conv_id", "parent_id AS message_id").distinct()
    leaves = nodes.join(
        internal_nodes.unionByName(cyclic_nodes), _NODE_KEYS, "left_anti"
    )
    steps = leaves.selectExpr(
        "conv_id", "message_id AS branch_id", "message_id", "0L AS height"
    )
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        current = struct("message_id", "height")
        ancestor = struct(
            col("ancestor").alias("message_id"),
            (col("height") + 2**level).alias("height"),
        )
        expanded = when(col("ancestor").isNull(), array(current)).otherwise(
            array(current, ancestor)
        )
        steps = steps.join(jump_table, _NODE_KEYS, "left").select(
            *_BRANCH_KEYS, inline(expanded)
        )
    return steps


def _select_top_branch_steps(
    messages: DataFrame, per_conversation: int | None
) -> DataFrame:
    nodes = materialize(
        messages.groupBy(_NODE_KEYS).agg(
            F.min("parent_id").alias("parent_id"), F.max("score").alias("score")
        )
    )
    steps = materialize(enumerate_paths(nodes))

    branches = (
        steps.join(nodes, _NODE_KEYS)
        .groupBy(_BRANCH_KEYS)
        .agg(avg("score").alias("branch_score"), F.max("height").alias("root_height"))
    )
    sort_keys = (desc_nulls_last("branch_score"), desc("root_height"), "branch_id")
    ranked = branches.withColumn(
        "branch_rank",
        F.row_number().over(Window.partitionBy("conv_id").orderBy(*sort_keys)),
    )
    if per_conversation is not None:
        ranked = ranked.filter(col("branch_rank") <= per_conversation)
    return steps.join(ranked, _BRANCH_KEYS).selectExpr(
        *_BRANCH_KEYS,
        "message_id",
        "branch_rank",
        "branch_score",
        "root_height - height AS turn"
    )


def _with_message_content(steps: DataFrame, contents: DataFrame) -> DataFrame:
    """Attach the message content (the ``said`` struct) to each step.

    Both inputs are partitioned by conversation, and downstream formatting reuses that shuffle. A
    conversation with a large fraction of all rows would cause skew, so if there is a hot key the
    inputs are joined by message instead.
    """
    combined = steps.unionByName(contents, allowMissingColumns=True)
    if find_hot_keys(combined, ["conv_id"]):
        return steps.join(
            contents.groupBy(_NODE_KEYS).agg(F.min("said").alias("said")), _NODE_KEYS
        )
    message_content = F.min("said").over(Window.partitionBy(_NODE_KEYS))
    return (
        combined.repartition("conv_id")
        .withColumn("said", message_content)
        .filter("turn IS NOT NULL")
    )


def _build_jump_tables(replies: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Build tables of each message's ``ancestor`` 1, 2, 4, ... levels up.

    Also returns the messages that never reach a root because of a cycle.
    """
    max_path_length = replies.count()
    jump_tables, jump_table = [], replies
    while 2 ** len(jump_tables) <= max_path_length and not jump_table.isEmpty():
        jump_tables.append(jump_table)
        next_hop = jump_table.selectExpr(
            "conv_id", "message_id AS ancestor", "ancestor AS further"
        )
        joined = jump_table.join(next_hop, ["conv_id", "ancestor"])
        jump_table = materialize(joined.selectExpr(*_NODE_KEYS, "further AS ancestor"))
    return jump_tables, jump_table.select(_NODE_KEYS)
