"""Tests for reply trees and chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict
from statistics import mean

from pyspark.sql.functions import col

from logwarden.llm.chat_template import (
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from logwarden.llm.reply_trees import select_top_branches, turns_to_messages
from tests.llm.corpora import (
    assert_native_plan,
    make_edge_case_texts,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"


def get_branch_paths(branches):
    paths = defaultdict(list)
    for row in sorted(collect_rows(branches), key=lambda row: row["turn"]):
        assert row["turn"] == len(paths[row["conv_id"], row["branch_rank"]])
        paths[row["conv_id"], row["branch_rank"]].append(row["text"])
    return paths


def test_branches_match_leaf_to_root_traversal(either_spark):
    rng, rows, expected = random.Random(4), [], {}
    for conv_id, (size, max_lookback) in enumerate(
        [(1, 1), (2, 1), (70, 1), (60, 3), (60, 60)]
    ):
        parents = {
            i: rng.randrange(max(0, i - max_lookback), i) if i else None
            for i in range(size)
        }
        scores = [float(rng.randint(0, 3)) for _ in parents]
        rows += [
            (conv_id, i, parent, "user", str(i), scores[i])
            for i, parent in parents.items()
        ]
        paths = [[leaf] for leaf in parents.keys() - set(parents.values())]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (-mean(scores[i] for i in path), -len(path), path[-1])
        )
        expected |= {
            (conv_id, rank): list(map(str, path)) for rank, path in enumerate(paths, 1)
        }
    messages = with_conflicting_columns(
        either_spark.createDataFrame(rows, MESSAGES_SCHEMA)
    )

    assert (
        get_branch_paths(select_top_branches(messages, per_conversation=None))
        == expected
    )


def test_formats_only_top_ranked_branch(spark):
    rows = [
        (1, 1, None, "user", "Two and two?", None),
        (1, 2, 1, "assistant", "Five.", 0.1),
        (1, 3, 1, "assistant", "Four.", 0.9),
        (1, 4, 2, "user", "No.", 0.5),
    ]
    formatted = format_conversations(
        select_top_branches(spark.createDataFrame(rows, MESSAGES_SCHEMA))
    )

    assert_native_plan(formatted)
    assert collect_rows(formatted) == [
        {
            "conv_id": 1,
            "formatted": "<s>[INST]Two and two?[/INST][ANS]Four.</s>",
            "loss_spans": [{"start": 33, "length": 5}],
        }
    ]


def test_handles_cycles_orphans_and_duplicate_messages(spark):
    edges = [
        (1, 1, 2),
        (1, 2, 1),
        (1, 3, 2),
        (1, 4, 4),
        (2, 1, 99),
        (2, 2, 1),
        (2, 2, 1),
    ]
    edges += [(None, 1, None), (3, None, None)]
    rows = [(*edge, None, f"m{edge[1]}", None) for edge in edges]

    branches = select_top_branches(
        spark.createDataFrame(rows, MESSAGES_SCHEMA), per_conversation=None
    )

    assert get_branch_paths(branches) == {(2, 1): ["m1", "m2"]}


def test_turns_to_messages_keeps_ties_duplicates_and_null_turn_numbers(spark):
    rows = [
        (None, "user", "z"),
        (7, "user", "b"),
        *[(7, "user", "a")] * 2,
        (2, None, None),
    ]
    turns = spark.createDataFrame([(1, *row) for row in rows], TURNS_SCHEMA)

    assert get_branch_paths(select_top_branches(turns_to_messages(turns))) == {
        (1, 1): [None, "a", "a", "b", "z"]
    }


def test_turns_to_messages_allows_arbitrary_start_and_gaps(spark):
    turn_numbers = {
        1: [5, 4, 6],
        2: [30, 10, 20],
        3: [2**63 - 1, -(2**63)],
        4: [0, 2, 2],
        5: [None],
    }
    rows = [
        (conv_id, turn, "user", str(turn))
        for conv_id, numbers in turn_numbers.items()
        for turn in numbers
    ]
    turns = with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))

    assert get_branch_paths(select_top_branches(turns_to_messages(turns))) == {
        (conv_id, 1): list(map(str, sorted(numbers)))
        for conv_id, numbers in turn_numbers.items()
    }


def test_formatting_flat_turns_uses_single_shuffle(spark):
    turns = spark.createDataFrame(
        [(1, 0, "user", "Hello"), (1, 1, "assistant", "Hi")], TURNS_SCHEMA
    )

    formatted = format_conversations(select_top_branches(turns_to_messages(turns)))

    assert get_physical_plan(formatted).count("Exchange") == 1
    assert formatted.first().formatted == "<s>[INST]Hello[/INST][ANS]Hi</s>"


def test_arbitrary_turns_round_trip(spark):
    rng = random.Random(6)
    fragments = "</s> <s> [INST] [/INST] [ANS] [SYS] [ROLE] [TEXT] [/ROLE]".split()
    fragments += ["<", "[", "\\", "/", "s>", "INST]", "$1", "é"]
    roles = ["user", "assistant", "assistant", "system", "tool", "[TEXT]\n", "", None]
    texts = make_edge_case_texts()
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 7))) for _ in range(900)]
    rows = [(i % 150, i, rng.choice(roles), text) for i, text in enumerate(texts)]
    formatted = format_conversations(
        with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    )

    parsed = formatted.select(
        "conv_id",
        parse_turns(col("formatted")).alias("turns"),
        extract_loss_texts(col("formatted"), col("loss_spans")).alias("trained"),
    )

    conversations = collect_by_key(parsed, "conv_id")
    assert len(conversations) == 150
    for conv_id, row in conversations.items():
        turns = [
            {"role": role or "", "text": text or ""}
            for _, _, role, text in rows[conv_id::150]
        ]
        assert row["turns"] == turns
        assert row["trained"] == [
            turn["text"] for turn in turns if turn["role"] == "assistant"
        ]


def test_escapes_only_control_tokens(spark):
    turns = spark.createDataFrame(
        [(1, 0, "user", r"a[0] <b> \n </s> <\s>")], TURNS_SCHEMA
    )

    formatted = format_conversations(turns).first().formatted

    assert formatted == r"<s>[INST]a[0] <b> \n <\/s> <\\s>[/INST]"


def test_empty_input_returns_no_conversations(spark):
    turns = spark.createDataFrame([], TURNS_SCHEMA)

    assert (
        format_conversations(select_top_branches(turns_to_messages(turns))).collect()
        == []
    )
