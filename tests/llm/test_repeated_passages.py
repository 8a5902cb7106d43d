import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from logwarden.llm.kernels.suffix_trees import find_deep_nodes
from logwarden.llm.repeated_passages import (
    RepeatSearchConfig,
    find_maximal_repeats,
    remove_repeated_passages,
    find_repeated_spans,
    with_deduplicated_text,
)
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    make_edge_case_texts,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_by_key


def reference_retained_words(texts, window_size):
    seen, retained_words = set(), {}
    for doc_id, words in enumerate(map(words_of, texts)):
        removed_positions = set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(window)
        retained_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return retained_words


def reference_maximal_repeats(texts, min_length):
    occurrences_by_passage = defaultdict(list)
    for doc_id, words in enumerate(map(words_of, texts)):
        padded = [doc_id, *words, doc_id]
        for start in range(len(words)):
            for end in range(start + min_length, len(words) + 1):
                occurrence = (doc_id, start), padded[start], padded[end + 1]
                occurrences_by_passage[tuple(words[start:end])].append(occurrence)
    repeats = []
    for passage, occurrences in occurrences_by_passage.items():
        positions, previous_words, next_words = zip(*occurrences)
        if len(set(previous_words)) > 1 and len(set(next_words)) > 1:
            repeats.append((*min(positions), len(passage), len(positions)))
    return sorted(repeats)


def collect_maximal_repeats(docs, config=RepeatSearchConfig()):
    return sorted(map(tuple, find_maximal_repeats(docs, config).collect()))


def collect_retained_words(docs, config):
    texts = collect_by_key(
        with_deduplicated_text(docs, "rest", config), "doc_id", "rest"
    )
    return {doc_id: words_of(text) for doc_id, text in texts.items()}


def test_deduplication_matches_sliding_window_reference(spark):
    passage = generate_text(60, seed=1)
    texts = make_edge_case_texts() * 2 + [
        f"{generate_text(30, i)}\n{passage}\t{generate_text(5, -i)}"
        for i in range(2, 30)
    ]
    texts += [
        replace_random_words(generate_text(400, seed=40), 6, seed) for seed in range(10)
    ]
    texts += [
        f"a{i} {generate_text(count, seed=count)} z{i}"
        for count in (19, 20, 21)
        for i in range(2)
    ]
    texts += [
        "tick tock " * 11,
        "ha " * 20,
        "ho " * 21,
        replace_random_words(make_edge_case_texts()[-1], 2, seed=1),
    ]

    assert collect_retained_words(
        make_documents_df(spark, texts), RepeatSearchConfig()
    ) == reference_retained_words(texts, 20)


@pytest.mark.parametrize("length", [1, 6])
def test_splitting_skewed_prefixes_and_nodes_preserves_result(strained_spark, length):
    rng = random.Random(13)
    texts = [" ".join(rng.choices("abc", [6, 2, 1], k=n % 41)) for n in range(150)]

    retained_words = collect_retained_words(
        make_documents_df(strained_spark, texts),
        RepeatSearchConfig(length, group_bytes=4000),
    )

    assert retained_words == reference_retained_words(texts, length)


def test_only_paths_shared_by_multiple_suffixes_map_to_internal_nodes():
    paths = np.array([[1, 2, 3], [1, 2, 4], [1, 2, 3], [5, 2, 3], [6, 6, 6]])

    nodes = find_deep_nodes(paths, leaf_counts=np.array([1, 1, 1, 1, 2]))

    assert (nodes >= 0).tolist() == [True, False, True, False, True]
    assert nodes[0] == nodes[2] != nodes[4]


def test_repeated_span_is_reported_once_at_full_length(spark):
    passage = generate_text(70, seed=1)
    texts = [f"a b c {passage} d", f"e {passage} f g", f"e {passage} f g"]

    repeats = collect_by_key(
        find_repeated_spans(make_documents_df(spark, texts)), "doc_id", "spans"
    )

    assert repeats == {1: [{"start": 1, "length": 70}], 2: [{"start": 0, "length": 73}]}


def test_maximal_repeats_match_brute_force(spark):
    words = generate_text(70, seed=1).split()
    passage, head, tail = (" ".join(part) for part in (words, words[:45], words[24:]))
    texts = [
        f"a {head} b",
        f"c {tail}",
        f"d\n{passage}\te",
        f"d {passage} f",
        head,
        head,
        None,
        "",
    ]
    texts += [
        generate_text(count, seed=count) for count in (19, 20, 33) for _ in range(3)
    ]
    texts += [
        replace_random_words(generate_text(80, seed=2), 1, seed) for seed in range(8)
    ]
    texts += ["ha " * 83, "tick tock " * 15, f"x {'ha ' * 30}y"]

    assert collect_maximal_repeats(
        make_documents_df(spark, texts)
    ) == reference_maximal_repeats(texts, 20)


def test_splitting_skewed_nodes_preserves_maximal_repeats(strained_spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abc", [6, 2, 1], k=n % 11)) for n in range(300)]

    repeats = collect_maximal_repeats(
        make_documents_df(strained_spark, texts),
        RepeatSearchConfig(3, group_bytes=4000),
    )

    assert repeats == reference_maximal_repeats(texts, 3)


def test_maximal_repeats_count_duplicate_rows_once_and_skip_null_or_conflicting_ids(
    spark,
):
    passage = generate_text(20, seed=1)
    rows = [
        (1, f"{passage} a"),
        (1, f"{passage} a"),
        (2, f"b {passage}"),
        (None, passage),
    ]
    rows += [(0, f"{passage} x"), (0, f"{passage} y"), (3, None)]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )

    assert collect_maximal_repeats(docs) == [(1, 0, 20, 2)]
    assert collect_maximal_repeats(make_documents_df(spark, [])) == []


def test_removal_preserves_whitespace_and_schema_and_drops_emptied_documents(spark):
    passage = generate_text(25, seed=1)
    first_occurrence = f" {passage}\n"
    rows = [
        (1, first_occurrence),
        (1, first_occurrence),
        (2, f"a\n\nb {passage} c\td"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    rows += [(None, passage), (6, f"{passage} x"), (6, f"{passage} y")]
    schema = "n_chars long, doc_id long, text string"
    docs = with_conflicting_columns(
        spark.createDataFrame([(-1, *row) for row in rows], schema)
    )

    deduplicated_df = remove_repeated_passages(docs)

    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(-1, *row) for row in rows if row[0] not in (2, 3)] + [
        (8, 2, "a\n\nb c\td")
    ]
    assert Counter(row[:3] for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
