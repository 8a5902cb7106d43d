import random

import pytest
from pyspark.sql.functions import col, transform, xxhash64

from logwarden.llm.expressions import split_words
from logwarden.llm.winnowing import (
    WinnowingConfig,
    format_fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    matches,
)
from tests.llm.corpora import (
    assert_native_plan,
    make_documents_df,
    make_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_rows


def reference_rolling_hashes(word_hashes, k):
    """Compute k-gram hashes with a rolling hash, advancing one word at a time."""
    tokens = [value << 8 for value in word_hashes]
    tokens += [0] * (k - len(tokens) if tokens else 0)
    state, hashes = 0, []
    for position, incoming in enumerate(tokens):
        outgoing = tokens[position - k] if position >= k else 0
        state = (state ^ outgoing << k - 1) << 1 ^ incoming
        if position >= k - 1:
            hashes.append((state + 2**63) % 2**64 - 2**63)
    return hashes


def reference_fingerprints(hashes, window):
    selected_positions = {
        min(
            range(start, min(start + window, len(hashes))),
            key=lambda i: (hashes[i], -i),
        )
        for start in range(max(len(hashes) - window + 1, min(len(hashes), 1)))
    }
    return [{"hash": hashes[i], "position": i} for i in sorted(selected_positions)]


@pytest.mark.parametrize(
    "winnowing", [WinnowingConfig(), WinnowingConfig(k=1, window=3)]
)
def test_fingerprints_match_reference_implementation(spark, winnowing):
    rng = random.Random(2)
    texts = make_edge_case_texts() + [
        " ".join(rng.choices("ab", k=n)) for n in range(60)
    ]
    docs = fingerprint_documents(
        with_conflicting_columns(make_documents_df(spark, texts)), winnowing
    )
    hashes = transform(split_words("text"), lambda word: xxhash64(word)).alias("hashes")

    assert_native_plan(docs)
    for row in collect_rows(docs.select("fingerprint", hashes)):
        assert row["fingerprint"] == reference_fingerprints(
            reference_rolling_hashes(row["hashes"], winnowing.k), winnowing.window
        )


def test_ties_select_the_rightmost_hash(spark):
    fingerprint = (
        fingerprint_documents(make_documents_df(spark, ["echo " * 14]))
        .first()
        .fingerprint
    )

    assert [entry.position for entry in fingerprint] == [7, 8, 9]


def test_shared_passage_of_guaranteed_length_matches_at_correct_offset(spark):
    winnowing = WinnowingConfig()
    pairs = [
        (
            f"{generate_text(30, 1000 + i)} {passage} {generate_text(9, 2000 + i)}",
            f"{generate_text(7, 3000 + i)} {passage}",
        )
        for i in range(300)
        for passage in [generate_text(winnowing.guarantee, i)]
    ]
    matches_col = matches(winnowing.fingerprint("a"), winnowing.fingerprint("b"))

    for (pair_matches,) in (
        spark.createDataFrame(pairs, "a string, b string").select(matches_col).collect()
    ):
        assert {match.position - match.other_position for match in pair_matches} == {
            30 - 7
        }


def test_similarity_ranges_from_zero_for_unrelated_to_one_for_identical_texts(spark):
    text = generate_text(900, seed=1)
    other = generate_text(900, seed=2)
    pairs = {
        "equal": (text, text.replace(" ", "\n ")),
        "half": (text, f"{text} {other}"),
        "unrelated": (text, other),
        "one empty": (text, None),
        "both empty": ("", None),
    }
    pairs_df = spark.createDataFrame(
        [(k, *v) for k, v in pairs.items()], ["name", "a", "b"]
    )
    score = fingerprint_similarity(
        WinnowingConfig().fingerprint("a"), WinnowingConfig().fingerprint("b")
    )

    assert collect_by_key(pairs_df.withColumn("score", score), "name", "score") == {
        "equal": 1,
        "half": pytest.approx(0.5, abs=0.05),
        "unrelated": 0,
        "one empty": 0,
        "both empty": 1,
    }


def test_handles_duplicate_rows_and_empty_tables(spark):
    docs = fingerprint_documents(make_documents_df(spark, ["a b c", "a b c", None]))
    first, second, empty = (
        row[0] for row in docs.select(format_fingerprint(col("fingerprint"))).collect()
    )

    assert first == second and first.endswith("@0") and empty == ""
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []
