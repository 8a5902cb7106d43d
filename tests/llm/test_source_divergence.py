"""Compare the sparse, tiled audit with a dense reference that sums over all retained terms."""

import random
import re
from collections import Counter, defaultdict

import pytest

from logwarden.llm import jobs, source_divergence
from logwarden.llm.source_divergence import (
    TilingConfig,
    audit_counts,
    audit_sources,
    term_counts,
)
from tests.llm.corpora import (
    make_edge_case_texts,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_reference_query, connect_duckdb

CORPUS_SCHEMA = "text string, lang string, source string"


def reference_audit(rows, top_terms):
    term_freqs = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        term_freqs[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    audit_rows = []
    for lang, sources in term_freqs.items():
        vocabulary = [term for term, count in doc_freqs[lang].items() if count >= 3]
        lang_shares = compute_smoothed_shares(
            sum(sources.values(), Counter()), vocabulary
        )
        source_shares = {
            source: compute_smoothed_shares(counts, vocabulary)
            for source, counts in sources.items()
        }
        for source, p in source_shares.items():
            divergences = {
                other_source.encode(): sum(
                    (p[t] - q[t]) ** 2 // q[t] for t in vocabulary
                )
                for other_source, q in source_shares.items()
                if other_source != source
            }
            overrepresented = (
                t for t in vocabulary if sources[source][t] and p[t] > lang_shares[t]
            )
            terms = {
                t: (p[t] - lang_shares[t]) ** 2 // lang_shares[t]
                for t in overrepresented
            }
            audit_rows += [
                (lang, source, "pair", *entry) for entry in rank_items(divergences)
            ]
            audit_rows += [
                (lang, source, "term", *entry)
                for entry in rank_items(terms)[:top_terms]
            ]
    return sorted(audit_rows)


def compute_smoothed_shares(counts, vocabulary):
    total = sum(counts[term] + 1 for term in vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}


def rank_items(scores):
    sorted_items = sorted(scores, key=lambda item: (-scores[item], item))
    return [
        (item.decode(), scores[item], rank)
        for rank, item in enumerate(sorted_items, start=1)
    ]


def make_mixed_corpus():
    choice = random.Random(5).choice
    sources = ["hot"] * 5 + ["a", "B", "b", "é", "～", "\U0001f600", "", None]
    langs = ["en", "en", "de", "", None]
    rows = [
        (generate_text(30, seed), choice(langs), choice(sources)) for seed in range(200)
    ]
    rows += [(text, "en", "odd") for text in make_edge_case_texts()] + [
        (None, "en", "silent")
    ]
    rows += [("It's ÉTÉ, It_s été 4u x ～ \U0001f600", "en", "copies")] * 3
    rows += [
        ("once", "rare", "a"),
        ("twice twice twice", "rare", "b"),
        ("1 2 3", "none", "a"),
    ]
    return rows + [("lonely words", "alone", "a")] * 3


@pytest.mark.parametrize(
    ("session", "tiling"),
    [("spark", TilingConfig()), ("strained_spark", TilingConfig(3, postings=25))],
)
def test_audit_matches_dense_reference_regardless_of_tiling(request, session, tiling):
    rows = make_mixed_corpus()
    docs = with_conflicting_columns(
        request.getfixturevalue(session).createDataFrame(rows, CORPUS_SCHEMA)
    )
    docs = docs.selectExpr("*", "0 AS term", "0 AS count", "0 AS value")

    audit_df = audit_sources(docs, top_terms=7, tiling=tiling)

    assert sorted(map(tuple, audit_df.collect())) == reference_audit(rows, top_terms=7)


def test_audit_of_incremental_batch_counts_matches_full_audit(spark, tmp_path):
    rows = make_mixed_corpus() + [
        ("once in every delivery", "fr", source) for source in "aab"
    ]
    for batch in range(3):
        docs = spark.createDataFrame(rows[batch::3], CORPUS_SCHEMA).selectExpr(
            "*", "0 AS term"
        )
        term_counts(docs).write.parquet(str(tmp_path), mode="append")

    audit_df = audit_counts(spark.read.parquet(str(tmp_path)), top_terms=7)

    assert sorted(map(tuple, audit_df.collect())) == reference_audit(rows, top_terms=7)


def test_job_matches_reference_sql(spark, sample_inputs):
    expected = run_reference_query(connect_duckdb(sample_inputs), "source_divergence")

    audit_df = jobs.source_divergence(spark, sample_inputs)

    assert re.search(r"WindowGroupLimit .* 200, Partial", get_physical_plan(audit_df))
    assert {row["part"] for row in expected} == {"pair", "term"}
    assert_same_rows(audit_df, expected)


def test_shares_stay_exact_for_counts_in_the_trillions(spark):
    count, total_words = 7 * 10**12 + 1, 9 * 10**13
    counts_df = spark.createDataFrame(
        [(count, total_words, 5)], "count long, words long, vocabulary long"
    )

    share = counts_df.selectExpr(
        source_divergence._scaled_share("count", "words")
    ).first()[0]

    assert share == 1 + 10**9 * (count + 1) // (total_words + 5)


def test_empty_input_returns_empty_audit(spark):
    docs = spark.createDataFrame([], CORPUS_SCHEMA)

    assert (
        audit_sources(docs).collect() == audit_counts(term_counts(docs)).collect() == []
    )
