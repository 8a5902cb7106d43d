import random
import re
from collections import Counter

import pytest

from logwarden.llm.quality_rules import (
    fit_beta_prior,
    evaluate_quality_rules,
    filter_by_quality,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_native_plan,
    make_documents_df,
    make_edge_case_texts,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_by_key


def reference_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    alphabet = ["a ", "b ", "# ", "é\n", "\n", " \r\n"]
    texts = make_edge_case_texts() + [
        "".join(rng.choices(alphabet, k=n)) for n in range(0, 200, 4)
    ]

    metrics_df = evaluate_quality_rules(
        with_conflicting_columns(make_documents_df(spark, texts))
    )

    assert_native_plan(metrics_df)
    for doc_id, row in collect_by_key(metrics_df, "doc_id").items():
        assert row.items() >= reference_metrics(texts[doc_id]).items()


def test_reports_failed_rule_for_each_quality_issue(spark):
    clean_text = generate_text(100, seed=1)
    cases = {
        clean_text: [],
        generate_text(10, seed=2): [],
        generate_text(9, seed=2): ["too_short"],
        f"a b c d e {generate_text(40, seed=3)} a b c d e": [],
        f"a b c d e {generate_text(39, seed=3)} a b c d e": ["repetitive"],
        clean_text.replace(" ", " | "): ["symbol_heavy"],
        clean_text + "\nmenu" * 5: ["duplicate_lines"],
        clean_text.upper(): ["shouting"],
        " ".join(word * 9 for word in clean_text.split()): ["odd_word_length"],
    }

    failed_rules = collect_by_key(
        evaluate_quality_rules(make_documents_df(spark, list(cases))),
        "doc_id",
        "failed_rules",
    )

    assert [failed_rules[doc_id] for doc_id in range(len(cases))] == list(
        cases.values()
    )


def test_drops_valid_pages_of_large_low_quality_hosts_but_not_small_ones(either_spark):
    host_counts = {f"good{i}": (40, 2) for i in range(20)} | {
        "farm": (6, 54),
        "tiny": (1, 2),
    }
    host_counts[None] = (1, 30)
    rows = [
        (text, host)
        for host, (n_valid, n_invalid) in host_counts.items()
        for text in [generate_text(30, seed) for seed in range(n_valid)]
        + ["junk"] * n_invalid
    ]
    docs = either_spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)], DOCUMENTS_SCHEMA
    )

    retained_counts = Counter(row.source for row in filter_by_quality(docs).collect())

    assert retained_counts == {
        host: n_valid for host, (n_valid, _) in host_counts.items() if host != "farm"
    }


def test_beta_prior_recovers_generating_distribution(spark):
    rng = random.Random(5)
    sizes = [rng.randint(1, 200) for _ in range(3000)]
    counts = [
        (size, rng.binomialvariate(size, rng.betavariate(4, 16))) for size in sizes
    ]

    prior = fit_beta_prior(
        spark.createDataFrame(counts, "documents long, failures long")
    )

    assert prior.mean == pytest.approx(0.2, abs=0.01)
    assert prior.strength == pytest.approx(20, rel=0.15)


def test_rows_with_duplicate_or_null_ids_are_evaluated_independently(spark):
    clean_text = generate_text(50, seed=1)
    rows = [
        (1, clean_text, "a"),
        (1, clean_text, "a"),
        (1, "junk", "a"),
        (None, clean_text, "a"),
        (None, None, None),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))

    filtered_df = filter_by_quality(docs)

    assert filtered_df.columns == docs.columns
    assert Counter(row[:2] for row in filtered_df.collect()) == {
        (1, clean_text): 2,
        (None, clean_text): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert filter_by_quality(make_documents_df(spark, [])).count() == 0
