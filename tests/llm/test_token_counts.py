"""Compare chunked token counts with the tokenizer libraries' counts for unchunked text."""

import os
import random
from collections import Counter
from functools import cache
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logwarden.llm import jobs, token_counts
from logwarden.llm.kernels import seams
from logwarden.llm.tables import read_table
from logwarden.llm.token_counts import ChunkingConfig, count_tokens
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    make_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_rows

TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
# Synthetic fragments whose tokenization depends on the preceding or following text.
FRAGMENTS = [
    *"the cat 's 'll 're ' s l 123 4 ... <| |> <|endoftext|> <s> ΟΔΟΣ 漢字 𠀀 \U0001f600".split(),
    *(" ", " ", " ", "   ", "\n", "\n\n", "\t", " ", "é", "́", "a" * 40, "=" * 70),
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library_count(name):
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=get_tokenizer_path(name))
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def make_edge_case_text(n_fragments, seed):
    return "".join(random.Random(seed).choices(FRAGMENTS, k=n_fragments))


@pytest.mark.parametrize("name", TOKENIZERS)
def test_verified_boundary_count_is_exact_regardless_of_text_after_overlap(name):
    path = Path(get_tokenizer_path(name))
    reference_count = library_count(name)
    encoder = seams.ENCODERS[path.suffix](path.read_bytes())
    rng = random.Random(1)
    n_verified = 0

    for seed in range(1_500):
        text = make_edge_case_text(100, seed)
        boundary = rng.randrange(1, 60)
        overlap = text[boundary : boundary + rng.randrange(40, 120)]
        n_tokens = seams.count_chunk_tokens(
            encoder, text[:boundary].encode(), overlap.encode(), ends_text=False
        )
        assert n_tokens in (
            None,
            reference_count(text) - reference_count(text[boundary:]),
        )
        n_verified += n_tokens is not None

    assert 300 < n_verified < 1_500


@pytest.mark.parametrize("name", TOKENIZERS)
def test_chunked_counts_match_unchunked_counts(spark, name):
    texts = [
        *make_edge_case_texts(),
        *(make_edge_case_text(10 * seed, seed) for seed in range(40)),
    ]
    texts += [
        " " * 3_000 + "x",
        "漢" * 2_000,
        f"{generate_text(99, 1)}{'z' * 5_000}{generate_text(99, 2)}",
    ]

    counts_df = count_tokens(
        make_documents_df(spark, texts),
        get_tokenizer_path(name),
        ChunkingConfig(101, 64, widening=16),
    )

    expected = {i: library_count(name)(text) for i, text in enumerate(texts)}
    assert collect_by_key(counts_df, "doc_id", "n_tokens") == expected


def test_reencodes_only_unverified_boundaries_with_linear_cost_for_long_words(
    strained_spark, monkeypatch
):
    text = f"{generate_text(9_000, 1)} {'x' * 8_000} {generate_text(9_000, 2)}"
    bytes_per_pass = []
    original_cut = token_counts._cut

    def cut_spy(texts, overlap):
        bytes_per_pass.append(
            original_cut(texts, overlap).selectExpr("sum(length(bytes))").first()[0]
        )
        return original_cut(texts, overlap)

    monkeypatch.setattr(token_counts, "_cut", cut_spy)
    docs = make_documents_df(strained_spark, [text])
    counts_df = count_tokens(
        docs, get_tokenizer_path(TOKENIZERS[0]), ChunkingConfig(256, 128)
    )

    assert counts_df.first().n_tokens == library_count(TOKENIZERS[0])(text)
    assert (
        len(bytes_per_pass) > 2
        and max(bytes_per_pass[1:]) < 6 * 8_000 < len(text) < bytes_per_pass[0]
    )


def test_count_is_exact_for_text_spanning_over_100_default_chunks(spark):
    text = "".join(
        generate_text(2_000, seed) + make_edge_case_text(500, seed)
        for seed in range(150)
    )
    name = TOKENIZERS[0]

    result = count_tokens(
        make_documents_df(spark, [text]), get_tokenizer_path(name)
    ).first()

    assert result.n_bytes > 100 * ChunkingConfig().size
    assert result.n_tokens == library_count(name)(text)


def test_counts_every_row_despite_duplicate_ids_nulls_and_conflicting_columns(spark):
    long_text = generate_text(4_000, seed=3)
    rows = [
        (1, long_text, "a"),
        (1, long_text, "a"),
        (1, "é", None),
        (None, long_text + "!", "a"),
        (None,) * 3,
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    docs = docs.selectExpr("*", "1 AS bytes", "2 AS n_bytes", "3 AS n_tokens")

    actual = count_tokens(docs, get_tokenizer_path(TOKENIZERS[0])).collect()

    reference_count = library_count(TOKENIZERS[0])
    expected = [
        (doc_id, len((text or "").encode()), reference_count(text))
        for doc_id, text, _ in rows
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_empty_input_returns_no_counts(spark):
    assert (
        count_tokens(
            make_documents_df(spark, []), get_tokenizer_path(TOKENIZERS[0])
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="ends in .json or .model"):
        count_tokens(make_documents_df(spark, []), "vocabulary.txt")


def test_job_matches_reference_counts_on_sample_documents(spark, sample_inputs):
    expected = {}
    for row in collect_rows(read_table(spark, sample_inputs, "documents")):
        n_tokens = library_count(TOKENIZERS[0])(row["text"])
        expected[row["doc_id"]] = [
            row["doc_id"],
            len(row["text"].encode()),
            n_tokens,
            n_tokens > 512,
        ]

    actual = collect_by_key(jobs.token_counts(spark, sample_inputs), "doc_id")

    assert {doc_id: list(row.values()) for doc_id, row in actual.items()} == expected
