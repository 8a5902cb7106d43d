import math
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from logwarden.llm.jobs import resolve_tokenizer_path
from logwarden.llm.kernels import tokens
from logwarden.llm.kernels.best_fit import best_fit
from logwarden.llm.packing import (
    PackingConfig,
    pack_sequences,
    assign_sequences,
    tokenize_into_pieces,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    make_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows


def reference_token_ids(texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


def collect_validated_sequences(assignments_df, capacity):
    """Group pieces by sequence, asserting they are contiguous from offset 0 and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(collect_rows(assignments_df), key=lambda row: row["offset"]):
        sequence = sequences[row["sequence_id"]]
        assert row["offset"] == sum(piece["length"] for piece in sequence)
        assert row["offset"] + row["length"] <= capacity
        sequence.append(row)
    return list(sequences.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_tokenizer_matches_reference_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 20_000)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    reference = Tokenizer.from_str(tokenizer_json)
    word_tokenizer = tokens.WordTokenizer(tokenizer_json)
    fragments = [*"   \n\n\t\x1c\x85\xa0\u1680\u2003\u3000a1.,éЖ×'<語\U0001f600"]
    fragments += ["the", "'s", "<|endoftext|>"]
    rng = random.Random(9)

    for _ in range(8):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(1000)
        ]
        batch_ids, offsets = word_tokenizer.encode([text.encode() for text in texts])
        for text, token_ids in zip(texts, np.split(batch_ids, offsets[1:-1])):
            assert (
                token_ids.tolist()
                == reference.encode(text, add_special_tokens=False).ids
            ), repr(text)


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bins, offsets = best_fit([7, 5, 4, 3, 1, 10], capacity=10)

    assert bins.tolist() == [0, 1, 1, 0, 1, 2]
    assert offsets.tolist() == [0, 0, 5, 7, 9, 0]


def test_concatenated_pieces_match_document_token_ids(spark):
    texts = make_edge_case_texts() + [
        " a" * count for count in (1022, 1023, 1024, 2047)
    ]
    docs = with_conflicting_columns(make_documents_df(spark, texts))
    token_ids_by_doc = defaultdict(list)

    for row in sorted(
        tokenize_into_pieces(docs, resolve_tokenizer_path(), 2).collect()
    ):
        assert row.start == len(token_ids_by_doc[row.doc_id])
        assert 4 * row.length == len(row.ids)
        assert row.length == 1024 or (row.piece == 0 and 0 < row.length < 1024)
        token_ids_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()

    assert list(token_ids_by_doc.values()) == reference_token_ids(texts)


@pytest.mark.parametrize(
    ("packing", "slack"),
    [(PackingConfig(), 1.005), (PackingConfig(group_items=200, fan_in=3), 1.02)],
)
def test_assigns_each_piece_once_with_near_optimal_sequence_count(
    spark, packing, slack
):
    rng = random.Random(10)
    lengths = [min(1024, 1 + int(rng.expovariate(1 / 300))) for _ in range(3000)]
    pieces_df = spark.createDataFrame(
        list(enumerate(lengths)), "doc_id long, length long"
    )

    sequences = collect_validated_sequences(
        assign_sequences(with_conflicting_columns(pieces_df), packing), 1024
    )

    assert sorted(row["doc_id"] for rows in sequences for row in rows) == list(
        range(3000)
    )
    assert len(sequences) <= slack * math.ceil(sum(lengths) / 1024)


def test_merges_underfilled_bins_across_groups(spark):
    pieces_df = spark.range(200).selectExpr("id AS doc_id", "5L AS length")

    assignments_df = assign_sequences(
        pieces_df, PackingConfig(group_items=10, fan_in=3)
    )

    assert [
        len(rows) for rows in collect_validated_sequences(assignments_df, 1024)
    ] == [200]


def test_packing_preserves_duplicate_rows_and_null_ids(spark):
    rows = [(i % 20, generate_text(i % 20, seed=i % 20), "web") for i in range(50)] + [
        (None, None, None)
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    actual = Counter()

    for row in pack_sequences(
        tokenize_into_pieces(docs, resolve_tokenizer_path(), 2)
    ).collect():
        assert len(row.ids) == 4 * row.length <= 4096
        pieces = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        actual.update(zip(row.doc_ids, (tuple(piece.tolist()) for piece in pieces)))

    doc_ids, texts, _ = zip(*rows)
    assert actual == Counter(zip(doc_ids, map(tuple, reference_token_ids(texts))))


def test_empty_input_returns_no_sequences(spark):
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, []), resolve_tokenizer_path(), 2
    )

    assert pack_sequences(pieces_df).collect() == []
