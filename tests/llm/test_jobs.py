"""Tests for the corpus jobs and pipeline, run on the sample tables."""

import struct
import zlib
from collections import Counter, defaultdict

import duckdb
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from logwarden.llm import jobs
from logwarden.llm.tables import materialize_and_clean_up, read_table
from logwarden.sources.filesystem import Location
from logwarden.sources.store import materialise
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    replace_random_words,
    make_edge_case_texts,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import Stopped, assert_same_rows, collect_by_key, collect_rows


def test_repeat_removal_matches_reference_sql(spark, sample_inputs):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_inputs}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(jobs.REPEAT_REMOVAL_SQL).to_arrow_table().to_pylist()

    assert any(row["n_removed"] for row in expected)
    assert_same_rows(jobs.repeat_removal(spark, sample_inputs), expected)


@pytest.fixture(scope="module")
def sample_documents(spark, sample_inputs):
    return collect_by_key(read_table(spark, sample_inputs, "documents"), "doc_id")


def test_packed_pieces_cover_all_tokens_and_fill_sequences(
    spark, sample_inputs, sample_documents
):
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path())
    expected = []
    for doc_id, document in sample_documents.items():
        token_ids = tokenizer.encode(document["text"], add_special_tokens=False).ids + [
            2
        ]
        end_offsets = range((len(token_ids) - 1) % 1024 + 1, len(token_ids) + 1, 1024)
        for piece, end in enumerate(end_offsets):
            piece_tokens = token_ids[max(end - 1024, 0) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))
            expected.append(
                (doc_id, piece, end - len(piece_tokens), len(piece_tokens), checksum)
            )

    pieces = jobs.packed_pieces(spark, sample_inputs).orderBy("offset").collect()

    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    seq_lengths = Counter()
    for piece in pieces:
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert (
        max(seq_lengths.values()) <= 1024
        and len(seq_lengths) <= 1.02 * seq_lengths.total() / 1024 + 1
    )


def test_source_mix_meets_iteratively_capped_and_redistributed_targets(
    spark, sample_inputs, sample_documents
):
    sizes = Counter()
    for document in sample_documents.values():
        sizes[document["source"]] += len(words_of(document["text"]))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = {}
    while weights:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        ]
        for source in capped[:1] or list(weights):
            targets[source] = min(
                weights.pop(source) * words_per_weight, 3 * sizes[source]
            )

    rows_by_source = defaultdict(list)
    for row in jobs.source_mix(spark, sample_inputs).collect():
        rows_by_source[sample_documents[row.doc_id]["source"]].append(row)

    for source, rows in rows_by_source.items():
        assert all(
            row.taken <= 3 * row.size and row.source_size == sizes[source]
            for row in rows
        )
        assert rows[0].target == pytest.approx(targets[source])
        assert abs(sum(row.taken for row in rows) - targets[source]) <= max(
            r.size for r in rows
        )


def test_base_rules_reject_short_and_repetitive_texts(
    spark, sample_inputs, sample_documents
):
    def fails_base_rules(words):
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        counts = Counter(ngrams)
        repeated_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(5)
        }
        return len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)

    actual = collect_by_key(
        jobs.quality_verdicts(spark, sample_inputs), "doc_id", "base_failed"
    )

    assert actual == {
        i: fails_base_rules(words_of(row["text"]))
        for i, row in sample_documents.items()
    }


def test_quality_scores_predict_held_out_labels(spark, sample_inputs):
    input_dir = sample_inputs.replace("sf0.001", "sf0.01")
    held_out = jobs.quality_scores(spark, input_dir).filter("held_out")

    predictions = held_out.join(
        read_table(spark, input_dir, "labels"), "doc_id"
    ).collect()

    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in predictions)
    assert {row.predicted for row in predictions} == {0, 1}
    assert sum(row.predicted == row.quality for row in predictions) >= 0.9 * len(
        predictions
    )


def test_held_out_labels_do_not_affect_scores(spark, sample_inputs, tmp_path):
    scores = jobs.quality_scores(spark, sample_inputs)
    flipped = read_table(spark, sample_inputs, "labels").join(scores, "doc_id")
    flipped = flipped.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_inputs, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    assert_same_rows(jobs.quality_scores(spark, str(tmp_path)), scores)


@pytest.mark.parametrize(
    "job",
    [jobs.source_mix, jobs.license_scan, jobs.quality_verdicts, jobs.duplicate_classes],
)
def test_job_returns_one_row_per_document(spark, sample_inputs, job):
    documents = collect_by_key(read_table(spark, sample_inputs, "documents"), "doc_id")

    assert (
        collect_by_key(job(spark, sample_inputs), "doc_id").keys() == documents.keys()
    )


def test_each_stage_processes_previous_stage_output(spark):
    passage = generate_text(60, seed=100)
    texts = {i: generate_text(150, seed=i) for i in range(30)}
    texts |= {
        30: texts[0],
        31: replace_random_words(texts[1], 1, seed=1),
        32: "too short",
    }
    texts |= {
        33: f"{generate_text(90, seed=33)} {passage}",
        34: f"{passage} {generate_text(90, seed=34)}",
    }
    rows = [(i, text, "abc"[i % 3]) for i, text in texts.items()]
    rows += [
        (50 + i, text, None) for i, text in enumerate(make_edge_case_texts()[:-1])
    ] + [rows[5]]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    input_dtypes, results = docs.dtypes, {}

    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialise(stage(spark, docs, ""))
        results[name] = collect_rows(docs)

    def get_doc_ids(stage_name):
        return sorted(row["doc_id"] for row in results[stage_name])

    assert get_doc_ids("quality_rules") == sorted([*texts.keys() - {32}, 5])
    assert (
        get_doc_ids("near_dedup")
        == get_doc_ids("substring_dedup")
        == sorted(texts.keys() - {30, 31, 32})
    )
    assert [
        row["doc_id"] for row in results["substring_dedup"] if passage in row["text"]
    ] == [33]
    source_counts = [
        sum(row["source"] == source for row in results["mix_sources"])
        for source in "abc"
    ]
    assert source_counts == pytest.approx([20, 8, 4], abs=1)
    assert sorted(i for row in results["pack"] for i in row["doc_ids"]) == get_doc_ids(
        "mix_sources"
    )


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, sample_inputs, tmp_path, monkeypatch
):
    calls = []

    def fail_on_second_call(spark, docs, input_dir):
        calls.append(len(calls))
        if len(calls) == 2:
            raise Stopped
        return docs

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", fail_on_second_call), ("second", fail_on_second_call)],
    )
    with pytest.raises(Stopped):
        corpus_pipeline.run(spark, sample_inputs, str(tmp_path))

    assert corpus_pipeline.run(spark, sample_inputs, str(tmp_path)).count()
    assert len(calls) == 3


def test_pipeline_handles_empty_input(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cleanup_keeps_result_and_deletes_intermediate_tables(spark):
    intermediates = []

    def build_result():
        intermediates.append(materialise(spark.range(3).coalesce(1)))
        return intermediates[0].filter("id > 0")

    assert sorted(
        collect_by_key(materialize_and_clean_up(spark, build_result), "id")
    ) == [1, 2]
    assert not Location(spark, intermediates[0].inputFiles()[0]).exists()
