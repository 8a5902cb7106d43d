import random
from collections import Counter, defaultdict

import pytest

from logwarden.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    allocate_word_budgets,
    mix_documents,
    plan_sampling,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_native_plan,
    make_documents_df,
    make_edge_case_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, collect_rows


def compute_targets(spark, sources, config=MixConfig()):
    rows = [(name, *values) for name, values in sources.items()]
    sources_df = spark.createDataFrame(
        rows, "source string, source_size long, weight double"
    )
    return collect_by_key(allocate_word_budgets(sources_df, config), "source", "target")


def test_redistributes_excess_budget_until_all_sources_are_within_caps(spark):
    # Only a exceeds its cap in the first iteration; redistributing its excess pushes b over too.
    sources = {"a": (10, 5.0), "b": (90, 2.0), "c": (400, 1.0), "d": (500, 1.0)}

    assert compute_targets(spark, sources) == pytest.approx(
        {"a": 30, "b": 270, "c": 350, "d": 350}
    )


def test_targets_are_capped_when_budget_exceeds_all_caps(spark):
    sources = {
        "a": (10, 1.0),
        "empty": (0, 9.0),
        "unweighted": (50, None),
        "unwanted": (50, 0.0),
    }

    assert compute_targets(spark, sources) == {
        "a": 30,
        "empty": 0,
        "unweighted": 0,
        "unwanted": 0,
    }


def test_weights_cycle_in_code_point_order_with_nulls_last(either_spark):
    names = ["b", None, "Z", "\U0001f600", "\uffe0", "", "b"]
    docs = either_spark.createDataFrame([(name,) for name in names], "source string")

    weights = collect_by_key(assign_cyclic_weights(docs, (5, 2, 1)), "source", "weight")

    assert weights == {"": 5, "Z": 2, "b": 1, "\uffe0": 5, "\U0001f600": 2, None: 1}


def make_skewed_corpus(spark):
    rng = random.Random(3)
    sources = rng.choices(["hot", "b", "c", "rare", None], [60, 15, 15, 2, 8], k=1500)
    rows = [(i, "w " * rng.randint(0, 60), source) for i, source in enumerate(sources)]
    return spark.createDataFrame(rows + [(-1, None, "wordless")], DOCUMENTS_SCHEMA)


def test_sampled_size_per_source_is_within_half_a_document_of_target(either_spark):
    docs = with_conflicting_columns(make_skewed_corpus(either_spark))
    plan_df = plan_sampling(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    rows_by_source = defaultdict(list)
    for row in collect_rows(plan_df):
        rows_by_source[row["document"]["source"]].append(row)

    assert_native_plan(plan_df)
    for rows in rows_by_source.values():
        epochs = rows[0]["target"] / max(rows[0]["source_size"], 1)
        assert rows[0]["source_size"] == sum(row["size"] for row in rows)
        assert sum(row["taken"] for row in rows) == pytest.approx(
            rows[0]["target"], abs=30
        )
        assert all(abs(row["copies"] - epochs) < 1 for row in rows if row["size"])
    assert {row["copies"] for row in rows_by_source["rare"] if row["size"]} == {3}


def test_sampling_depends_on_seed_but_not_on_partitioning(spark, strained_spark):
    def count_sampled_ids(docs, seed):
        mixed_df = mix_documents(
            docs, assign_cyclic_weights(docs, (5, 2, 1)), MixConfig(seed=seed)
        )
        return Counter(row["doc_id"] for row in collect_rows(mixed_df))

    baseline = count_sampled_ids(make_skewed_corpus(spark), seed=0)

    assert (
        count_sampled_ids(make_skewed_corpus(strained_spark).repartition(7), seed=0)
        == baseline
    )
    assert count_sampled_ids(make_skewed_corpus(spark), seed=1) != baseline


def test_upsamples_edge_case_rows_unchanged_and_drops_blank_texts(spark):
    rows = [(None, text, None) for text in make_edge_case_texts()] + [
        (1, "said twice", None)
    ] * 2
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))

    mixed_df = mix_documents(
        docs, assign_cyclic_weights(docs, (1,)), MixConfig(budget=2)
    )

    assert_same_rows(
        mixed_df, [row for row in collect_rows(docs) if (row["text"] or "").strip()] * 2
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [])

    assert mix_documents(docs, assign_cyclic_weights(docs, (1,))).collect() == []
