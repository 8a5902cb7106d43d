import numpy as np
import pytest

from logwarden.llm import quality_classifier
from logwarden.llm.kernels.additive_model import TrainingConfig, fit
from logwarden.llm.quality_classifier import (
    extract_document_features,
    fit_quality_model,
    score_documents,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    make_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key

LABELS_SCHEMA = "doc_id long, label int"


def test_pairwise_terms_learn_interactions_that_main_effects_miss():
    features = np.random.default_rng(14).uniform(-1, 1, (4000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def fit_and_evaluate(pairs):
        model = fit(features[1000:], labels[1000:], TrainingConfig(pairs=pairs))
        return model, np.mean(
            (model.probability(features[:1000]) > 0.5) == labels[:1000]
        )

    model, accuracy = fit_and_evaluate(pairs=1)

    assert model.terms[-1].features == (1, 3) and accuracy > 0.95
    assert fit_and_evaluate(pairs=0)[1] < 0.6


def test_shape_function_recovers_true_feature_effect():
    rng = np.random.default_rng(15)
    features = rng.uniform(-3, 3, (20_000, 2))
    labels = (
        rng.random(20_000) < 1 / (1 + np.exp(-2 * np.sin(features[:, 0])))
    ).astype(float)

    signal_term, noise_term = fit(features, labels, TrainingConfig(pairs=0)).terms

    assert (
        np.corrcoef(signal_term.table[:-1], np.sin(signal_term.edges[0]))[0, 1] > 0.98
    )
    assert np.ptp(noise_term.table) < 0.4


@pytest.fixture(scope="module")
def corpus(spark):
    """Return features and labels for prose with every fourth text corrupted in one of three ways."""
    corruptions = (
        str.upper,
        lambda text: text.replace(" ", " ### "),
        lambda text: text[:20] * 30,
    )
    texts = [generate_text(40 + i % 200, seed=i) for i in range(600)]
    texts = [
        text if i % 4 else corruptions[i % 3](text) for i, text in enumerate(texts)
    ]
    labels_df = spark.createDataFrame(
        [(i, int(i % 4 > 0)) for i in range(150, 600)], LABELS_SCHEMA
    )
    return extract_document_features(make_documents_df(spark, texts)), labels_df


def test_held_out_documents_are_classified_correctly(corpus):
    features_df, labels_df = corpus

    scores = collect_by_key(
        score_documents(features_df, fit_quality_model(*corpus)), "doc_id", "score"
    )

    assert all((scores[i] > 0.5) == (i % 4 > 0) for i in range(150))


def test_training_sample_is_bounded_and_independent_of_partitioning(
    corpus, monkeypatch
):
    features_df, labels_df = corpus
    monkeypatch.setattr(quality_classifier, "fit", lambda features, *_: features)

    samples = [
        fit_quality_model(df, labels_df, TrainingConfig(max_examples=100))
        for df in (features_df, features_df.repartition(3))
    ]

    assert len(samples[0]) == 100 and np.array_equal(*samples)


def test_scores_all_edge_case_rows(spark, corpus):
    rows = [(None, text, None) for text in make_edge_case_texts()] * 2
    features_df = extract_document_features(
        with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    )

    scores = [
        row.score
        for row in score_documents(features_df, fit_quality_model(*corpus)).collect()
    ]

    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize("labels", [[], [(0, None)], [(0, 0), (0, 1)]])
def test_missing_or_conflicting_labels_yield_neutral_score(spark, labels):
    features_df = extract_document_features(make_documents_df(spark, ["one text"]))

    model = fit_quality_model(features_df, spark.createDataFrame(labels, LABELS_SCHEMA))

    assert score_documents(features_df, model).first().score == pytest.approx(0.5)
    assert (
        score_documents(
            extract_document_features(make_documents_df(spark, [])), model
        ).collect()
        == []
    )
