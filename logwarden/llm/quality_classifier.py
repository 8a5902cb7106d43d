"""Score document quality with an additive model trained on labelled documents.

Executors extract a small feature vector from each full text once. The model is fitted on a bounded
sample of the labelled vectors, and its lookup tables then score every document. Scores depend only
on the text.

Null text is treated as empty. Every row is scored, including duplicate rows and rows with a null
id. Null labels are ignored, and multiple labels for one document are averaged. Other columns are
ignored. Empty input produces empty output.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, lit, pmod, xxhash64

from logwarden.llm.kernels.additive_model import AdditiveModel, TrainingConfig, fit
from logwarden.llm.kernels.text_features import as_matrix, describe
from logwarden.llm.tables import materialize

_SAMPLE_HASH_RANGE = 2**40


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return a materialized DataFrame of each row's ``doc_id`` and ``features``."""
    features = arrow_udf(describe, "array<double>")("text")
    return materialize(docs.select("doc_id", features.alias("features")))


def fit_quality_model(
    doc_features: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
) -> AdditiveModel:
    """Fit a model to the 0/1 ``label`` of each ``doc_id`` on at most ``config.max_examples`` rows.

    The rows with the smallest hashes are sampled, so the result does not depend on partitioning.
    If no row is labelled, every score is 0.5.
    """
    mean_labels = (
        labels.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    examples = doc_features.join(mean_labels, "doc_id")
    # Downsample first to keep the sort small, however many rows are labelled.
    sample_fraction = min(1.0, 2 * config.max_examples / max(examples.count(), 1))
    sample = (
        examples.withColumn("draw", pmod(xxhash64("doc_id"), lit(_SAMPLE_HASH_RANGE)))
        .filter(col("draw") < sample_fraction * _SAMPLE_HASH_RANGE)
        .orderBy("draw", "features")
        .limit(config.max_examples)
        .toArrow()
    )
    return fit(
        as_matrix(sample["features"].combine_chunks()),
        sample["label"].to_numpy(),
        config,
    )


def score_documents(doc_features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the predicted probability of label 1."""

    @arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(model.probability(as_matrix(features)))

    return doc_features.select("doc_id", score("features").alias("score"))
