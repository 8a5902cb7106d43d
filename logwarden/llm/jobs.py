"""Jobs that run the corpus operators on a folder of Parquet tables with default settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    when,
)

from logwarden.llm.expressions import count_spaced_words, normalize_whitespace
from logwarden.llm.licenses import detect_licenses, summarise_licenses
from logwarden.llm.mixing import assign_cyclic_weights, plan_sampling
from logwarden.llm.near_duplicates import cluster_near_duplicates
from logwarden.llm.packing import assign_sequences, tokenize_into_pieces
from logwarden.llm.quality_classifier import (
    extract_document_features,
    fit_quality_model,
    score_documents,
)
from logwarden.llm.quality_rules import BASE_RULES, evaluate_quality_rules
from logwarden.llm.repeated_passages import with_deduplicated_text
from logwarden.llm.source_divergence import audit_sources
from logwarden.llm.tables import read_table
from logwarden.llm.token_counts import count_tokens
from logwarden.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
    label_by_host_words,
)
from logwarden.llm.vector_codes import (
    encode,
    to_integer_vectors,
    train_codebooks,
    with_label_error,
)

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
# Hostname keywords that indicate gambling, adult content, drug sales, advertising, spam or piracy.
UNWANTED_HOST_WORDS = (
    *("bet", "bets", "betting", "casino", "jackpot", "lottery", "poker", "slots"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "steroids"),
    *("ads", "adserver", "popunder"),
    *("malware", "phishing", "spam"),
    *("keygen", "torrent", "warez"),
)
SOURCE_WEIGHTS = (5, 2, 1)
END_ID = 2
QUALITY_THRESHOLD = 0.3
TOKEN_LIMIT = 512

# Reference implementation of ``repeat_removal`` in single-node DuckDB SQL.
REPEAT_REMOVAL_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *,
        CASE WHEN count(*) OVER ahead = 20 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word, passage IS NOT NULL
        AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS starts_repeat
    FROM windows
), covered AS (
    SELECT doc_id, place, word,
        bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING)
            AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def resolve_tokenizer_path(folder: str | None = None) -> str:
    """Return the byte-level BPE tokenizer path in ``folder``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def url_verdicts(
    spark: SparkSession, folder: str, labelled_df: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page by URL rules, falling back to a boosted-tree classifier.

    The classifier is trained on ``labelled_df``, or by default on the pages themselves, labelled by
    hostname keywords.
    """
    pages_df = read_table(spark, folder, "pages")
    if labelled_df is None:
        labelled_df = label_by_host_words(pages_df, UNWANTED_HOST_WORDS)
    return classify_urls(pages_df, URL_RULES, fit_url_model(labelled_df))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words to sample from each document for a mix the size of the corpus."""
    docs = read_table(spark, folder, "documents")
    sampling_plan_df = plan_sampling(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return sampling_plan_df.select(
        "document.doc_id", "size", "source_size", "target", "taken", "copies"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return summarise_licenses(detect_licenses(read_table(spark, folder, "documents")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the rules."""
    evaluated_df = evaluate_quality_rules(read_table(spark, folder, "documents"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = arrays_overlap("failed_rules", lit(list(BASE_RULES))).alias(
        "base_failed"
    )
    failed_rules = concat_ws(",", "failed_rules").alias("failed_rules")
    return evaluated_df.select(
        "doc_id",
        *metric_cols,
        base_failed,
        "kept",
        failed_rules,
        "host_failure_rate",
        "host_rejected"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality.

    About 20% of the labels are held out for evaluation.
    """
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    train_labels_df = read_table(spark, folder, "labels").filter(~held_out)
    features_df = extract_document_features(read_table(spark, folder, "documents"))
    model = fit_quality_model(
        features_df, train_labels_df.selectExpr("doc_id", "quality AS label")
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored_df = score_documents(features_df, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near duplicates, and flag the document to keep in each cluster."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that repeat earlier passages, and hash the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    deduped_df = with_deduplicated_text(docs, "kept_text").withColumn(
        "kept", normalize_whitespace("kept_text")
    )
    normalized_if_unchanged = when(col("kept_text") == col("text"), col("kept"))
    deduped_df = deduped_df.withColumn(
        "whole", coalesce(normalized_if_unchanged, normalize_whitespace("text"))
    )
    return deduped_df.select(
        "doc_id",
        count_spaced_words("whole").alias("n_words"),
        (count_spaced_words("whole") - count_spaced_words("kept")).alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    docs = read_table(spark, folder, "documents")
    pieces_df = tokenize_into_pieces(
        docs, tokenizer_file or resolve_tokenizer_path(), END_ID
    )
    assignments_df = assign_sequences(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    return assignments_df.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed ``TOKEN_LIMIT``."""
    docs = read_table(spark, folder, "documents")
    counts_df = count_tokens(docs, tokenizer_file or resolve_tokenizer_path())
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize each embedding to a four-byte hex code and report the error per vector and label."""
    vectors_df = to_integer_vectors(read_table(spark, folder, "embeddings"))
    codebooks = train_codebooks(vectors_df)
    return with_label_error(encode(vectors_df, codebooks)).select(
        "vec_id",
        expr(
            "lower(array_join(transform(code, i -> lpad(hex(i), 2, '0')), '')) AS code"
        ),
        "error",
        "label_error",
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's divergence from same-language sources and top 200 distinctive terms."""
    return audit_sources(read_table(spark, folder, "documents"))
