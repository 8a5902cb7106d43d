"""Filter, deduplicate, mix and pack raw documents into training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT_FOLDER NEW_FOLDER

Each stage takes the SparkSession, the previous stage's output and the input directory. Every stage
except the last preserves the input columns, including extra columns with any name. Texts are never
truncated, and every stage returns an empty DataFrame for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from logwarden.llm.jobs import END_ID, SOURCE_WEIGHTS, resolve_tokenizer_path
from logwarden.llm.mixing import assign_cyclic_weights, mix_documents
from logwarden.llm.near_duplicates import drop_near_duplicates
from logwarden.llm.packing import pack_sequences, tokenize_into_pieces
from logwarden.llm.quality_rules import filter_by_quality
from logwarden.llm.repeated_passages import remove_repeated_passages
from logwarden.llm.tables import read_table
from logwarden.session import build_session
from logwarden.sources.store import Store, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail.

    Null and empty texts fail. The source-level filter does not apply to a null source. Duplicate
    rows are either all kept or all dropped.
    """
    return filter_by_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null and blank texts form one group. Duplicate rows are reduced to one, but rows without an id
    are always kept.
    """
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first occurrence.

    Documents with no remaining text are dropped. Null and empty texts and rows without an id pass
    through unchanged. Duplicate rows have the same passages removed.
    """
    return remove_repeated_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight; upsampled documents keep their ids.

    Null is treated as a regular source. Texts with no words are dropped, and duplicate rows are
    sampled identically.
    """
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mixed documents and pack them into sequences of at most 1024 tokens.

    Every row is packed, including duplicates and rows without an id. A null text becomes a single
    end token.
    """
    return pack_sequences(tokenize_into_pieces(docs, resolve_tokenizer_path(), END_ID))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("mix_sources", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written and read back, so losing an executor recomputes at most part of
    one stage. A stage's temporary tables are deleted as soon as it finishes. Outputs are stored in
    the shared scratch directory, or in ``work_folder``, which lets a later run over the same
    documents resume from them.
    """
    docs = read_table(spark, sf_dir, "documents")
    stage_store = Store(spark, work_folder)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = stage_store.read_or_write(name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed sequences")
    parser.add_argument(
        "--work-folder", help="keep each stage's result here, to resume from"
    )
    options = parser.parse_args()
    run(build_session(), options.folder, options.work_folder).write.parquet(
        options.output
    )
