"""Corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages except the last preserve the input
columns. Null texts are treated as empty, duplicate rows are removed by the second stage, and an
empty input produces an empty output.
"""

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsift.llm.bpe import BytePairCodec, default_rank_file
from starsift.llm.decontamination import decontaminate
from starsift.llm.exact_dedup import drop_exact_duplicates
from starsift.llm.quality import RuleEnsemble
from starsift.llm.queries import read, token_digests, training_labels
from starsift.llm.simhash import drop_near_duplicates
from starsift.sources.tables import repartition_if_needed, table_path
from starsift.storage import (
    register_metadata,
    fingerprint_files,
    resolve_output_dir,
    load_or_build_table,
)

INPUT_TABLES = ("documents", "labels", "benchmark")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit quality rules on the labelled documents and drop every document that fails them."""
    docs = repartition_if_needed(docs)
    return RuleEnsemble.fit(docs, training_labels(spark, sf_dir)).keep(docs)


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents by SimHash (Hamming distance <= 3) and keep the smallest id per cluster."""
    return drop_near_duplicates(repartition_if_needed(docs))


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text."""
    return decontaminate(repartition_if_needed(docs), read(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, with digests of the ids and of the decoded text."""
    encoded_df = BytePairCodec.load(spark).round_trip(
        repartition_if_needed(docs.select("doc_id", "text"))
    )
    return encoded_df.select("doc_id", *token_digests(), "token_ids")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("simhash_near_dedup", deduplicate_nearly),
    ("benchmark_decontamination", remove_benchmark),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to ``output_dir/<stage name>``.

    Rerunning with the same directory resumes after the last completed stage. The directory is
    rejected if an input table or the rank file has changed since the previous run.
    """
    checkpoint_dir = resolve_output_dir(spark, output_dir, "corpus_pipeline")
    if output_dir:
        fingerprints = {
            name: fingerprint_files(spark, table_path(sf_dir, name))
            for name in INPUT_TABLES
        }
        rank_file_hash = hashlib.sha256(default_rank_file().read_bytes()).hexdigest()
        register_metadata(spark, checkpoint_dir, ranks=rank_file_hash, **fingerprints)
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = load_or_build_table(
            spark, f"{checkpoint_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs
