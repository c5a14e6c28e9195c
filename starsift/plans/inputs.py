"""Shared input loading and preprocessing steps for jobs.

``prepared_dir`` is the ``output_dir`` of an earlier job that saved a corpus, and optionally of a
``build_vocabulary`` run. Artifacts saved there are loaded instead of recomputed, and their text
rules override the active rules.
"""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.functions.tokens import split_tokens
from starsift.models.options import TrainingOptions
from starsift.models.training_set import TrainingSet
from starsift.operators.corpus import Corpus, read_text_rules
from starsift.operators.corpus_versions import VersionedCorpus
from starsift.operators.lookup import broadcast_if_small
from starsift.operators.rows import drop_null_rows, deduplicate
from starsift.operators.text import TextRules, collect_split_rules, collect_stop_words
from starsift.operators.vocabulary import MAX_WORDS, Vocabulary
from starsift.sources.list_files import read_list_entries, read_split_rules
from starsift.sources.tables import REVIEW_COLUMNS, read_table, table_path
from starsift.storage import (
    checkpoint,
    register_metadata,
    exists,
    fingerprint_files,
    read_metadata,
    scratch_table,
)


def load_text_rules(spark: SparkSession, data_dir: str) -> TextRules:
    return TextRules.from_tables(
        read_table(spark, data_dir, "word_lists"),
        read_table(spark, data_dir, "split_rules"),
    )


def rules_from_files(spark: SparkSession, data_dir: str) -> TextRules:
    """Build text rules from the active base stop words and the CSV word lists and split rules."""
    files = read_table(spark, data_dir, "list_files")
    base = read_table(spark, data_dir, "word_lists").filter(col("list_name") == "base")
    entries = read_list_entries(files.filter(col("kind").isin("additional", "allowed")))
    word_lists = base.unionByName(
        entries.select(col("kind").alias("list_name"), "word")
    )
    split_rules = collect_split_rules(
        read_split_rules(files), order=["file_name", "rule_no"]
    )
    return TextRules(collect_stop_words(word_lists), split_rules)


def load_deduplicated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reviews, drop incomplete rows and deduplicate, keeping the first occurrence."""
    reviews = read_table(spark, data_dir, "reviews")
    return deduplicate(drop_null_rows(reviews, REVIEW_COLUMNS), REVIEW_COLUMNS)


def with_review_text(rows: DataFrame, data_dir: str) -> DataFrame:
    """Left join the raw text on ``review_id``. For small id sets, only matches are shuffled."""
    rows = checkpoint(rows)
    texts = read_table(rows.sparkSession, data_dir, "reviews").select(
        "review_id", "review_text"
    )
    ids = broadcast_if_small(rows.select("review_id").distinct())
    return rows.join(
        texts.join(ids, "review_id", "left_semi").hint("merge"), "review_id", "left"
    )


def sync_versioned_corpus(
    spark: SparkSession, data_dir: str, folder: str
) -> VersionedCorpus:
    """Create the corpus with the active rules if it is missing, then sync it with the list files."""
    versioned = VersionedCorpus(spark, folder)
    if not versioned.versions():
        versioned.create(
            load_deduplicated_reviews(spark, data_dir), load_text_rules(spark, data_dir)
        )
    versioned.update(rules_from_files(spark, data_dir))
    return versioned


def resolve_corpus_path(spark: SparkSession, prepared_dir: str) -> str:
    """Return the latest version's path, falling back to ``corpus``, then ``prepared_dir``."""
    versioned = VersionedCorpus(spark, prepared_dir)
    corpus_path = f"{prepared_dir}/corpus"
    if versioned.versions():
        return versioned.latest_folder()
    return corpus_path if exists(spark, corpus_path) else prepared_dir


def load_corpus_with_rules(
    spark: SparkSession,
    data_dir: str,
    prepared_dir: str | None = None,
    model_rules: TextRules | None = None,
) -> Corpus:
    """Load the saved corpus, or build one using ``model_rules`` or the active rules.

    A saved corpus is rejected if its text rules differ from the model's.
    """
    if not prepared_dir:
        return Corpus.of(
            load_deduplicated_reviews(spark, data_dir),
            model_rules or load_text_rules(spark, data_dir),
        )
    saved_corpus = Corpus.load(spark, resolve_corpus_path(spark, prepared_dir))
    saved_corpus.check_rules(model_rules or saved_corpus.rules, "the model")
    return saved_corpus


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the deduplicated reviews with the active rules, for JVM-only jobs."""
    return load_text_rules(spark, data_dir).tokenize(
        load_deduplicated_reviews(spark, data_dir), jvm_only=True
    )


def materialize_corpus(
    spark: SparkSession,
    data_dir: str,
    prepared_dir: str | None = None,
    model_rules: TextRules | None = None,
) -> Corpus:
    """Materialize the id, raw rating and tokens of each deduplicated review for reuse.

    Tokens are stored as a single string, which is much faster to write and read than an array.
    """
    if prepared_dir:
        saved_corpus = load_corpus_with_rules(
            spark, data_dir, prepared_dir, model_rules
        )
        return replace(
            saved_corpus,
            reviews=saved_corpus.reviews.select("review_id", "rating", "tokens"),
        )
    rules = model_rules or load_text_rules(spark, data_dir)
    tokenized = rules.tokenize(load_deduplicated_reviews(spark, data_dir), as_text=True)
    materialized = scratch_table(
        tokenized.select("review_id", "rating", "tokens"), "tokens"
    )
    return Corpus(materialized.withColumn("tokens", split_tokens(col("tokens"))), rules)


def load_or_build_vocabulary(
    source: Corpus, prepared_dir: str | None = None, max_words: int | None = None
) -> Vocabulary:
    """Load the saved vocabulary if it exists and ``max_words`` is unset; otherwise fit a new one."""
    path = f"{prepared_dir}/vocabulary"
    if prepared_dir and max_words is None and exists(source.reviews.sparkSession, path):
        return source.load_vocabulary(path)
    return Vocabulary.fit(source.reviews, MAX_WORDS if max_words is None else max_words)


def vocabulary(
    spark: SparkSession, data_dir: str, prepared_dir: str | None = None
) -> Vocabulary:
    return load_or_build_vocabulary(
        load_corpus_with_rules(spark, data_dir, prepared_dir), prepared_dir
    )


def encode_corpus(
    spark: SparkSession, data_dir: str, prepared_dir: str | None = None
) -> tuple[Vocabulary, DataFrame]:
    """Return the vocabulary and the corpus encoded with it."""
    source = materialize_corpus(spark, data_dir, prepared_dir)
    vocab = load_or_build_vocabulary(source, prepared_dir)
    return vocab, vocab.encode(source.reviews)


def register_training_metadata(
    spark: SparkSession,
    output_dir: str,
    data_dir: str,
    prepared_dir: str | None,
    **settings,
) -> None:
    """Register the review files' fingerprint and ``settings`` in the training directory."""
    training_dir = f"{output_dir}/training"
    if exists(spark, f"{output_dir}/model") and not read_metadata(spark, training_dir):
        raise FileExistsError(
            f"{output_dir} holds another model; choose a new output folder"
        )
    source_path = (
        resolve_corpus_path(spark, prepared_dir)
        if prepared_dir
        else table_path(data_dir, "reviews")
    )
    register_metadata(
        spark, training_dir, reviews=fingerprint_files(spark, source_path), **settings
    )


def training_set(
    spark: SparkSession, data_dir: str, prepared_dir: str | None = None, **options
) -> TrainingSet:
    """Build a training set from the corpus. ``options`` are fields of ``TrainingOptions``."""
    training_options = TrainingOptions(**options)
    vectors = read_table(spark, data_dir, "word_vectors")
    source = materialize_corpus(spark, data_dir, prepared_dir)
    vocab = load_or_build_vocabulary(source, prepared_dir, options.get("max_words"))
    return TrainingSet.from_corpus(source, vocab, vectors, training_options)


def load_or_build_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    prepared_dir: str | None,
    method: dict,
    **options,
) -> TrainingSet:
    """Return a training set, persisted in ``output_dir`` if given so restarts read no raw text.

    The directory is rejected if it was initialized with different inputs, options or ``method``.
    """
    if not output_dir:
        return training_set(spark, data_dir, prepared_dir, **options)
    if prepared_dir:
        rules = read_text_rules(spark, resolve_corpus_path(spark, prepared_dir))
    else:
        rules = load_text_rules(spark, data_dir)
    vectors_fingerprint = fingerprint_files(spark, table_path(data_dir, "word_vectors"))
    metadata = {
        "vectors": vectors_fingerprint,
        **method,
        **asdict(rules),
        **asdict(TrainingOptions(**options)),
    }
    register_training_metadata(spark, output_dir, data_dir, prepared_dir, **metadata)
    path = f"{output_dir}/training/inputs"
    if not exists(spark, path):
        training_set(spark, data_dir, prepared_dir, **options).save(path)
    return TrainingSet.load(spark, path)
