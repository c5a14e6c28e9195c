"""Jobs that compute corpus word counts and build a vocabulary from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, zeroifnull

from starsift.functions.stemming import stem
from starsift.operators.ordering import add_row_numbers
from starsift.operators.vocabulary import (
    MAX_WORDS,
    RARE_COUNT,
    Vocabulary,
    count_words,
    count_words_and_reviews,
    rank_words,
    top_words,
    find_new_frequent_words,
)
from starsift.plans import inputs
from starsift.sources.tables import read_table
from starsift.storage import BatchTable, checkpoint, resolve_output_dir


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of every word in the corpus."""
    return count_words(inputs.corpus(spark, data_dir)).select("word", "n")


def frequent_words(
    spark: SparkSession, data_dir: str, rare_count: int = RARE_COUNT
) -> DataFrame:
    """Assign alphabetical row numbers to content words occurring more than ``rare_count`` times."""
    frequent_terms = term_counts(spark, data_dir).filter(col("n") > rare_count)
    return add_row_numbers(frequent_terms, ["word"], "word_no")


def vocab_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank all corpus words, including rare ones, breaking ties by first occurrence."""
    ranked_words = rank_words(count_words_and_reviews(inputs.corpus(spark, data_dir)))
    return ranked_words.select("word", "n", "n_reviews", "token_id")


def vocab_cap(
    spark: SparkSession, data_dir: str, max_words: int = MAX_WORDS
) -> DataFrame:
    """Return the words in a vocabulary capped at ``max_words``, with their ranks."""
    capped_vocabulary = top_words(
        count_words(inputs.corpus(spark, data_dir)), max_words
    )
    return capped_vocabulary.select("token_id", "word", "n")


def build_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
    max_words: int = MAX_WORDS,
    rare_count: int = RARE_COUNT,
) -> DataFrame:
    """Fit and save the capped vocabulary, with PAD, EOS, UNK and the decoded word for each id.

    More frequent words get lower ids. ``shown_word`` is UNK for words that occur at most
    ``rare_count`` times.
    """
    corpus = inputs.load_corpus_with_rules(spark, data_dir, prepared_dir)
    vocabulary = Vocabulary.fit(corpus.reviews, max_words, rare_count)
    folder = resolve_output_dir(spark, output_dir, "build_vocabulary")
    return corpus.save_vocabulary(vocabulary, f"{folder}/vocabulary").table


def reverse_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each token id back to its word, or to UNK if the word is rare."""
    return inputs.vocabulary(spark, data_dir).table.select("token_id", "shown_word")


def extend_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rare_count: int = RARE_COUNT,
) -> DataFrame:
    """Append newly frequent words to a copy of the saved vocabulary, preserving existing ids.

    The copy is batch 0 of the output table, and each run that finds new words appends a batch.
    """
    folder = resolve_output_dir(spark, output_dir, "extend_vocabulary")
    vocabulary_table = BatchTable(
        spark, f"{folder}/vocabulary", "word string, token_id bigint"
    )
    vocabulary_table.append(
        read_table(spark, data_dir, "model_vocab").select("word", "token_id"),
        batch_id=0,
    )
    word_counts = checkpoint(count_words(inputs.corpus(spark, data_dir)))
    new_words = find_new_frequent_words(
        word_counts, vocabulary_table.read(), rare_count
    )
    if not new_words.isEmpty():
        vocabulary_table.append(new_words)
    return (
        vocabulary_table.read()
        .join(word_counts, "word", "left")
        .withColumns({"n": zeroifnull("n"), "is_new": col("batch") > 0})
        .select("word", "token_id", "n", "is_new")
    )


def stem_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token count, number of word forms and most frequent form for each stem."""
    return (
        term_counts(spark, data_dir)
        .withColumn("stem", stem(col("word")))
        .groupBy("stem")
        .agg(
            F.sum("n").alias("n"),
            count("*").alias("n_forms"),
            F.min(struct(-col("n"), "word"))["word"].alias("top_form"),
        )
    )
