"""Jobs that clean and tokenize review text. Null text yields null or no rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, array_size, col, lower, size

from starsift.functions import tokens
from starsift.functions.cleaning import (
    ALL_STAGES,
    STAGES_KEEPING_NUMBERS,
    clean,
    clean_words,
)
from starsift.functions.word_splitting import split_joined
from starsift.operators.text import (
    TextRules,
    collect_word_list,
    collect_split_rules,
    collect_stop_words,
    stem_tokens,
    explode_tokens,
)
from starsift.plans import inputs
from starsift.sources.tables import read_repartitioned, read_table
from starsift.storage import resolve_output_dir


def _read_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "reviews").select(
        "review_id", "review_text"
    )


def preprocess_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus: complete, deduplicated reviews reduced to lowercase content words.

    In ``processed_text`` each token is preceded by one space. Ratings are not validated.
    The text rules are saved with the table; downstream jobs use them even if the word lists change.
    """
    folder = resolve_output_dir(spark, output_dir, "preprocess_corpus")
    return inputs.load_corpus_with_rules(spark, data_dir).save(f"{folder}/corpus")


def apply_list_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reprocess a stored corpus with the edited word list files and report the changes.

    If ``output_dir`` has no corpus yet, one is first built from the current lists. Each review is
    then reprocessed from its raw text, which restores former stop words. ``words_gained`` and
    ``words_lost`` are relative to the previous version. Rerunning with the same lists is a no-op.
    """
    folder = resolve_output_dir(spark, output_dir, "apply_list_edits")
    return (
        inputs.sync_versioned_corpus(spark, data_dir, folder).read().drop("review_text")
    )


def unique_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the tokens of each review in the corpus, preserving first-occurrence order."""
    distinct_tokens = array_distinct("tokens")
    return inputs.corpus(spark, data_dir).select(
        "review_id",
        distinct_tokens.alias("tokens"),
        (size("tokens") - size(distinct_tokens)).alias("n_repeats"),
    )


def clean_text(
    spark: SparkSession, data_dir: str, stages: Sequence[str] = ALL_STAGES
) -> DataFrame:
    """Apply the given cleaning stages to each text; the full set leaves only letters and spaces."""
    cleaned_text = clean(col("review_text"), stages)
    return _read_review_texts(spark, data_dir).select(
        "review_id", cleaned_text.alias("cleaned_text")
    )


def clean_keep_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each text, skipping the last stage to preserve numbers and spaced punctuation."""
    return clean_text(spark, data_dir, STAGES_KEEPING_NUMBERS)


def keep_allowed_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace everything except ASCII letters, digits and basic punctuation with spaces."""
    return clean_text(spark, data_dir, ["keep_allowed_chars"])


def expand_contractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand English contractions such as ``we've`` and drop the possessive ``'s``."""
    return clean_text(spark, data_dir, ["expand_contractions"])


def space_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace separators with spaces and pad the remaining punctuation with spaces."""
    return clean_text(spark, data_dir, ["space_punctuation"])


def expand_thousands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand amounts such as ``5k`` to ``5000``."""
    return clean_text(spark, data_dir, ["expand_thousands"])


def fold_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space the punctuation, then rejoin the terms this splits, such as ``e.g.`` and ``e-mail``."""
    return clean_text(spark, data_dir, ["space_punctuation", "fold_abbreviations"])


def strip_non_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each run of digits, and each run of other non-letters, with a space."""
    return clean_text(spark, data_dir, ["strip_non_letters"])


def lower_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each raw text using Unicode case mapping."""
    reviews = read_table(spark, data_dir, "reviews")
    return reviews.select("review_id", lower("review_text").alias("lower_text"))


def split_joined_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split concatenated words in each raw text by applying the split rules in order."""
    rules = collect_split_rules(read_table(spark, data_dir, "split_rules"))
    split_text = split_joined(col("review_text"), rules)
    return _read_review_texts(spark, data_dir).select(
        "review_id", split_text.alias("split_text")
    )


def word_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each cleaned text into words and their positions, preserving case."""
    words = tokens.words(clean_words(col("review_text")))
    return explode_tokens(
        _read_review_texts(spark, data_dir).withColumn("tokens", words), "review_id"
    )


def tokenize_raw_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each raw text into Treebank-style tokens and their positions."""
    treebank_tokens = tokens.treebank_tokens(col("review_text"))
    return explode_tokens(
        _read_review_texts(spark, data_dir).withColumn("tokens", treebank_tokens),
        "review_id",
    )


def simple_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each raw text, in any script, into lowercase words of 2 to 15 characters."""
    simple_tokens = tokens.simple_tokens(col("review_text"))
    return _read_review_texts(spark, data_dir).select(
        "review_id", simple_tokens.alias("tokens")
    )


def space_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw text on every space, so that rejoining the tokens restores the original."""
    raw_tokens = tokens.split_on_spaces(col("review_text"))
    return read_table(spark, data_dir, "reviews").select(
        "review_id", raw_tokens.alias("pieces")
    )


def remove_stopwords(
    spark: SparkSession, data_dir: str, allowed_wins: bool = True
) -> DataFrame:
    """Remove stop words from each cleaned text, except allowlisted ones such as negations."""
    stop_words = collect_stop_words(
        read_table(spark, data_dir, "word_lists"), allowed_wins
    )
    tokenized = TextRules().tokenize(_read_review_texts(spark, data_dir))
    return tokenized.withColumn(
        "kept", tokens.remove_stop_words("tokens", stop_words)
    ).select(
        "review_id",
        tokens.joined(col("kept")).alias("kept_text"),
        (array_size("tokens") - array_size("kept")).alias("n_removed"),
    )


def stem_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply English stemming to every word in each cleaned text, except base stop words.

    The stems are returned both as an array and as a string; no words are dropped.
    """
    stop_words = collect_word_list(read_table(spark, data_dir, "word_lists"), "base")
    tokenized = (
        TextRules().tokenize(_read_review_texts(spark, data_dir)).drop("review_text")
    )
    return stem_tokens(tokenized, unchanged=stop_words).select(
        "review_id", "stems", tokens.joined(col("stems")).alias("stemmed_text")
    )


def _read_raw_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_tokens = tokens.whitespace_tokens(col("review_text"))
    return _read_review_texts(spark, data_dir).select(
        "review_id", raw_tokens.alias("tokens")
    )


def content_word_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the raw tokens of each text that exactly match a base stop word."""
    stop_words = collect_word_list(read_table(spark, data_dir, "word_lists"), "base")
    return _read_raw_tokens(spark, data_dir).withColumn(
        "tokens", tokens.remove_stop_words("tokens", stop_words)
    )


def content_or_number_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw tokens of each text to content words and allowlisted numbers."""
    word_lists = read_table(spark, data_dir, "word_lists")
    stop_words = collect_word_list(word_lists, "base")
    allowed_numbers = collect_word_list(word_lists, "numbers")
    filtered_tokens = tokens.filter_stop_words_and_numbers(
        "tokens", stop_words, allowed_numbers
    )
    return _read_raw_tokens(spark, data_dir).withColumn("tokens", filtered_tokens)
