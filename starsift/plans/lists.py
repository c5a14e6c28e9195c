"""Jobs that read, combine and tune the word lists and split rules."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    explode,
    inline,
    left,
    lower,
    substr,
    zeroifnull,
)

from starsift.functions.cleaning import clean
from starsift.functions.expressions import constant
from starsift.functions.ratings import parse_rating
from starsift.functions.tokens import keep_listed_words
from starsift.functions.word_splitting import count_rule_hits
from starsift.operators.lookup import lookup_join
from starsift.operators.ordering import add_row_numbers
from starsift.operators.text import collect_split_rules, build_stop_word_table
from starsift.operators.vocabulary import (
    RARE_COUNT,
    count_words,
    count_words_and_reviews,
)
from starsift.plans import inputs
from starsift.sources.list_files import (
    malformed_rule_lines,
    read_list_entries,
    read_split_rules,
)
from starsift.sources.tables import read_table
from starsift.storage import checkpoint, resolve_output_dir, store


def lexicon_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entries of the hand-edited single-column word lists, in file order."""
    return read_list_entries(read_table(spark, data_dir, "list_files"))


def split_rule_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse split rules from the two-column files in file order, and save malformed lines."""
    files = read_table(spark, data_dir, "list_files")
    job_dir = resolve_output_dir(spark, output_dir, "split_rule_scan")
    store(malformed_rule_lines(files), f"{job_dir}/malformed_lines")
    return read_split_rules(files)


def stopword_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the active stop words: base words plus additional words not on the allowlist."""
    stop_words = build_stop_word_table(read_table(spark, data_dir, "word_lists"))
    return add_row_numbers(stop_words, ["word"], "word_no").select(
        "word", col("word_no").cast("int")
    )


def stopword_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tokens removed per stop word and the mean rating of reviews containing it.

    A mean far from the corpus mean suggests the word carries sentiment and could be allowlisted.
    Each review with a valid rating counts once in the mean, regardless of term frequency.
    """
    rules = inputs.load_text_rules(spark, data_dir)
    reviews = replace(rules, stop_words=()).tokenize(
        inputs.load_deduplicated_reviews(spark, data_dir)
    )
    stop_word_tokens = reviews.withColumns(
        {
            "tokens": keep_listed_words("tokens", rules.stop_words),
            "rating": parse_rating(col("rating")),
        }
    )
    return (
        build_stop_word_table(read_table(spark, data_dir, "word_lists"))
        .join(
            count_words_and_reviews(stop_word_tokens, mean_rating="rating"),
            "word",
            "left",
        )
        .select(
            "word",
            zeroifnull("n").alias("n_removed"),
            zeroifnull("n_reviews").alias("n_reviews"),
            "mean_rating",
        )
    )


def split_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per split rule, applied in order, to find unused or overly broad rules.

    A rule has zero hits if nothing matches it or if an earlier rule consumes all its matches.
    """
    rule_table = read_table(spark, data_dir, "split_rules")
    cleaned_text = lower(clean(col("review_text")))
    hits = (
        inputs.load_deduplicated_reviews(spark, data_dir)
        .select(cleaned_text.alias("text"))
        .select(inline(count_rule_hits(col("text"), collect_split_rules(rule_table))))
        .groupBy("rule_index")
        .agg(F.sum("n").alias("n_replacements"), count("*").alias("n_reviews"))
    )
    return (
        add_row_numbers(rule_table, ["rule_no"], "rule_index", start=0)
        .join(hits, "rule_index", "left")
        .drop("rule_index")
        .fillna(0, ["n_replacements", "n_reviews"])
    )


def split_rule_candidates(
    spark: SparkSession,
    data_dir: str,
    rare_count: int = RARE_COUNT,
    min_letters: int = 3,
) -> DataFrame:
    """Generate candidate rules from every split of a rare word into two frequent words.

    Words are counted after applying the active rules, so only splits they miss are proposed.
    Each candidate includes the counts of the whole word and both parts to help evaluate it.
    """
    word_counts = checkpoint(
        count_words(inputs.corpus(spark, data_dir)).select("word", "n")
    )
    length = F.length("word")
    frequent_words = word_counts.filter(
        (col("n") > rare_count) & (length >= min_letters)
    )

    # A split can only match if each part has the length of some frequent word. Pruning the other
    # positions avoids exploding a junk token with thousands of letters into thousands of rows.
    valid_lengths = constant(
        frequent_words.agg(collect_set(length)).first()[0], "array<int>"
    )
    split_positions = F.filter(
        valid_lengths, lambda pos: array_contains(valid_lengths, length - pos)
    )
    candidates = (
        word_counts.filter(col("n") <= rare_count)
        .withColumn("cut", explode(split_positions))
        .withColumns(
            {"word1": left("word", "cut"), "word2": substr("word", col("cut") + 1)}
        )
    )
    for join_key in ("word1", "word2"):
        candidates = lookup_join(
            candidates, frequent_words.toDF(join_key, f"n_{join_key}"), join_key
        )
    return candidates.select("word", "word1", "word2", "n", "n_word1", "n_word2")
