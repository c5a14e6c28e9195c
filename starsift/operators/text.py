"""Rules for tokenizing raw review text, and operations on the resulting tokens."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    bool_or,
    coalesce,
    col,
    lower,
    posexplode_outer,
    when,
    zip_with,
)

from starsift.functions.cleaning import clean, clean_words
from starsift.functions.expressions import constant
from starsift.functions.stemming import stem
from starsift.functions.tokens import joined, remove_stop_words, words
from starsift.functions.word_rules import tokenize_by_word
from starsift.functions.word_splitting import SplitRule, apply_split_rules
from starsift.operators.lookup import ArrayLookup, collect_config_table
from starsift.storage import checkpoint

# Word lists and rules are maintained manually and become plan literals, so their size is capped.
MAX_LIST_WORDS = 200_000
MAX_SPLIT_RULES = 20_000

SHARED_STEMS = 1_000_000


def build_stop_word_table(
    word_lists: DataFrame, override_base: bool = False
) -> DataFrame:
    """Return the ``base`` stop words plus the ``additional`` ones that are not ``allowed``.

    With ``override_base``, the allowlist also applies to base words such as ``not``.
    """
    base, additional, allowed = (
        bool_or(col("list_name") == name) for name in ("base", "additional", "allowed")
    )
    is_stop = (
        (base | additional) & ~allowed
        if override_base
        else base | (additional & ~allowed)
    )
    return (
        word_lists.filter(col("word").isNotNull())
        .groupBy("word")
        .agg(is_stop.alias("is_stop"))
        .filter("is_stop")
        .select("word")
    )


def collect_stop_words(
    word_lists: DataFrame, override_base: bool = False
) -> tuple[str, ...]:
    return _collect_words(build_stop_word_table(word_lists, override_base))


def collect_word_list(word_lists: DataFrame, list_name: str) -> tuple[str, ...]:
    return _collect_words(word_lists.filter(col("list_name") == list_name))


def _collect_words(table: DataFrame) -> tuple[str, ...]:
    rows = collect_config_table(
        table.select("word").dropna(), MAX_LIST_WORDS, "listed words"
    )
    return tuple(sorted({row.word for row in rows}))


def collect_split_rules(
    split_rules: DataFrame, order: Sequence[str] = ("rule_no",)
) -> tuple[SplitRule, ...]:
    rows = collect_config_table(
        split_rules.select(*order, "word1", "word2"), MAX_SPLIT_RULES, "rules"
    )
    return tuple(SplitRule(row.word1, row.word2) for row in sorted(rows))


@dataclass(frozen=True)
class TextRules:
    """Rules to clean, lowercase, split concatenated words, tokenize and remove stop words.

    The rules compile to a single narrow projection that supports both batch and streaming.
    """

    stop_words: tuple[str, ...] = ()
    split_rules: tuple[SplitRule, ...] = ()

    @classmethod
    def from_tables(cls, word_lists: DataFrame, split_rules: DataFrame) -> "TextRules":
        return cls(collect_stop_words(word_lists), collect_split_rules(split_rules))

    @classmethod
    def from_facts(cls, metadata: Mapping) -> "TextRules":
        """Restore rules from metadata serialized with ``asdict(rules)``."""
        return cls(
            tuple(metadata["stop_words"]),
            tuple(map(SplitRule._make, metadata["split_rules"])),
        )

    def differences(self, other: "TextRules") -> list[str]:
        """Describe the differences from ``other`` that could affect tokenization."""
        diffs = []
        if changed := sorted(set(self.stop_words) ^ set(other.stop_words)):
            diffs.append(f"{len(changed)} stop words, such as {changed[-1]!r}")
        if self.split_rules != other.split_rules:
            diffs.append("their split rules")
        return diffs

    def tokenize(
        self,
        df: DataFrame,
        source: str = "review_text",
        target: str = "tokens",
        jvm_only: bool = False,
        as_text: bool = False,
    ) -> DataFrame:
        """Tokenize ``source`` into ``target``, preserving token order, duplicates and nulls.

        Split rules are applied once per distinct word in an Arrow batch. ``jvm_only`` produces
        the same tokens without Python workers, but scans every text for rule matches. ``as_text``
        joins the tokens into a single string.
        """
        preserve_spacing = any(" " in rule.joined for rule in self.split_rules)
        cleaned = (clean if preserve_spacing else clean_words)(col(source))
        df = df.withColumn(target, lower(cleaned))
        text = col(target)
        if self.split_rules and not (preserve_spacing or jvm_only):
            tokens = tokenize_by_word(text, self.split_rules, self.stop_words, as_text)
            return df.withColumn(target, tokens)
        if self.split_rules:
            text = apply_split_rules(text, self.split_rules)
        df = df.withColumn(target, words(text))
        if self.stop_words:
            df = df.withColumn(target, remove_stop_words(target, self.stop_words))
        return df.withColumn(target, joined(col(target))) if as_text else df


def explode_tokens(
    df: DataFrame, *keep: str, tokens_column: str = "tokens"
) -> DataFrame:
    """Return one row per token, with its 0-based ``pos``, its ``word`` and the ``keep`` columns.

    With a plain explode, Catalyst would infer a non-empty filter and duplicate the text rule
    expressions in it. An outer explode followed by a filter avoids that.
    """
    exploded = df.select(*keep, posexplode_outer(tokens_column).alias("pos", "word"))
    return exploded.filter(col("pos").isNotNull())


def stem_tokens(
    df: DataFrame, unchanged: Sequence[str] = (), shared_stems: int = SHARED_STEMS
) -> DataFrame:
    """Stem ``tokens`` into a ``stems`` column, leaving the words in ``unchanged`` as they are.

    Words with a relative frequency above ``1 / shared_stems`` are stemmed once into a lookup
    table, which therefore has fewer than ``shared_stems`` rows. The long tail is stemmed inline;
    no text is shuffled.
    """
    protected_words = constant(list(unchanged), "array<string>")

    def stem_or_keep(word: Column) -> Column:
        return when(array_contains(protected_words, word), word).otherwise(stem(word))

    df = checkpoint(df)
    n_tokens = df.select(F.sum(array_size("tokens"))).scalar()
    frequent = (
        explode_tokens(df)
        .groupBy("word")
        .count()
        .filter(col("count") > n_tokens / shared_stems)
    )
    repartitioned = frequent.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "word"
    )
    stem_lookup = checkpoint(
        repartitioned.select("word", stem_or_keep(col("word")).alias("stem"))
    )
    with_stems = ArrayLookup(stem_lookup).translate(
        df, "tokens", "stems", key="word", value="stem"
    )
    stems = zip_with(
        "tokens", "stems", lambda word, cached: coalesce(cached, stem_or_keep(word))
    )
    return with_stems.withColumn("stems", stems)
