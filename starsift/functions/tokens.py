"""Tokenize text, filter tokens against word lists and join them back into strings."""

from collections.abc import Iterable
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_remove,
    concat,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

from starsift.functions.expressions import in_list_sql

# Contractions that Penn Treebank tokenization splits into two tokens.
FUSED_CONTRACTIONS = (
    ("can", "not"),
    ("gim", "me"),
    ("gon", "na"),
    ("got", "ta"),
    ("lem", "me"),
    ("wan", "na"),
)
# Suffixes that Penn Treebank tokenization treats as separate tokens.
CLITICS = ("n't", "'s", "'m", "'d", "'ll", "'re", "'ve")
# Abbreviations whose trailing period does not end a sentence.
ABBREVIATIONS = ("Mr", "Mrs", "Ms", "Dr", "St", "Mt", "vs", "approx")
# Penn Treebank ASCII equivalents of Unicode punctuation.
ASCII_PUNCTUATION_MAP = {
    "[“«]": " `` ",
    "[”»]": " '' ",
    "[‘’]": "'",
    "…": "...",
    "—": "--",
}

_FUSED_FIRST_HALF = "(?i:(?=[{}])(?:{}))".format(
    "".join(first[0] for first, _ in FUSED_CONTRACTIONS),
    "|".join(rf"{first}(?={second}\b)" for first, second in FUSED_CONTRACTIONS),
)
_CLITIC = r"(?i:{})\b".format("|".join(CLITICS))
_WHITESPACE_CHARS = r" \t\n\x0B\f\r\x00\xA0"
_PUNCTUATION_CHARS = r"""\-.,:;!?@#$%&*()\[\]{}<>"'`"""


def words(cleaned_text: Column) -> Column:
    """Tokenize text containing only letters and spaces, splitting fused contractions in two."""
    separated = regexp_replace(
        concat(lit(" "), cleaned_text), f" {_FUSED_FIRST_HALF}", "$0 "
    )
    return array_remove(split(separated, " "), "")


def treebank_tokens(text: Column) -> Column:
    """Tokenize raw text using Penn Treebank conventions.

    Punctuation (normalised to ASCII) and clitics become separate tokens. Opening double quotes
    become two backticks and closing ones become two apostrophes. Numbers such as
    ``1,200.50``, hyphenated words, initials and common abbreviations are not split.
    """
    segment_pattern = f"[^{_WHITESPACE_CHARS}{_PUNCTUATION_CHARS}]++"
    infix_pattern = r"(?:['\-]|\.(?=[a-z]|[0-9])|[,:](?<=[0-9].)(?=[0-9]))"
    token_pattern = "|".join(
        (
            rf"(?={segment_pattern}\.)(?:(?:\p{{L}}\.){{2,}}+(?!\p{{Ll}})|(?:{'|'.join(ABBREVIATIONS)})\.)",
            _FUSED_FIRST_HALF,
            f"{segment_pattern}(?:{infix_pattern}{segment_pattern})*+",
            _CLITIC,
            r"``|''|\.{2,}|-{2,}",
            f"[{_PUNCTUATION_CHARS}]",
        )
    )
    normalised = text
    for pattern, replacement in ASCII_PUNCTUATION_MAP.items():
        normalised = regexp_replace(normalised, pattern, replacement)
    text = when(octet_length(text) == length(text), text).otherwise(normalised)
    text = regexp_replace(text, rf'"(?<![^{_WHITESPACE_CHARS}(\[{{<]")', " `` ")
    text = replace(text, lit('"'), lit(" '' "))
    text = regexp_replace(
        text,
        rf"(?=[nN]?')(?<=[^{_WHITESPACE_CHARS}{_PUNCTUATION_CHARS}]){_CLITIC}",
        " $0",
    )
    return regexp_extract_all(
        text, lit(f"(?=[^{_WHITESPACE_CHARS}])(?:{token_pattern})"), 0
    )


def simple_tokens(text: Column, min_length: int = 2, max_length: int = 15) -> Column:
    """Extract lowercased Unicode words that are within the length limits and have no leading ``_``."""
    word_pattern = (
        rf"(?:[{ascii_lowercase}_]++|(?=\P{{ASCII}})(?:\p{{L}}|\p{{Nl}}|\p{{No}}))++"
    )
    return F.filter(
        regexp_extract_all(lower(text), lit(word_pattern), 0),
        lambda token: length(token).between(min_length, max_length)
        & ~token.startswith("_"),
    )


def whitespace_tokens(text: Column) -> Column:
    """Split on spaces, tabs and line breaks, dropping empty tokens."""
    return array_remove(split(regexp_replace(text, r"[\t\r\n]", " "), " "), "")


def split_on_spaces(text: Column) -> Column:
    """Split on every space, keeping empty tokens so the text can be reconstructed exactly."""
    return split(text, " ")


def joined(tokens: Column) -> Column:
    """Join tokens into a single string, prefixing each token with a space."""
    return array_join(array_prepend(tokens, ""), " ")


def split_tokens(text: Column) -> Column:
    """Split a string produced by ``joined`` back into tokens."""
    return array_remove(split(text, " "), "")


def remove_stop_words(tokens_column: str, stop_words: Iterable[str]) -> Column:
    """Remove stop words from ``tokens_column``, preserving token order and duplicates."""
    return _filter_tokens(tokens_column, f"NOT {in_list_sql('token', stop_words)}")


def keep_listed_words(tokens_column: str, allowed_words: Iterable[str]) -> Column:
    """Keep only the tokens in ``allowed_words`` (the complement of ``remove_stop_words``)."""
    return _filter_tokens(tokens_column, in_list_sql("token", allowed_words))


def filter_stop_words_and_numbers(
    tokens_column: str, stop_words: Iterable[str], allowed_numbers: Iterable[str]
) -> Column:
    """Remove non-numeric stop words and any numeric tokens not in ``allowed_numbers``."""
    return _filter_tokens(
        tokens_column,
        rf"IF(token RLIKE r'\A\p{{N}}+\z', {in_list_sql('token', allowed_numbers)}, "
        f"NOT {in_list_sql('token', stop_words)})",
    )


def _filter_tokens(tokens_column: str, condition: str) -> Column:
    return expr(f"filter(`{tokens_column}`, token -> {condition})")
