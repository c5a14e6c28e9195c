"""Normalise raw text to ASCII words in named stages that can also be run individually.

Character classes list every character instead of using ranges: Java matches an explicit list with
one table lookup, but a union of ranges with a chain of calls that is at least ten times slower.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_
from string import ascii_letters, digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, when

from starsift.functions.expressions import let


class RewriteRule(NamedTuple):
    """A case-sensitive replacement of ``old`` with ``new``, applied in one left-to-right pass."""

    old: str
    new: str
    is_regex: bool = False


# Cleaning rules in execution order. Saved models depend on these values.
STAGES: dict[str, tuple[RewriteRule, ...]] = {
    "keep_allowed_chars": (
        RewriteRule(rf"[^{ascii_letters}{digits} ^,!./'+\-:;<=]", " ", is_regex=True),
    ),
    "expand_contractions": (
        RewriteRule("what's", "what is "),
        RewriteRule("'s", " "),
        RewriteRule("'ve", " have "),
        RewriteRule("can't", "cannot "),
        RewriteRule("n't", " not "),
        RewriteRule("i'm", "i am "),
        RewriteRule("'re", " are "),
        RewriteRule("'d", " would "),
        RewriteRule("'ll", " will "),
    ),
    "space_punctuation": (
        RewriteRule("[,./']", " ", is_regex=True),
        RewriteRule(r"[!^+\-=:]", " $0 ", is_regex=True),
    ),
    "expand_thousands": (RewriteRule("k(?<=[0-9]k)", "000", is_regex=True),),
    "fold_abbreviations": (
        RewriteRule(" e g ", " eg "),
        RewriteRule(" b g ", " bg "),
        RewriteRule(" u s ", " american "),
        RewriteRule(" 9 11 ", "911"),
        RewriteRule("e - mail", "email"),
        RewriteRule("j k", "jk"),
    ),
    "squeeze_spaces": (RewriteRule("  +", " ", is_regex=True),),
    "strip_non_letters": (
        RewriteRule(f"[^{ascii_letters}{digits} ]", " ", is_regex=True),
        RewriteRule("  +", " ", is_regex=True),
        RewriteRule("[0-9]+", " ", is_regex=True),
    ),
}
ALL_STAGES = tuple(STAGES)
STAGES_KEEPING_NUMBERS = ALL_STAGES[:-1]
_WORD_FORMING_STAGES = ALL_STAGES[: ALL_STAGES.index("squeeze_spaces")]
# The word-forming abbreviations as they appear after non-letters are replaced with spaces.
_ABBREVIATION_MARKERS = ("e g ", "b g ", "u s ", "e mail", "j k")


def _get_rewrite_rules(stages: Sequence[str]) -> list[RewriteRule]:
    unknown_stages = [stage for stage in stages if stage not in STAGES]
    if unknown_stages:
        raise ValueError(
            f"unknown cleaning stages {unknown_stages}; choose from {list(STAGES)}"
        )
    return [rule for stage in stages for rule in STAGES[stage]]


def clean(text: Column, stages: Sequence[str] = ALL_STAGES) -> Column:
    """Apply the given cleaning stages in order. The full set leaves only letters and spaces."""
    for old, new, is_regex in _get_rewrite_rules(stages):
        replace = regexp_replace if is_regex else F.replace
        text = replace(text, lit(old), lit(new))
    return text


def clean_words(text: Column) -> Column:
    """Produce the same words as ``clean`` in fewer passes, though the spacing may differ.

    Only abbreviations depend on which characters separate the letters. If no abbreviation marker
    is present, a single pass replaces all non-letters and any thousands suffix ``k`` with spaces.
    ``text`` is evaluated several times, so pass a column rather than an expensive expression.
    """
    expanded = when(text.contains("'"), _expand_contractions(text)).otherwise(text)
    fast_path = regexp_replace(expanded, f"[^{ascii_letters} ](?:k(?<=[0-9]k))?+", " ")
    slow_path = regexp_replace(
        clean(text, _WORD_FORMING_STAGES), f"[^{ascii_letters} ]", " "
    )

    def fall_back_if_abbreviated(words: Column) -> Column:
        has_marker = reduce(or_, map(words.contains, _ABBREVIATION_MARKERS))
        return when(has_marker, slow_path).otherwise(words)

    return let(fast_path, fall_back_if_abbreviated)


def _expand_contractions(text: Column) -> Column:
    """Apply the ``expand_contractions`` stage, skipping contractions absent from the text.

    This is safe because no expansion creates a new contraction. A ``contains`` check is several
    times cheaper than a replacement pass, and replacing the empty string returns immediately.
    """
    expanded = text
    for old, new, _ in STAGES["expand_contractions"]:
        expanded = F.replace(
            expanded, when(text.contains(old), old).otherwise(""), lit(new)
        )
    return expanded


def clean_string(text: str, stages: Sequence[str] = ALL_STAGES) -> str:
    """Apply the ``clean`` rules to a Python string, for use inside custom pandas functions."""
    for old, new, is_regex in _get_rewrite_rules(stages):
        if is_regex:
            text = re.sub(old, new.replace("$0", r"\g<0>"), text)
        else:
            text = text.replace(old, new)
    return text
