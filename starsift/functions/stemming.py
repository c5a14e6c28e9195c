"""The classic English Snowball stemmer (Porter2; Porter, 2001) as a column expression.

R1 is the region after the first consonant that follows a vowel, and R2 is defined the same way
within R1. Both are represented by their start offsets. A ``y`` that acts as a consonant is
temporarily marked as ``Y`` during stemming.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    try_element_at,
    when,
)

from starsift.functions.expressions import constant, let

# Exceptions and suffix tables from the published algorithm.
IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
INVARIANT_WORDS = "sky news howe atlas cosmos bias andes".split()
INVARIANT_SINGULARS = (
    "inning outing canning herring earring proceed exceed succeed".split()
)
R1_PREFIXES = "gener commun arsen".split()
STEP_2_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
STEP_3_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
STEP_4_SUFFIXES = "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split()

_SYLLABLE = "[^aeiouy]*+[aeiouy]*+[^aeiouy]?"
_BEFORE_R1 = f"^(?:{'|'.join(R1_PREFIXES)}|{_SYLLABLE})"
_ENDS_IN_SHORT_SYLLABLE = "[^aeiouy][aeiouy][^aeiouywxY]$|^[aeiouy][^aeiouy]$"


def stem(word: Column) -> Column:
    """Stem a word of lowercase ASCII letters, e.g. ``running`` becomes ``run``."""
    exceptions = {
        **IRREGULAR_STEMS,
        **{invariant: invariant for invariant in INVARIANT_WORDS},
        **{
            singular + suffix: singular
            for singular in INVARIANT_SINGULARS
            for suffix in ("", "s")
        },
    }
    regular_stem = let(regexp_replace(word, "(^|[aeiouy])y", "$1Y"), _strip_suffixes)
    return coalesce(
        when(length(word) <= 2, word),
        try_element_at(constant(exceptions, "map<string, string>"), word),
        replace(regular_stem, lit("Y"), lit("y")),
    )


def _strip_suffixes(word: Column) -> Column:
    r1 = length(regexp_extract(word, _BEFORE_R1, 0))
    r2 = length(regexp_extract(word, _BEFORE_R1 + _SYLLABLE, 0))

    def step_1a(base: Column, suffix: Column) -> Column:
        return (
            when(suffix == "sses", _append_suffix(base, "ss"))
            .when(
                suffix.startswith("ie") & (length(base) > 1), _append_suffix(base, "i")
            )
            .when(suffix.startswith("ie"), _append_suffix(base, "ie"))
            .when((suffix == "s") & base.rlike("[aeiouy]."), base)
        )

    def step_1b(base: Column, suffix: Column) -> Column:
        is_short = (length(base) == r1) & base.rlike(_ENDS_IN_SHORT_SYLLABLE)
        adjusted_base = when(
            base.rlike("(?:at|bl|iz)$") | is_short, _append_suffix(base, "e")
        ).otherwise(regexp_replace(base, r"([bdfgmnprt])\1$", "$1"))
        return when(
            suffix.startswith("eed"),
            when(length(base) >= r1, _append_suffix(base, "ee")),
        ).when(base.rlike("[aeiouy]"), adjusted_base)

    def step_2(base: Column, suffix: Column) -> Column:
        has_valid_ending = (
            when(suffix == "ogi", base.endswith("l"))
            .when(suffix == "li", base.rlike("[cdeghkmnrt]$"))
            .otherwise(True)
        )
        return when(
            has_valid_ending & (length(base) >= r1),
            _replace_suffix(base, suffix, STEP_2_SUFFIXES),
        )

    def step_3(base: Column, suffix: Column) -> Column:
        region_start = when(suffix == "ative", r2).otherwise(r1)
        return when(
            length(base) >= region_start, _replace_suffix(base, suffix, STEP_3_SUFFIXES)
        )

    def step_4(base: Column, suffix: Column) -> Column:
        return when(
            (length(base) >= r2) & ((suffix != "ion") | base.rlike("[st]$")), base
        )

    def step_5(base: Column, suffix: Column) -> Column:
        in_r1 = length(base) >= r1
        in_r2 = length(base) >= r2
        is_silent_e = (suffix == "e") & (
            in_r2 | (in_r1 & ~base.rlike(_ENDS_IN_SHORT_SYLLABLE))
        )
        return when(is_silent_e | (in_r2 & base.endswith("l")), base)

    stemmed = _rewrite_suffix(word, ("sses", "ied", "ies", "s", "us", "ss"), step_1a)
    stemmed = _rewrite_suffix(
        stemmed, ("eed", "eedly", "ed", "edly", "ing", "ingly"), step_1b
    )
    stemmed = regexp_replace(stemmed, "[yY]$(?<=.[^aeiouy].)", "i")
    stemmed = _rewrite_suffix(stemmed, STEP_2_SUFFIXES, step_2)
    stemmed = _rewrite_suffix(stemmed, STEP_3_SUFFIXES, step_3)
    stemmed = _rewrite_suffix(stemmed, STEP_4_SUFFIXES, step_4)
    return _rewrite_suffix(stemmed, ("e", "l"), step_5)


def _rewrite_suffix(
    word: Column, suffixes: Iterable[str], rule: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``rule(base, suffix)`` to the longest matching suffix; a null result keeps the word."""

    def rewrite(bound_word: Column) -> Column:
        def apply_rule(suffix: Column) -> Column:
            base = left(bound_word, length(bound_word) - length(suffix))
            return coalesce(
                when(suffix != "", let(base, lambda b: rule(b, suffix))), bound_word
            )

        return let(
            regexp_extract(bound_word, f"(?:{'|'.join(suffixes)})$", 0), apply_rule
        )

    return let(word, rewrite)


def _append_suffix(base: Column, suffix: str) -> Column:
    return concat(base, lit(suffix))


def _replace_suffix(
    base: Column, suffix: Column, replacements: dict[str, str]
) -> Column:
    return concat(base, constant(replacements, "map<string, string>")[suffix])
