"""Split concatenated words using an ordered list of rules.

Each rule replaces ``word1word2`` with ``word1 word2 `` in the output of the previous rule, so
the rules cannot be merged into one replacement. However, they only insert spaces, so a rule can
match only if its joined form occurs in the original text. A single regex finds these candidate
rules for each text, and the rest are skipped. Rules that themselves contain a space are the
exception and are always applied.

The text is evaluated twice, so pass a column rather than an expensive expression.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from itertools import chain, groupby
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_union,
    flatten,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    transform,
)

from starsift.functions.expressions import constant, let

_SPACES_PER_REPLACEMENT = 2
_INITIALS_PER_GUARD = 5


class SplitRule(NamedTuple):
    word1: str
    word2: str

    @property
    def joined(self) -> str:
        return self.word1 + self.word2

    @property
    def spaced(self) -> str:
        return f"{self.word1} {self.word2} "


def apply_split_rules(text: Column, rules: Sequence[SplitRule]) -> Column:
    """Apply the split rules to the text in order."""
    return aggregate(
        _candidate_rules(text, rules),
        text,
        lambda acc, index: _apply_rule(acc, index, rules),
    )


def split_joined(text: Column, rules: Sequence[SplitRule]) -> Column:
    """Run ``apply_split_rules`` on raw text, then remove NUL characters."""
    return replace(apply_split_rules(text, rules), lit("\0"), lit(""))


def count_rule_hits(text: Column, rules: Sequence[SplitRule]) -> Column:
    """Return an array of ``(rule_index, n)`` with the replacement count of each matching rule."""

    def accumulate_hits(acc: Column, index: Column) -> Column:
        def record_hit(updated_text: Column) -> Column:
            added_bytes = octet_length(updated_text) - octet_length(acc["text"])
            hit_count = (added_bytes / _SPACES_PER_REPLACEMENT).cast("int")
            hit = struct(index.alias("rule_index"), hit_count.alias("n"))
            return struct(
                updated_text.alias("text"), array_append(acc["hits"], hit).alias("hits")
            )

        return let(_apply_rule(acc["text"], index, rules), record_hit)

    initial_state = struct(text, array()).cast(
        "struct<text: string, hits: array<struct<rule_index: int, n: int>>>"
    )
    hits = aggregate(_candidate_rules(text, rules), initial_state, accumulate_hits)[
        "hits"
    ]
    return F.filter(hits, lambda hit: hit["n"] > 0)


def _apply_rule(text: Column, index: Column, rules: Sequence[SplitRule]) -> Column:
    joined_forms = constant([rule.joined for rule in rules], "array<string>")
    replacements = constant([rule.spaced for rule in rules], "array<string>")
    return replace(text, joined_forms[index], replacements[index])


def _candidate_rules(text: Column, rules: Sequence[SplitRule]) -> Column:
    """Return the indexes of the rules that could match the text, in ascending order."""
    indexes_by_form = defaultdict(list)
    unconditional_indexes = []
    for index, rule in enumerate(rules):
        (
            unconditional_indexes
            if " " in rule.joined
            else indexes_by_form[rule.joined]
        ).append(index)
    candidates = constant(unconditional_indexes, "array<int>")
    if not indexes_by_form:
        return candidates

    # The regex captures only the longest form at each position, so include its prefixes' rules too.
    prefix_indexes = {
        form: [
            index
            for end in range(len(form))
            for index in indexes_by_form.get(form[: end + 1], ())
        ]
        for form in indexes_by_form
    }
    rule_lookup = constant(prefix_indexes, "map<string, array<int>>")
    forms = array_distinct(
        regexp_extract_all(text, lit(_build_search_pattern(sorted(indexes_by_form))), 1)
    )
    matched_indexes = flatten(transform(forms, lambda form: rule_lookup[form]))
    return sort_array(array_union(matched_indexes, candidates))


def _build_search_pattern(forms: list[str]) -> str:
    """Build a regex that captures the longest form at every position, including overlaps.

    Java tries alternatives sequentially. Lookahead guards reject most positions within a character
    or two and narrow the rest to the alternatives for a few initial letters.
    """
    forms_by_initial = _group_by_initial(forms)
    buckets = [
        list(chain(*forms_by_initial[start : start + _INITIALS_PER_GUARD]))
        for start in range(0, len(forms_by_initial), _INITIALS_PER_GUARD)
    ]
    alternatives = "|".join(
        _build_lookahead(bucket) + _build_alternation(bucket) for bucket in buckets
    )
    return f"{_build_lookahead(forms)}(?=({alternatives}))"


def _build_lookahead(forms: list[str]) -> str:
    """Build a lookahead with one character class per position, up to the shortest form's length."""
    char_classes = (re.escape("".join(sorted(set(chars)))) for chars in zip(*forms))
    return "(?={})".format("".join(f"[{chars}]" for chars in char_classes))


def _build_alternation(forms: list[str]) -> str:
    """Build a regex alternation from sorted, distinct strings, factoring out common prefixes."""
    prefix = commonprefix(forms)
    suffixes = [form[len(prefix) :] for form in forms if form != prefix]
    if not suffixes:
        return re.escape(prefix)
    branches = "|".join(map(_build_alternation, _group_by_initial(suffixes)))
    return f"{re.escape(prefix)}(?:{branches}{'|' if prefix in forms else ''})"


def _group_by_initial(forms: list[str]) -> list[list[str]]:
    return [list(group) for _, group in groupby(forms, lambda form: form[0])]
