"""Apply word-level tokenization rules once per distinct word in a batch.

Split rules without spaces, fused contractions and stop words each depend on a single word, and
most words in a batch are duplicates. The output matches that of ``apply_split_rules``, ``words``
and ``remove_stop_words``, which scan each text separately.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from starsift.functions.tokens import FUSED_CONTRACTIONS
from starsift.functions.word_splitting import SplitRule
from starsift.matrices import filter_lists

_REWRITES_PER_SEARCH = 64


def tokenize_by_word(
    cleaned_text: Column,
    rules: Sequence[SplitRule],
    stop_words: Sequence[str],
    as_text: bool = False,
) -> Column:
    """Tokenize text containing only a-z and spaces. Rules must not contain spaces.

    With ``as_text``, the output uses the ``joined`` format, so Spark receives one string per row
    instead of one per token.
    """
    rewrites = [
        (rule.joined, rule.spaced)
        for rule in rules
        if re.fullmatch("[a-z]+", rule.joined)
    ]
    rewrites += [
        (rf"\b{first}{second}\b", f"{first} {second}")
        for first, second in FUSED_CONTRACTIONS
    ]
    excluded_tokens = pa.array(["", *stop_words])

    @arrow_udf("string" if as_text else "array<string>")
    def tokenize_batch(texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        encoded_words = words.values.dictionary_encode()
        tokens_by_word = _tokenize_words(
            encoded_words.dictionary, rewrites, excluded_tokens
        )
        if as_text:
            text_by_word = _concat_pieces(
                tokens_by_word,
                pc.binary_replace_slice(tokens_by_word.values, 0, 0, " "),
            )
            return _concat_pieces(words, text_by_word.take(encoded_words.indices))
        tokens = tokens_by_word.take(encoded_words.indices)
        offsets = tokens.offsets.take(words.offsets)
        return pa.ListArray.from_arrays(offsets, tokens.values, mask=texts.is_null())

    return tokenize_batch(cleaned_text)


def _concat_pieces(lists: pa.ListArray, values: pa.Array) -> pa.Array:
    """Group ``values`` by the offsets of ``lists`` and concatenate each group into one string."""
    grouped = pa.ListArray.from_arrays(lists.offsets, values, mask=lists.is_null())
    return pc.binary_join(grouped, pa.scalar("", values.type))


def _tokenize_words(
    words: pa.Array, rewrites: Sequence[tuple[str, str]], excluded_tokens: pa.Array
) -> pa.ListArray:
    for start in range(0, len(rewrites), _REWRITES_PER_SEARCH):
        rewrite_chunk = rewrites[start : start + _REWRITES_PER_SEARCH]
        is_match = pc.match_substring_regex(
            words, "|".join(pattern for pattern, _ in rewrite_chunk)
        )
        if len(matches := words.filter(is_match)):
            for pattern, replacement in rewrite_chunk:
                matches = pc.replace_substring_regex(matches, pattern, replacement)
            words = pc.replace_with_mask(words, is_match, matches)
    tokens = pc.ascii_split_whitespace(words)
    return filter_lists(tokens, pc.invert(pc.is_in(tokens.flatten(), excluded_tokens)))
