"""DuckDB reference queries for the text jobs."""

from starsift.plans import inputs_sql as steps

PREPROCESS_CORPUS = f"""
WITH {steps.CORPUS}
SELECT review_id, rating, (tokens){steps.TO_TEXT} AS processed_text FROM tokenized"""

UNIQUE_TOKENS = f"""
WITH {steps.CORPUS}
SELECT review_id, firsts AS tokens, (len(tokens) - len(firsts))::INT AS n_repeats
FROM (
    SELECT *, list_filter(tokens, lambda w, i: list_position(tokens, w) = i) AS firsts
    FROM tokenized
)"""

_CLEANED_BY = "SELECT review_id, (review_text){} AS cleaned_text FROM reviews"

CLEAN_TEXT = _CLEANED_BY.format(steps.NORMALIZE_TEXT + steps.STRIP_NON_LETTERS)
CLEAN_KEEP_NUMBERS = _CLEANED_BY.format(
    steps.NORMALIZE_TEXT + ".regexp_replace(' +', ' ', 'g')"
)
KEEP_ALLOWED_CHARS = _CLEANED_BY.format(steps.KEEP_ALLOWED_CHARS)
EXPAND_CONTRACTIONS = _CLEANED_BY.format(steps.EXPAND_CONTRACTIONS)
SPACE_PUNCTUATION = _CLEANED_BY.format(steps.SPACE_PUNCTUATION)
EXPAND_THOUSANDS = _CLEANED_BY.format(steps.EXPAND_THOUSANDS)
FOLD_ABBREVIATIONS = _CLEANED_BY.format(
    steps.SPACE_PUNCTUATION + steps.FOLD_ABBREVIATIONS
)
STRIP_NON_LETTERS = _CLEANED_BY.format(steps.STRIP_NON_LETTERS)

SPLIT_JOINED_WORDS = f"""
SELECT review_id,
    replace(list_reduce(rules, {steps.APPLY_RULE}, review_text), chr(0), '') AS split_text
FROM (SELECT *, {steps.SPACED_RULES} AS rules FROM reviews)"""

WORD_TOKENIZE = f"""
WITH {steps.ALL_REVIEWS}, {steps.CLEANED}
SELECT review_id, (generate_subscripts(words, 1) - 1)::INT AS pos, unnest(words) AS word
FROM (SELECT review_id, (cleaned_text){steps.TO_WORDS} AS words FROM cleaned)"""

SPACE_SPLIT = "SELECT review_id, string_split(review_text, ' ') AS pieces FROM reviews"

REMOVE_STOPWORDS = f"""
WITH {steps.ALL_REVIEWS}, {steps.CLEANED},
stop_words AS (
    SELECT word FROM word_lists WHERE list_name IN ('base', 'additional') AND word IS NOT NULL
    EXCEPT SELECT word FROM word_lists WHERE list_name = 'allowed'
),
listed AS (
    SELECT review_id, lower(cleaned_text){steps.TO_WORDS} AS words,
        (SELECT coalesce(list(word), []) FROM stop_words) AS stops
    FROM cleaned
)
SELECT review_id, (kept){steps.TO_TEXT} AS kept_text, (len(words) - len(kept))::INT AS n_removed
FROM (SELECT *, list_filter(words, lambda w: w NOT IN stops) AS kept FROM listed)"""

_RAW_TOKENS = r"""
lists AS (SELECT * FROM word_lists WHERE word IS NOT NULL),
raw AS (
    SELECT review_id, regexp_extract_all(review_text, '[^ \t\r\n]+') AS pieces,
        (SELECT coalesce(list(word), []) FROM lists WHERE list_name = 'base') AS base,
        (SELECT coalesce(list(word), []) FROM lists WHERE list_name = 'numbers') AS numbers
    FROM reviews
)"""

CONTENT_WORD_FILTER = f"""
WITH {_RAW_TOKENS}
SELECT review_id, list_filter(pieces, lambda w: w NOT IN base) AS tokens FROM raw"""

CONTENT_OR_NUMBER_FILTER = rf"""
WITH {_RAW_TOKENS}
SELECT review_id, list_filter(pieces, lambda w:
    CASE WHEN regexp_full_match(w, '\pN+') THEN w IN numbers ELSE w NOT IN base END) AS tokens
FROM raw"""
