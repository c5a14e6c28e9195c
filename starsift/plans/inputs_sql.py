"""DuckDB common table expressions for the shared preprocessing steps.

These are straightforward reference implementations that share no code with the Spark jobs.
"""

REVIEW_COLUMNS = "hotel_code, review_title, review_text, rating, review_date"
IS_COMPLETE = " AND ".join(
    f"{column} IS NOT NULL" for column in REVIEW_COLUMNS.split(", ")
)
IS_RATED = "rating IN ('1', '2', '3', '4', '5')"

# Each of these defines the `chosen` CTE, the input reviews for the steps below.
ALL_REVIEWS = "chosen AS (SELECT * FROM reviews)"
REVIEWS_WITH_TEXT = "chosen AS (SELECT * FROM reviews WHERE review_text IS NOT NULL)"
DEDUPLICATED_REVIEWS = f"""
chosen AS (
    SELECT * FROM reviews WHERE {IS_COMPLETE}
    QUALIFY row_number() OVER (PARTITION BY {REVIEW_COLUMNS} ORDER BY review_id) = 1
)"""

# Text cleaning stages, written as function calls to chain onto a string expression.
KEEP_ALLOWED_CHARS = r".regexp_replace('[^A-Za-z0-9^,!./''+\-:;<=]', ' ', 'g')"
EXPAND_CONTRACTIONS = """
    .replace('what''s', 'what is ').replace('''s', ' ').replace('''ve', ' have ')
    .replace('can''t', 'cannot ').replace('n''t', ' not ').replace('i''m', 'i am ')
    .replace('''re', ' are ').replace('''d', ' would ').replace('''ll', ' will ')"""
SPACE_PUNCTUATION = r"""
    .regexp_replace('[,./'']', ' ', 'g').regexp_replace('[!^+\-=:]', ' \0 ', 'g')"""
EXPAND_THOUSANDS = r".regexp_replace('([0-9])k', '\1000', 'g')"
FOLD_ABBREVIATIONS = """
    .replace(' e g ', ' eg ').replace(' b g ', ' bg ').replace(' u s ', ' american ')
    .replace(' 9 11 ', '911').replace('e - mail', 'email').replace('j k', 'jk')"""
STRIP_NON_LETTERS = (
    ".regexp_replace('[^A-Za-z0-9]+', ' ', 'g').regexp_replace('[0-9]+', ' ', 'g')"
)
NORMALIZE_TEXT = (
    KEEP_ALLOWED_CHARS
    + EXPAND_CONTRACTIONS
    + SPACE_PUNCTUATION
    + EXPAND_THOUSANDS
    + FOLD_ABBREVIATIONS
)
TO_WORDS = """
    .regexp_extract_all('[A-Za-z]+')
    .list_transform(lambda w: CASE
        WHEN lower(w) IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna') THEN [w[:3], w[4:]]
        ELSE [w] END)
    .flatten()"""
TO_TEXT = ".list_transform(lambda w: ' ' || w).array_to_string('')"

CLEANED = f"""
cleaned AS (SELECT *, (review_text){NORMALIZE_TEXT}{STRIP_NON_LETTERS} AS cleaned_text FROM chosen)"""

STOP_WORDS = """
stop_words AS (
    SELECT word FROM word_lists WHERE list_name = 'base' AND word IS NOT NULL
    UNION (
        SELECT word FROM word_lists WHERE list_name = 'additional' AND word IS NOT NULL
        EXCEPT SELECT word FROM word_lists WHERE list_name = 'allowed'
    )
)"""

SPACED_RULES = """
    (SELECT coalesce(list(word1 || ' ' || word2 || ' ' ORDER BY rule_no), []) FROM split_rules)"""
APPLY_RULE = "lambda text, spaced: replace(text, replace(spaced, ' ', ''), spaced)"

TOKENIZED = f"""{CLEANED}, {STOP_WORDS},
separated AS (
    SELECT *, list_reduce(rules, {APPLY_RULE}, lower(cleaned_text)){TO_WORDS} AS words
    FROM (SELECT *, {SPACED_RULES} AS rules FROM cleaned)
),
tokenized AS MATERIALIZED (
    SELECT * EXCLUDE (rules, stops), list_filter(words, lambda w: w NOT IN stops) AS tokens
    FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stops FROM separated)
),
occurrences AS (
    SELECT review_id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS pos FROM tokenized
)"""

CORPUS = f"{DEDUPLICATED_REVIEWS}, {TOKENIZED}"

WORD_COUNTS = f"""{CORPUS},
counts AS (
    SELECT word, count(*) AS n, count(DISTINCT review_id) AS n_reviews,
        row_number() OVER (ORDER BY count(*) DESC, min([review_id, pos])) AS token_id
    FROM occurrences GROUP BY word
)"""

VOCABULARY = f"""{WORD_COUNTS},
capped AS (SELECT token_id::INT AS token_id, word, n FROM counts WHERE token_id <= 23412),
vocabulary AS (
    SELECT *, CASE WHEN n > 10 THEN word ELSE 'UNK' END AS shown_word FROM capped
    UNION ALL SELECT 0, 'PAD', 0, 'PAD'
    UNION ALL SELECT (count(*) + 1)::INT, 'EOS', 0, 'EOS' FROM capped
    UNION ALL SELECT (count(*) + 2)::INT, 'UNK', 0, 'UNK' FROM capped
)"""

_ENCODED = """
encoded AS (
    SELECT review_id, coalesce(known, []) AS word_ids, len(tokens) AS n_tokens,
        word_ids[:299] || [(SELECT token_id FROM vocabulary WHERE word = 'EOS')] AS sequence,
        (SELECT token_id FROM vocabulary WHERE word = 'PAD') AS pad_id
    FROM tokenized LEFT JOIN (
        SELECT review_id, list(token_id ORDER BY pos) AS known
        FROM occurrences JOIN vocabulary USING (word) GROUP BY review_id
    ) USING (review_id)
),
steps AS (
    SELECT review_id, unnest(sequence) AS token_id, generate_subscripts(sequence, 1) AS pos
    FROM encoded
)"""

ENCODED_CORPUS = f"{VOCABULARY}, {_ENCODED}"
ENCODED_FOR_SAVED_MODEL = f"""{REVIEWS_WITH_TEXT}, {TOKENIZED},
vocabulary AS (SELECT * FROM model_vocab), {_ENCODED}"""
