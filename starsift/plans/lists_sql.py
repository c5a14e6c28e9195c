"""DuckDB reference queries for the word-list and split-rule jobs."""

from starsift.plans import inputs_sql as steps

STOPWORD_SET = f"""
WITH {steps.STOP_WORDS}
SELECT word, (row_number() OVER (ORDER BY word))::INT AS word_no FROM stop_words"""

STOPWORD_IMPACT = f"""
WITH {steps.CORPUS},
uses AS (
    SELECT review_id, rating, word, count(*) AS n
    FROM (SELECT review_id, rating, unnest(words) AS word FROM tokenized) GROUP BY ALL
)
SELECT word, coalesce(sum(n), 0)::BIGINT AS n_removed, count(review_id) AS n_reviews,
    avg(CASE WHEN {steps.IS_RATED} THEN rating::INT END) AS mean_rating
FROM stop_words LEFT JOIN uses USING (word) GROUP BY word"""

SPLIT_RULE_HITS = f"""
WITH RECURSIVE {steps.DEDUPLICATED_REVIEWS}, {steps.CLEANED},
rules AS (SELECT *, row_number() OVER (ORDER BY rule_no) AS turn FROM split_rules),
passes (turn, text, n) AS (
    SELECT 0::BIGINT, lower(cleaned_text), 0::BIGINT FROM cleaned
    UNION ALL
    SELECT rules.turn, replace(text, word1 || word2, word1 || ' ' || word2 || ' '),
        len(string_split(text, word1 || word2)) - 1
    FROM passes JOIN rules ON rules.turn = passes.turn + 1
)
SELECT rule_no, word1, word2, coalesce(sum(n), 0)::BIGINT AS n_replacements,
    count(*) FILTER (n > 0) AS n_reviews
FROM rules LEFT JOIN passes USING (turn) GROUP BY ALL"""

SPLIT_RULE_CANDIDATES = f"""
WITH {steps.WORD_COUNTS},
halves AS (SELECT * FROM counts WHERE n > 10 AND length(word) >= 3)
SELECT rare.word, head.word AS word1, tail.word AS word2,
    rare.n, head.n AS n_word1, tail.n AS n_word2
FROM (SELECT *, unnest(range(1, length(word))) AS cut FROM counts WHERE n <= 10) AS rare
JOIN halves AS head ON head.word = rare.word[:cut]
JOIN halves AS tail ON tail.word = rare.word[cut + 1:]"""
