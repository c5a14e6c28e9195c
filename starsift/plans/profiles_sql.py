"""DuckDB reference queries for the exact profiling jobs."""

from starsift.plans import inputs_sql as steps

REVIEW_INTAKE_AUDIT = f"""
WITH {steps.CORPUS},
judged AS (
    SELECT hotel_code, CASE
        WHEN NOT ({steps.IS_COMPLETE}) THEN 'incomplete'
        WHEN tokens IS NULL THEN 'repeated'
        WHEN NOT {steps.IS_RATED} THEN 'bad_rating'
        WHEN len(tokens) = 0 THEN 'no_tokens'
        ELSE 'usable' END AS outcome
    FROM reviews LEFT JOIN (SELECT review_id, tokens FROM tokenized) USING (review_id)
)
SELECT hotel_code, count(*) AS n_rows,
    count(*) FILTER (outcome = 'incomplete') AS n_incomplete,
    count(*) FILTER (outcome = 'repeated') AS n_repeated,
    count(*) FILTER (outcome = 'bad_rating') AS n_bad_rating,
    count(*) FILTER (outcome = 'no_tokens') AS n_no_tokens,
    count(*) FILTER (outcome = 'usable') AS n_usable
FROM judged GROUP BY hotel_code"""

SEQUENCE_LENGTH_PROFILE = f"""
WITH {steps.ENCODED_CORPUS},
lengths AS (SELECT unnest([50, 100, 200, 300, 500]) AS max_length),
tried AS (
    SELECT len(word_ids) AS n_ids, unnest((SELECT list(max_length) FROM lengths)) AS max_length
    FROM encoded
)
SELECT max_length, count(n_ids) AS n_reviews, count(*) FILTER (n_ids > max_length - 1) AS n_cut,
    sum(greatest(n_ids - (max_length - 1), 0))::BIGINT AS ids_lost,
    sum(greatest(max_length - 1 - n_ids, 0)) / nullif(count(n_ids) * max_length, 0) AS pad_share
FROM lengths LEFT JOIN tried USING (max_length) GROUP BY max_length"""

FREQUENCY_CUTOFF_PROFILE = f"""
WITH {steps.WORD_COUNTS}
SELECT n AS min_count, count(*) AS n_words_at,
    (sum(count(*)) OVER (ORDER BY n DESC))::BIGINT AS n_words_kept,
    (sum(sum(n)) OVER (ORDER BY n DESC))::BIGINT AS n_tokens_kept,
    n_tokens_kept / sum(sum(n)) OVER () AS token_share
FROM counts GROUP BY n"""

TOP_WORDS_BY_HOTEL = f"""
WITH {steps.CORPUS},
counts AS (
    SELECT hotel_code, if(rating IN ('1', '2'), 'low', 'high') AS side, word, count(*) AS n
    FROM occurrences JOIN chosen USING (review_id)
    WHERE rating IN ('1', '2', '4', '5') GROUP BY ALL
)
SELECT hotel_code, side,
    (row_number() OVER (PARTITION BY hotel_code, side ORDER BY n DESC, word))::INT AS place, word, n
FROM counts QUALIFY place <= 10"""

VOCABULARY_DRIFT = f"""
WITH {steps.CORPUS},
marked AS (SELECT *, word NOT IN (SELECT word FROM model_vocab) AS is_unknown FROM occurrences)
SELECT strftime(make_timestamp(epoch_us(loaded_at)), '%Y-%m') AS load_month,
    count(DISTINCT review_id) AS n_reviews, count(word) AS n_tokens,
    count(*) FILTER (is_unknown) AS n_unknown,
    count(DISTINCT word) FILTER (is_unknown) AS n_unknown_words,
    n_unknown / nullif(n_tokens, 0) AS unknown_share
FROM chosen LEFT JOIN marked USING (review_id) GROUP BY load_month"""
