"""DuckDB reference queries for the vocabulary jobs."""

from starsift.plans import inputs_sql as steps

TERM_COUNTS = f"WITH {steps.WORD_COUNTS} SELECT word, n FROM counts"

FREQUENT_WORDS = f"""
WITH {steps.WORD_COUNTS}
SELECT word, n, row_number() OVER (ORDER BY word) AS word_no FROM counts WHERE n > 10"""

VOCAB_INDEX = (
    f"WITH {steps.WORD_COUNTS} SELECT word, n, n_reviews, token_id FROM counts"
)

VOCAB_CAP = f"WITH {steps.VOCABULARY} SELECT token_id, word, n FROM capped"

BUILD_VOCABULARY = (
    f"WITH {steps.VOCABULARY} SELECT token_id, word, n, shown_word FROM vocabulary"
)

REVERSE_VOCAB = f"WITH {steps.VOCABULARY} SELECT token_id, shown_word FROM vocabulary"

EXTEND_VOCABULARY = f"""
WITH {steps.WORD_COUNTS}
SELECT word, model_vocab.token_id, coalesce(n, 0) AS n, false AS is_new
FROM model_vocab LEFT JOIN counts USING (word)
UNION ALL
SELECT word, (SELECT max(token_id) FROM model_vocab) + row_number() OVER (ORDER BY token_id),
    n, true
FROM counts ANTI JOIN model_vocab USING (word) WHERE n > 10"""
