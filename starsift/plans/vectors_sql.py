"""DuckDB reference queries for the word vector jobs."""

from starsift.plans import inputs_sql as steps

_MATRIX = """
matrix AS (
    SELECT token_id, word, CASE
        WHEN word = 'PAD' THEN repeat([0.001::DOUBLE], 300)
        WHEN word = 'EOS' THEN repeat([0.999::DOUBLE], 300)
        WHEN word = 'UNK' OR vector IS NULL THEN repeat([0::DOUBLE], 300)
        ELSE vector::DOUBLE[] END AS vector
    FROM vocabulary LEFT JOIN word_vectors USING (word)
)"""

EMBEDDING_MATRIX = (
    f"WITH {steps.VOCABULARY}, {_MATRIX} SELECT token_id, word, vector FROM matrix"
)

SPECIAL_TOKENS = f"""
WITH {steps.VOCABULARY},
fills (word, value) AS (VALUES ('PAD', 0.001), ('EOS', 0.999), ('UNK', 0.555))
SELECT token_id, word, repeat([value::DOUBLE], 300) AS vector
FROM vocabulary JOIN fills USING (word)"""

EMBED_SEQUENCES = f"""
WITH {steps.ENCODED_CORPUS}, {_MATRIX},
means AS (
    SELECT review_id, dimension, count(*)::INT AS n_positions, avg(value) AS mean
    FROM steps JOIN (
        SELECT token_id, unnest(vector) AS value, generate_subscripts(vector, 1) AS dimension
        FROM matrix
    ) USING (token_id)
    GROUP BY ALL
)
SELECT review_id, n_positions, list(mean ORDER BY dimension) AS mean_vector
FROM means GROUP BY ALL"""

MISSING_WORD_VECTORS = f"""
WITH {steps.VOCABULARY},
folded AS (
    SELECT translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word,
        min(word) AS other_case
    FROM word_vectors GROUP BY 1
)
SELECT word, token_id, n, n / (SELECT sum(n) FROM capped) AS token_share, other_case
FROM capped ANTI JOIN word_vectors USING (word) LEFT JOIN folded USING (word)"""
