"""DuckDB reference queries for the sequence jobs."""

from starsift.plans import inputs_sql as steps

ENCODE_SEQUENCES = f"""
WITH {steps.ENCODED_CORPUS}
SELECT review_id, len(word_ids)::INT AS n_ids, list_resize(sequence, 300, 0) AS token_ids
FROM encoded"""

REMAP_TOKEN_IDS = f"""
WITH {steps.ENCODED_CORPUS},
marked AS (
    SELECT *, n BETWEEN 1 AND 10 AS is_rare, (SELECT max(token_id) FROM vocabulary) AS unk_id
    FROM steps JOIN vocabulary USING (token_id)
)
SELECT review_id,
    list_resize(list(if(is_rare, unk_id, token_id) ORDER BY pos), 300, 0) AS token_ids,
    (count(*) FILTER (is_rare))::INT AS n_unk
FROM marked GROUP BY review_id"""

DECODE_SEQUENCES = f"""
WITH {steps.ENCODED_CORPUS}
SELECT review_id, string_agg(shown_word, ' ' ORDER BY pos) AS decoded_text
FROM steps JOIN vocabulary USING (token_id) GROUP BY review_id"""

ENCODE_TOKENS = f"""
WITH {steps.ENCODED_FOR_SAVED_MODEL}
SELECT review_id, word_ids AS token_ids, (n_tokens - len(word_ids))::INT AS n_unknown
FROM encoded"""

PAD_SEQUENCES = f"""
WITH {steps.ENCODED_FOR_SAVED_MODEL}
SELECT review_id, list_resize(word_ids, 300, pad_id) AS token_ids FROM encoded"""

MARK_EOS = f"""
WITH {steps.ENCODED_FOR_SAVED_MODEL}
SELECT review_id, list_resize(sequence, 300, pad_id) AS token_ids FROM encoded"""
