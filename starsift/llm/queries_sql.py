"""DuckDB reference queries for the jobs in ``queries`` that can be expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), words AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size, unnest(list_transform(
        range(1, len(words) - least(len(words), 13) + 2),
        lambda i: array_to_string(words[i : i + 12], ' '))) AS passage
    FROM words WHERE is_item AND len(words) > 0
), passages AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - size + 2)) AS start, unnest(list_transform(
        range(1, len(words) - size + 2),
        lambda i: array_to_string(words[i : i + size - 1], ' '))) AS passage
    FROM words, (SELECT DISTINCT size FROM windows) WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
        FROM passages JOIN windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM words LEFT JOIN hits ON id = doc_id
WHERE NOT is_item
"""

EXACT_COPIES = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(normalised) AS text_sha256
FROM (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS normalised
    FROM documents
)
WINDOW equal AS (PARTITION BY normalised)
"""

CONVERSATION_TURNS = """
SELECT conv_id, list({'role': role, 'text': text} ORDER BY turn NULLS FIRST, role, text) AS turns
FROM (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
)
GROUP BY conv_id
"""

# Expects a ``chats`` table with the output schema of CONVERSATION_TURNS.
TRIE_NODES = """
WITH prefixes AS (
    SELECT conv_id, depth, turns[1 : depth] AS prefix, depth = len(turns) AS ends_here,
        coalesce(strlen(turns[depth].text), 0) AS size
    FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM chats)
), members AS (
    SELECT conv_id, depth, size, ends_here, min(conv_id) OVER node AS smallest,
        bool_and(ends_here) OVER node AS is_leaf
    FROM prefixes WINDOW node AS (PARTITION BY prefix)
), onwards AS (
    SELECT *, lag(smallest) OVER path AS parent, lead(smallest) OVER path AS child,
        count_if(is_leaf AND conv_id = smallest) OVER below AS leaves,
        sum(size * (conv_id != smallest)::INT) OVER below AS saved
    FROM members
    WINDOW path AS (PARTITION BY conv_id ORDER BY depth),
        below AS (PARTITION BY conv_id ORDER BY depth DESC)
)
SELECT smallest AS conv_id, depth, min(parent) AS parent_conv_id, count(*) AS n_convs,
    count(DISTINCT child) AS n_children, sum(leaves)::BIGINT AS n_leaves,
    sum(saved)::BIGINT AS saved_tokens,
    sha256(coalesce(
        string_agg(onwards.conv_id::VARCHAR, ',' ORDER BY onwards.conv_id) FILTER (ends_here), ''
    )) AS ends_sha256
FROM onwards GROUP BY smallest, depth
"""

CONVERSATION_TRIE = f"WITH chats AS ({CONVERSATION_TURNS}) FROM ({TRIE_NODES})"
