"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM normalised
WINDOW same_text AS (PARTITION BY text)
"""

# Formatted length: 14 characters plus the role per block, 6 plus the text per turn, and 1 per backslash-escaped marker.
TRANSCRIPT_DIGESTS_SQL = r"""
WITH filled AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), turns AS (
    SELECT *, role IS DISTINCT FROM lag(role) OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text) AS opens,
        repeat(' ', 6) || text || if(opens, repeat(' ', 14) || role, '') AS padded
    FROM filled
), joined AS (
    SELECT conv_id,
        count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS all_turns,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS loss_text,
        sum(length(padded) + len(regexp_extract_all(padded, '<\\*(turn|text|/turn)>')))::BIGINT AS formatted_chars
    FROM turns
    GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(all_turns) AS turns_sha256, length(loss_text) AS loss_chars,
    sha256(loss_text) AS loss_sha256, formatted_chars
FROM joined
"""
