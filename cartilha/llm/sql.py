"""DuckDB SQL reference implementations of ``queries`` over a ``documents`` view, used by the tests."""

_LOWERCASE_TEXT_EXPR = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES = f"""
SELECT
    doc_id,
    max(doc_id) OVER equal_texts AS keep_id,
    count(*) OVER equal_texts AS group_size,
    row_number() OVER (equal_texts ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
    text_sha256
FROM (SELECT doc_id, sha256({_LOWERCASE_TEXT_EXPR}) AS text_sha256 FROM documents)
WINDOW equal_texts AS (PARTITION BY text_sha256)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
texts AS MATERIALIZED (SELECT row_number() OVER () AS text_id, doc_id, text FROM documents),
words AS (
    SELECT text_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS word_count
    FROM (SELECT text_id, regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '[^\x20\x09-\x0D]+') AS words FROM texts)
),
shingles AS (
    SELECT DISTINCT text_id, string_agg(word, ' ') OVER next_five AS shingle
    FROM words
    WINDOW next_five AS (PARTITION BY text_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(word_count - 4, 1)
),
sizes AS (SELECT text_id, doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (text_id) GROUP BY ALL),
shared AS (
    SELECT a.text_id AS left_text, b.text_id AS right_text, count(*) AS common
    FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT a.doc_id AS left_id, b.doc_id AS right_id
    FROM shared JOIN sizes AS a ON a.text_id = left_text JOIN sizes AS b ON b.text_id = right_text
    WHERE 100 * common >= 80 * (a.size + b.size - common)
),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, right_id FROM reached JOIN links ON other_id = left_id
)
SELECT doc_id, size AS n_shingles, component_id
FROM sizes LEFT JOIN (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
