"""DuckDB reference SQL for the exact and near-duplicate queries, written for clarity rather than scale."""

EXACT_DUPLICATES_SQL = """
SELECT
    doc_id,
    max(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[start : start + 3], ' ')
        FOR start IN generate_series(1, least(len(words), greatest(len(words) - 3, 1)))
    ]) AS shingles
    FROM worded
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS doc_id, b.doc_id AS other
    FROM postings AS a JOIN postings AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.other
),
components AS (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY doc_id)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN components USING (doc_id)
"""
