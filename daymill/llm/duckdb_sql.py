"""Independent DuckDB SQL reference implementations of two corpus queries, run against the input tables."""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest(list_transform(range(1, greatest(len(words), 2)), lambda i: concat_ws(' ', words[i], words[i + 1])))
           AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n_shingles + y.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

RESPONSES_AND_REVISITS_SQL = """
SELECT page_id, payload_bytes, payload_digest, if(original = page_id, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           if(payload_bytes >= 100, min(page_id) OVER (PARTITION BY html), page_id) AS original
    FROM pages
)
"""
