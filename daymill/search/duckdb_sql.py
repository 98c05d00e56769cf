"""Independent reference implementations of the search queries, in DuckDB SQL over the input tables."""


def _tokenize_sql(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')"


def _unpivot_fields_sql(documents: str, fields: str = "name, street, city, zip") -> str:
    return f"SELECT doc_id, field, content FROM {documents} UNPIVOT (content FOR field IN ({fields}))"


def _postings(texts: str) -> str:
    return f"""
SELECT field, term, doc_id, count(*) AS tf, CAST(sum(count(*)) OVER (PARTITION BY doc_id, field) AS BIGINT) AS field_len
FROM (SELECT doc_id, field, unnest({_tokenize_sql("content")}) AS term FROM ({texts})) GROUP BY field, term, doc_id
"""


def _term_statistics_sql(postings: str) -> str:
    return f"""
SELECT field, term, count(*) AS doc_freq, CAST(sum(tf) AS BIGINT) AS total_tf, field_docs, avg_len
FROM ({postings}) JOIN (
    SELECT field, count(*) AS field_docs, avg(field_len) AS avg_len
    FROM (SELECT DISTINCT field, doc_id, field_len FROM ({postings})) GROUP BY field
) USING (field) GROUP BY ALL
"""


def _bm25_scores_sql(postings: str, searches: str, keys: str) -> str:
    return f"""
SELECT {keys}, doc_id, sum(
    ln(1 + (field_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * field_len / avg_len))
) AS score
FROM (SELECT DISTINCT {keys}, field, unnest({_tokenize_sql("text")}) AS term FROM ({searches}))
JOIN ({postings}) USING (field, term) JOIN ({_term_statistics_sql(postings)}) USING (field, term)
GROUP BY ALL
"""


def _top_ten_sql(scores: str, keys: str) -> str:
    return f"""
SELECT {keys}, CAST(row_number() OVER (PARTITION BY {keys} ORDER BY score DESC, doc_id) AS INTEGER) AS hit_rank,
       doc_id, score
FROM (SELECT * REPLACE (round(score, 6) AS score) FROM ({scores})) QUALIFY hit_rank <= 10
"""


def _unnest_clauses_sql(column: str) -> str:
    return f"""
SELECT request_id, CAST(generate_subscripts({column}, 1) AS INTEGER) AS clause_no, unnest({column}, recursive := true)
FROM search_requests
"""


USER_POSTINGS = _postings(_unpivot_fields_sql("user_docs"))

_THREE_BATCHES = """(
    SELECT row_number() OVER (ORDER BY name, street, city, zip) AS doc_id, * FROM (
        SELECT name, street, city, zip FROM user_docs
        UNION ALL SELECT name, street, city, zip FROM contacts
        UNION ALL SELECT name, street, city, zip FROM contacts
    )
)"""

APPENDED_TERM_STATISTICS = _term_statistics_sql(
    _postings(_unpivot_fields_sql(_THREE_BATCHES))
)

USERS_AND_MISSING_CONTACTS = """
SELECT name, street, city, zip FROM user_docs
UNION ALL (SELECT name, street, city, zip FROM contacts EXCEPT ALL SELECT name, street, city, zip FROM user_docs)
"""

_MATCH_SCORES = _bm25_scores_sql(
    USER_POSTINGS, _unnest_clauses_sql("match_clauses"), "request_id, clause_no"
)

TOP_HITS_PER_MATCH_CLAUSE = _top_ten_sql(_MATCH_SCORES, "request_id, clause_no")

_USERS_AND_CONTACTS = """(
    SELECT row_number() OVER (ORDER BY name, street, city, zip) AS doc_id, *
    FROM (SELECT name, street, city, zip FROM user_docs UNION ALL SELECT name, street, city, zip FROM contacts)
)"""

CLAUSE_TOTALS_PER_STAGE = f"""
SELECT unnest(['before', 'after']) AS stage, request_id, clause_no, count(doc_id) AS total_hits, max(score) AS top_score
FROM ({_unnest_clauses_sql("match_clauses")})
LEFT JOIN ({_bm25_scores_sql(_postings(_unpivot_fields_sql(_USERS_AND_CONTACTS)), _unnest_clauses_sql("match_clauses"), "request_id, clause_no")})
USING (request_id, clause_no) GROUP BY request_id, clause_no
"""

HITS_PER_TERM_CLAUSE = f"""
SELECT request_id, clause_no, doc_id, content AS field_value
FROM ({_unnest_clauses_sql("term_clauses")})
JOIN (SELECT *, {_tokenize_sql("content")} AS terms FROM ({_unpivot_fields_sql("user_docs")})) USING (field)
WHERE list_contains(terms, value)
"""

_SHORTHANDS = """
SELECT request_id, q[:strpos(q, ':') - 1] AS field, q[strpos(q, ':') + 1:] AS text
FROM search_requests WHERE contains(q, ':')
"""

TOP_HITS_PER_SHORTHAND = _top_ten_sql(
    _bm25_scores_sql(USER_POSTINGS, _SHORTHANDS, "request_id"), "request_id"
)

TOP_DOCUMENTS_PER_PASSAGE = _top_ten_sql(
    _bm25_scores_sql(
        _postings(_unpivot_fields_sql("documents", "text")),
        "SELECT *, 'text' AS field FROM benchmark",
        "item_id",
    ),
    "item_id",
)

_HITS = f"""
SELECT request_id, doc_id, coalesce(score, 0) AS score
FROM (
    SELECT *, unnest((SELECT list(doc_id) FROM user_docs)) AS doc_id FROM search_requests WHERE q IS NULL
) LEFT JOIN (
    SELECT request_id, doc_id, count(*) AS met, sum(score) AS score FROM (
        SELECT request_id, doc_id, score FROM ({_MATCH_SCORES})
        UNION ALL SELECT request_id, doc_id, 0 FROM ({HITS_PER_TERM_CLAUSE})
    ) GROUP BY ALL
) USING (request_id, doc_id)
WHERE coalesce(met, 0) = coalesce(len(match_clauses), 0) + coalesce(len(term_clauses), 0)
"""

TOP_HITS_PER_REQUEST = f"""
SELECT request_id, hit_rank, doc_id, score, name, street, city, zip
FROM ({_top_ten_sql(_HITS, "request_id")}) JOIN user_docs USING (doc_id)
"""

HIT_COUNTS = f"""
SELECT request_id, count(doc_id) AS total_hits
FROM search_requests LEFT JOIN ({_HITS}) USING (request_id) WHERE q IS NULL GROUP BY request_id
"""

CITY_FACETS = f"""
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY hits DESC, city) AS INTEGER) AS facet_rank,
       city, hits
FROM (
    SELECT request_id, lower(trim(city, ' ')) AS city, count(*) AS hits
    FROM ({_HITS}) JOIN user_docs USING (doc_id) GROUP BY 1, 2
) WHERE city <> '' QUALIFY facet_rank <= 10
"""

PAGED_USERS = """
SELECT doc_id, place // 500 + 1 AS page_no, CAST(place % 500 + 1 AS INTEGER) AS page_pos,
       count(*) OVER () AS total_hits, name, street, city, zip
FROM (SELECT *, row_number() OVER (ORDER BY doc_id) - 1 AS place FROM user_docs)
"""

COMMON_TERMS = f"""
SELECT field, term, count(*) AS approx_docs FROM ({USER_POSTINGS})
GROUP BY field, term HAVING count(*) * 200 >= (SELECT count(*) FROM user_docs)
"""
