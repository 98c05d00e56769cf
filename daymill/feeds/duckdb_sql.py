"""Independent DuckDB SQL reference implementations of the feed queries over the input tables."""

from daymill.plans.duckdb_sql import csv_decimal, csv_fields, csv_integer

_CSV_RECORDS_SQL = rf"""
WITH listed AS (
    SELECT file_id, regexp_extract_all(body || chr(10), '(?:"[^"]*"|[^"\n])*\n') AS texts
    FROM people_csv_files WHERE regexp_full_match(body || chr(10), '(("([^"]|"")*"|[^",\n]*)(,|\r?\n))*')
), trimmed AS (
    SELECT file_id,
           list_filter(list_transform(texts, lambda t: regexp_replace(t, '\r?\n$', '')), lambda t: t <> '') AS texts
    FROM listed
)
SELECT file_id, record_no, {csv_fields("record")} AS f
FROM (SELECT file_id, generate_subscripts(texts, 1) - 1 AS record_no, unnest(texts) AS record FROM trimmed)
"""

ACCEPTED_PEOPLE_RECORDS_SQL = f"""
SELECT file_id, record_no, f[1] AS name, {csv_integer("f[2]")} AS age, f[3] AS street, f[4] AS city, f[5] AS state,
       {csv_integer("f[6]")} AS zip, {csv_decimal("f[7]")} AS lng, {csv_decimal("f[8]")} AS lat
FROM ({_CSV_RECORDS_SQL})
QUALIFY bool_and(coalesce(CASE
    WHEN record_no = 0 THEN f = ['name', 'age', 'street', 'city', 'state', 'zip', 'lng', 'lat']
    ELSE len(f) = 8 AND (f[2] IS NULL OR age IS NOT NULL) AND (f[6] IS NULL OR zip IS NOT NULL)
         AND (f[7] IS NULL OR isfinite(lng)) AND (f[8] IS NULL OR isfinite(lat))
END, false)) OVER (PARTITION BY file_id)
"""

CONVERTED_PEOPLE_SQL = (
    f"SELECT * FROM ({ACCEPTED_PEOPLE_RECORDS_SQL}) WHERE record_no > 0"
)

INFERRED_COLUMN_TYPES_SQL = f"""
WITH tables AS (
    SELECT * FROM ({_CSV_RECORDS_SQL})
    QUALIFY min(len(f)) OVER (PARTITION BY file_id) = max(len(f)) OVER (PARTITION BY file_id)
), cells AS (
    SELECT file_id, record_no, generate_subscripts(f, 1) AS column_no, unnest(f) AS cell FROM tables
), valued AS (
    SELECT *, CASE WHEN record_no > 0 THEN cell END AS value FROM cells
)
SELECT file_id, CAST(column_no AS INTEGER) AS column_no, coalesce(max(cell) FILTER (record_no = 0), '') AS column_name,
       count(value) AS value_count, count(*) - 1 - count(value) AS null_count,
       CASE WHEN count(value) = 0 THEN 'empty'
            WHEN count({csv_integer("value")}) = count(value) THEN 'bigint'
            WHEN count({csv_decimal("value")}) = count(value) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM valued GROUP BY file_id, column_no
"""

# Duplicate column names are numbered sequentially. This assumes the header has no such suffixes already.
VALUES_WITH_INFERRED_TYPES_SQL = f"""
SELECT file_id, record_no, column_name || if(repeat > 0, '.' || repeat, '') AS column_name,
       CASE WHEN inferred_type = 'bigint' THEN {csv_integer("cell")} END AS bigint_value,
       CASE WHEN inferred_type = 'double' THEN {csv_decimal("cell")} END AS double_value,
       CASE WHEN inferred_type = 'string' THEN cell END AS string_value
FROM (SELECT file_id, record_no, generate_subscripts(f, 1) AS column_no, unnest(f) AS cell FROM ({_CSV_RECORDS_SQL}))
JOIN (
    SELECT *, row_number() OVER (PARTITION BY file_id, column_name ORDER BY column_no) - 1 AS repeat
    FROM ({INFERRED_COLUMN_TYPES_SQL})
) USING (file_id, column_no) WHERE record_no > 0
"""


def _extract_string_sql(record: str, key: str) -> str:
    return f"CASE WHEN json_type({record}, '$.{key}') = 'VARCHAR' THEN json_extract_string({record}, '$.{key}') END"


def _extract_integer_sql(record: str, key: str) -> str:
    return f"""CASE WHEN json_type({record}, '$.{key}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string({record}, '$.{key}') AS BIGINT) END"""


def _extract_number_sql(record: str, key: str) -> str:
    return f"""CASE WHEN json_type({record}, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN CAST(json_extract_string({record}, '$.{key}') AS DOUBLE) END"""


def _extract_object_array_sql(document: str, key: str) -> str:
    return f"""CASE WHEN json_type({document}, '$.{key}') = 'ARRAY'
        AND len(list_filter(json_type({document}, '$.{key}[*]'), lambda kind: kind <> 'OBJECT')) = 0
        THEN json_extract({document}, '$.{key}[*]') END"""


def _extract_person_sql(record: str) -> str:
    return f"""{_extract_string_sql(record, "name")} AS name, {_extract_integer_sql(record, "age")} AS age, {_extract_string_sql(record, "street")} AS street,
        {_extract_string_sql(record, "city")} AS city, {_extract_string_sql(record, "state")} AS state, {_extract_string_sql(record, "zip")} AS zip,
        {_extract_number_sql(record, "lng")} AS lng, {_extract_number_sql(record, "lat")} AS lat"""


_ENVELOPES_SQL = f"""
SELECT file_id, {_extract_object_array_sql("document", "records")} AS records
FROM (SELECT file_id, CASE WHEN json_valid(body) THEN body END AS document FROM people_json_files)
"""
_ENVELOPE_RECORDS_SQL = f"""
SELECT file_id, generate_subscripts(records, 1) AS record_no, unnest(records) AS record FROM ({_ENVELOPES_SQL})
"""

ENVELOPE_PEOPLE_SQL = f"SELECT file_id, record_no, {_extract_person_sql('record')} FROM ({_ENVELOPE_RECORDS_SQL})"

ENVELOPE_FIRST_RECORDS_SQL = f"SELECT file_id, len(records) AS record_count, {_extract_person_sql('records[1]')} FROM ({_ENVELOPES_SQL})"

FIELD_INVENTORY_SQL = f"""
WITH RECURSIVE walk AS (
    SELECT file_id, record_no, CAST([] AS VARCHAR[]) AS keys, record AS value FROM ({_ENVELOPE_RECORDS_SQL})
    UNION ALL
    SELECT file_id, record_no, list_append(keys, unnest(json_keys(value))), unnest(json_extract(value, '$.*'))
    FROM walk WHERE json_type(value) = 'OBJECT'
)
SELECT array_to_string(keys, '.') AS path,
       CASE coalesce(json_type(value), 'NULL') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(DISTINCT (file_id, record_no)) AS record_count, count(DISTINCT file_id) AS file_count
FROM walk WHERE json_type(value) IS DISTINCT FROM 'OBJECT' GROUP BY 1, 2
"""

_RESPONSES_SQL = f"""
WITH parsed AS (
    SELECT *, {_extract_integer_sql("document", "number")} AS number,
           list_transform({_extract_object_array_sql("document", "people")},
                          lambda p: {{craft: {_extract_string_sql("p", "craft")}, name: {_extract_string_sql("p", "name")}}}) AS people
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM api_responses)
)
SELECT response_id, fetched_at, number, people, CASE
    WHEN status IS NULL OR status >= 400 THEN 'http_error'
    WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
    WHEN number IS NULL OR people IS NULL THEN 'missing_key'
END AS fallback_reason FROM parsed
"""

VALID_RESPONSES_SQL = f"SELECT * FROM ({_RESPONSES_SQL}) WHERE fallback_reason IS NULL"

CREWS_WITH_FALLBACK_SQL = f"""
SELECT response_id, CASE WHEN fallback_reason IS NULL THEN number ELSE 12 END AS number,
       CASE WHEN fallback_reason IS NULL THEN people ELSE list_transform(range(1, 13),
            lambda seat: {{craft: CASE WHEN seat <= 9 THEN 'Alpha' ELSE 'Beta' END, name: 'Crew ' || seat}})
       END AS people,
       fallback_reason
FROM ({_RESPONSES_SQL})
"""

GREETINGS_SQL = f"""
SELECT response_id, person_no, fallback_reason IS NOT NULL AS used_fallback,
       person.name || ' is currently in space flying on the ' || person.craft || '! Hello! :)' AS sentence
FROM (SELECT *, generate_subscripts(people, 1) AS person_no, unnest(people) AS person FROM ({CREWS_WITH_FALLBACK_SQL}))
"""

CREW_OBSERVATIONS_SQL = f"""
SELECT DISTINCT response_id, fetched_at, person.name AS name, person.craft AS craft
FROM (SELECT *, unnest(people) AS person FROM ({VALID_RESPONSES_SQL}))
WHERE person.name IS NOT NULL AND person.craft IS NOT NULL
"""

CREW_STAYS_SQL = f"""
WITH days AS (
    SELECT name, craft, CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS responses
    FROM ({CREW_OBSERVATIONS_SQL}) GROUP BY ALL
)
SELECT name, craft, min(day) AS first_day, max(day) AS last_day, CAST(sum(responses) AS BIGINT) AS responses
FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY name, craft ORDER BY day) AS INTEGER) AS stay FROM days)
GROUP BY name, craft, stay
"""
