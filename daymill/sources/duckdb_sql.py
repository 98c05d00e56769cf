"""Independent DuckDB SQL reference implementations of the export queries, run against the input tables."""

ALL_CONTACTS = "SELECT * FROM contacts"

ALL_LATE_TRIPS = "SELECT * FROM late_trips"

FIRST_CONTACTS = """
SELECT CAST(row_number() OVER (ORDER BY id, name, street, city, zip) AS INTEGER) AS row_no, *
FROM contacts QUALIFY row_no <= 5
"""

CONTACT_DUMP_LINES = r"""
SELECT array_to_string(list_transform([CAST(id AS VARCHAR), name, street, city, zip], lambda text: coalesce(
    replace(replace(replace(replace(replace(replace(regexp_replace(text, '([\\,])', '\\\1', 'g'),
        chr(10), '\n'), chr(13), '\r'), chr(9), '\t'), chr(8), '\b'), chr(12), '\f'), chr(11), '\v'),
    '\N')), ',') AS line
FROM contacts
"""

TRIPS_BY_DAY_KEY = """
SELECT strftime(timezone('UTC', start_date), '%Y%m%d') AS day_key, * FROM trips WHERE start_date IS NOT NULL
"""

BIKE_USAGE = """
SELECT bike_number, count(*) AS total_trips, count(*) FILTER (duration_sec > 1800) AS long_rides,
       max(start_date) AS last_start
FROM trips GROUP BY bike_number
"""

TRIP_AND_LATE_TRIP_COUNT = (
    "SELECT (SELECT count(*) FROM trips) + (SELECT count(*) FROM late_trips) AS count"
)

ENVELOPED_USERS = """
SELECT place // 1000 + 1 AS envelope_no, place % 1000 + 1 AS record_no, doc_id, name, street, city, zip
FROM (SELECT *, row_number() OVER (ORDER BY doc_id) - 1 AS place FROM user_docs)
"""

USER_ENVELOPES = f"""
SELECT envelope_no, list(struct_pack(doc_id, name, street, city, zip) ORDER BY record_no) AS records
FROM ({ENVELOPED_USERS}) GROUP BY envelope_no
"""
