"""Independent DuckDB batch queries that compute each streaming job's expected final state from the input tables."""

from daymill.feeds.duckdb_sql import (
    ACCEPTED_PEOPLE_RECORDS_SQL,
    CREW_OBSERVATIONS_SQL,
    VALID_RESPONSES_SQL,
)
from daymill.plans.duckdb_sql import (
    VALIDATED_LINES,
    CORRECTED_DAILY_TOTALS,
    DAILY_FACT,
    SIGNALLED_DAILY_TOTALS,
    LATEST_DELIVERIES,
)
from daymill.search.duckdb_sql import USER_POSTINGS

FINAL_FACT = DAILY_FACT

FINAL_MART = SIGNALLED_DAILY_TOTALS

MART_AFTER_LATE_TRIPS = f"""
SELECT * FROM ({CORRECTED_DAILY_TOTALS}) WHERE trip_date IN (SELECT trip_date FROM ({DAILY_FACT}))
"""

LATEST_LATE_TRIPS = LATEST_DELIVERIES

BIKE_SESSIONS = """
WITH marked AS (
    SELECT *, coalesce(epoch_us(start_date) - lag(epoch_us(start_date)) OVER bike >= 7200000000, true) AS opens
    FROM trips WHERE bike_number IS NOT NULL AND start_date IS NOT NULL
    WINDOW bike AS (PARTITION BY bike_number ORDER BY start_date)
)
SELECT bike_number, min(start_date) AS first_start, max(start_date) AS last_start, count(*) AS total_trips,
       CAST(sum(duration_sec) AS BIGINT) AS sum_duration_sec
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY bike_number ORDER BY start_date) AS session FROM marked)
GROUP BY bike_number, session
"""

EXPORT_STATUS = f"""
SELECT *, export_no IS NOT DISTINCT FROM max(export_no) FILTER (bad_lines = 0) OVER (PARTITION BY folder_day)
       AS is_current
FROM (
    SELECT folder_day, export_no, count(DISTINCT file_path) AS files, count(*) - count(reason) AS good_lines,
           count(reason) AS bad_lines,
           CAST(coalesce(sum(trip.duration_sec) FILTER (reason IS NULL), 0) AS BIGINT) AS sum_duration_sec
    FROM ({VALIDATED_LINES}) GROUP BY 1, 2
)
"""

CONVERSION_LOG = f"""
SELECT file_id, count(record_no) > 0 AS accepted, count(*) FILTER (record_no > 0) AS record_count,
       CAST(coalesce(sum(
           8 - list_count([name, street, city, state]) - list_count([age, zip]) - list_count([lng, lat])
       ) FILTER (record_no > 0), 0) AS BIGINT) AS null_count
FROM people_csv_files LEFT JOIN ({ACCEPTED_PEOPLE_RECORDS_SQL}) USING (file_id) GROUP BY file_id
"""

CREW_ROSTER = f"""
SELECT name, craft, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS responses,
       bool_or(response_id = (
           SELECT response_id FROM ({VALID_RESPONSES_SQL}) ORDER BY fetched_at DESC, response_id DESC LIMIT 1
       )) AS aboard
FROM ({CREW_OBSERVATIONS_SQL}) GROUP BY name, craft
"""

VOCABULARY = f"""
SELECT field, term, count(*) AS doc_freq, CAST(sum(tf) AS BIGINT) AS total_tf, min(sent_at) AS first_sent_at
FROM ({USER_POSTINGS}) JOIN user_docs USING (doc_id) GROUP BY field, term
"""
