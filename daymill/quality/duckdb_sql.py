"""Independent DuckDB SQL reference implementations of the quality reports, run against the input tables."""

from pyspark.sql.types import StringType, StructField

from daymill.plans.duckdb_sql import (
    CORRECTED_DAILY_TOTALS,
    CORRECTED_TRIPS,
    DAILY_TOTALS,
    MARKER_NOTIFICATIONS,
    SIGNALLED_DAILY_TOTALS,
    TRIP_CALENDAR,
    TRIP_DATE,
)
from daymill.sources.schema_documents import load_bundled_schema


def _column_profile_sql(field: StructField) -> str:
    name = field.name
    is_string = field.dataType == StringType()
    empty_count = f"count(*) FILTER ({name} = '')" if is_string else "NULL"
    max_length = f"max(length({name}))" if is_string else "NULL"
    return f"""
SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
       count(DISTINCT {name}) AS distinct_count, {empty_count} AS empty_count, {max_length} AS max_length
FROM trips
"""


TRIP_COLUMN_PROFILE = "UNION ALL".join(
    map(_column_profile_sql, load_bundled_schema("trips"))
)

DAILY_QUALITY_ISSUES = f"""
SELECT {TRIP_DATE} AS trip_date, count(*) AS total_rows, count(*) - count(DISTINCT trip_id) AS extra_id_rows,
       count(*) FILTER (start_station_id IS NULL) AS null_station,
       count(start_station_id) FILTER (NOT known) AS unknown_station,
       count(*) FILTER (duration_sec IS NULL) AS null_duration,
       count(*) FILTER (duration_sec <= 0) AS nonpositive_duration,
       count(*) FILTER (
           abs(CAST(duration_sec AS HUGEINT) * 1000000 - epoch_us(end_date) + epoch_us(start_date)) > 2000000
       ) AS duration_mismatch
FROM (SELECT *, EXISTS (SELECT 1 FROM stations WHERE station_id = start_station_id) AS known FROM trips) GROUP BY 1
"""

VOLUME_ANOMALIES = f"""
WITH days AS (
    SELECT trip_date, coalesce(sum_total_trips, 0) AS total_trips
    FROM ({TRIP_CALENDAR}) LEFT JOIN ({DAILY_TOTALS}) USING (trip_date)
), compared AS (
    SELECT d.trip_date, d.total_trips, CAST(median(earlier.total_trips) AS DOUBLE) AS expected_trips
    FROM days d LEFT JOIN days earlier ON d.trip_date - earlier.trip_date IN (7, 14, 21, 28) GROUP BY ALL
)
SELECT *, CASE WHEN total_trips = 0 THEN 'empty' WHEN expected_trips IS NULL THEN 'no_history'
               WHEN total_trips < expected_trips / 2 THEN 'low' WHEN total_trips > expected_trips * 2 THEN 'high'
               ELSE 'ok' END AS status
FROM compared
"""


def _station_day_totals_sql(source: str) -> str:
    return f"""
SELECT {TRIP_DATE} AS day, start_station_id AS station, count(*) AS trips, CAST(sum(duration_sec) AS BIGINT) AS seconds
FROM {source} WHERE start_date IS NOT NULL GROUP BY 1, 2
"""


STALE_STATION_DAYS = f"""
SELECT coalesce(l.day, s.day) AS trip_date, coalesce(l.station, s.station) AS start_station_id,
       coalesce(l.trips, 0) AS loaded_trips, coalesce(s.trips, 0) AS source_trips,
       coalesce(l.seconds, 0) AS loaded_duration_sec, coalesce(s.seconds, 0) AS source_duration_sec
FROM ({_station_day_totals_sql("trips")}) l FULL JOIN ({_station_day_totals_sql(f"({CORRECTED_TRIPS})")}) s
ON l.day = s.day AND l.station IS NOT DISTINCT FROM s.station
WHERE loaded_trips <> source_trips OR loaded_duration_sec <> source_duration_sec
"""

DIMENSION_JOIN_AUDIT = """
WITH counted AS (
    SELECT id AS station_id,
           (SELECT count(*) FROM stations s WHERE s.station_id = id) AS station_rows,
           (SELECT count(*) FROM stations s JOIN station_regions USING (region_id) WHERE s.station_id = id) AS dim_rows,
           (SELECT count(*) FROM trips WHERE start_station_id = id) AS trip_rows
    FROM (SELECT station_id AS id FROM stations UNION SELECT start_station_id FROM trips) WHERE id IS NOT NULL
)
SELECT *, CASE WHEN station_rows = 0 THEN 'unknown_station' WHEN dim_rows = 0 THEN 'dropped'
               WHEN dim_rows = 1 THEN 'ok' ELSE 'multiplied' END AS status
FROM counted
"""

SIGNAL_GAPS = f"""
SELECT trip_date, coalesce(sum_total_trips, 0) AS trip_rows, count(DISTINCT created_at) AS announcements,
       min(created_at) AS first_ready_at,
       CAST(floor((epoch_us(min(created_at)) - epoch_us(trip_date + 1)) / 1000000) AS BIGINT) AS delay_sec,
       CASE WHEN announcements = 0 THEN 'unannounced' WHEN trip_rows = 0 THEN 'no_data' ELSE 'ok' END AS status
FROM (SELECT * FROM ({DAILY_TOTALS}) FULL JOIN ({MARKER_NOTIFICATIONS}) USING (trip_date)) GROUP BY trip_date, sum_total_trips
"""

INDEX_DRIFT = """
WITH t AS (SELECT [name, street, city, zip] AS content, count(*) AS n FROM contacts GROUP BY 1),
     d AS (SELECT [name, street, city, zip] AS content, count(*) AS n FROM user_docs GROUP BY 1)
SELECT content[1] AS name, content[2] AS street, content[3] AS city, content[4] AS zip,
       coalesce(t.n, 0) AS table_rows, coalesce(d.n, 0) AS index_docs,
       CASE WHEN d.n IS NULL THEN 'not_indexed' WHEN t.n IS NULL THEN 'only_indexed' ELSE 'count_differs' END AS status
FROM t FULL JOIN d USING (content) WHERE t.n IS DISTINCT FROM d.n
"""

LAYER_GAPS = f"""
SELECT trip_date, coalesce(source.sum_total_trips, 0) AS source_trips, coalesce(raw.sum_total_trips, 0) AS raw_trips,
       raw_trips AS fact_trips, coalesce(mart.sum_total_trips, 0) AS mart_trips,
       CASE WHEN raw_trips <> source_trips THEN 'raw' WHEN mart_trips <> raw_trips THEN 'mart' END AS behind
FROM ({CORRECTED_DAILY_TOTALS}) source FULL JOIN ({DAILY_TOTALS}) raw USING (trip_date)
LEFT JOIN ({SIGNALLED_DAILY_TOTALS}) mart USING (trip_date)
"""
