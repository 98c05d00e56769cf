"""Independent DuckDB SQL reference implementations of the warehouse queries, run against the input tables."""

TRIP_DATE = "CAST(timezone('UTC', start_date) AS DATE)"
DATED_TRIPS = (
    f"SELECT *, {TRIP_DATE} AS trip_date FROM trips WHERE start_date IS NOT NULL"
)
TRIP_CALENDAR = f"""
SELECT CAST(unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY)) AS DATE) AS trip_date
FROM ({DATED_TRIPS})
"""


def _daily_fact_sql(source: str) -> str:
    return f"""
SELECT {TRIP_DATE} AS trip_date, start_station_id, count(*) AS total_trips,
       CAST(sum(duration_sec) AS BIGINT) AS sum_duration_sec, avg(duration_sec) AS avg_duration_sec
FROM {source} WHERE start_date IS NOT NULL GROUP BY 1, 2
"""


DAILY_FACT = _daily_fact_sql("trips")

STATION_DIMENSION = """
SELECT s.station_id, s.name AS station_name, r.name AS region_name, s.capacity
FROM stations s JOIN station_regions r USING (region_id)
"""

NONEMPTY_CHECKS = f"""
WITH fact AS ({DAILY_FACT}), counts AS (
    SELECT 'fact_table' AS check_name, CAST(NULL AS DATE) AS trip_date, count(*) AS row_count FROM fact
    UNION ALL SELECT 'dim_table', NULL, count(*) FROM ({STATION_DIMENSION})
    UNION ALL SELECT 'fact_day', trip_date, count(total_trips)
    FROM ({TRIP_CALENDAR}) LEFT JOIN fact USING (trip_date) GROUP BY trip_date
)
SELECT *, row_count > 0 AS passed FROM counts
"""

STATIONS_WITH_COUNT = "SELECT *, count(*) OVER () AS station_count FROM stations"

TWICE_APPENDED_FACT = f"""
SELECT * FROM ({_daily_fact_sql("(SELECT * FROM trips UNION ALL SELECT * FROM trips)")}) WHERE trip_date = DATE '2018-04-30'
"""

TWO_DAY_FACT = f"SELECT * FROM ({DAILY_FACT}) WHERE trip_date IN (DATE '2018-02-28', DATE '2018-03-01')"

DAY_READINESS = f"""
SELECT trip_date, CAST(coalesce(sum(total_trips), 0) AS BIGINT) AS raw_rows, count(total_trips) AS fact_rows,
       (SELECT count(*) FROM ({STATION_DIMENSION})) AS dim_rows,
       count(total_trips) > 0 AND EXISTS ({STATION_DIMENSION}) AS ready
FROM ({TRIP_CALENDAR}) LEFT JOIN ({DAILY_FACT}) USING (trip_date) GROUP BY trip_date
"""

DAILY_TOTALS = f"SELECT trip_date, count(*) AS sum_total_trips FROM ({DATED_TRIPS}) GROUP BY trip_date"

CHECKED_DAILY_TOTALS = (
    f"SELECT * FROM ({DAILY_TOTALS}) WHERE EXISTS ({STATION_DIMENSION})"
)

MARKER_NOTIFICATIONS = """
SELECT * FROM (
    SELECT CAST(try_strptime(split_part(object_path, '/', 4), '%Y%m%d') AS DATE) AS trip_date, created_at
    FROM signal_objects WHERE regexp_full_match(object_path, 'signal/staging/daily_warehouse/[0-9]{8}/_SUCCESS')
) WHERE trip_date IS NOT NULL
"""

SIGNALLED_DAILY_TOTALS = f"""
SELECT * FROM ({DAILY_TOTALS}) WHERE trip_date IN (SELECT trip_date FROM ({MARKER_NOTIFICATIONS}))
"""

RESUMED_BACKFILL = f"""
SELECT trip_date, sum_total_trips AS raw_rows, sum_total_trips AS fact_trips, CAST(1 AS BIGINT) AS markers,
       CASE WHEN trip_date < DATE '2018-04-01' THEN 1 ELSE 2 END AS finished_by
FROM ({DAILY_TOTALS})
"""

LATEST_DELIVERIES = """
SELECT * FROM late_trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC, arrival_id DESC) = 1
"""

CORRECTED_TRIPS = f"""
SELECT *, CAST(NULL AS BIGINT) AS arrival_id FROM trips WHERE trip_id NOT IN (SELECT trip_id FROM late_trips)
UNION ALL SELECT * EXCLUDE (arrival_id, received_at), arrival_id FROM ({LATEST_DELIVERIES})
"""

CORRECTED_DAILY_TOTALS = f"""
SELECT {TRIP_DATE} AS trip_date, count(*) AS sum_total_trips
FROM ({CORRECTED_TRIPS}) WHERE start_date IS NOT NULL GROUP BY 1
"""

RELOADED_FACT = f"""
WITH touched AS (
    SELECT {TRIP_DATE} AS day FROM ({LATEST_DELIVERIES})
    UNION SELECT {TRIP_DATE} FROM trips WHERE trip_id IN (SELECT trip_id FROM late_trips)
)
SELECT *, EXISTS (SELECT 1 FROM touched WHERE day = trip_date) AS reloaded FROM ({_daily_fact_sql(f"({CORRECTED_TRIPS})")})
"""

DISTINCT_TRIPS = """
SELECT *, count(*) OVER (PARTITION BY trip_id) AS id_versions
FROM (SELECT *, count(*) AS copies FROM trips GROUP BY ALL)
"""

LABELLED_NAMES = """
SELECT DATE '2021-10-20' AS partition_date, id, name FROM contacts
UNION ALL SELECT DATE '2021-10-21', doc_id, name FROM user_docs
"""

RETAINED_DAYS = f"""
SELECT trip_date, sum_total_trips AS row_count, timezone('UTC', CAST(trip_date + 31 AS TIMESTAMP)) AS expires_at
FROM ({DAILY_TOTALS}) WHERE trip_date >= DATE '2018-04-01'
"""

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def csv_fields(record: str) -> str:
    """Build SQL that splits a CSV record into unquoted fields, converting empty fields to null."""
    return f"""list_transform(
        regexp_extract_all({record} || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, ''))"""


def csv_integer(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN TRY_CAST({field} AS BIGINT) END"


def csv_decimal(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '{DECIMAL_PATTERN}') THEN TRY_CAST({field} AS DOUBLE) END"


def _csv_timestamp(field: str) -> str:
    return f"""CASE WHEN regexp_full_match({field}, '[0-9-]{{10}} [0-9:]{{8}}[.0-9]* UTC')
        THEN timezone('UTC', try_strptime({field}, ['%Y-%m-%d %H:%M:%S.%f UTC', '%Y-%m-%d %H:%M:%S UTC'])) END"""


VALIDATED_LINES = f"""
WITH split AS (
    SELECT *, {csv_fields("line")} AS f,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){{21}}') AS well_shaped
    FROM trip_csv_lines WHERE file_path LIKE '%.csv'
), typed AS (
    SELECT *, {{
        trip_id: f[1], duration_sec: {csv_integer("f[2]")}, start_date: {_csv_timestamp("f[3]")},
        start_station_name: f[4], start_station_id: f[5], end_date: {_csv_timestamp("f[6]")},
        end_station_name: f[7], end_station_id: f[8], bike_number: {csv_integer("f[9]")}, zip_code: f[10],
        subscriber_type: f[11], c_subscription_type: f[12], start_station_latitude: f[13],
        start_station_longitude: {csv_decimal("f[14]")}, end_station_latitude: {csv_decimal("f[15]")},
        end_station_longitude: {csv_decimal("f[16]")}, member_birth_year: {csv_integer("f[17]")},
        member_gender: f[18], bike_share_for_all_trip: f[19], start_station_geom: f[20], end_station_geom: f[21]
    }} AS trip FROM split
), fitted AS (
    SELECT *, CASE
        WHEN f[2] IS NOT NULL AND trip.duration_sec IS NULL THEN 'duration_sec'
        WHEN f[3] IS NOT NULL AND trip.start_date IS NULL THEN 'start_date'
        WHEN f[6] IS NOT NULL AND trip.end_date IS NULL THEN 'end_date'
        WHEN f[9] IS NOT NULL AND trip.bike_number IS NULL THEN 'bike_number'
        WHEN f[14] IS NOT NULL AND trip.start_station_longitude IS NULL THEN 'start_station_longitude'
        WHEN f[15] IS NOT NULL AND trip.end_station_latitude IS NULL THEN 'end_station_latitude'
        WHEN f[16] IS NOT NULL AND trip.end_station_longitude IS NULL THEN 'end_station_longitude'
        WHEN f[17] IS NOT NULL AND trip.member_birth_year IS NULL THEN 'member_birth_year'
    END AS misfit FROM typed
)
SELECT *, CASE
    WHEN NOT well_shaped THEN 'bad_shape'
    WHEN trip.trip_id IS NULL THEN 'missing_id'
    WHEN misfit IS NOT NULL THEN 'bad_value'
    WHEN CAST(timezone('UTC', trip.start_date) AS DATE) IS DISTINCT FROM folder_day THEN 'wrong_day'
END AS reason FROM fitted
"""

QUARANTINED_LINES = f"""
SELECT file_path, line_no, line, reason, CASE WHEN reason = 'bad_value' THEN misfit END AS bad_column
FROM ({VALIDATED_LINES}) WHERE reason IS NOT NULL
"""

LATEST_VALID_EXPORTS = f"""
WITH checked AS ({VALIDATED_LINES}), chosen AS (
    SELECT folder_day, max(export_no) AS export_no
    FROM (SELECT folder_day, export_no FROM checked GROUP BY ALL HAVING count(reason) = 0) GROUP BY folder_day
)
SELECT folder_day AS trip_date, export_no, trip.* FROM checked JOIN chosen USING (folder_day, export_no)
"""

LANDED_DAYS = f"""
WITH loaded AS (
    SELECT trip_date, max(export_no) AS export_no, count(*) AS raw_rows,
           count(DISTINCT [start_station_id]) AS fact_rows,
           CAST(sum(duration_sec) AS BIGINT) AS sum_duration_sec
    FROM ({LATEST_VALID_EXPORTS}) GROUP BY trip_date
)
SELECT trip_date, export_no, coalesce(raw_rows, 0) AS raw_rows, coalesce(fact_rows, 0) AS fact_rows, sum_duration_sec,
       dim_rows, export_no IS NOT NULL AND dim_rows > 0 AS ready, CASE WHEN dim_rows > 0 THEN raw_rows END AS mart_trips
FROM (
    SELECT DISTINCT folder_day AS trip_date, (SELECT count(*) FROM ({STATION_DIMENSION})) AS dim_rows
    FROM trip_csv_lines WHERE file_path LIKE '%.csv'
) LEFT JOIN loaded USING (trip_date)
"""

DAYS_UNDER_RETENTION = f"""
WITH counted AS (
    SELECT {TRIP_DATE} AS trip_date, count(*) FILTER (origin = 'first') AS first_trips,
           count(*) FILTER (origin = 'late') AS late, count(*) FILTER (origin = 'corrected') AS corrected
    FROM (
        SELECT 'first' AS origin, start_date FROM trips
        UNION ALL SELECT 'late', start_date FROM ({LATEST_DELIVERIES})
        UNION ALL SELECT 'corrected', start_date FROM ({CORRECTED_TRIPS})
    ) WHERE start_date IS NOT NULL GROUP BY 1
)
SELECT trip_date, trip_date < DATE '2018-04-09' AS expired, if(expired, 0, corrected) AS raw_rows,
       raw_rows AS fact_trips, if(expired, first_trips, corrected) AS mart_trips, if(expired, late, 0) AS refused_trips
FROM counted
"""


def _dimension_as_of_sql(days_query: str) -> str:
    """Build SQL for the distinct dimension rows as of each ``day`` returned by ``days_query``."""
    return f"""
SELECT DISTINCT day, s.station_id, s.name AS station_name, r.name AS region_name, s.capacity
FROM (
    SELECT day, (SELECT max(snapshot_day) FROM station_snapshots WHERE snapshot_day <= day) AS station_day,
           (SELECT max(snapshot_day) FROM region_snapshots WHERE snapshot_day <= day) AS region_day
    FROM ({days_query})
) JOIN station_snapshots s ON s.snapshot_day = station_day
JOIN region_snapshots r ON r.snapshot_day = region_day AND r.region_id = s.region_id
"""


DIMENSION_HISTORY = f"""
WITH days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS day_no, lead(day) OVER (ORDER BY day) AS next_day
    FROM (SELECT snapshot_day AS day FROM station_snapshots UNION SELECT snapshot_day FROM region_snapshots)
), runs AS (
    SELECT *, day_no - row_number() OVER (
        PARTITION BY station_id, station_name, region_name, capacity ORDER BY day
    ) AS run
    FROM ({_dimension_as_of_sql("SELECT day FROM days")}) JOIN days USING (day)
)
SELECT station_id, station_name, region_name, capacity, min(day) AS valid_from,
       CASE WHEN count(next_day) = count(*) THEN max(next_day) END AS valid_to
FROM runs GROUP BY station_id, station_name, region_name, capacity, run
"""

FACT_DIMENSION_AS_OF = f"""
WITH fact AS ({DAILY_FACT})
SELECT trip_date, start_station_id, station_name, region_name, capacity, station_id IS NOT NULL AS in_dimension,
       total_trips, sum_duration_sec
FROM fact LEFT JOIN ({_dimension_as_of_sql("SELECT DISTINCT trip_date AS day FROM fact")})
ON day = trip_date AND station_id = start_station_id
"""
