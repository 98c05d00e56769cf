"""Independent DuckDB SQL reference implementations of the analytics queries over the input tables."""

from daymill.plans.duckdb_sql import DATED_TRIPS, TRIP_DATE

_STATION_REGIONS_SQL = """
SELECT DISTINCT station_id AS start_station_id, r.name AS region_name
FROM stations JOIN station_regions r USING (region_id) WHERE r.name IS NOT NULL
"""

REGION_DAILY_METRICS_SQL = f"""
SELECT trip_date, region_name, count(*) AS total_trips, count(DISTINCT start_station_id) AS active_stations,
       avg(duration_sec) AS avg_duration_sec
FROM ({DATED_TRIPS}) LEFT JOIN ({_STATION_REGIONS_SQL}) USING (start_station_id) GROUP BY ALL
"""

BUSIEST_STATIONS_SQL = f"""
SELECT week_start, region_name,
       CAST(row_number() OVER (region_week ORDER BY total_trips DESC, station_id) AS INTEGER) AS station_rank,
       station_id, total_trips, total_trips / sum(total_trips) OVER region_week AS region_share
FROM (
    SELECT CAST(date_trunc('week', trip_date) AS DATE) AS week_start, region_name, start_station_id AS station_id,
           count(*) AS total_trips
    FROM ({DATED_TRIPS}) JOIN ({_STATION_REGIONS_SQL}) USING (start_station_id) GROUP BY ALL
) WINDOW region_week AS (PARTITION BY week_start, region_name) QUALIFY station_rank <= 10
"""

ROLLING_WEEKLY_METRICS_SQL = f"""
SELECT start_station_id, d.trip_date, count(*) FILTER (t.trip_date = d.trip_date) AS total_trips,
       count(*) FILTER (d.trip_date - t.trip_date < 7) AS trips_7d,
       count(*) FILTER (d.trip_date - t.trip_date BETWEEN 7 AND 13) AS trips_prior_7d, count(*) AS trips_to_date,
       avg(duration_sec) FILTER (d.trip_date - t.trip_date < 7) AS avg_duration_7d
FROM (SELECT DISTINCT start_station_id, trip_date FROM ({DATED_TRIPS})) d
JOIN ({DATED_TRIPS}) t USING (start_station_id)
WHERE t.trip_date <= d.trip_date GROUP BY 1, 2
"""

HOURLY_FLOW_SQL = """
WITH events AS (
    SELECT start_station_id AS station_id, start_date AS moment, -1 AS change FROM trips
    UNION ALL SELECT end_station_id, end_date, 1 FROM trips
), hours AS (
    SELECT station_id, date_trunc('hour', timezone('UTC', moment)) AS clock_hour,
           count(*) FILTER (change < 0) AS departures, count(*) FILTER (change > 0) AS arrivals
    FROM events WHERE station_id IS NOT NULL AND moment IS NOT NULL GROUP BY 1, 2
), balanced AS (
    SELECT station_id, timezone('UTC', clock_hour) AS hour_start, departures, arrivals,
           CAST(sum(arrivals - departures) OVER (
               PARTITION BY station_id, CAST(clock_hour AS DATE) ORDER BY clock_hour
           ) AS BIGINT) AS day_balance,
           (SELECT max(capacity) FROM stations s WHERE s.station_id = hours.station_id) AS capacity
    FROM hours
)
SELECT *, abs(day_balance) > capacity AS over_capacity FROM balanced
"""

NAME_HISTORY_SQL = f"""
WITH daily AS (
    SELECT start_station_id AS station_id, trip_date, start_station_name AS station_name
    FROM ({DATED_TRIPS}) WHERE start_station_id IS NOT NULL AND start_station_name IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY start_station_id, trip_date ORDER BY count(*) DESC, start_station_name) = 1
), changes AS (
    SELECT * FROM daily
    QUALIFY station_name IS DISTINCT FROM lag(station_name) OVER (PARTITION BY station_id ORDER BY trip_date)
)
SELECT station_id, CAST(row_number() OVER history AS INTEGER) AS version_no, station_name, trip_date AS valid_from,
       lead(trip_date) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY station_id ORDER BY trip_date)
"""

ROUTE_METRICS_SQL = """
WITH routes AS (
    SELECT start_station_id, end_station_id, count(*) AS total_trips, median(CAST(duration_sec AS DOUBLE)) AS middle
    FROM trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL
)
SELECT r.start_station_id, r.end_station_id, r.total_trips,
       r.total_trips / sum(r.total_trips) OVER (PARTITION BY r.start_station_id) AS origin_share,
       coalesce(back.total_trips, 0) AS reverse_trips, r.middle AS median_duration_sec
FROM routes r LEFT JOIN routes back
ON back.start_station_id = r.end_station_id AND back.end_station_id = r.start_station_id
"""

RELOCATIONS_SQL = """
SELECT from_station_id, start_station_id AS to_station_id, count(*) AS moves, count(DISTINCT bike_number) AS bikes,
       max(start_date) AS last_seen_at
FROM (
    SELECT *, lag(end_station_id) OVER (
        PARTITION BY bike_number ORDER BY start_date, trip_id, start_station_id NULLS LAST, end_station_id NULLS LAST
    ) AS from_station_id
    FROM (SELECT DISTINCT bike_number, start_date, trip_id, start_station_id, end_station_id FROM trips)
    WHERE bike_number IS NOT NULL AND start_date IS NOT NULL
) WHERE from_station_id <> start_station_id GROUP BY 1, 2
"""


def _build_connected_components_sql(
    nodes_sql: str, edges_sql: str, output_columns: str
) -> str:
    return f"""
WITH RECURSIVE links(a, b) AS (SELECT * FROM ({edges_sql})), reach(node, other) AS (
    SELECT node, node FROM ({nodes_sql}) listed(node) WHERE node IS NOT NULL
    UNION SELECT node, b FROM reach JOIN links ON a = other
)
SELECT * FROM (SELECT node, min(other), count(other) FROM reach GROUP BY node) components({output_columns})
"""


STATION_COMPONENTS_SQL = _build_connected_components_sql(
    "SELECT start_station_id FROM trips UNION SELECT end_station_id FROM trips",
    "SELECT start_station_id, end_station_id FROM trips UNION SELECT end_station_id, start_station_id FROM trips",
    "station_id, component_id, component_size",
)

_NORMALISED_USERS_SQL = r"""(
    SELECT doc_id, nullif(trim(regexp_replace(lower(COLUMNS('^(name|street|zip)$')), '[ \t\n\r]+', ' ', 'g'), ' '), '')
    FROM user_docs
)"""

IDENTITY_GROUPS_SQL = _build_connected_components_sql(
    "SELECT doc_id FROM user_docs",
    " UNION ".join(
        f"SELECT x.doc_id, y.doc_id FROM {_NORMALISED_USERS_SQL} x JOIN {_NORMALISED_USERS_SQL} y USING ({join_keys})"
        for join_keys in ("name, street", "name, zip", "street, zip")
    ),
    "doc_id, group_id, group_size",
)

SEGMENT_ROLLUP_SQL = f"""
SELECT CAST(3 - grouping(trip_month) - grouping(rider_type) - grouping(gender) AS INTEGER) AS depth,
       trip_month, rider_type, gender, count(*) AS total_trips, count(DISTINCT bike_number) AS bikes,
       avg(duration_sec) AS avg_duration_sec
FROM (
    SELECT *, CAST(date_trunc('month', {TRIP_DATE}) AS DATE) AS trip_month,
           nullif(lower(trim(subscriber_type, ' ')), '') AS rider_type,
           nullif(lower(trim(member_gender, ' ')), '') AS gender
    FROM trips
) GROUP BY ROLLUP (trip_month, rider_type, gender)
"""
