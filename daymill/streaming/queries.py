"""Entry points that run the streaming jobs on a folder of input tables.

Each function replays whole tables through its job in several chunks, restarting the job from its
checkpoint between chunks, and returns the final persisted state.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daymill.plans.late_trips import reload_affected_days
from daymill.plans.markers import WAREHOUSE_JOB
from daymill.plans.queries import FACT_COLUMNS, MART_COLUMNS, fact_trips_daily
from daymill.plans.warehouse import Warehouse
from daymill.session import make_scratch_path
from daymill.sources.inputs import ADDRESS_FIELDS, read_input
from daymill.sources.schema_documents import load_bundled_schema
from daymill.sources.tables import (
    BatchTable,
    DatePartitionedTable,
    Table,
    create_scratch_namespace,
)
from daymill.streaming import documents, feeds, mart, trips
from daymill.streaming.batches import StreamConfig
from daymill.streaming.replay import replay
from daymill.streaming.shards import ShardIngest


def stream_fact_trips_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the daily fact table incrementally from a stream of trips."""
    fact = DatePartitionedTable(
        spark,
        f"{create_scratch_namespace(spark, 'live')}.fact_trips_daily",
        "trip_date",
    )
    trips_df = read_input(spark, sf_dir, "trips").select(
        "start_date", "start_station_id", "duration_sec"
    )
    replay(trips_df, partial(trips.maintain_fact, fact=fact))
    return fact.read().select(*FACT_COLUMNS)


def stream_trip_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest version of each late trip from a stream with duplicate and out-of-order records."""
    late_trips_df = read_input(spark, sf_dir, "late_trips")
    table = DatePartitionedTable(
        spark, f"{create_scratch_namespace(spark, 'live')}.late_trips", "trip_date"
    )
    replay(late_trips_df, partial(trips.upsert_late_trips, table=table))
    return table.read().select(*late_trips_df.columns)


def stream_bike_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize a stream of trips by bike, using a two-hour inactivity gap."""
    trips_df = read_input(spark, sf_dir, "trips").select(
        "bike_number", "start_date", "duration_sec"
    )
    table = DatePartitionedTable(
        spark, f"{create_scratch_namespace(spark, 'live')}.bike_sessions", "trip_date"
    )
    replay(trips_df, partial(trips.maintain_bike_sessions, table=table))
    return trips.bike_sessions(table)


def stream_mart_on_signal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each daily mart partition when its marker appears in the notification stream."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.fact.overwrite_totals(fact_trips_daily(spark, sf_dir))
    replay(
        read_input(spark, sf_dir, "signal_objects"),
        partial(mart.follow_signals, warehouse=warehouse),
    )
    return warehouse.mart.read().select(*MART_COLUMNS)


def stream_shard_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all shard lines from a stream and return the status of each export."""
    ingest = ShardIngest(
        spark, create_scratch_namespace(spark, "ingest"), load_bundled_schema("trips")
    )
    replay(read_input(spark, sf_dir, "trip_csv_lines"), ingest.start)
    return ingest.export_status()


def stream_csv_to_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the people CSV files to JSON as they land and return the conversion log."""
    log = BatchTable(spark, f"{create_scratch_namespace(spark, 'conversion')}.log")
    job = partial(
        feeds.convert_files, target=make_scratch_path(spark, "people_arrays"), log=log
    )
    replay(read_input(spark, sf_dir, "people_csv_files"), job)
    return log.read().select("file_id", "accepted", "record_count", "null_count")


def stream_crew_roster(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the roster of past and current space crew from a stream of API responses."""
    roster = Table(spark, f"{create_scratch_namespace(spark, 'live')}.crew_roster")
    replay(
        read_input(spark, sf_dir, "api_responses"),
        partial(feeds.maintain_roster, roster=roster),
    )
    return roster.read()
