"""Entry points for running the warehouse jobs on a directory of input tables.

Functions that write data start from an empty warehouse in the shared scratch directory and return
the results read back from it.
"""

from contextlib import suppress
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_add

from daymill.functions.days import (
    date_in_days,
    day_end,
    create_days_df,
    collect_distinct_days,
    collect_date_range,
)
from daymill.operators.ordering import number_rows
from daymill.operators.tally import sum_by_key
from daymill.operators.versions import deduplicate_with_counts
from daymill.plans.backfill import backfill, get_backfill_status
from daymill.plans.checks import run_nonempty_checks
from daymill.plans.landing import LandingConfig, load_landing
from daymill.plans.late_trips import (
    merge_late_trips,
    reload_affected_days,
    write_merge_target,
)
from daymill.plans.markers import WAREHOUSE_JOB
from daymill.plans.mart import build_mart_for_ready_days, build_mart_from_signals
from daymill.plans.shards import load_exports, quarantine_lines
from daymill.plans.star_schema import (
    FACT_KEY,
    build_daily_fact,
    aggregate_daily_totals,
    filter_dated_trips,
    build_station_dimension,
)
from daymill.plans.station_history import extend_station_history, join_dimension_as_of
from daymill.plans.warehouse import Sources, Warehouse
from daymill.session import make_scratch_path
from daymill.sources.inputs import read_input
from daymill.sources.landed import write_shard_lines
from daymill.sources.schema_documents import load_bundled_schema
from daymill.sources.tables import DatePartitionedTable, Table, create_scratch_namespace

FACT_COLUMNS = (*FACT_KEY, "total_trips", "sum_duration_sec", "avg_duration_sec")
MART_COLUMNS = ("trip_date", "sum_total_trips")


def fact_trips_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate trip counts and durations by day and start station over the full history."""
    return build_daily_fact(read_input(spark, sf_dir, "trips"))


def mart_total_trips_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the fact table into daily trip totals over the full history, ignoring completion markers."""
    return aggregate_daily_totals(fact_trips_daily(spark, sf_dir))


def dim_stations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return stations joined to their region names."""
    return build_station_dimension(
        read_input(spark, sf_dir, "stations"),
        read_input(spark, sf_dir, "station_regions"),
    )


def dim_stations_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the station dimension history from snapshots before April 2018, then apply the remaining ones twice."""
    warehouse = Warehouse.in_scratch(spark)
    is_before_cutoff = col("snapshot_day") < date(2018, 4, 1)
    stations, regions = _read_snapshots(spark, sf_dir)
    for batch_filter in (is_before_cutoff, ~is_before_cutoff, ~is_before_cutoff):
        extend_station_history(
            warehouse, stations.filter(batch_filter), regions.filter(batch_filter)
        )
    return warehouse.dimension_history.read()


def fact_dimension_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the daily fact table to the station name, region and capacity as of each trip date."""
    warehouse = Warehouse.in_scratch(spark)
    extend_station_history(warehouse, *_read_snapshots(spark, sf_dir))
    return join_dimension_as_of(
        fact_trips_daily(spark, sf_dir), warehouse.dimension_history.read()
    ).select(
        *FACT_KEY,
        "station_name",
        "region_name",
        "capacity",
        "in_dimension",
        "total_trips",
        "sum_duration_sec",
    )


def _read_snapshots(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, sf_dir, "station_snapshots"), read_input(
        spark, sf_dir, "region_snapshots"
    )


def warehouse_nonempty_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report row-count checks for the fact table, each of its days and the dimension table."""
    return run_nonempty_checks(
        fact_trips_daily(spark, sf_dir), dim_stations(spark, sf_dir)
    )


def mart_after_signal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the fact table, then build the mart for days that have a marker object."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.fact.overwrite_totals(fact_trips_daily(spark, sf_dir))
    build_mart_from_signals(warehouse, read_input(spark, sf_dir, "signal_objects"))
    return warehouse.mart.read().select(*MART_COLUMNS)


def warehouse_backfill_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interrupt a backfill when it reaches April 2018, resume it and return each day's status."""

    def interrupt_at_april(remaining_days: list[date]) -> None:
        if remaining_days[0] >= date(2018, 4, 1):
            raise InterruptedError

    warehouse = Warehouse.in_scratch(spark)
    trips = read_input(spark, sf_dir, "trips")
    with suppress(InterruptedError):
        backfill(warehouse, trips, progress=interrupt_at_april)
    backfill(warehouse, trips)
    return get_backfill_status(warehouse)


def trips_upsert_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the trips table after upserting late trips; ``arrival_id`` is set on the upserted rows."""
    trips = read_input(spark, sf_dir, "trips")
    table = DatePartitionedTable(
        spark, f"{create_scratch_namespace(spark, 'upsert')}.trips", "trip_date"
    )
    write_merge_target(table, trips)
    merge_late_trips(table, read_input(spark, sf_dir, "late_trips"))
    return table.read().select(*trips.columns, "arrival_id")


def trips_remove_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write deduplicated trips with an occurrence count per row and a version count per trip id."""
    table = Table(spark, f"{create_scratch_namespace(spark, 'repair')}.trips")
    table.replace(
        deduplicate_with_counts(read_input(spark, sf_dir, "trips"), "trip_id")
    )
    return table.read()


def shard_day_load_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each day's latest fully valid export as raw trips, recording rejected exports in a separate table."""
    namespace = create_scratch_namespace(spark, "exports")
    schema = load_bundled_schema("trips")
    raw_table = DatePartitionedTable(spark, f"{namespace}.trips", "trip_date")
    rejected = load_exports(
        read_input(spark, sf_dir, "trip_csv_lines", spread=True), schema, raw_table
    )
    Table(spark, f"{namespace}.refused_exports").replace(rejected)
    return raw_table.read().select("trip_date", "export_no", *schema.names)


def shard_line_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load valid shard lines into a typed table and return the quarantined lines with their rejection reasons."""
    namespace = create_scratch_namespace(spark, "lines")
    valid_table = Table(spark, f"{namespace}.trips")
    quarantine_table = Table(spark, f"{namespace}.quarantine")
    lines = read_input(spark, sf_dir, "trip_csv_lines", spread=True)
    quarantine_lines(lines, load_bundled_schema("trips"), valid_table, quarantine_table)
    return quarantine_table.read().select(
        "file_path", "line_no", "line", "reason", "bad_column"
    )


def labelled_partition_replace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write contacts to two date partitions, then overwrite the second with user documents."""
    contacts = read_input(spark, sf_dir, "contacts").select("id", "name")
    users = read_input(spark, sf_dir, "user_docs").select(
        col("doc_id").alias("id"), "name"
    )
    table = DatePartitionedTable(
        spark, f"{create_scratch_namespace(spark, 'labelled')}.names", "partition_date"
    )
    table.replace_labelled(contacts, date(2021, 10, 20))
    table.replace_labelled(contacts, date(2021, 10, 21))
    table.replace_labelled(users, date(2021, 10, 21))
    return table.read().select("partition_date", "id", "name")


def partition_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the trip partitions left as of 1 May 2018 after applying effectively unlimited, then 30-day, retention."""
    as_of = datetime(2018, 5, 1, tzinfo=UTC)
    month = timedelta(days=30)
    table = DatePartitionedTable(
        spark, f"{create_scratch_namespace(spark, 'retention')}.trips", "trip_date"
    )
    table.overwrite(filter_dated_trips(read_input(spark, sf_dir, "trips")))
    for retention in (timedelta(milliseconds=9_999_999_999_999), month):
        table.expire(retention, as_of)
    daily_counts = table.read().groupBy("trip_date").agg(count("*").alias("row_count"))
    return daily_counts.withColumn(
        "expires_at", day_end(date_add("trip_date", month.days))
    )
