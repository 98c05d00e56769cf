"""CLI commands for loading, validating and maintaining a warehouse."""

from argparse import ArgumentParser, Namespace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from daymill.cli.options import (
    Commands,
    database_options,
    write_or_show,
    open_database,
    output_option,
    tables_option,
)
from daymill.functions.days import days_between
from daymill.plans import loads
from daymill.plans.backfill import backfill
from daymill.plans.landing import JdbcSource, LandingConfig, load_landing
from daymill.plans.late_trips import apply_trip_corrections, reload_affected_days
from daymill.plans.mart import build_mart_for_ready_days
from daymill.plans.shards import load_exports
from daymill.plans.station_history import extend_station_history
from daymill.plans.warehouse import Sources, Warehouse
from daymill.quality.reconcile import reconcile_layers
from daymill.session import materialize
from daymill.sources.csv_files import CsvFormat, read_csv
from daymill.sources.folders import list_dir
from daymill.sources.inputs import read_input
from daymill.sources.landed import read_shard_lines
from daymill.streaming.batches import StreamConfig
from daymill.streaming.mart import stream_from_marker_log


def register(commands: Commands) -> None:
    commands.add(
        "load",
        _load,
        _add_warehouse_options,
        _add_source_options,
        _add_day_option,
        _add_range_option,
        _add_as_of_option,
    )
    commands.add(
        "append", _append, _add_warehouse_options, _add_source_options, _add_day_option
    )
    commands.add(
        "backfill", _backfill, _add_warehouse_options, tables_option, _add_as_of_option
    )
    commands.add(
        "late-trips",
        _late_trips,
        _add_warehouse_options,
        tables_option,
        _add_as_of_option,
    )
    commands.add("history", _history, _add_warehouse_options, tables_option)
    commands.add(
        "mart", _mart, _add_warehouse_options, _add_day_option, _add_range_option
    )
    commands.add("audit", _audit, _add_warehouse_options, tables_option, output_option)

    follow_parser = commands.add("follow", _follow, _add_warehouse_options)
    follow_parser.add_argument(
        "--interval", help="keep running and look this often, such as '1 minute'"
    )

    landing_parser = commands.add(
        "load-landing",
        _load_landing,
        _add_warehouse_options,
        _add_day_option,
        _add_range_option,
        _add_as_of_option,
    )
    landing_parser.add_argument(
        "--trips", required=True, help="folder of YYYYMMDD/export-N/*.csv"
    )
    landing_parser.add_argument("--regions", required=True, help="CSV file or folder")
    landing_parser.add_argument(
        "--header",
        action="store_true",
        help="the files of stations and regions have one",
    )
    landing_parser.add_argument(
        "--split-by", help="integer column by which the database's stations are read"
    )
    stations_group = landing_parser.add_mutually_exclusive_group(required=True)
    stations_group.add_argument("--stations", help="CSV file or folder")
    stations_group.add_argument(
        "--database",
        help="JSON file with the settings of a database that has the table stations",
    )

    shards_parser = commands.add(
        "load-shards", _load_shards, _add_warehouse_options, output_option
    )
    shards_parser.add_argument("source", help="folder of YYYYMMDD/export-N/*.csv")

    snapshot_parser = commands.add(
        "snapshot", _snapshot, _add_warehouse_options, database_options
    )
    snapshot_parser.add_argument(
        "--select", default="SELECT * FROM stations", help="the export query"
    )

    expire_parser = commands.add(
        "expire", _expire, _add_warehouse_options, _add_as_of_option
    )
    expire_parser.add_argument("--keep-days", required=True, type=int)


def _add_warehouse_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="prefix of the warehouse's namespaces"
    )
    parser.add_argument(
        "--root", required=True, help="folder of its tables and landed files"
    )
    parser.add_argument(
        "--schemas",
        help="folder of schema documents to use in place of the bundled ones",
    )


def _add_source_options(parser: ArgumentParser) -> None:
    tables_option(parser)
    parser.add_argument(
        "--stations", help="landed CSV file or folder to read in place of the table"
    )
    parser.add_argument(
        "--regions", help="landed CSV file or folder to read in place of the table"
    )
    parser.add_argument(
        "--header", action="store_true", help="the landed files have one"
    )


def _add_as_of_option(parser: ArgumentParser) -> None:
    def parse_timestamp(text: str) -> datetime:
        parsed = datetime.fromisoformat(text)
        return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)

    parser.add_argument(
        "--as-of",
        type=parse_timestamp,
        help="the time by which days expire, UTC by default; now if left out",
    )


def _add_day_option(parser: ArgumentParser) -> None:
    parser.add_argument("--day", required=True, type=date.fromisoformat)


def _add_range_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--last-day",
        type=date.fromisoformat,
        help="end of a range that starts at --day",
    )


def _open(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.root, options.schemas)


def _get_requested_days(options: Namespace) -> list[date]:
    return days_between(options.day, options.last_day or options.day)


def _read_sources(warehouse: Warehouse, options: Namespace) -> Sources:
    def read_lookup_table(
        csv_path: str | None, schema_name: str, table_name: str
    ) -> DataFrame:
        if csv_path:
            return read_csv(
                warehouse.spark,
                csv_path,
                warehouse.schema(schema_name),
                CsvFormat(options.header),
            )
        return read_input(warehouse.spark, options.tables, table_name)

    return Sources(
        read_input(warehouse.spark, options.tables, "trips"),
        read_lookup_table(options.stations, "stations", "stations"),
        read_lookup_table(options.regions, "regions", "station_regions"),
    )


def _load(spark: SparkSession, options: Namespace) -> int:
    """Load a day or date range, run quality checks and mark the days that pass as ready."""
    warehouse = _open(spark, options)
    if options.last_day:
        report = loads.load_days(
            warehouse,
            _read_sources(warehouse, options),
            _get_requested_days(options),
            options.as_of,
        )
    else:
        report = loads.load_day(
            warehouse, _read_sources(warehouse, options), options.day, options.as_of
        )
    loads.announce(warehouse, report)
    return 0 if report.passed else 1


def _load_landing(spark: SparkSession, options: Namespace) -> int:
    """Load the requested days from landing zone CSV files through to the mart."""
    stations_source = options.stations or JdbcSource(
        open_database(spark, options), split_by=options.split_by
    )
    landing_config = LandingConfig(
        options.trips, stations_source, options.regions, CsvFormat(options.header)
    )
    return (
        0
        if load_landing(
            _open(spark, options),
            landing_config,
            _get_requested_days(options),
            options.as_of,
        ).passed
        else 1
    )


def _append(spark: SparkSession, options: Namespace) -> int:
    """Append a day to the raw history, then rebuild and validate its fact partition."""
    warehouse = _open(spark, options)
    return (
        0
        if loads.append_day(
            warehouse, _read_sources(warehouse, options), options.day
        ).passed
        else 1
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill every day that has not been fully loaded."""
    trips_df = read_input(spark, options.tables, "trips")
    backfill(
        _open(spark, options),
        trips_df,
        lambda days: print(f"{len(days)} days to go"),
        options.as_of,
    )


def _late_trips(spark: SparkSession, options: Namespace) -> None:
    """Reload unexpired days affected by late-arriving trips and mark them as ready again."""
    warehouse = _open(spark, options)
    late_trips_df = read_input(spark, options.tables, "late_trips")
    reloaded_days = reload_affected_days(
        warehouse,
        late_trips_df,
        options.as_of,
        read_input(spark, options.tables, "trips"),
    )
    print(
        f"reloaded {len(reloaded_days)} days; {warehouse.refused_trips.name} lists any trips of expired days"
    )


def _history(spark: SparkSession, options: Namespace) -> None:
    """Extend the station dimension history with unprocessed snapshots."""
    snapshot_dfs = (
        read_input(spark, options.tables, name)
        for name in ("station_snapshots", "region_snapshots")
    )
    extend_station_history(_open(spark, options), *snapshot_dfs)


def _mart(spark: SparkSession, options: Namespace) -> None:
    """Build the mart for the requested days that are marked as ready."""
    build_mart_for_ready_days(_open(spark, options), _get_requested_days(options))


def _audit(spark: SparkSession, options: Namespace) -> int:
    """Report unexpired days where a layer lags its upstream layer or the corrected source."""
    source_df = read_input(spark, options.tables, "trips")
    if "late_trips.parquet" in list_dir(spark, options.tables):
        source_df = apply_trip_corrections(
            source_df, read_input(spark, options.tables, "late_trips")
        )
    stale_days_df = materialize(
        reconcile_layers(_open(spark, options), source_df).dropna(subset="behind")
    )
    write_or_show(stale_days_df.orderBy("trip_date"), options)
    return 0 if stale_days_df.isEmpty() else 1


def _follow(spark: SparkSession, options: Namespace) -> None:
    """Build the mart for days marked as ready since the last run, once or continuously."""
    warehouse = _open(spark, options)
    stream_from_marker_log(
        warehouse, StreamConfig(warehouse.mart_progress, options.interval)
    ).awaitTermination()


def _load_shards(spark: SparkSession, options: Namespace) -> None:
    """Load each day's highest-numbered fully valid export of CSV shards and report rejected exports."""
    warehouse = _open(spark, options)
    lines_df = read_shard_lines(spark, options.source)
    write_or_show(
        load_exports(lines_df, warehouse.schema("trips"), warehouse.exported_trips),
        options,
    )


def _snapshot(spark: SparkSession, options: Namespace) -> None:
    """Overwrite raw stations from a relational database and publish the row count as a view."""
    loads.snapshot_stations(
        _open(spark, options),
        open_database(spark, options),
        options.select,
        options.split_by,
    )


def _expire(spark: SparkSession, options: Namespace) -> None:
    """Set and apply a retention period for raw trips and the fact table, which later loads also enforce."""
    warehouse = _open(spark, options)
    warehouse.set_retention(timedelta(options.keep_days))
    print(f"days before {warehouse.apply_retention(options.as_of)} have expired")
