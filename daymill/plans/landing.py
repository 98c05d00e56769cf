"""Daily load from landing-zone files through to the data mart."""

from collections.abc import Collection
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from daymill.functions.days import date_in_days
from daymill.plans import loads
from daymill.plans.checks import LoadReport
from daymill.plans.mart import build_mart_for_ready_days
from daymill.plans.shards import load_exports
from daymill.plans.warehouse import Warehouse
from daymill.session import run_concurrently
from daymill.sources.csv_files import HEADERLESS, CsvFormat, read_csv
from daymill.sources.jdbc import Database
from daymill.sources.landed import read_shard_lines
from daymill.sources.tables import Table


class JdbcSource(NamedTuple):
    """A JDBC query that returns the stations, with an optional integer column to partition the read by."""

    database: Database
    query: str = "SELECT * FROM stations"
    split_by: str | None = None


class LandingConfig(NamedTuple):
    """Input locations: ``trips/YYYYMMDD/export-N/*.csv``, plus CSV files or directories in the format ``layout``."""

    trips: str
    stations: str | JdbcSource
    regions: str
    layout: CsvFormat = HEADERLESS


def load_landing(
    warehouse: Warehouse,
    config: LandingConfig,
    days: Collection[date],
    as_of: datetime | None = None,
) -> LoadReport:
    """Load each day's latest fully valid export, run checks, publish readiness markers and build the mart.

    An export with an invalid line is recorded in ``warehouse.refused_exports`` and does not block other
    exports. A day with no valid export is left unchanged. Reruns are idempotent.
    """
    spark = warehouse.spark
    expired = loads.expired_days(warehouse, days, as_of)
    days = set(days) - expired.keys()

    def load_trips() -> dict[date, int]:
        lines_df = read_shard_lines(spark, config.trips, days)
        rejected_df = load_exports(
            lines_df, warehouse.schema("trips"), warehouse.raw_trips
        )
        if warehouse.refused_exports.exists():
            rejected_df = rejected_df.unionByName(
                warehouse.refused_exports.read().filter(
                    ~date_in_days("folder_day", days)
                )
            )
        warehouse.refused_exports.replace(rejected_df)
        return loads.rebuild_fact(warehouse, days)

    def load_file(table: Table, path: str, schema_name: str) -> None:
        table.replace(
            read_csv(spark, path, warehouse.schema(schema_name), config.layout)
        )

    def load_stations() -> None:
        if isinstance(config.stations, JdbcSource):
            loads.snapshot_stations(warehouse, *config.stations)
        else:
            load_file(warehouse.raw_stations, config.stations, "stations")

    load_regions = partial(load_file, warehouse.raw_regions, config.regions, "regions")
    fact_row_counts, _, _ = run_concurrently(
        spark, load_trips, load_stations, load_regions
    )
    report = loads.logged_report(
        fact_row_counts, loads.rebuild_dimension(warehouse), expired
    )
    loads.announce(warehouse, report)
    build_mart_for_ready_days(warehouse, days)
    return report
