"""Warehouse storage layout, table definitions and input sources."""

from datetime import UTC, date, datetime, timedelta
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daymill.plans.markers import MarkerLog
from daymill.session import make_scratch_path, make_unique_name
from daymill.sources.inputs import read_input
from daymill.sources.schema_documents import load_bundled_schema, load_schema
from daymill.sources.tables import DatePartitionedTable, Table, create_namespace

LAYERS = ("staging", "raw", "core", "mart", "control")


class Sources(NamedTuple):
    """The three inputs of a load. Each may come from files, a catalog or a database."""

    trips: DataFrame
    stations: DataFrame
    regions: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Read the ``trips``, ``stations`` and ``station_regions`` input tables from ``folder``."""
        return cls(
            *[
                read_input(spark, folder, name)
                for name in ("trips", "stations", "station_regions")
            ]
        )


class Warehouse:
    """A warehouse with one ``NAME_LAYER`` namespace per layer and a CSV landing folder, all under ``root``.

    Missing namespaces are created on initialization; tables are created on their first load.
    ``schema_folder`` can provide ``trips.json``, ``stations.json`` and ``regions.json`` to override
    the bundled schemas.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        root: str,
        schema_folder: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.root = root.rstrip("/")
        self.landing = f"{self.root}/landing"
        self.mart_progress = f"{self.root}/progress/mart"
        self.schema_folder = schema_folder
        for layer in LAYERS:
            create_namespace(spark, self.namespace(layer), f"{self.root}/{layer}")

        self.raw_stations = Table(spark, self.table_name("raw", "stations"))
        self.raw_regions = Table(spark, self.table_name("raw", "regions"))
        self.raw_trips = DatePartitionedTable(
            spark, self.table_name("raw", "trips"), "trip_date"
        )
        self.fact = DatePartitionedTable(
            spark, self.table_name("core", "fact_trips_daily"), "trip_date"
        )
        self.dimension = Table(spark, self.table_name("core", "dim_stations"))
        self.station_count_view = self.table_name("core", "station_count")
        self.exported_trips = DatePartitionedTable(
            spark, self.table_name("raw", "exported_trips"), "trip_date"
        )
        self.refused_exports = Table(
            spark, self.table_name("control", "refused_exports")
        )
        self.refused_trips = Table(spark, self.table_name("control", "refused_trips"))
        self.station_history = Table(spark, self.table_name("raw", "stations_history"))
        self.region_history = Table(spark, self.table_name("raw", "regions_history"))
        self.dimension_history = Table(
            spark, self.table_name("core", "dim_stations_history")
        )
        # The append-mode load uses separate tables because it handles reruns differently.
        self.appended_trips = DatePartitionedTable(
            spark, self.table_name("raw", "appended_trips"), "trip_date"
        )
        self.latest_fact = Table(
            spark, self.table_name("core", "fact_trips_latest_day")
        )

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the shared scratch directory."""
        return cls(
            spark, make_unique_name("warehouse"), make_scratch_path(spark, "warehouse")
        )

    @cached_property
    def mart(self) -> DatePartitionedTable:
        """The mart table, created on first access so that it can be read before any day is marked ready."""
        mart = DatePartitionedTable(
            self.spark, self.table_name("mart", "total_trips_daily"), "trip_date"
        )
        mart.create(
            StructType().add("trip_date", "date").add("sum_total_trips", "long")
        )
        return mart

    @cached_property
    def markers(self) -> MarkerLog:
        return MarkerLog(self.spark, self.table_name("control", "markers"))

    def set_retention(self, retention: timedelta) -> None:
        """Set how long raw trip and fact partitions are retained after their day ends. The mart never expires."""
        for table in (self.fact, self.raw_trips):
            table.set_retention(retention)

    def apply_retention(self, as_of: datetime | None = None) -> date:
        """Drop raw trip and fact partitions expired by ``as_of`` (default: now) and return the retention cutoff."""
        for table in (self.fact, self.raw_trips):
            table.apply_retention(as_of or datetime.now(UTC))
        return self.horizon()

    def horizon(self) -> date:
        """Return the retention cutoff, the earliest day that can still be loaded or rebuilt.

        Only the mart totals remain for earlier days.
        """
        return max(self.fact.horizon(), self.raw_trips.horizon())

    def namespace(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def table_name(self, layer: str, table: str) -> str:
        return f"{self.namespace(layer)}.{table}"

    def schema(self, name: str) -> StructType:
        """Return the schema used to load ``trips``, ``stations`` or ``regions``."""
        if self.schema_folder:
            return load_schema(self.spark, f"{self.schema_folder}/{name}.json")
        return load_bundled_schema(name)
