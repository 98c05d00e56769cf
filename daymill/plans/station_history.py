"""Station dimension history (SCD Type 2) built from dated snapshots, with a point-in-time join to the fact table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least

from daymill.functions.days import collect_distinct_days
from daymill.operators.history import (
    VALIDITY_COLUMNS,
    before,
    merge_intervals,
    is_valid_after,
    clip_history_from,
    snapshots_to_intervals,
)
from daymill.operators.joins import lookup_join
from daymill.plans.warehouse import Warehouse
from daymill.session import run_concurrently
from daymill.sources.tables import Table

STATION_ATTRIBUTES = ("station_id", "station_name", "region_name", "capacity")

# Table properties that store each source's watermark, the date of its last processed snapshot.
_STATIONS_THROUGH = "snapshots.stations"
_REGIONS_THROUGH = "snapshots.regions"


def extend_station_history(
    warehouse: Warehouse, station_snapshots: DataFrame, region_snapshots: DataFrame
) -> None:
    """Build the dimension history, or update it incrementally with snapshots newer than its watermarks.

    Older snapshots are not read: stations and regions each have their own history table, which grows
    only with changes. The dimension history is swapped in last, together with its watermarks, so a
    failed update leaves it unchanged and is safe to retry.
    """
    history = warehouse.dimension_history
    properties = history.properties() if history.exists() else {}
    watermarks = {
        name: properties[name]
        for name in (_STATIONS_THROUGH, _REGIONS_THROUGH)
        if name in properties
    }

    def extend_source_history(
        table: Table, snapshots: DataFrame, watermark_key: str
    ) -> set[date]:
        if watermark_key in watermarks:
            snapshots = snapshots.filter(
                col("snapshot_day") > date.fromisoformat(watermarks[watermark_key])
            )
        days = collect_distinct_days(snapshots, "snapshot_day")
        _overwrite_history_from(
            table, snapshots_to_intervals(snapshots, "snapshot_day", days), days
        )
        if days:
            watermarks[watermark_key] = max(days).isoformat()
        return days

    stations = station_snapshots.select(
        "snapshot_day", "station_id", "name", "region_id", "capacity"
    )
    regions = region_snapshots.select("snapshot_day", "region_id", "name")
    station_days, region_days = run_concurrently(
        warehouse.spark,
        lambda: extend_source_history(
            warehouse.station_history, stations, _STATIONS_THROUGH
        ),
        lambda: extend_source_history(
            warehouse.region_history, regions, _REGIONS_THROUGH
        ),
    )
    days = station_days | region_days
    first_day = min(days, default=date.max)
    recent_histories = (
        clip_history_from(table.read(), first_day)
        for table in (warehouse.station_history, warehouse.region_history)
    )
    _overwrite_history_from(
        history, _dimension_spans(*recent_histories), days, watermarks
    )


def join_dimension_as_of(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Left join each fact row to every dimension row valid for its station on its trip date.

    Unmatched rows appear once, with ``in_dimension`` set to false. The fact table has one row per
    station and day, so high-volume stations do not skew the join.
    """
    day = col("trip_date")
    join_condition = (
        (col("start_station_id") == col("station_id"))
        & (col("valid_from") <= day)
        & is_valid_after(day)
    )
    joined = fact.join(history, join_condition, "left")
    return joined.withColumn("in_dimension", col("station_id").isNotNull()).drop(
        "station_id", *VALIDITY_COLUMNS
    )


def _overwrite_history_from(
    table: Table,
    intervals: DataFrame,
    days: set[date],
    properties: dict[str, str] | None = None,
) -> None:
    """Replace the history from the earliest of ``days`` onward with ``intervals``, preserving earlier history."""
    if not table.exists():
        table.replace(merge_intervals(intervals), properties)
    elif days:
        table.replace(
            merge_intervals(before(table.read(), min(days)).unionByName(intervals)),
            properties,
        )


def _dimension_spans(stations: DataFrame, regions: DataFrame) -> DataFrame:
    region_names = regions.select("region_id", "name", *VALIDITY_COLUMNS).toDF(
        "region_id", "region_name", "region_from", "region_to"
    )
    overlap = {
        "valid_from": greatest("valid_from", "region_from"),
        "valid_to": least("valid_to", "region_to"),
    }
    joined = lookup_join(
        stations.withColumnRenamed("name", "station_name"), region_names, ["region_id"]
    ).withColumns(overlap)
    return joined.filter(is_valid_after(col("valid_from"))).select(
        *STATION_ATTRIBUTES, *VALIDITY_COLUMNS
    )
