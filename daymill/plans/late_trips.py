"""Handle late-arriving and corrected trips for days that have already been loaded."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from daymill.functions.days import (
    collect_distinct_days,
    timestamp_in_days,
    is_on_or_after,
)
from daymill.operators.joins import (
    fits_broadcast,
    build_pushdown_filter,
    broadcast_or_salted_join,
)
from daymill.operators.versions import get_latest_versions, upsert_rows
from daymill.plans.markers import WAREHOUSE_JOB
from daymill.plans.star_schema import (
    build_daily_fact,
    filter_dated_trips,
    with_trip_date,
)
from daymill.plans.warehouse import Warehouse
from daymill.session import materialize
from daymill.sources.tables import DatePartitionedTable, Table

DELIVERY_ORDER = ("received_at", "arrival_id")


def get_latest_deliveries(late_trips: DataFrame) -> DataFrame:
    """Return the latest delivery for each trip id, breaking ties by the highest arrival id."""
    return get_latest_versions(late_trips, "trip_id", DELIVERY_ORDER)


def apply_trip_corrections(trips: DataFrame, late_trips: DataFrame) -> DataFrame:
    """Upsert the latest deliveries into ``trips``, replacing all rows with a matching trip id."""
    return upsert_rows(trips, materialize(get_latest_deliveries(late_trips)), "trip_id")


def reload_affected_days(
    warehouse: Warehouse,
    late_trips: DataFrame,
    as_of: datetime | None = None,
    source: DataFrame | None = None,
) -> list[date]:
    """Apply late trips to the raw and fact tables and return the rewritten days.

    The affected days are the start dates of the latest deliveries and of the rows they replace. A
    delivery whose day has expired by ``as_of`` still removes the rows it supersedes, but is written to
    ``warehouse.refused_trips`` instead of recreating the expired partition. The raw table is written
    last so that a retry after an earlier failure finds the same days. It has no delivery timestamps,
    so a delivery always overwrites a stored row; ``merge_late_trips`` compares their timestamps.

    A day without a completion marker may contain only late trips. Marking it ready is left to its
    regular load, unless ``source`` shows that the day has no other trips.
    """
    raw_table = warehouse.raw_trips
    is_retained = is_on_or_after("trip_date", warehouse.apply_retention(as_of))
    updates = materialize(with_trip_date(get_latest_deliveries(late_trips)))
    _report_rejected_deliveries(warehouse.refused_trips, updates.filter(~is_retained))
    trip_ids = updates.select("trip_id")
    candidates = raw_table.read().filter(build_pushdown_filter(trip_ids, "trip_id"))
    replaced = broadcast_or_salted_join(
        candidates, trip_ids, ["trip_id"], "left_semi", fits=fits_broadcast(trip_ids)
    )
    affected_days = collect_distinct_days(
        replaced.select("trip_date")
        .union(updates.select("trip_date"))
        .filter(is_retained),
        "trip_date",
    )
    if affected_days:
        merged = upsert_rows(
            raw_table.read_days(affected_days),
            raw_table.fitted(updates.drop(*DELIVERY_ORDER)),
            "trip_id",
        ).filter(is_retained)
        warehouse.fact.replace_days(
            materialize(build_daily_fact(merged)), affected_days
        )
        _republish_markers(warehouse, affected_days, source)
        raw_table.replace_days(merged, affected_days)
    return sorted(affected_days)


def _report_rejected_deliveries(report_table: Table, rejected: DataFrame) -> None:
    """Append rejected deliveries that are not already in the report table."""
    if report_table.exists():
        rejected = materialize(
            rejected.join(
                report_table.read().select("arrival_id"), "arrival_id", "left_anti"
            )
        )
    report_table.append(rejected)


def _republish_markers(
    warehouse: Warehouse, days: set[date], source: DataFrame | None
) -> None:
    """Notify the mart job of fully loaded days that have changed or are now empty."""
    complete_days = warehouse.markers.ready_days(WAREHOUSE_JOB) & days
    populated_days = warehouse.fact.days()
    if source is not None and (unmarked_days := days - complete_days):
        pending_days = collect_distinct_days(
            filter_dated_trips(
                source.filter(timestamp_in_days("start_date", unmarked_days))
            ),
            "trip_date",
        )
        complete_days = days - pending_days
    warehouse.markers.withdraw(WAREHOUSE_JOB, complete_days - populated_days)
    warehouse.markers.announce(WAREHOUSE_JOB, complete_days & populated_days)


def write_merge_target(table: DatePartitionedTable, trips: DataFrame) -> None:
    """Write trips partitioned by day, with null delivery columns so that any late trip supersedes them."""
    null_delivery_cols = {
        "arrival_id": lit(None).cast("long"),
        "received_at": lit(None).cast("timestamp"),
    }
    table.overwrite(with_trip_date(trips.withColumns(null_delivery_cols)))


def merge_late_trips(
    table: DatePartitionedTable, late_trips: DataFrame
) -> set[date | None]:
    """Upsert deliveries by trip id and return the rewritten days. Older deliveries never overwrite newer rows."""
    return table.merge(with_trip_date(late_trips), "trip_id", DELIVERY_ORDER)
