"""The mart job, which runs independently of the load and depends only on the fact table and completion markers."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from daymill.functions.days import collect_distinct_days
from daymill.operators.partitioning import cores
from daymill.plans.markers import MART_JOB, WAREHOUSE_JOB, parse_marker_notifications
from daymill.plans.star_schema import aggregate_daily_totals
from daymill.plans.warehouse import Warehouse


def build_mart(warehouse: Warehouse, days: Collection[date]) -> None:
    """Rebuild the mart partitions for ``days`` from the fact table, then publish their markers.

    Expired days have no fact partitions to rebuild from, so their existing totals are preserved.
    """
    days = _filter_unexpired_days(warehouse, days)
    totals = aggregate_daily_totals(warehouse.fact.read_days(days))
    # Each row is written to its own file, so repartition to parallelize the file writes.
    num_partitions = min(cores(warehouse.spark), len(days)) or 1
    warehouse.mart.overwrite(totals.repartition(num_partitions), laid_out=True)
    warehouse.mart.clear(days - warehouse.fact.days())
    warehouse.markers.announce(MART_JOB, days)


def build_mart_for_ready_days(warehouse: Warehouse, days: Collection[date]) -> None:
    """Build the ``days`` marked ready by the warehouse job and remove the rest from the mart, skipping expired days."""
    days = _filter_unexpired_days(warehouse, days)
    ready_days = warehouse.markers.ready_days(WAREHOUSE_JOB) & days
    revoked_days = (days - ready_days) & warehouse.mart.days()
    warehouse.markers.withdraw(MART_JOB, revoked_days)
    warehouse.mart.clear(revoked_days)
    build_mart(warehouse, ready_days)


def build_mart_from_signals(warehouse: Warehouse, signal_objects: DataFrame) -> None:
    """Build the mart for days that have a marker object in the signal folder."""
    build_mart(
        warehouse,
        collect_distinct_days(parse_marker_notifications(signal_objects), "day"),
    )


def _filter_unexpired_days(warehouse: Warehouse, days: Collection[date]) -> set[date]:
    retention_cutoff = warehouse.fact.horizon()
    return {day for day in days if day >= retention_cutoff}
