"""Resumable backfill of the full history, safe to interrupt at any point."""

from collections.abc import Callable
from datetime import date, datetime
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from daymill.functions.days import collect_distinct_days, timestamp_in_days
from daymill.plans.loads import expired_days, rebuild_fact
from daymill.plans.markers import WAREHOUSE_JOB
from daymill.plans.star_schema import build_daily_fact, filter_dated_trips
from daymill.plans.warehouse import Warehouse
from daymill.sources.tables import Table


def backfill(
    warehouse: Warehouse,
    trips_df: DataFrame,
    progress: Callable[[list[date]], None] | None = None,
    as_of: datetime | None = None,
) -> int:
    """Load raw trips and fact rows for every day that has trips but no readiness marker. Return the run ID.

    Markers are the only record of progress. Pending days are fully overwritten, so partial output from an
    interrupted run is harmless. Raw rows are loaded in one pass over the source; fact rows and markers
    are then written month by month. ``progress`` is called with the remaining days before each month.
    Days that have expired by ``as_of`` are skipped.
    """
    run_id = _start_run(warehouse)
    unmarked_days = collect_distinct_days(
        filter_dated_trips(trips_df), "trip_date"
    ) - warehouse.markers.ready_days(WAREHOUSE_JOB)
    pending_days = sorted(
        unmarked_days - expired_days(warehouse, unmarked_days, as_of).keys()
    )
    warehouse.raw_trips.overwrite(
        warehouse.raw_trips.fitted(
            filter_dated_trips(
                trips_df.filter(timestamp_in_days("start_date", pending_days))
            )
        )
    )
    warehouse.fact.create(build_daily_fact(trips_df).schema)
    for month, days in groupby(pending_days, key=lambda day: day.replace(day=1)):
        if progress:
            progress([day for day in pending_days if day >= month])
        fact_row_counts = rebuild_fact(warehouse, list(days))
        warehouse.markers.announce(
            WAREHOUSE_JOB,
            [day for day, row_count in fact_row_counts.items() if row_count],
            run_id,
        )
    return run_id


def get_backfill_status(warehouse: Warehouse) -> DataFrame:
    """Return the raw row count, fact trip total, marker count and completing run ID for each day with raw trips."""
    raw_df = (
        warehouse.raw_trips.read()
        .groupBy("trip_date")
        .agg(count("*").alias("raw_rows"))
    )
    fact_df = (
        warehouse.fact.read()
        .groupBy("trip_date")
        .agg(F.sum("total_trips").alias("fact_trips"))
    )
    markers_df = (
        warehouse.markers.entries(WAREHOUSE_JOB)
        .filter("ready")
        .groupBy(col("day").alias("trip_date"))
        .agg(count("*").alias("markers"), F.max("run").alias("finished_by"))
    )
    return (
        raw_df.join(fact_df, "trip_date", "left")
        .join(markers_df, "trip_date", "left")
        .fillna(0, ["fact_trips", "markers"])
    )


def _start_run(warehouse: Warehouse) -> int:
    runs_table = Table(
        warehouse.spark, warehouse.table_name("control", "backfill_runs")
    )
    run_id = runs_table.read().count() + 1 if runs_table.exists() else 1
    runs_table.append(
        warehouse.spark.sql(
            "SELECT :run AS run, current_timestamp() AS started_at", {"run": run_id}
        )
    )
    return run_id
