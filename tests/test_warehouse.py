"""Tests for warehouse loads, quality checks, completion markers, the data mart, backfills and late-arriving trips.

The trips and malformed shard lines are synthetic.
"""

from datetime import date
from pathlib import Path

import pytest

from daymill.functions.days import days_between, timestamp_in_days
from daymill.plans.backfill import backfill, get_backfill_status
from daymill.plans.late_trips import reload_affected_days
from daymill.plans.markers import WAREHOUSE_JOB
from daymill.plans.queries import fact_trips_daily
from daymill.plans.shards import load_exports, quarantine_lines
from daymill.plans.warehouse import Sources
from daymill.sources.inputs import INPUT_SCHEMAS, read_input
from daymill.sources.tables import Table
from tests.helpers import (
    to_multiset,
    delivery,
    list_table_files,
    make_input_df,
    march,
    physical_plan,
    make_trip,
)
from tests.odd_tables import BAD_LINES, make_export_lines, make_shard_line

TRIPS = [
    make_trip("t1", "2018-03-01 00:00:00", "s1", 100),
    make_trip("t2", "2018-03-01 23:59:59.999999", "s1", 201),
    make_trip("t3", "2018-03-01 12:00:00", "s1", None),
    make_trip("t4", "2018-03-01 12:00:00", "s2", None),
    make_trip("t5", "2018-03-01 12:00:00", None, 50),
    make_trip("t6", "2018-03-02 00:00:00", "s1", 70),
    make_trip("t7", None, "s1", 80),
    make_trip("t8", "2018-03-04 09:00:00", "s1", 90),
]
ALL_DAYS = days_between(march(1), march(4))


@pytest.fixture
def sources(spark) -> Sources:
    stations_df = make_input_df(
        spark, "stations", [("s1", "Quay", "3", 10), ("s2", "Mill", "03", 5)]
    )
    return Sources(
        make_input_df(spark, "trips", TRIPS),
        stations_df,
        make_input_df(spark, "station_regions", [("3", "North")]),
    )


def test_daily_fact_prunes_columns_and_aggregates_before_shuffle(spark, small_tables):
    plan = physical_plan(fact_trips_daily(spark, small_tables))
    assert (
        "ReadSchema: struct<duration_sec:bigint,start_date:timestamp,start_station_id:string>"
        in plan
    )
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_count"
    )


def test_date_filter_is_pushed_down_to_scan(spark, small_tables):
    plan = physical_plan(
        read_input(spark, small_tables, "trips").filter(
            timestamp_in_days("start_date", [march(1)])
        )
    )
    assert "GreaterThanOrEqual(start_date" in plan and "LessThan(start_date" in plan


def test_restarted_backfill_skips_completed_partitions(spark, warehouse):
    april_first = date(2018, 4, 1)
    trips_df = make_input_df(
        spark,
        "trips",
        [
            make_trip("a", "2018-03-31"),
            make_trip("b", "2018-04-01"),
            make_trip("b", "2018-04-01"),
        ],
    )

    def interrupt_at_april(pending_days: list[date]) -> None:
        if pending_days[0] == april_first:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        backfill(warehouse, trips_df, interrupt_at_april)
    assert to_multiset(get_backfill_status(warehouse)) == to_multiset(
        [(march(31), 1, 1, 1, 1), (april_first, 2, 0, 0, None)]
    )
    completed_files = list_table_files(
        warehouse.raw_trips, march(31)
    ) | list_table_files(warehouse.fact)

    backfill(warehouse, trips_df)
    assert to_multiset(get_backfill_status(warehouse)) == to_multiset(
        [(march(31), 1, 1, 1, 1), (april_first, 2, 2, 1, 2)]
    )
    assert completed_files <= list_table_files(warehouse.raw_trips) | list_table_files(
        warehouse.fact
    )


def test_late_trips_rewrite_only_affected_partitions(spark, warehouse, sources):
    backfill(warehouse, sources.trips)
    untouched_files = list_table_files(
        warehouse.raw_trips, march(1)
    ) | list_table_files(warehouse.fact, march(1))
    moved_trip = make_trip("t6", "2018-03-04 08:00:00")
    unloaded_day_trip = make_trip("day not loaded yet", "2018-03-03 08:00:00")
    late_trips_df = make_input_df(
        spark,
        "late_trips",
        [
            delivery(1, "2018-03-10", moved_trip),
            delivery(2, "2018-03-10", unloaded_day_trip),
        ],
    )

    assert reload_affected_days(warehouse, late_trips_df) == [
        march(2),
        march(3),
        march(4),
    ]
    assert (
        warehouse.raw_trips.days()
        == warehouse.fact.days()
        == {march(1), march(3), march(4)}
    )
    assert warehouse.markers.ready_days(WAREHOUSE_JOB) == {march(1), march(4)}
    assert (
        to_multiset(warehouse.markers.entries(WAREHOUSE_JOB), "day")[(march(4),)] == 2
    )
    assert untouched_files <= list_table_files(warehouse.raw_trips) | list_table_files(
        warehouse.fact
    )


def test_rejected_or_stale_export_does_not_overwrite_partition(spark, warehouse):
    def load(lines: list[tuple]):
        return load_exports(
            make_input_df(spark, "trip_csv_lines", lines),
            INPUT_SCHEMAS["trips"],
            warehouse.exported_trips,
        )

    assert load(make_export_lines(1, 2, [make_shard_line("kept")])).isEmpty()
    stale_lines = make_export_lines(1, 1, [make_shard_line("older")])
    rejected_df = load(
        stale_lines
        + make_export_lines(1, 3, [make_shard_line(), make_shard_line(seconds="x")])
    )
    assert to_multiset(
        rejected_df, "export_no", "bad_lines", "line_no", "bad_column"
    ) == to_multiset([(3, 1, 2, "duration_sec")])
    assert to_multiset(warehouse.exported_trips.read(), "trip_id") == to_multiset(
        [("kept",)]
    )


def test_every_line_is_either_loaded_or_quarantined(spark, namespace):
    valid_table = Table(spark, f"{namespace}.kept")
    quarantine_table = Table(spark, f"{namespace}.quarantine")
    lines_df = make_input_df(
        spark,
        "trip_csv_lines",
        make_export_lines(1, 1, [make_shard_line(), *BAD_LINES, make_shard_line()]),
    )
    quarantine_lines(lines_df, INPUT_SCHEMAS["trips"], valid_table, quarantine_table)
    assert to_multiset(valid_table.read(), "line_no", "duration_sec") == to_multiset(
        [(1, 60), (len(BAD_LINES) + 2, 60)]
    )
    assert to_multiset(quarantine_table.read(), "line_no", "line") == to_multiset(
        list(enumerate(BAD_LINES, 2))
    )
