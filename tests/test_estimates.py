"""Tests comparing sketch-based estimates with exact results."""

import math
import random

import pytest

from daymill.analytics import queries, sketches
from daymill.plans.duckdb_sql import DATED_TRIPS
from daymill.sources.tables import Table
from tests.compare import run_sql
from tests.helpers import to_multiset, make_input_df, march, make_trip

EXACT_BIKE_COUNTS = f"""
SELECT grain, CAST(date_trunc(grain, trip_date) AS DATE) AS period, count(*) AS trips,
       count(DISTINCT bike_number) AS bikes
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ({DATED_TRIPS})) WHERE bike_number IS NOT NULL
GROUP BY ALL
"""
ALL_DURATIONS = """
SELECT start_station_id AS station, list(duration_sec) AS durations FROM trips WHERE duration_sec IS NOT NULL GROUP BY 1
"""


def assert_ranks_are_close(estimate, durations: list[int]) -> None:
    sorted_durations = sorted(durations)
    count = len(durations)
    assert estimate.duration_count == count
    assert estimate.p50_sec <= estimate.p90_sec <= estimate.p99_sec
    for name, quantile in sketches.QUANTILES.items():
        min_rank = max(math.floor((quantile - 0.005) * count), 1)
        max_rank = math.ceil((quantile + 0.005) * count)
        assert estimate[name] in sorted_durations[min_rank - 1 : max_rank]


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_distinct_bike_estimates_are_within_five_percent(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact = {
        (row["grain"], row["period"]): row
        for row in run_sql(folder, EXACT_BIKE_COUNTS).to_pylist()
    }
    estimates = queries.approx_distinct_bikes(spark, folder).collect()
    assert to_multiset([row[:2] for row in estimates]) == to_multiset(list(exact))
    for estimate in estimates:
        expected = exact[estimate[:2]]
        assert estimate.total_trips == expected["trips"]
        assert abs(estimate.approx_bikes - expected["bikes"]) <= max(
            2, 0.05 * expected["bikes"]
        )


def test_store_bike_sketches_overwrites_only_input_days(spark, namespace):
    table = Table(spark, f"{namespace}.sketches")
    for batch in ([(1, 7), (2, 8), (2, 9)], [(2, 7)]):
        trips = [
            make_trip("t", f"2018-03-0{day}", bike_number=bike) for day, bike in batch
        ]
        sketches.store_bike_sketches(make_input_df(spark, "trips", trips), table)
    assert sketches.estimate_distinct_bikes(table.read()).filter(
        "grain = 'month'"
    ).collect() == [("month", march(1), 2, 1)]


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_quantile_rank_error_is_within_half_a_percent(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact = {
        row["station"]: row["durations"]
        for row in run_sql(folder, ALL_DURATIONS).to_pylist()
    }
    estimates = queries.approx_duration_quantiles(spark, folder).collect()
    assert len(estimates) == len(exact)
    for estimate in estimates:
        assert_ranks_are_close(estimate, exact[estimate.start_station_id])


def test_quantile_rank_error_is_bounded_when_station_exceeds_sketch_capacity(spark):
    durations = random.Random(5).sample(range(-1000, 10**7), 100_000)
    trips = spark.createDataFrame(
        [("1", seconds) for seconds in durations], ["start_station_id", "duration_sec"]
    )
    assert_ranks_are_close(
        sketches.estimate_duration_quantiles(trips.repartition(20)).first(), durations
    )
