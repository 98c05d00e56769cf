"""Tests for the station dimension's SCD Type 2 history, using synthetic stations."""

import pytest

from daymill.plans.station_history import extend_station_history
from tests.helpers import to_multiset, make_input_df, march

STATIONS = [
    (march(day), "s1", "Quay", region, 10)
    for day, region in [(1, "a"), (3, "b"), (6, "gone"), (8, "a")]
]
REGIONS = [
    (march(2), "a", "North"),
    (march(2), "b", "North"),
    (march(5), "a", "North"),
    (march(5), "b", "West"),
]
HISTORY = [
    ("North", march(2), march(5)),
    ("West", march(5), march(6)),
    ("North", march(8), None),
]


@pytest.fixture
def extend(spark, warehouse):
    def extend_and_read_history(stations: list, regions: list):
        snapshots = make_input_df(spark, "station_snapshots", stations), make_input_df(
            spark, "region_snapshots", regions
        )
        extend_station_history(warehouse, *snapshots)
        return to_multiset(
            warehouse.dimension_history.read(), "region_name", "valid_from", "valid_to"
        )

    return extend_and_read_history


def test_history_handles_late_arriving_region_snapshots(extend):
    assert not extend(STATIONS, [])
    assert extend([], REGIONS[:2]) == to_multiset(
        [("North", march(2), march(6)), HISTORY[2]]
    )
    assert extend([], REGIONS[2:]) == extend(STATIONS, REGIONS) == to_multiset(HISTORY)


def test_failed_update_leaves_history_unchanged_and_can_be_retried(extend, monkeypatch):
    initial_history = extend(STATIONS[:2], REGIONS[:2])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            "daymill.plans.station_history._dimension_spans",
            lambda stations, regions: 1 / 0,
        )
        extend(STATIONS[2:], REGIONS[2:])
    assert extend([], []) == initial_history == to_multiset([("North", march(2), None)])
    assert extend(STATIONS[2:], REGIONS[2:]) == to_multiset(HISTORY)
