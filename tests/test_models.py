"""Tests for model accuracy on holdout trips and for data leakage."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from daymill.models import demand, durations, queries, rider_types, usage_clusters
from daymill.models.features import starts_before
from daymill.plans.star_schema import build_daily_fact
from daymill.sources.inputs import read_input
from tests.helpers import to_multiset, make_input_df, make_trip

HOLDOUT_START = pd.Timestamp(queries.HOLDOUT_START_DATE, tz="UTC")


@pytest.fixture(params=["small_tables", "tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def rides(folder) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/trips.parquet")


def test_forecast_beats_seasonal_naive_baseline(spark, folder, rides):
    counts = (
        rides.groupby([rides.start_station_id, rides.start_date.dt.date])
        .size()
        .to_dict()
    )
    known_stations = {
        station for station, day in counts if day < queries.FORECAST_START_DATE
    }
    forecast_dates = [
        queries.FORECAST_START_DATE + timedelta(offset) for offset in range(7)
    ]
    forecast = queries.station_demand_forecast(spark, folder).collect()
    assert to_multiset([row[:3] for row in forecast]) == to_multiset(
        [
            (station, day, counts.get((station, day), 0))
            for station in known_stations
            for day in forecast_dates
        ]
    )
    assert all(0 <= row.predicted_trips < math.inf for row in forecast)
    model_error = sum(abs(predicted - actual) for _, _, actual, predicted in forecast)
    baseline_error = sum(
        abs(counts.get((station, day - timedelta(7)), 0) - actual)
        for station, day, actual, _ in forecast
    )
    assert model_error < baseline_error


def test_forecast_does_not_use_future_data(spark, small_tables):
    fact_df = build_daily_fact(read_input(spark, small_tables, "trips"))
    history_df = fact_df.where(col("trip_date") < queries.FORECAST_START_DATE)
    columns = ["start_station_id", "trip_date", "predicted_trips"]
    with_future_df, without_future_df = (
        demand.forecast_departures(df, queries.FORECAST_START_DATE)
        for df in (fact_df, history_df)
    )
    assert to_multiset(with_future_df, *columns) == to_multiset(
        without_future_df, *columns
    )


def test_duration_model_beats_median_baseline_by_25_percent(spark, folder, rides):
    valid_trips = rides[rides.duration_sec.between(1, 86_400)]
    predictions = queries.trip_duration_model(spark, folder).toPandas()
    holdout = predictions[predictions.role == "test"]
    imputed = predictions[predictions.role == "fill"]
    assert sorted(holdout.trip_id) == sorted(
        valid_trips[valid_trips.start_date >= HOLDOUT_START].trip_id
    )
    assert sorted(imputed.trip_id) == sorted(rides[rides.duration_sec.isna()].trip_id)
    median = valid_trips[valid_trips.start_date < HOLDOUT_START].duration_sec.median()
    model_error, baseline_error = (
        np.log(predicted / holdout.duration_sec).abs().mean()
        for predicted in (holdout.predicted_sec, median)
    )
    assert model_error <= 0.75 * baseline_error


def test_rider_type_model_meets_auc_threshold(spark, folder, rides):
    is_labelled = (
        rides.subscriber_type.str.strip(" ")
        .str.lower()
        .isin(["customer", "subscriber"])
    )
    scores = queries.subscriber_type_model(spark, folder).toPandas()
    holdout = scores[scores.role == "test"]
    imputed = scores[scores.role == "fill"]
    assert sorted(holdout.trip_id) == sorted(
        rides[is_labelled & (rides.start_date >= HOLDOUT_START)].trip_id
    )
    assert sorted(imputed.trip_id) == sorted(rides[~is_labelled].trip_id)
    customer_ranks = holdout.p_customer.rank()[holdout.label == 1]
    roc_auc = (customer_ranks.mean() - (len(customer_ranks) + 1) / 2) / (
        len(holdout) - len(customer_ranks)
    )
    assert roc_auc >= 0.75


@pytest.mark.parametrize(
    "model, hidden",
    [
        (durations, {"duration_sec": 5, "end_date": None, "trip_id": "x"}),
        (
            rider_types,
            {
                "subscriber_type": "Customer",
                "c_subscription_type": "Customer",
                "trip_id": "x",
            },
        ),
    ],
    ids=["durations", "rider_types"],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, small_tables, model, hidden
):
    is_labelled = (
        durations.has_valid_duration() & rider_types.customer_label().isNotNull()
    )
    trips_df = read_input(spark, small_tables, "trips").where(is_labelled)
    is_holdout = ~starts_before(queries.HOLDOUT_START_DATE)
    masked_df = trips_df.withColumns(
        {
            name: when(is_holdout, value).otherwise(col(name))
            for name, value in hidden.items()
        }
    )
    before, after = (
        sorted(
            row[-1]
            for row in model.hold_out_and_fill(df, queries.HOLDOUT_START_DATE).collect()
        )
        for df in (trips_df, masked_df)
    )
    assert before and after == pytest.approx(before)


def test_predictions_stay_in_range_for_edge_case_trips(spark, odd_tables):
    predicted_seconds = [
        row.predicted_sec
        for row in queries.trip_duration_model(spark, odd_tables).collect()
    ]
    probabilities = [
        row.p_customer
        for row in queries.subscriber_type_model(spark, odd_tables).collect()
    ]
    assert predicted_seconds and all(
        0 < value < math.inf for value in predicted_seconds
    )
    assert probabilities and all(0 <= value <= 1 for value in probabilities)


def test_models_predict_without_training_examples(spark):
    unlabelled_df = make_input_df(spark, "trips", [make_trip("t", None, None, None)])
    assert (
        durations.fit_duration_model(unlabelled_df)
        .predict(unlabelled_df)
        .first()
        .predicted_sec
        > 0
    )
    assert (
        rider_types.fit_rider_type_model(unlabelled_df)
        .predict(unlabelled_df)
        .first()
        .p_customer
        == 0.5
    )


def test_clustering_has_lower_inertia_than_single_cluster(spark, folder, rides):
    hourly_counts = pd.crosstab(rides.start_station_id, rides.start_date.dt.hour)
    eligible_counts = hourly_counts[hourly_counts.sum(axis=1) >= 20]
    profiles = eligible_counts.div(eligible_counts.sum(axis=1), axis=0)
    clusters = (
        queries.station_usage_clusters(spark, folder)
        .toPandas()
        .set_index("station_id")
        .sort_index()
    )
    assert clusters.total_trips.to_dict() == eligible_counts.sum(axis=1).to_dict()
    assert set(clusters.cluster_id) == {0, 1, 2}
    residuals = profiles - profiles.groupby(clusters.cluster_id).transform("mean")
    assert list(clusters.distance) == pytest.approx(
        list(np.linalg.norm(residuals, axis=1))
    )
    assert (clusters.distance**2).sum() <= 0.8 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_identical_profiles_share_a_cluster(spark):
    hour_by_station = {"a": 8, "b": 8, "c": 8, "d": 17}
    trips = [
        make_trip("t", f"2018-03-01 {hour:02d}:00", station)
        for station, hour in hour_by_station.items()
        for _ in range(20)
    ]
    clusters_df = usage_clusters.cluster_stations(
        usage_clusters.build_hourly_profiles(make_input_df(spark, "trips", trips))
    )
    cluster_ids = {row.station_id: row.cluster_id for row in clusters_df.collect()}
    assert cluster_ids["a"] == cluster_ids["b"] == cluster_ids["c"] != cluster_ids["d"]
