"""Entry points that run the models on a directory of input tables. The final weeks are held out for testing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daymill.models import demand, durations, rider_types, usage_clusters
from daymill.plans.star_schema import FACT_KEY, build_daily_fact
from daymill.session import materialize
from daymill.sources.inputs import read_input

FORECAST_START_DATE = date(2018, 4, 30)
HOLDOUT_START_DATE = date(2018, 4, 23)


def station_demand_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return predicted and actual departures per station for the week starting 30 April 2018."""
    fact = materialize(
        build_daily_fact(read_input(spark, sf_dir, "trips")).select(
            *FACT_KEY, "total_trips"
        )
    )
    return demand.backtest(fact, FORECAST_START_DATE)


def trip_duration_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict durations for rides on or after 23 April 2018 and for all rides with a missing duration."""
    return durations.hold_out_and_fill(
        read_input(spark, sf_dir, "trips"), HOLDOUT_START_DATE
    )


def subscriber_type_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the casual-customer probability for rides on or after 23 April 2018 and for all unlabeled rides."""
    return rider_types.hold_out_and_fill(
        read_input(spark, sf_dir, "trips"), HOLDOUT_START_DATE
    )


def station_usage_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group stations with at least 20 rides into three clusters by hourly departure profile."""
    return usage_clusters.cluster_stations(
        usage_clusters.build_hourly_profiles(read_input(spark, sf_dir, "trips"))
    )
