"""Transformations that build the daily fact table, the station dimension and the mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from daymill.functions.days import utc_day

FACT_KEY = ("trip_date", "start_station_id")


def with_trip_date(trips: DataFrame) -> DataFrame:
    """Add ``trip_date``, the UTC date of ``start_date``, or null if ``start_date`` is null."""
    return trips.withColumn("trip_date", utc_day("start_date"))


def filter_dated_trips(trips: DataFrame) -> DataFrame:
    """Drop trips with a null ``start_date`` and add ``trip_date``."""
    return with_trip_date(trips.filter(col("start_date").isNotNull()))


def aggregate_station_days(trips: DataFrame) -> DataFrame:
    """Aggregate trips into additive measures by day and start station.

    ``timed_trips`` counts trips with a non-null duration and is the denominator for the mean. Null
    station ids form their own group. Partial aggregation runs before the shuffle, so high-volume
    stations do not cause skew.
    """
    return (
        filter_dated_trips(trips)
        .groupBy(*FACT_KEY)
        .agg(
            count("*").alias("total_trips"),
            F.sum("duration_sec").alias("sum_duration_sec"),
            count("duration_sec").alias("timed_trips"),
        )
    )


def mean_duration(
    total_seconds: Column | str = "sum_duration_sec",
    trip_count: Column | str = "timed_trips",
) -> Column:
    """Return the mean duration of trips that have a duration, or null if there are none."""
    return try_divide(total_seconds, trip_count)


def build_daily_fact(trips: DataFrame) -> DataFrame:
    """Compute the trip count, total duration and mean duration by day and start station."""
    return (
        aggregate_station_days(trips)
        .withColumn("avg_duration_sec", mean_duration())
        .drop("timed_trips")
    )


def build_station_dimension(stations: DataFrame, regions: DataFrame) -> DataFrame:
    """Join stations to their region names.

    Region ids are compared as strings, so ``03`` does not match ``3``. The inner join drops stations
    with no matching region, and duplicate region ids produce duplicate station rows.
    """
    region_names = regions.select(
        col("region_id").cast("string"), col("name").alias("region_name")
    )
    return stations.join(region_names, "region_id").select(
        "station_id", col("name").alias("station_name"), "region_name", "capacity"
    )


def aggregate_daily_totals(fact: DataFrame) -> DataFrame:
    """Aggregate the fact table into daily trip totals for the mart."""
    return fact.groupBy("trip_date").agg(F.sum("total_trips").alias("sum_total_trips"))
