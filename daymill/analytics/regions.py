"""Regional data marts. Trips are pre-aggregated by station before the join to regions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, trunc

from daymill.operators.ordering import top_k
from daymill.plans.star_schema import (
    filter_dated_trips,
    mean_duration,
    aggregate_station_days,
)


def get_station_regions(station_dim: DataFrame) -> DataFrame:
    """Return distinct (station, region name) pairs so duplicate dimension rows are not double counted."""
    return (
        station_dim.select(col("station_id").alias("start_station_id"), "region_name")
        .dropna()
        .distinct()
    )


def aggregate_daily_by_region(trips: DataFrame, station_dim: DataFrame) -> DataFrame:
    """Compute trip count, active stations and mean duration per day and region (null if unmatched)."""
    return (
        aggregate_station_days(trips)
        .join(get_station_regions(station_dim), "start_station_id", "left")
        .groupBy("trip_date", "region_name")
        .agg(
            F.sum("total_trips").alias("total_trips"),
            count("start_station_id").alias("active_stations"),
            mean_duration(F.sum("sum_duration_sec"), F.sum("timed_trips")).alias(
                "avg_duration_sec"
            ),
        )
    )


def rank_busiest_stations(
    trips: DataFrame, station_dim: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each region's ``top_n`` busiest start stations per week, with their share of the region's trips."""
    group_keys = ["week_start", "region_name"]
    weekly_counts = (
        filter_dated_trips(trips)
        .groupBy(trunc("trip_date", "week").alias("week_start"), "start_station_id")
        .agg(count("*").alias("total_trips"))
        .join(get_station_regions(station_dim), "start_station_id")
        .withColumnRenamed("start_station_id", "station_id")
    )
    totals = weekly_counts.groupBy(*group_keys).agg(
        F.sum("total_trips").alias("region_trips")
    )
    top_stations = top_k(
        weekly_counts,
        group_keys,
        [desc("total_trips"), "station_id"],
        top_n,
        "station_rank",
    )
    share = (col("total_trips") / col("region_trips")).alias("region_share")
    return top_stations.join(totals, group_keys).select(
        *group_keys, "station_rank", "station_id", "total_trips", share
    )
