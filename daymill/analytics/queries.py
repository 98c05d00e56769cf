"""Data mart and analytics queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from daymill.analytics import network, regions, riders, sketches, stations
from daymill.plans.queries import dim_stations
from daymill.sources.inputs import read_input
from daymill.sources.tables import Table, create_scratch_namespace


def region_daily_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return trip count, active stations and mean duration per day and region."""
    return regions.aggregate_daily_by_region(
        read_input(spark, sf_dir, "trips"), dim_stations(spark, sf_dir)
    )


def top_stations_per_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each region's ten busiest start stations per week."""
    return regions.rank_busiest_stations(
        read_input(spark, sf_dir, "trips"), dim_stations(spark, sf_dir)
    )


def station_rolling_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rolling 7-day metrics, prior 7-day trips and the running total per station and day."""
    return stations.compute_rolling_weekly_metrics(read_input(spark, sf_dir, "trips"))


def station_hourly_flow(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return departures, arrivals and the day's cumulative net flow per station and hour."""
    return stations.compute_hourly_flow(
        read_input(spark, sf_dir, "trips"), read_input(spark, sf_dir, "stations")
    )


def station_name_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each station's name history with validity date ranges (SCD Type 2)."""
    return stations.build_name_history(read_input(spark, sf_dir, "trips"))


def route_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return trip count, reverse trip count and median duration per origin-destination pair."""
    return network.aggregate_routes(read_input(spark, sf_dir, "trips"))


def bike_relocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the station pairs between which bikes moved without a recorded trip."""
    return network.find_relocations(read_input(spark, sf_dir, "trips"))


def station_network_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the connected components of the station graph, with trips as edges."""
    return network.find_station_components(read_input(spark, sf_dir, "trips"))


def station_flow_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each station's PageRank score, weighted by trip count."""
    return network.compute_station_pagerank(read_input(spark, sf_dir, "trips"))


def rider_segment_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate trips by month, rider type and gender, with subtotals."""
    return riders.build_segment_rollup(read_input(spark, sf_dir, "trips"))


def user_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group user documents that resolve to the same person."""
    return riders.resolve_identities(read_input(spark, sf_dir, "user_docs"))


def approx_distinct_bikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct bikes per day, week and month from stored daily sketches."""
    table = Table(spark, f"{create_scratch_namespace(spark, 'sketches')}.bikes_daily")
    sketches.store_bike_sketches(read_input(spark, sf_dir, "trips"), table)
    return sketches.estimate_distinct_bikes(table.read())


def approx_duration_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile trip duration per station."""
    return sketches.estimate_duration_quantiles(read_input(spark, sf_dir, "trips"))
