"""Station time series. All window functions run over daily or hourly aggregates, never raw trips."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    unix_date,
)

from daymill.functions.days import hour_start, utc_day
from daymill.plans.star_schema import (
    filter_dated_trips,
    mean_duration,
    aggregate_station_days,
)


def compute_rolling_weekly_metrics(trips: DataFrame) -> DataFrame:
    """Compute metrics per station and day over the trailing 7 calendar days, the prior 7 and all days to date."""
    station_window = Window.partitionBy("start_station_id").orderBy("day_no")

    def sum_range(column: str, start: int, end: int) -> Column:
        return F.sum(column).over(station_window.rangeBetween(start, end))

    daily = aggregate_station_days(trips.dropna(subset="start_station_id")).withColumn(
        "day_no", unix_date("trip_date")
    )
    return daily.select(
        "start_station_id",
        "trip_date",
        "total_trips",
        sum_range("total_trips", -6, 0).alias("trips_7d"),
        coalesce(sum_range("total_trips", -13, -7), lit(0)).alias("trips_prior_7d"),
        sum_range("total_trips", Window.unboundedPreceding, 0).alias("trips_to_date"),
        mean_duration(
            sum_range("sum_duration_sec", -6, 0), sum_range("timed_trips", -6, 0)
        ).alias("avg_duration_7d"),
    )


def compute_hourly_flow(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Count hourly departures and arrivals per station, and flag when the day's running imbalance exceeds capacity."""

    def build_event(endpoint: str) -> Column:
        return struct(
            col(f"{endpoint}_station_id").alias("station_id"),
            hour_start(f"{endpoint}_date").alias("hour_start"),
            lit(endpoint == "end").alias("arrives"),
        )

    hourly_counts = (
        trips.select(inline(array(build_event("start"), build_event("end"))))
        .dropna()
        .groupBy("station_id", "hour_start")
        .agg(
            count_if(~col("arrives")).alias("departures"),
            count_if("arrives").alias("arrivals"),
        )
    )
    capacities = stations.groupBy("station_id").agg(F.max("capacity").alias("capacity"))
    station_day_window = Window.partitionBy(
        "station_id", utc_day("hour_start")
    ).orderBy("hour_start")
    running_balance = F.sum(col("arrivals") - col("departures")).over(
        station_day_window
    )
    return (
        hourly_counts.join(capacities, "station_id", "left")
        .select(
            *hourly_counts.columns, running_balance.alias("day_balance"), "capacity"
        )
        .withColumn("over_capacity", F.abs("day_balance") > col("capacity"))
    )


def build_name_history(trips: DataFrame) -> DataFrame:
    """Build SCD Type 2 history from each station's most frequent daily name, so rare typos add no versions."""
    daily_names = (
        filter_dated_trips(trips)
        .dropna(subset=["start_station_id", "start_station_name"])
        .groupBy(
            col("start_station_id").alias("station_id"),
            "trip_date",
            col("start_station_name").alias("name"),
        )
        .count()
        .groupBy("station_id", col("trip_date").alias("valid_from"))
        .agg(min_by("name", struct(-col("count"), "name")).alias("station_name"))
    )
    history_window = Window.partitionBy("station_id").orderBy("valid_from")
    is_unchanged = (
        lag("station_name").over(history_window).eqNullSafe(col("station_name"))
    )
    return (
        daily_names.withColumn("unchanged", is_unchanged)
        .filter(~col("unchanged"))
        .select(
            "station_id",
            row_number().over(history_window).alias("version_no"),
            "station_name",
            "valid_from",
            lead("valid_from").over(history_window).alias("valid_to"),
        )
    )
