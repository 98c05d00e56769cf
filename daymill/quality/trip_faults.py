"""Data quality checks for issues in the trips source that a non-empty check misses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    grouping,
    percentile,
    unix_micros,
    weekday,
    when,
)

from daymill.functions.days import build_date_spine
from daymill.plans.star_schema import FACT_KEY, filter_dated_trips, with_trip_date
from daymill.session import materialize

DURATION_TOLERANCE_SEC = 2
BASELINE_WEEKS = 4
ANOMALY_FACTOR = 2


def count_daily_quality_issues(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Count rows per day for each issue that distorts the fact table. Null start dates form their own group."""
    duration = col("duration_sec")
    elapsed_micros = unix_micros("end_date") - unix_micros("start_date")
    duration_diff_micros = F.abs(
        duration.cast("decimal(19,0)") * 1_000_000 - elapsed_micros
    )
    duration_checks = {
        "null_duration": duration.isNull(),
        "nonpositive_duration": duration <= 0,
        "duration_mismatch": duration_diff_micros > DURATION_TOLERANCE_SEC * 1_000_000,
    }
    # Grouping sets compute each day's distinct trip ids and per-station totals in a single scan.
    trip_keys = ["trip_date", "trip_id"]
    station_keys = list(FACT_KEY)
    counts = {
        "rows": F.count("*"),
        **{name: count_if(check) for name, check in duration_checks.items()},
    }
    groups = (
        with_trip_date(trips)
        .groupingSets([trip_keys, station_keys], *FACT_KEY, "trip_id")
        .agg(
            *[
                when(grouping("trip_id") == 1, count).alias(name)
                for name, count in counts.items()
            ]
        )
    )
    null_station = col("start_station_id").isNull()
    station_checks = {
        "null_station": null_station,
        "unknown_station": ~null_station & col("station_id").isNull(),
    }
    # Per-trip groups carry no row counts. They join on trip_id only to avoid skew on a null join key.
    join_condition = coalesce("start_station_id", "trip_id") == col("station_id")
    return (
        groups.join(stations.select("station_id").distinct(), join_condition, "left")
        .groupBy("trip_date")
        .agg(
            F.sum("rows").alias("total_rows"),
            (F.sum("rows") - F.count("trip_id")).alias("extra_id_rows"),
            *[
                F.sum(when(check, col("rows")).otherwise(0)).alias(name)
                for name, check in station_checks.items()
            ],
            *[F.sum(name).alias(name) for name in duration_checks],
        )
    )


def detect_volume_anomalies(trips: DataFrame) -> DataFrame:
    """Compare each calendar day's trip count with the median for the same weekday over the previous four weeks."""
    counts = materialize(
        filter_dated_trips(trips)
        .groupBy("trip_date")
        .agg(F.count("*").alias("total_trips"))
    )
    days = (
        build_date_spine(counts, "trip_date")
        .join(counts, "trip_date", "left")
        .fillna({"total_trips": 0})
    )
    baseline_window = (
        Window.partitionBy(weekday("trip_date"))
        .orderBy("trip_date")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    total = col("total_trips")
    expected = col("expected_trips")
    status = (
        when(total == 0, "empty")
        .when(expected.isNull(), "no_history")
        .when(total < expected / ANOMALY_FACTOR, "low")
        .when(total > expected * ANOMALY_FACTOR, "high")
        .otherwise("ok")
    )
    return days.withColumn(
        "expected_trips", percentile(total, 0.5).over(baseline_window)
    ).withColumn("status", status)
