"""Approximate aggregations using sketches that can be merged across tasks and days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
)

from daymill.plans.star_schema import filter_dated_trips
from daymill.sources.tables import Table

# 2**14 registers: at most 16 KiB per day, with a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_sec": 0.5, "p90_sec": 0.9, "p99_sec": 0.99}


def store_bike_sketches(trips: DataFrame, table: Table) -> None:
    """Upsert a HyperLogLog sketch of bike numbers for each day in ``trips``, preserving other stored days."""
    sketches = (
        filter_dated_trips(trips.dropna(subset="bike_number"))
        .groupBy("trip_date")
        .agg(
            count("*").alias("total_trips"),
            hll_sketch_agg("bike_number", HLL_LG_CONFIG_K).alias("bikes"),
        )
    )
    if table.exists():
        sketches = (
            table.read().join(sketches, "trip_date", "left_anti").unionByName(sketches)
        )
    table.replace(sketches)


def estimate_distinct_bikes(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into trip counts and approximate distinct bike counts per day, week and month."""
    starts = {
        "day": col("trip_date"),
        "week": trunc("trip_date", "week"),
        "month": trunc("trip_date", "month"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return (
        sketches.select("total_trips", "bikes", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("total_trips").alias("total_trips"),
            hll_sketch_estimate(hll_union_agg("bikes")).alias("approx_bikes"),
        )
    )


def estimate_duration_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 duration per start station. Each estimate is an observed value."""
    duration_stats = (
        trips.dropna(subset="duration_sec")
        .groupBy("start_station_id")
        .agg(
            count("*").alias("duration_count"),
            percentile_approx(
                "duration_sec", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    quantile_columns = [
        col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)
    ]
    return duration_stats.select(
        "start_station_id", "duration_count", *quantile_columns
    )
