"""Top-down forecast of departures per station.

Most stations have too few rides to estimate their own weekly seasonality. Network volume is instead
forecast per day of week, then allocated by each station's recent share of weekday or weekend rides.
"""

from datetime import date, timedelta
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    floor,
    inline,
    lit,
    struct,
    when,
)

from daymill.functions.days import is_weekend
from daymill.plans.star_schema import FACT_KEY

HALF_LIFE_DAYS = 28
VOLUME_LOOKBACK_WEEKS = 4
# Shrinkage prior: a station's observed weekday/weekend factor gets 50% weight at this many expected rides.
PRIOR_RIDES = 8


def forecast_departures(
    fact: DataFrame, start_date: date, horizon_days: int = 7
) -> DataFrame:
    """Forecast ``horizon_days`` days for each station with rides before ``start_date``, using only those rides.

    ``expected_trips`` is the mean, which is additive across stations. ``predicted_trips`` is the median
    of a Poisson distribution with that mean, which minimizes absolute error.
    """
    history = fact.filter(
        (col("trip_date") < start_date) & col("start_station_id").isNotNull()
    )
    volumes = dict(history.groupBy("trip_date").agg(F.sum("total_trips")).collect())
    latest_date = max(volumes, default=start_date)
    exposure = {False: 0.0, True: 0.0}
    for day, trip_count in sorted(volumes.items()):
        exposure[_is_weekend(day)] += trip_count * 0.5 ** (
            (latest_date - day).days / HALF_LIFE_DAYS
        )

    decayed_trips = col("total_trips") * F.pow(
        0.5, datediff(lit(latest_date), "trip_date") / HALF_LIFE_DAYS
    )
    station_totals = history.groupBy("start_station_id").agg(
        F.sum(decayed_trips).alias("rides"),
        F.sum(when(is_weekend("trip_date"), decayed_trips).otherwise(0)).alias(
            "weekend_rides"
        ),
    )

    def forecast_day(day: date) -> Column:
        share = col("rides") / max(sum(exposure.values()), 1)
        day_type_rides = (
            col("weekend_rides")
            if _is_weekend(day)
            else col("rides") - col("weekend_rides")
        )
        day_type_factor = (day_type_rides + PRIOR_RIDES) / (
            share * exposure[_is_weekend(day)] + PRIOR_RIDES
        )
        expected_trips = (
            share * day_type_factor * _estimate_network_volume(volumes, day)
        )
        return struct(
            lit(day).alias("trip_date"), expected_trips.alias("expected_trips")
        )

    daily_forecasts = array(
        *[
            forecast_day(start_date + timedelta(offset))
            for offset in range(horizon_days)
        ]
    )
    forecast = station_totals.select("start_station_id", inline(daily_forecasts))
    return forecast.withColumn(
        "predicted_trips", _poisson_median(col("expected_trips"))
    )


def backtest(fact: DataFrame, start_date: date, horizon_days: int = 7) -> DataFrame:
    """Return predicted and actual trips per station and day, starting at ``start_date``."""
    joined = forecast_departures(fact, start_date, horizon_days).join(
        fact, list(FACT_KEY), "left"
    )
    actual = coalesce("total_trips", lit(0)).alias("actual_trips")
    return joined.select("start_station_id", "trip_date", actual, "predicted_trips")


def _is_weekend(day: date) -> bool:
    return day.weekday() >= 5


def _estimate_network_volume(volumes: dict[date, int], day: date) -> float:
    """Return the median volume of the latest dates with rides on the same day of week.

    The median is robust to outliers such as outages and festivals.
    """
    comparable_days = [
        past_day for past_day in sorted(volumes) if past_day.weekday() == day.weekday()
    ] or sorted(volumes)
    return median(
        [volumes[past_day] for past_day in comparable_days[-VOLUME_LOOKBACK_WEEKS:]]
        or [0]
    )


def _poisson_median(mean: Column) -> Column:
    return (
        when(mean > 0.5, floor(mean + 1 / 3 - 0.02 / mean)).otherwise(0).cast("double")
    )
