"""Null-tolerant feature expressions and linear scoring shared by the ride models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import islice

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    get,
    hypot,
    lit,
    radians,
    try_subtract,
    when,
    year,
)

from daymill.functions.days import is_weekend, utc_day, utc_hour

KM_PER_DEGREE = 111.2
# A greater distance between two stations indicates an invalid coordinate.
MAX_RIDE_KM = 100
HOURS_PER_PERIOD = 3
NUM_PERIODS = 48 // HOURS_PER_PERIOD


@dataclass(frozen=True)
class FeatureSpec:
    """Input columns of a linear model: numeric (``numbers``) and categorical with cardinalities (``categories``).

    Categorical features are zero-indexed and one-hot encoded. Null inputs contribute zero.
    """

    numbers: Sequence[str]
    categories: Mapping[str, int]

    @property
    def columns(self) -> list[str]:
        return [*self.numbers, *self.categories]

    def vector(self) -> Column:
        """Assemble the feature vector for training."""
        one_hot = [
            f"{name} = {index}"
            for name, cardinality in self.categories.items()
            for index in range(cardinality)
        ]
        elements_sql = ", ".join(
            f"coalesce(double({expr}), 0)" for expr in [*self.numbers, *one_hot]
        )
        return array_to_vector(F.expr(f"array({elements_sql})"))

    def score(self, weights: Sequence[float], intercept: float) -> Column:
        """Compute the linear predictor with column arithmetic and array lookups, without building vectors."""
        if not weights:
            return lit(intercept)
        weight_iter = iter(weights)
        terms = [col(name) * next(weight_iter) for name in self.numbers]
        terms += [
            get(lit(list(islice(weight_iter, cardinality))), name)
            for name, cardinality in self.categories.items()
        ]
        return sum((coalesce(term, lit(0.0)) for term in terms), lit(intercept))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def bucketize(value: Column, splits: Sequence[float]) -> Column:
    """Return the bucket index: 0 for null, otherwise 1 plus the number of ascending ``splits`` the value exceeds."""
    return coalesce(
        sum(((value > split).cast("int") for split in splits), lit(1)), lit(0)
    )


def starts_before(cutoff: date) -> Column:
    return col("start_date") < lit(f"{cutoff} 00:00:00 UTC").cast("timestamp")


def returns_to_start() -> Column:
    return coalesce(col("start_station_id") == col("end_station_id"), lit(False))


def ride_distance_km() -> Column:
    """Return the straight-line distance between stations; null for round trips and missing or invalid coordinates."""
    delta_lat = col("end_station_latitude") - col("start_station_latitude").try_cast(
        "double"
    )
    delta_lon = col("end_station_longitude") - col("start_station_longitude")
    distance_km = (
        hypot(delta_lat, delta_lon * cos(radians("end_station_latitude")))
        * KM_PER_DEGREE
    )
    return when(~returns_to_start() & (distance_km <= MAX_RIDE_KM), distance_km)


def rider_age() -> Column:
    """Return the rider's age in the year of the ride, or null if outside the plausible range of 10 to 100."""
    age = try_subtract(year(utc_day("start_date")), "member_birth_year")
    return when(age.between(10, 100), age)


def start_period() -> Column:
    """Return the three-hour bucket of a ride's start time: 0 to 7 on weekdays, 8 to 15 on weekends."""
    weekend = is_weekend(utc_day("start_date")).cast("int")
    return ((utc_hour("start_date") + 24 * weekend) / HOURS_PER_PERIOD).cast("int")
