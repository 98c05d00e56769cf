"""Ride duration model: linear regression on distance, time and rider features, with per-route corrections."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    rint,
    when,
)

from daymill.analytics.network import ROUTE_KEYS
from daymill.functions.days import DAY_SECONDS
from daymill.models import features
from daymill.models.features import FeatureSpec, indicator, starts_before
from daymill.models.rider_types import customer_label
from daymill.operators.columns import compute_once
from daymill.operators.joins import lookup_join
from daymill.session import materialize

# Shrinkage prior: a route's mean residual gets 50% weight at this many rides.
ROUTE_PRIOR_RIDES = 10
RIDGE_PENALTY = 1e-3
DEFAULT_DURATION_SEC = 600
FEATURES = FeatureSpec(
    numbers=[
        "log_km",
        "log_km_squared",
        "no_distance",
        "returns_to_start",
        "age_decades",
    ],
    categories={"customer": 2, "period": features.NUM_PERIODS},
)


@dataclass(frozen=True)
class DurationModel:
    """Linear model of log duration, so errors are relative rather than absolute."""

    weights: tuple[float, ...]
    intercept: float
    route_corrections: DataFrame

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_sec``, clamped between one second and one day, even for rows with missing inputs."""
        with_corrections = lookup_join(
            _with_features(trips), self.route_corrections, ROUTE_KEYS, "left"
        )
        log_duration = FEATURES.score(self.weights, self.intercept) + coalesce(
            "correction", lit(0.0)
        )
        seconds = least(greatest(exp(log_duration), lit(1.0)), lit(float(DAY_SECONDS)))
        return with_corrections.select(*trips.columns, seconds.alias("predicted_sec"))


def has_valid_duration() -> Column:
    """Return whether a ride's duration is between one second and one day."""
    return col("duration_sec").between(1, DAY_SECONDS)


def fit_duration_model(trips: DataFrame) -> DurationModel:
    """Fit the model on rides with a valid duration.

    Distance and age are discretized, so a single aggregation reduces the input to the mean label for
    a bounded number of feature combinations. Weighted least squares on those means gives the same fit.
    """
    rides = _with_features(trips.filter(has_valid_duration())).withColumn(
        "label", log("duration_sec")
    )
    feature_groups = materialize(
        rides.groupBy(*FEATURES.columns).agg(
            avg("label").alias("label"), count("*").alias("rides")
        )
    )
    weights = ()
    intercept = math.log(DEFAULT_DURATION_SEC)
    if not feature_groups.isEmpty():
        regression = LinearRegression(
            solver="normal", weightCol="rides", regParam=RIDGE_PENALTY
        )
        model = regression.fit(feature_groups.withColumn("features", FEATURES.vector()))
        weights = tuple(map(float, model.coefficients))
        intercept = model.intercept
    residual = col("label") - FEATURES.score(weights, intercept)
    correction = (F.sum(residual) / (count("*") + ROUTE_PRIOR_RIDES)).alias(
        "correction"
    )
    return DurationModel(
        weights,
        intercept,
        rides.dropna(subset=ROUTE_KEYS).groupBy(*ROUTE_KEYS).agg(correction),
    )


def hold_out_and_fill(trips: DataFrame, cutoff: date) -> DataFrame:
    """Train on rides before ``cutoff``, score the holdout set (``test``) and impute all null durations (``fill``)."""
    model = fit_duration_model(trips.filter(starts_before(cutoff)))
    role = when(col("duration_sec").isNull(), "fill").when(
        has_valid_duration() & ~starts_before(cutoff), "test"
    )
    trips_to_score = trips.withColumn("role", role).dropna(subset="role")
    return model.predict(trips_to_score).select(
        "trip_id", "role", "duration_sec", "predicted_sec"
    )


def _with_features(trips: DataFrame) -> DataFrame:
    base_features = compute_once(
        trips,
        log_km=rint(log(features.ride_distance_km() + 0.2) * 10) / 10,
        returns_to_start=indicator(features.returns_to_start()),
        age_decades=rint((features.rider_age() - 35) / 10),
        customer=customer_label(),
        period=features.start_period(),
    )
    return base_features.withColumns(
        {
            "log_km_squared": F.pow("log_km", 2),
            "no_distance": indicator(col("log_km").isNull()),
        }
    )
