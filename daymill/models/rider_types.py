"""Classify riders as casual customers or subscribers using logistic regression on ride features."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, exp, lit, lower, trim, when

from daymill.models import features
from daymill.models.features import FeatureSpec, bucketize, indicator, starts_before
from daymill.operators.columns import compute_once
from daymill.session import materialize

# Each bucket gets its own weight, which lets a linear model capture nonlinear effects.
DURATION_SPLITS_SEC = (300, 600, 900, 1500)
PACE_SPLITS_SEC_PER_KM = (250, 320, 400, 480, 580, 700)
AGE_SPLITS = (27, 35, 45)
RIDGE_PENALTY = 1e-3
FEATURES = FeatureSpec(
    numbers=["no_birth_year", "no_zip_code", "returns_to_start", "reduced_fare"],
    categories={
        "duration_band": len(DURATION_SPLITS_SEC) + 2,
        "pace_band": len(PACE_SPLITS_SEC_PER_KM) + 2,
        "age_band": len(AGE_SPLITS) + 2,
        "period": features.NUM_PERIODS,
    },
)


@dataclass(frozen=True)
class RiderTypeModel:
    """Linear model of the log odds that a ride was taken by a casual customer."""

    weights: tuple[float, ...]
    intercept: float

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add the casual-customer probability ``p_customer``, which is never null."""
        log_odds = FEATURES.score(self.weights, self.intercept)
        return _with_features(trips).select(
            *trips.columns, (1 / (1 + exp(-log_odds))).alias("p_customer")
        )


def customer_label() -> Column:
    """Return 1 for a customer, 0 for a subscriber and null otherwise."""
    labels = create_map(lit("customer"), lit(1), lit("subscriber"), lit(0))
    return labels[lower(trim("subscriber_type"))]


def fit_rider_type_model(trips: DataFrame) -> RiderTypeModel:
    """Fit the model on rides with a known rider type.

    All features are discrete, so a single aggregation reduces the input to counts for a bounded number
    of feature combinations. The solver iterates over those weighted rows.
    """
    feature_groups = materialize(
        _with_features(
            trips.withColumn("label", customer_label()).dropna(subset="label")
        )
        .groupBy("label", *FEATURES.columns)
        .agg(count("*").alias("rides"))
    )
    class_counts = dict(feature_groups.groupBy("label").agg(F.sum("rides")).collect())
    if len(class_counts) < 2:
        return RiderTypeModel(
            (), math.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1))
        )
    training_data = feature_groups.withColumn("features", FEATURES.vector())
    model = LogisticRegression(weightCol="rides", regParam=RIDGE_PENALTY, tol=1e-4).fit(
        training_data
    )
    return RiderTypeModel(tuple(model.coefficients), model.intercept)


def hold_out_and_fill(trips: DataFrame, cutoff: date) -> DataFrame:
    """Train on rides before ``cutoff``, then score the holdout set (``test``) and all unlabeled rides (``fill``)."""
    model = fit_rider_type_model(trips.filter(starts_before(cutoff)))
    role = when(col("label").isNull(), "fill").when(~starts_before(cutoff), "test")
    trips_to_score = (
        trips.withColumn("label", customer_label())
        .withColumn("role", role)
        .dropna(subset="role")
    )
    return model.predict(trips_to_score).select(
        "trip_id", "role", "label", "p_customer"
    )


def _with_features(trips: DataFrame) -> DataFrame:
    pace = when(
        col("duration_sec") > 0,
        col("duration_sec") / (features.ride_distance_km() + 0.3),
    )
    return compute_once(
        trips, pace=pace, age=features.rider_age(), period=features.start_period()
    ).withColumns(
        {
            "no_birth_year": indicator(col("member_birth_year").isNull()),
            "no_zip_code": indicator(col("zip_code").isNull()),
            "returns_to_start": indicator(features.returns_to_start()),
            "reduced_fare": indicator(col("bike_share_for_all_trip") == "Yes"),
            "duration_band": bucketize(col("duration_sec"), DURATION_SPLITS_SEC),
            "pace_band": bucketize(col("pace"), PACE_SPLITS_SEC_PER_KM),
            "age_band": bucketize(col("age"), AGE_SPLITS),
        }
    )
