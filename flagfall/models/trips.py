"""Predict trip fares, durations and tips by training on earlier trips and scoring later ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.amounts import nan_to_null, to_hundredths_double
from flagfall.functions.wallclock import midnight, trip_seconds
from flagfall.limits import IMPLAUSIBLE_MILES, MAX_PLAUSIBLE_FARE, RIDE_SECONDS
from flagfall.models.linear import LogLinearModel, LogisticModel, LinearModel
from flagfall.schemas import ROUTE
from flagfall.storage import Location

_ZONE_AND_TIME_FEATURES = {
    "from_zone": "pulocationid",
    "to_zone": "dolocationid",
    "workday_or_weekend_hour": "hour(pickup_at) + IF(weekday(pickup_at) < 5, 0, 24)",
}

# Together, these capture both the fixed cost of short trips and the per-mile cost of long ones.
_DISTANCE_FEATURES = {
    "log_miles": "ln(greatest(trip_distance, 0.01))",
    "log1p_miles": "log1p(trip_distance)",
}

FARE_MODEL = LogLinearModel(
    "fare_amount",
    categories={
        **_ZONE_AND_TIME_FEATURES,
        "tariff": "ratecodeid",
        "tariff_and_distance": "concat_ws('/', ratecodeid, floor(2 * log2(1 + trip_distance)))",
    },
    numbers=_DISTANCE_FEATURES,
    prior=15.0,
)
DURATION_MODEL = LogLinearModel(
    "duration_seconds", _ZONE_AND_TIME_FEATURES, _DISTANCE_FEATURES, prior=900.0
)
GENEROUS_TIP_MODEL = LogisticModel(
    "is_generous",
    categories={
        **_ZONE_AND_TIME_FEATURES,
        "tariff": "ratecodeid",
        "vendor": "vendorid",
    },
    numbers={"log_fare": "ln(fare_amount)"},
    prior=0.5,
)


def predict_fare(trips: DataFrame, training_end: date, saved_at: Location) -> DataFrame:
    """Predict the fare of each holdout trip with a plausible distance and fare."""
    fare = F.col("fare_amount")
    valid_trips = trips.filter(
        _has_plausible_distance() & (fare > 0) & (fare <= MAX_PLAUSIBLE_FARE)
    )
    return _fit_and_score(FARE_MODEL, valid_trips, training_end, saved_at).select(
        "pickup_at",
        *ROUTE,
        "trip_distance",
        fare,
        F.col("prediction").alias("predicted_fare"),
    )


def predict_duration(
    trips: DataFrame, training_end: date, saved_at: Location
) -> DataFrame:
    """Predict the duration of each plausible holdout trip from features known at pickup."""
    valid_trips = trips.withColumn("duration_seconds", trip_seconds()).filter(
        _has_plausible_distance() & F.col("duration_seconds").between(*RIDE_SECONDS)
    )
    return _fit_and_score(DURATION_MODEL, valid_trips, training_end, saved_at).select(
        "pickup_at",
        *ROUTE,
        "trip_distance",
        "duration_seconds",
        F.col("prediction").alias("predicted_seconds"),
    )


def predict_generous_tip(
    trips: DataFrame, training_end: date, saved_at: Location
) -> DataFrame:
    """Predict the probability that each card-paid holdout trip tips at least 20% of its fare."""
    is_card = F.col("payment_type") == 1
    has_valid_amounts = (nan_to_null("fare_amount") > 0) & (
        nan_to_null("tip_amount") >= 0
    )
    is_generous = 5 * to_hundredths_double("tip_amount") >= to_hundredths_double(
        "fare_amount"
    )
    valid_trips = trips.filter(is_card & has_valid_amounts).withColumn(
        "is_generous", is_generous
    )
    return _fit_and_score(
        GENEROUS_TIP_MODEL, valid_trips, training_end, saved_at
    ).select(
        "pickup_at",
        *ROUTE,
        "fare_amount",
        "is_generous",
        F.col("prediction").alias("probability"),
    )


def _has_plausible_distance() -> Column:
    return (F.col("trip_distance") > 0) & (F.col("trip_distance") < IMPLAUSIBLE_MILES)


def _fit_and_score(
    model: LinearModel, trips: DataFrame, training_end: date, saved_at: Location
) -> DataFrame:
    """Fit on pickups before ``training_end``, and score the rest with the saved model."""
    model.fit(trips.filter(F.col("pickup_at") < midnight(training_end)), saved_at)
    return model.predict(
        trips.filter(F.col("pickup_at") >= midnight(training_end)), saved_at
    )
