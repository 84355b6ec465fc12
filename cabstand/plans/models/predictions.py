"""Trip-level predictions.

Each model lists its features from coarse to fine, each with a shrinkage strength: the number of
training trips at which a value's effect gets half weight. Small samples therefore capture only the
broad pattern, while large ones also capture the detail.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, hour, isnull, weekday

from cabstand.functions.numbers import clamp, log_bucket
from cabstand.functions.trips import (
    PLAUSIBLE_DURATION_SECONDS,
    duration_seconds,
    has_plausible_distance,
    has_valid_tip_rate,
    is_plausible_duration,
)
from cabstand.operators.cleaning import clean
from cabstand.operators.effects import EffectsModel
from cabstand.period import DEFAULT_PERIOD, Period
from cabstand.schema import DROPOFF, PICKUP, ROUTE_KEY

_PACE_FEATURES = {
    "length": 2,
    "shift": 5,
    "hour": 10,
    "pulocationid": 20,
    "dolocationid": 20,
}
_TIP_FEATURES = {"fare": 5, "shift": 20, "passenger_count": 50, "pulocationid": 30}
_PASSENGER_COUNT_FEATURES = {"shift": 20, "pulocationid": 100, "dolocationid": 300}

_PASSENGER_COUNT_RANGE = (1, 9)


def predict_durations(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Return actual and predicted durations in seconds for the last month's plausible trips.

    The target is log seconds per mile, so rush-hour and location effects are multiplicative.
    """
    history, last_month = period.split_last_month()
    trip_features = (
        clean(trips, period)
        .withColumn("actual_seconds", duration_seconds())
        .where(has_plausible_distance() & is_plausible_duration(col("actual_seconds")))
        .withColumns(
            {
                "log_pace": expr("ln(actual_seconds) - ln(trip_distance)"),
                "length": log_bucket("trip_distance", 3),
                **_build_time_features(period.local(PICKUP)),
            }
        )
    )
    model = EffectsModel.fit(
        trip_features.where(history.covers()), "log_pace", _PACE_FEATURES
    )
    seconds = clamp(expr("exp(predicted) * trip_distance"), *PLAUSIBLE_DURATION_SECONDS)
    return model.predict(trip_features.where(last_month.covers()), "predicted").select(
        PICKUP,
        *ROUTE_KEY,
        "trip_distance",
        "actual_seconds",
        seconds.alias("predicted_seconds")
    )


def predict_generous_tips(
    trips: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Predict the probability of a tip of 25% or more for each card trip in the last month."""
    history, last_month = period.split_last_month()
    trip_features = (
        clean(trips, period)
        .where((col("payment_type") == 1) & has_valid_tip_rate())
        .withColumn("generous", expr("4 * tip_amount >= fare_amount"))
        .withColumns(
            {
                "label": col("generous").cast("int"),
                "fare": log_bucket("fare_amount", 4),
                **_build_time_features(period.local(DROPOFF)),
            }
        )
    )
    model = EffectsModel.fit(
        trip_features.where(history.covers()), "label", _TIP_FEATURES, logistic=True
    )
    return model.predict(
        trip_features.where(last_month.covers()), "generous_chance"
    ).select(
        DROPOFF,
        "pulocationid",
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "generous",
        "generous_chance",
    )


def impute_passengers(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Impute missing passenger counts for the raw trips in the period.

    The last month's trips with a count from 1 to 9 are also scored, as a validation set.
    """
    history, last_month = period.split_last_month()
    trip_features = trips.where(period.covers()).withColumns(
        _build_time_features(period.local(DROPOFF))
    )
    has_valid_count = col("passenger_count").between(*_PASSENGER_COUNT_RANGE)
    training_trips = trip_features.where(history.covers() & has_valid_count)
    scoring_trips = trip_features.where(
        isnull("passenger_count") | (last_month.covers() & has_valid_count)
    )
    model = EffectsModel.fit(
        training_trips, "passenger_count", _PASSENGER_COUNT_FEATURES
    )
    estimate = clamp(col("predicted"), *_PASSENGER_COUNT_RANGE)
    return model.predict(scoring_trips, "predicted").select(
        DROPOFF,
        *ROUTE_KEY,
        "trip_distance",
        "passenger_count",
        estimate.alias("est_passengers")
    )


def _build_time_features(timestamp: Column) -> dict[str, Column]:
    """Build the ``hour`` and day/night ``shift`` features, with separate values for weekends."""
    is_weekend = (weekday(timestamp) >= 5).cast("int")
    is_daytime = hour(timestamp).between(6, 20).cast("int")
    return {
        "shift": 2 * is_weekend + is_daytime,
        "hour": 24 * is_weekend + hour(timestamp),
    }
