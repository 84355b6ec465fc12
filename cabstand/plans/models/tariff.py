"""Estimate the standard tariff from observed fares by linear regression."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, expr

from cabstand.functions.trips import (
    duration_seconds,
    has_plausible_distance,
    is_plausible_duration,
)
from cabstand.operators.cleaning import clean
from cabstand.period import DEFAULT_PERIOD, Period

# Miles and minutes are treated as collinear when their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_monthly_tariff(
    trips: DataFrame, min_trips: int = 10, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Fit fare = base_fare + per_mile * miles + per_minute * minutes per month by least squares.

    Uses plausible trips at the standard rate. The estimates are null for a month with too few
    trips or no unique solution. The covariances for all months are computed in a single pass.
    """
    metered_trips = (
        clean(trips, period)
        .where("ratecodeid = 1 AND fare_amount > 0 AND fare_amount <= 200")
        .where(has_plausible_distance() & is_plausible_duration(duration_seconds()))
        .select(
            period.dropoff("month"),
            col("trip_distance").alias("d"),
            (duration_seconds() / 60).alias("t"),
            col("fare_amount").alias("f"),
        )
    )
    # After aggregation, d, t and f are the means of distance, time and fare, and a pair such as dt
    # is their covariance. The two normal equations are solved by Cramer's rule.
    moments = metered_trips.groupBy("dropoff_month").agg(
        count("*").alias("n_trips"),
        expr("min(d) < max(d) AND min(t) < max(t) AS varies"),
        *(avg(name).alias(name) for name in "dtf"),
        *(
            covar_pop(a, b).alias(a + b)
            for a, b in ("dd", "tt", "ff", "dt", "df", "tf")
        ),
    )
    is_solvable = f"n_trips >= {min_trips} AND varies AND dd * tt - dt * dt > {_COLLINEARITY_TOLERANCE} * dd * tt"
    slopes = moments.selectExpr(
        "*",
        f"if({is_solvable}, dd * tt - dt * dt, NULL) AS determinant",
        "(df * tt - tf * dt) / determinant AS per_mile",
        "(tf * dd - df * dt) / determinant AS per_minute",
    )
    return slopes.selectExpr(
        "dropoff_month",
        "n_trips",
        "f - per_mile * d - per_minute * t AS base_fare",
        "per_mile",
        "per_minute",
        "sqrt(abs(ff - per_mile * df - per_minute * tf)) AS rmse",
    )
