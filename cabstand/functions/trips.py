"""Column expressions for per-trip metrics and validity checks."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cabstand.functions.numbers import floor_div
from cabstand.functions.times import SECOND, micros_between
from cabstand.schema import CHARGE_COLUMNS, DROPOFF, PICKUP

# One minute to three hours; durations outside this range indicate a meter or clock error.
PLAUSIBLE_DURATION_SECONDS = (60, 10_800)


def tip_percentage() -> Column:
    """Return the tip as a percentage of the fare, or null if the fare is zero."""
    return expr("try_divide(tip_amount, fare_amount) * 100")


def has_valid_tip_rate() -> Column:
    """Check whether the tip is finite and the fare is finite and positive."""
    return expr(
        "abs(tip_amount) < double('inf') AND fare_amount > 0 AND fare_amount < double('inf')"
    )


def billing_discrepancy() -> Column:
    """Return the total amount minus the sum of the charges, treating null charges as 0."""
    charges_sql = " + ".join(f"coalesce({name}, 0)" for name in CHARGE_COLUMNS)
    return expr(f"total_amount - ({charges_sql})")


def has_route() -> Column:
    """Check whether both location IDs are non-null. They need not exist in the zone lookup."""
    return expr("pulocationid IS NOT NULL AND dolocationid IS NOT NULL")


def duration_seconds() -> Column:
    """Return the trip duration in fractional seconds."""
    return micros_between(PICKUP, DROPOFF) / SECOND


def duration_whole_seconds() -> Column:
    """Return the trip duration in seconds, rounded down."""
    return floor_div(micros_between(PICKUP, DROPOFF), SECOND)


def is_plausible_duration(seconds: Column) -> Column:
    return seconds.between(*PLAUSIBLE_DURATION_SECONDS)


def has_plausible_distance() -> Column:
    """Check whether the trip distance is greater than 0 and at most 100 miles."""
    return expr("trip_distance > 0 AND trip_distance <= 100")
