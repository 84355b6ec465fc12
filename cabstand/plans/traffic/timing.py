"""Trip timing analyses: durations, concurrency, wait times and ride pooling."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, to_date, when

from cabstand.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    day_start,
    epoch_micros,
    from_epoch_micros,
)
from cabstand.functions.trips import (
    duration_seconds,
    duration_whole_seconds,
    has_plausible_distance,
    has_route,
    is_plausible_duration,
)
from cabstand.operators.cleaning import clean
from cabstand.operators.cumulative import exact_quantiles
from cabstand.operators.temporal import (
    count_neighbours,
    peak_running_total,
    forward_asof_join,
)
from cabstand.period import DEFAULT_PERIOD, Period
from cabstand.schema import DROPOFF, PICKUP, ROUTE_KEY

# Longer durations indicate that the meter was left running.
_MAX_TRIP_DURATION = 6 * HOUR


def summarize_by_weekday_hour(
    trips: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count clean trips and passengers per weekday and hour, with the speed of plausible trips."""
    is_plausible = is_plausible_duration(col("seconds")) & has_plausible_distance()
    total_miles, total_seconds = (
        F.sum(when(is_plausible, col(name))) for name in ("trip_distance", "seconds")
    )
    return (
        clean(trips, period)
        .withColumn("seconds", duration_seconds())
        .groupBy(period.dropoff("weekday"), period.dropoff("hour"))
        .agg(
            count("*").alias("n_trips"),
            F.sum("passenger_count").alias("sum_passenger_count"),
            F.max("passenger_count").alias("max_passenger_count"),
            (total_miles / (total_seconds / 3600)).alias("speed_mph"),
        )
    )


def compute_route_duration_percentiles(
    trips: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the exact median and p90 of positive trip durations per route, in whole seconds."""
    durations = (
        clean(trips, period)
        .where(has_route())
        .withColumn("seconds", duration_whole_seconds())
        .where("seconds > 0")
    )
    quantiles = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}
    return exact_quantiles(
        durations, ROUTE_KEY, "seconds", quantiles
    ).withColumnRenamed("n_values", "n_trips")


def peak_concurrency(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Compute the daily peak of concurrent clean trips and the time it was first reached.

    Trips that span midnight are split there so each day can be computed independently.
    """
    intervals = clean(trips, period).select(
        to_date(period.local(PICKUP)).alias("first_day"),
        to_date(period.local(DROPOFF)).alias("last_day"),
        epoch_micros(PICKUP).alias("start"),
        epoch_micros(DROPOFF).alias("stop"),
        day_start(DROPOFF, period.tz).alias("midnight"),
    )
    # A duration filter would be pushed down and repeat the timestamp conversions, so use a weight.
    weight = when(expr(f"stop - start BETWEEN 1 AND {_MAX_TRIP_DURATION}"), 1)
    split_time = when(expr("first_day < last_day"), epoch_micros("midnight"))
    deltas = (
        intervals.withColumns({"weight": weight, "restart": split_time})
        .selectExpr(
            "stack(3, first_day, start, weight, last_day, restart, weight, last_day, stop, -weight)"
            " AS (calendar_date, at, change)"
        )
        .where("at IS NOT NULL AND change IS NOT NULL")
    )
    return (
        peak_running_total(deltas, ["calendar_date"], MINUTE)
        .where("peak > 0")
        .withColumn("at", from_epoch_micros(col("at")))
        .select(
            "calendar_date",
            col("peak").alias("peak_trips"),
            period.local("at").alias("peak_at"),
        )
    )


def waits_for_next_fare(
    trips: DataFrame, max_wait_seconds: int = 3600, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Match each drop-off to the next pick-up at its location within ``max_wait_seconds``.

    Returns the drop-off count, match count and mean wait per location and hour.
    """
    events = (
        clean(trips, period)
        .selectExpr(
            f"stack(2, dolocationid, {DROPOFF}, true, pulocationid, {PICKUP}, false)"
            " AS (dolocationid, time, waits)"
        )
        .where("dolocationid IS NOT NULL AND time IS NOT NULL")
        .withColumn("at", epoch_micros("time"))
    )
    match_count_sql = "sum(if(wait IS NULL, 0, n_waiting))"
    return (
        forward_asof_join(events, ["dolocationid"], max_wait_seconds * SECOND)
        .withColumn(DROPOFF, from_epoch_micros(col("at")))
        .groupBy("dolocationid", period.dropoff("hour"))
        .agg(
            F.sum("n_waiting").alias("n_dropoffs"),
            expr(f"{match_count_sql} AS n_matched"),
            expr(
                f"try_divide(sum(wait / {SECOND} * n_waiting), {match_count_sql}) AS avg_wait_seconds"
            ),
        )
    )


def pooling_potential(
    trips: DataFrame, max_gap_seconds: int = 300, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count poolable trips per pick-up location and month.

    A trip is poolable if another trip on the same route starts within ``max_gap_seconds`` of it.
    """
    pickups = (
        clean(trips, period)
        .where(has_route() & isnotnull(PICKUP))
        .select(*ROUTE_KEY, epoch_micros(PICKUP).alias("at"), period.dropoff("month"))
    )
    return (
        count_neighbours(
            pickups, ROUTE_KEY, max_gap_seconds * SECOND, labels=["dropoff_month"]
        )
        .groupBy("pulocationid", "dropoff_month")
        .agg(
            expr("sum(n_events) AS n_trips"),
            expr("sum(if(n_neighbours > 0, n_events, 0)) AS n_poolable"),
            expr("sum(n_events * n_neighbours) AS n_partners"),
        )
    )
