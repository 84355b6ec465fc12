"""Distinct route counts and heavy hitters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cabstand.functions.trips import has_route
from cabstand.operators.cleaning import clean
from cabstand.operators.cumulative import with_grand_total
from cabstand.operators.sketches import distinct_estimate, distinct_sketch, fingerprint
from cabstand.period import DEFAULT_PERIOD, Period
from cabstand.schema import ROUTE_KEY


def daily_route_sketches(
    trips: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the daily count of clean trips with a route and a HyperLogLog ``sketch`` of routes."""
    return (
        clean(trips, period)
        .where(has_route())
        .groupBy(period.dropoff("date"))
        .agg(
            count("*").alias("n_trips"),
            distinct_sketch(fingerprint(*ROUTE_KEY)).alias("sketch"),
        )
    )


def estimate_distinct_routes(
    sketches: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Roll up daily sketches into trip and approximate route counts by day, month and overall."""
    sketches_by_grain = sketches.selectExpr(
        "n_trips",
        "sketch",
        "stack(3, 'day', dropoff_date, 'month', trunc(dropoff_date, 'month'),"
        f" 'total', DATE '{period.start}') AS (grain, period_start)",
    )
    return sketches_by_grain.groupBy("grain", "period_start").agg(
        F.sum("n_trips").alias("n_trips"),
        distinct_estimate("sketch").alias("est_routes"),
    )


def heavy_hitter_routes(
    trips: DataFrame, one_in: int = 1000, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the routes that account for at least ``1 / one_in`` of clean trips with a route.

    The counts are exact. A task's partial counts are barely larger than a frequent-items sketch of
    useful precision and, unlike sketches, can be merged across all reducers in parallel.
    """
    counts = clean(trips, period).where(has_route()).groupBy(*ROUTE_KEY).count()
    return (
        with_grand_total(counts, "count")
        .where(f"count * {one_in} >= total_count")
        .select(*ROUTE_KEY, col("count").alias("est_trips"))
    )
