"""Demand forecasting and clustering for pick-up locations."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    expr,
    least,
    lit,
    percentile,
    weekday,
)

from cabstand.operators.cleaning import clean
from cabstand.operators.clustering import k_means
from cabstand.operators.cumulative import with_grand_total
from cabstand.period import DEFAULT_PERIOD, Period
from cabstand.plans.traffic.demand import count_daily_trips_by_location
from cabstand.sources.workspace import checkpoint, materialize

# When estimating a location's share, daily counts are capped at this multiple of (daily mean + 1),
# so that a one-off event doesn't inflate the forecast for every day.
_SPIKE_THRESHOLD = 2


def forecast_demand(
    trips: DataFrame, half_life_days: float = 28, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the last month's actual and forecast daily trips for each location seen before it.

    The expected count is the location's share of all trips times the citywide weekday level. The
    forecast is the median of a Poisson distribution with that mean, which minimizes the expected
    absolute error. All earlier days are used, with weights that halve every ``half_life_days``.
    """
    history, _ = period.split_last_month()
    daily_counts = materialize(count_daily_trips_by_location(trips, period)).withColumn(
        "weekday", weekday("dropoff_date")
    )
    training_counts = daily_counts.where(col("dropoff_date") < history.end)
    weekday_levels = _estimate_weekday_levels(
        training_counts, history.end, half_life_days
    )
    return (
        daily_counts.where(col("dropoff_date") >= history.end)
        .join(_estimate_baseline_shares(training_counts), "pulocationid")
        .join(weekday_levels, "weekday", "left")
        .selectExpr(
            "pulocationid",
            "dropoff_date",
            "n_trips AS actual_trips",
            "double(floor(share * coalesce(level, 0) + 1 / 3)) AS forecast_trips",
        )
    )


def cluster_by_hourly_profile(
    trips: DataFrame, k: int = 4, min_trips: int = 20, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Group pick-up locations into ``k`` clusters by their hourly trip distribution."""
    hourly_shares = ", ".join(
        f"sum(if(dropoff_hour = {hour}, n, 0)) / sum(n)" for hour in range(24)
    )
    profiles = (
        clean(trips, period)
        .where("pulocationid IS NOT NULL")
        .groupBy(col("pulocationid").alias("id"), period.dropoff("hour"))
        .agg(count("*").alias("n"))
        .groupBy("id")
        .agg(F.sum("n").alias("n_trips"), expr(f"array({hourly_shares}) AS vector"))
        .where(col("n_trips") >= min_trips)
    )
    return k_means(profiles, k).selectExpr(
        "id AS pulocationid",
        "n_trips",
        "cluster AS cluster_id",
        "distance AS centre_distance",
    )


def _estimate_weekday_levels(
    daily_counts: DataFrame, as_of_date: date, half_life_days: float
) -> DataFrame:
    """Estimate each weekday's citywide ``level`` as the weighted median of its daily totals.

    A total far below the typical one reflects missing data, with at most a few late-arriving trips,
    rather than low demand. Such days are down-weighted towards zero.
    """
    totals = daily_counts.groupBy("dropoff_date", "weekday").agg(
        F.sum("n_trips").alias("n")
    )
    nonzero_totals = checkpoint(totals.where("n > 0"))
    p75_total = nonzero_totals.agg(percentile("n", 0.75)).scalar()
    age_days = datediff(lit(as_of_date), "dropoff_date")
    weight = F.pow(0.5, age_days / half_life_days) * F.pow(
        least(2 * col("n") / p75_total, lit(1)), 4
    )
    weekday_window = Window.partitionBy("weekday")
    cumulative_share = F.sum("weight").over(weekday_window.orderBy("n")) / F.sum(
        "weight"
    ).over(weekday_window)
    return (
        nonzero_totals.withColumn("weight", weight)
        .where("weight > 0")
        .withColumn("share_so_far", cumulative_share)
        .where("share_so_far >= 0.5")
        .groupBy("weekday")
        .agg(F.min("n").alias("level"))
    )


def _estimate_baseline_shares(daily_counts: DataFrame) -> DataFrame:
    """Estimate each location's ``share`` of all trips after capping its daily spikes."""
    daily_cap = _SPIKE_THRESHOLD * (
        avg("n_trips").over(Window.partitionBy("pulocationid")) + 1
    )
    capped_totals = (
        daily_counts.where("n_trips > 0")
        .withColumn("usual", least("n_trips", daily_cap))
        .groupBy("pulocationid")
        .agg(F.sum("usual").alias("usual"))
    )
    return with_grand_total(capped_totals, "usual").selectExpr(
        "pulocationid", "usual / total_usual AS share"
    )
