"""DataFrame transformations for the reports. Each report takes raw trips and cleans them first."""

from collections.abc import Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, desc_nulls_last

from cabstand.functions.trips import tip_percentage
from cabstand.operators.cleaning import clean
from cabstand.operators.ranking import max_rows_per_group, top_k_per_group
from cabstand.operators.windows import WindowGrid, aggregate_by_window
from cabstand.operators.zones import filter_cross_zone_trips, filter_by_dropoff_zone
from cabstand.period import DEFAULT_PERIOD, Period
from cabstand.schema import TRIP_COLUMNS

# Default report parameters.
TIP_ZONE = "Battery Park"
TIP_MONTH = 3
TOP_HOURS = 3
TOP_DAYS = 5
LOCAL_TIME_ZONE = "Europe/Athens"

# 15-day windows over the stored timestamps, anchored at the start of 2022 in LOCAL_TIME_ZONE.
STANDARD_GRID = WindowGrid(anchor=datetime(2021, 12, 31, 22))


def find_max_tip_trips(
    trips: DataFrame,
    zones: DataFrame,
    zone: str = TIP_ZONE,
    month: int = TIP_MONTH,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Return the trips with the highest tip for a drop-off zone and month, including ties.

    If trips are partitioned by ``dropoff_month`` of the stored timestamp, other months are pruned.
    """
    month_trips = clean(trips, period).where(period.covers_month(month))
    if "dropoff_month" in trips.columns:
        # A month in local time can overlap the adjacent partitions by a few hours.
        partition_months = [
            (month - 1 + offset) % 12 + 1
            for offset in ((-1, 0, 1) if period.tz else (0,))
        ]
        month_trips = month_trips.where(col("dropoff_month").isin(partition_months))
    return max_rows_per_group(
        filter_by_dropoff_zone(month_trips.select(*TRIP_COLUMNS), zones, zone),
        "tip_amount",
    )


def filter_tolled_trips(
    trips: DataFrame,
    period: Period = DEFAULT_PERIOD,
    columns: Sequence[str] = TRIP_COLUMNS,
) -> DataFrame:
    """Return clean trips with a non-zero toll, with ``dropoff_month`` as the first column."""
    # As in cleaning, isnan prevents predicate pushdown to Parquet statistics, which exclude NaN.
    tolled_trips = clean(trips, period).where(
        "tolls_amount != 0 OR isnan(tolls_amount)"
    )
    return tolled_trips.select(period.dropoff("month"), *columns)


def highest_tolls(tolled_trips: DataFrame) -> DataFrame:
    """Select each month's highest-toll rows from the output of ``filter_tolled_trips``."""
    return max_rows_per_group(tolled_trips, "tolls_amount", by=["dropoff_month"])


def max_toll_trips(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Return each month's highest-toll trips, including ties. Months without tolls are omitted."""
    return highest_tolls(filter_tolled_trips(trips, period)).drop("dropoff_month")


def cross_zone_averages(
    trips: DataFrame,
    zones: DataFrame,
    grid: WindowGrid = STANDARD_GRID,
    null_safe: bool = False,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Compute the count, mean distance and mean total of cross-zone trips per window."""
    return aggregate_by_window(
        filter_cross_zone_trips(clean(trips, period), zones, null_safe),
        grid,
        count("*").alias("n_trips"),
        avg("trip_distance").alias("avg_trip_distance"),
        avg("total_amount").alias("avg_total_amount"),
    )


def compute_hourly_max_passengers(
    trips: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the maximum single-trip passenger count per weekday and hour."""
    return (
        clean(trips, period)
        .groupBy(period.dropoff("weekday"), period.dropoff("hour"))
        .agg(F.max("passenger_count").alias("max_passenger_count"))
    )


def rank_hours(hourly_maxima: DataFrame, k: int = TOP_HOURS) -> DataFrame:
    """Select each weekday's top ``k`` rows from ``compute_hourly_max_passengers``.

    Ties go to the earlier hour.
    """
    order_by = [desc("max_passenger_count"), "dropoff_hour"]
    return top_k_per_group(hourly_maxima, ["dropoff_day"], order_by, k)


def peak_hours(
    trips: DataFrame, k: int = TOP_HOURS, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each weekday's top ``k`` hours by maximum single-trip passenger count."""
    return rank_hours(compute_hourly_max_passengers(trips, period), k).drop("place")


def compute_daily_tip_averages(
    trips: DataFrame,
    day: Literal["weekday", "monthday"] = "weekday",
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Compute the mean per-trip tip percentage by month and day, ignoring zero fares."""
    return (
        clean(trips, period)
        .groupBy(period.dropoff("month"), period.dropoff(day))
        .agg(avg(tip_percentage()).alias("avg_tip_pct"))
    )


def rank_days(daily_averages: DataFrame, k: int = TOP_DAYS) -> DataFrame:
    """Select each month's top ``k`` rows from ``compute_daily_tip_averages``.

    Ties go to the earlier day.
    """
    order_by = [desc_nulls_last("avg_tip_pct"), "dropoff_day"]
    return top_k_per_group(daily_averages, ["dropoff_month"], order_by, k)


def find_top_tip_days(
    trips: DataFrame,
    k: int = TOP_DAYS,
    day: Literal["weekday", "monthday"] = "weekday",
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Return each month's top ``k`` weekdays, or days of the month, by mean tip percentage."""
    return rank_days(compute_daily_tip_averages(trips, day, period), k).drop("place")
