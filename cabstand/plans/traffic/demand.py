"""Demand time series. Window functions run on daily or monthly counts, never individual trips."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    unix_date,
)

from cabstand.operators.cleaning import clean
from cabstand.operators.ranking import latest_per_key
from cabstand.operators.zones import filter_named_zones, with_zone
from cabstand.period import DEFAULT_PERIOD, Period


def count_daily_trips_by_location(
    trips: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count clean trips per pick-up location and date in the period, zero-filling missing dates."""
    daily_counts = (
        _filter_trips_with_pickup_location(trips, period)
        .groupBy("pulocationid", period.dropoff("date"))
        .agg(count("*").alias("n"))
    )
    # Each location's map is bounded: at most one entry per day in the period.
    counts_by_location = daily_counts.groupBy("pulocationid").agg(
        expr("map_from_entries(collect_list((dropoff_date, n))) AS calendar")
    )
    return counts_by_location.withColumn(
        "dropoff_date", explode(period.dates())
    ).selectExpr(
        "pulocationid", "dropoff_date", "coalesce(calendar[dropoff_date], 0) AS n_trips"
    )


def compute_daily_trend(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Return daily trip counts with a seven-day moving average and week-over-week change."""
    date_window = Window.partitionBy("pulocationid").orderBy("dropoff_date")
    return count_daily_trips_by_location(trips, period).withColumns(
        {
            "avg_7_days": avg("n_trips").over(date_window.rowsBetween(-6, 0)),
            "week_change": col("n_trips") - lag("n_trips", 7).over(date_window),
        }
    )


def detect_demand_spikes(
    trips: DataFrame,
    factor: float = 3,
    lookback_days: int = 28,
    min_trips: int = 5,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Find days when a location's pick-ups exceed ``factor`` times its trailing daily mean.

    Days without a full lookback window inside the period are excluded.
    """
    daily_counts = (
        _filter_trips_with_pickup_location(trips, period)
        .groupBy("pulocationid", period.dropoff("date"), period.dropoff("hour"))
        .agg(count("*").alias("n"))
        .groupBy("pulocationid", "dropoff_date")
        .agg(
            F.sum("n").alias("n_trips"),
            expr("max_by(dropoff_hour, 24 * n - dropoff_hour) AS peak_hour"),
        )
    )
    lookback_window = (
        Window.partitionBy("pulocationid")
        .orderBy(unix_date("dropoff_date"))
        .rangeBetween(-lookback_days, -1)
    )
    return (
        daily_counts.withColumn(
            "prior_trips", coalesce(F.sum("n_trips").over(lookback_window), lit(0))
        )
        .where(col("dropoff_date") >= period.start + timedelta(days=lookback_days))
        .where(col("n_trips") >= min_trips)
        .where(lookback_days * col("n_trips") > factor * col("prior_trips"))
        .select("pulocationid", "dropoff_date", "n_trips", "prior_trips", "peak_hour")
    )


def rank_zones_by_month(
    trips: DataFrame, zones: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Rank named zones by monthly drop-offs, with the previous rank and month-over-month growth."""
    monthly_counts = _sum_monthly_dropoffs(
        with_zone(
            clean(trips, period)
            .groupBy(period.dropoff("month"), "dolocationid")
            .count(),
            filter_named_zones(zones),
            "dropoff",
        )
    )
    rank = F.rank().over(Window.partitionBy("dropoff_month").orderBy(desc("n_trips")))
    previous_month_window = (
        Window.partitionBy("dropoff_zone").orderBy("dropoff_month").rangeBetween(-1, -1)
    )
    previous_trips = F.max("n_trips").over(previous_month_window)
    return monthly_counts.withColumn("place", rank).withColumns(
        {
            "previous_place": F.max("place").over(previous_month_window),
            "growth_pct": 100 * (col("n_trips") - previous_trips) / previous_trips,
        }
    )


def count_dropoffs_by_effective_name(
    trips: DataFrame,
    zones: DataFrame,
    zone_updates: DataFrame,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Count the period's raw drop-offs by month and the zone name effective on the drop-off date.

    ``zones`` holds the initial names and ``zone_updates`` the later ones, effective from their
    edition date. The as-of join runs after aggregating to one row per location and day.
    """
    edition_window = Window.partitionBy("locationid").orderBy("edition")
    name_history = latest_per_key(
        zone_updates.where("locationid IS NOT NULL"),
        ["locationid", "edition"],
        ["line_id"],
    ).select(
        "locationid",
        "zone",
        "edition",
        lead("edition").over(edition_window).alias("replaced"),
    )
    asof_condition = expr(
        "dolocationid = locationid AND edition <= dropoff_date"
        " AND (replaced IS NULL OR dropoff_date < replaced)"
    )
    daily_counts = (
        trips.where(period.covers())
        .groupBy("dolocationid", period.dropoff("date"))
        .count()
    )
    return _sum_monthly_dropoffs(
        with_zone(daily_counts, zones, "dropoff", how="left")
        .join(name_history, asof_condition, "left")
        .selectExpr(
            "month(dropoff_date) AS dropoff_month",
            "if(edition IS NULL, dropoff_zone, zone) AS dropoff_zone",
            "count",
        )
    )


def _filter_trips_with_pickup_location(trips: DataFrame, period: Period) -> DataFrame:
    return clean(trips, period).where("pulocationid IS NOT NULL")


def _sum_monthly_dropoffs(counts: DataFrame) -> DataFrame:
    return counts.groupBy("dropoff_month", "dropoff_zone").agg(
        F.sum("count").alias("n_trips")
    )
