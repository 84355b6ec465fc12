"""Traffic flows between zones.

Trips are pre-aggregated by location id before joining the zone lookup. The joins process one row
per id or route rather than per trip, which avoids skew from busy locations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, hour

from cabstand.operators.cleaning import clean
from cabstand.operators.ranking import top_k_per_group
from cabstand.operators.windows import WindowGrid, aggregate_by_window
from cabstand.operators.zones import (
    filter_cross_zone_trips,
    filter_named_zones,
    with_zone,
    with_zone_names,
)
from cabstand.period import DEFAULT_PERIOD, Period
from cabstand.plans.reports.core import STANDARD_GRID
from cabstand.schema import PICKUP, ROUTE_KEY


def build_flow_matrix(
    trips: DataFrame, zones: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the clean trip count, share of origin trips and means per pair of named zones."""
    route_totals = (
        clean(trips, period)
        .groupBy(*ROUTE_KEY)
        .agg(*_build_sum_aggregates("trip_distance", "total_amount"))
    )
    origin_total = F.sum("n_trips").over(Window.partitionBy("pickup_zone"))
    return (
        with_zone_names(route_totals, filter_named_zones(zones))
        .groupBy("pickup_zone", "dropoff_zone")
        .agg(*_build_pooled_mean_aggregates("trip_distance", "total_amount"))
        .select(
            "pickup_zone",
            "dropoff_zone",
            "n_trips",
            (col("n_trips") / origin_total).alias("origin_share"),
            "avg_trip_distance",
            "avg_total_amount",
        )
    )


def find_busiest_routes(
    trips: DataFrame,
    zones: DataFrame,
    k: int = 10,
    grid: WindowGrid = STANDARD_GRID,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Return each window's top ``k`` cross-zone routes by clean trips, breaking ties by name."""
    route_totals = aggregate_by_window(
        clean(trips, period), grid, *_build_sum_aggregates("total_amount"), by=ROUTE_KEY
    )
    zone_columns = ["pickup_zone", "dropoff_zone"]
    zone_pair_stats = (
        filter_cross_zone_trips(route_totals, zones)
        .groupBy("window_start", *zone_columns)
        .agg(*_build_pooled_mean_aggregates("total_amount"))
    )
    return top_k_per_group(
        zone_pair_stats, ["window_start"], [desc("n_trips"), *zone_columns], k
    ).select("window_start", "place", *zone_columns, "n_trips", "avg_total_amount")


def zone_change_cases(
    trips: DataFrame, zones: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate clean trips by month and by how their pick-up and drop-off zones compare."""
    route_totals = (
        clean(trips, period)
        .groupBy(period.dropoff("month"), *ROUTE_KEY)
        .agg(*_build_sum_aggregates("total_amount"))
    )
    for endpoint in ("pickup", "dropoff"):
        route_totals = with_zone(
            route_totals, zones, endpoint, ["locationid", "zone"], "left"
        )
    zone_case = expr(
        """CASE WHEN pickup_locationid IS NULL OR dropoff_locationid IS NULL THEN 'unknown_id'
                WHEN pulocationid = dolocationid THEN 'same_id'
                WHEN pickup_zone IS NULL AND dropoff_zone IS NULL THEN 'both_names_null'
                WHEN pickup_zone IS NULL OR dropoff_zone IS NULL THEN 'one_name_null'
                WHEN pickup_zone = dropoff_zone THEN 'same_name'
                ELSE 'different_name' END AS zone_case"""
    )
    return route_totals.groupBy("dropoff_month", zone_case).agg(
        *_build_pooled_mean_aggregates("total_amount")
    )


def compute_net_flow_by_hour(
    trips: DataFrame, zones: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute net inflow (drop-offs minus pick-ups) per named zone and hour of day."""
    hour_columns = {
        "pickup_hour": hour(period.local(PICKUP)),
        "dropoff_hour": period.dropoff("hour"),
    }
    endpoints = (
        clean(trips, period)
        .withColumns(hour_columns)
        .selectExpr(
            "stack(2, pulocationid, pickup_hour, 1, 0, dolocationid, dropoff_hour, 0, 1)"
            " AS (locationid, hour_of_day, n_pickups, n_dropoffs)"
        )
        .where("hour_of_day IS NOT NULL")
    )
    aggregates = [F.sum(name).alias(name) for name in ("n_pickups", "n_dropoffs")]
    return (
        endpoints.groupBy("locationid", "hour_of_day")
        .agg(*aggregates)
        .join(filter_named_zones(zones), "locationid")
        .groupBy("zone", "hour_of_day")
        .agg(*aggregates)
        .withColumn("net_inflow", col("n_dropoffs") - col("n_pickups"))
    )


def _build_sum_aggregates(*columns: str) -> list[Column]:
    return [count("*").alias("n_trips"), *(F.sum(name).alias(name) for name in columns)]


def _build_pooled_mean_aggregates(*columns: str) -> list[Column]:
    """Build aggregates that merge ``_build_sum_aggregates`` results into a trip count and means."""
    means = [expr(f"sum({name}) / sum(n_trips) AS avg_{name}") for name in columns]
    return [F.sum("n_trips").alias("n_trips"), *means]
