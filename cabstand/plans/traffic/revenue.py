"""Revenue and tips by location. Trips are pre-aggregated by location id before the lookup join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    expr,
    get,
    grouping_id,
    lit,
)

from cabstand.functions.trips import has_valid_tip_rate, tip_percentage
from cabstand.operators.cleaning import clean
from cabstand.period import DEFAULT_PERIOD, Period


def compute_revenue_rollup(
    trips: DataFrame, zones: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Roll up clean trip counts, revenue and tips by month, pick-up borough and zone.

    ``grain`` distinguishes subtotal rows from groups whose borough or zone is null.
    """
    location_totals = (
        clean(trips, period)
        .groupBy(period.dropoff("month"), col("pulocationid").alias("locationid"))
        .agg(
            count("*").alias("n_trips"),
            F.sum("total_amount").alias("sum_total_amount"),
            F.sum("tip_amount").alias("sum_tip_amount"),
        )
    )
    dimensions = ["dropoff_month", "borough", "zone"]
    metrics = ["n_trips", "sum_total_amount", "sum_tip_amount"]
    grain = get(lit(["zone", "borough", "month", "total"]), bit_count(grouping_id()))
    return (
        location_totals.join(zones, "locationid", "left")
        .rollup(*dimensions)
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in metrics))
        .select("grain", *dimensions, *metrics)
    )


def summarize_airport_traffic(
    trips: DataFrame,
    zones: DataFrame,
    service_zone: str = "Airfield",
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Compute clean trip count, mean total and tolled share per airport, direction and month."""
    endpoints = clean(trips, period).select(
        period.dropoff("month"),
        "total_amount",
        "tolls_amount",
        expr(
            "stack(2, 'from', pulocationid, 'to', dolocationid) AS (direction, locationid)"
        ),
    )
    group_keys = ["locationid", "direction", "dropoff_month"]
    return (
        endpoints.groupBy(*group_keys)
        .agg(
            count("*").alias("n_trips"),
            avg("total_amount").alias("avg_total_amount"),
            expr("count_if(tolls_amount != 0) / count(*) AS tolled_share"),
        )
        .join(zones.where(col("service_zone") == service_zone), "locationid")
        .select(*group_keys, "zone", "n_trips", "avg_total_amount", "tolled_share")
    )


def compute_tip_rates(
    trips: DataFrame, zones: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute tip rates by pick-up borough and payment type.

    ``avg_tip_pct`` weights all trips equally, while ``pooled_tip_pct`` weights them by fare.
    """
    location_totals = (
        clean(trips, period)
        .where(has_valid_tip_rate())
        .groupBy(col("pulocationid").alias("locationid"), "payment_type")
        .agg(
            count("*").alias("n"),
            expr("count_if(tip_amount > 0) AS n_tipped"),
            F.sum(tip_percentage()).alias("percentages"),
            F.sum("tip_amount").alias("tips"),
            F.sum("fare_amount").alias("fares"),
        )
    )
    return (
        location_totals.join(zones, "locationid", "left")
        .groupBy("borough", "payment_type")
        .agg(
            expr("sum(n) AS n_trips"),
            expr("sum(n_tipped) / sum(n) AS tipped_share"),
            expr("sum(percentages) / sum(n) AS avg_tip_pct"),
            expr("sum(tips) / sum(fares) * 100 AS pooled_tip_pct"),
        )
    )
