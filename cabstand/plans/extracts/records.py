"""Extracts of the top-ranked trips by measure, for review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from cabstand.operators.cleaning import clean
from cabstand.operators.ranking import (
    max_rows_per_group,
    max_rows_per_column,
    top_k_per_group,
)
from cabstand.operators.zones import filter_named_zones, with_zone
from cabstand.period import DEFAULT_PERIOD, Period
from cabstand.schema import DROPOFF, MEASURES, TRIP_COLUMNS


def max_trips_by_measure(
    trips: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the clean trips with the maximum value of each ``measure``, including ties."""
    return max_rows_per_column(
        clean(trips, period).select(*TRIP_COLUMNS), MEASURES, "measure"
    )


def max_tips_by_zone_and_month(
    trips: DataFrame, zones: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return clean trips with the highest tip per month and named drop-off zone, including ties."""
    enriched = with_zone(
        clean(trips, period), filter_named_zones(zones), "dropoff"
    ).select(period.dropoff("month"), "dropoff_zone", *TRIP_COLUMNS)
    return max_rows_per_group(
        enriched, "tip_amount", by=["dropoff_month", "dropoff_zone"]
    )


def top_trips_by_total(
    trips: DataFrame, k: int = 3, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the top ``k`` totals per pick-up location and day; ties go to the earlier drop-off."""
    trip_totals = (
        clean(trips, period)
        .where("pulocationid IS NOT NULL")
        .select("pulocationid", period.dropoff("date"), DROPOFF, "total_amount")
    )
    group_keys = ["pulocationid", "dropoff_date"]
    return top_k_per_group(
        trip_totals, group_keys, [desc("total_amount"), DROPOFF], k
    ).select(*group_keys, "place", DROPOFF, "total_amount")
