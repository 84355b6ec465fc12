"""Extract queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.operators.cleaning import clean
from cabstand.operators.zones import (
    filter_cross_zone_trips,
    filter_by_dropoff_zone,
    with_zone,
)
from cabstand.plans.extracts import listings, records
from cabstand.plans.reports.core import TIP_ZONE
from cabstand.schema import TRIP_COLUMNS
from cabstand.sources.tables import read_table, read_tables


def trips_ending_in_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean trips that end at any of Battery Park's location IDs."""
    return filter_by_dropoff_zone(
        *_load_clean_trips_and_zones(spark, data_dir), TIP_ZONE
    )


def trips_with_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean trips from known locations, enriched with the pick-up zone name and borough."""
    return with_zone(
        *_load_clean_trips_and_zones(spark, data_dir), "pickup", ["zone", "borough"]
    )


def cross_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean trips between two different named zones, with both zone names."""
    return filter_cross_zone_trips(*_load_clean_trips_and_zones(spark, data_dir))


def cross_zone_trips_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean trips between different zones, using a null-safe comparison of zone names."""
    return filter_cross_zone_trips(
        *_load_clean_trips_and_zones(spark, data_dir), null_safe=True
    )


def record_trips_per_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips with the highest tip, toll, distance, total, passenger count and fare."""
    return records.max_trips_by_measure(read_table(spark, data_dir, "trips"))


def max_tip_trips_per_zone_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips with the highest tip per drop-off zone and month."""
    return records.max_tips_by_zone_and_month(
        *read_tables(spark, data_dir, "trips", "zones")
    )


def top_totals_per_zone_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three trips by total amount per pick-up location and day."""
    return records.top_trips_by_total(read_table(spark, data_dir, "trips"))


def trip_tip_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean trip's tip as a percentage of its fare."""
    return listings.tip_percentages(read_table(spark, data_dir, "trips"))


def trips_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clean trips numbered in drop-off order, with cumulative revenue."""
    return listings.build_revenue_ledger(read_table(spark, data_dir, "trips"))


def _load_clean_trips_and_zones(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    trips, zones = read_tables(spark, data_dir, "trips", "zones")
    return clean(trips).select(*TRIP_COLUMNS), zones
