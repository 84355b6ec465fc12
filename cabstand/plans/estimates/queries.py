"""Estimation queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.operators.sketches import column_cardinalities
from cabstand.plans.estimates import measures, routes
from cabstand.schema import TRIP_COLUMNS
from cabstand.sources.results import save_result
from cabstand.sources.tables import read_table
from cabstand.sources.workspace import make_temp_path


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly median and upper percentiles of distance, fare, tip and total."""
    return measures.monthly_percentiles(read_table(spark, data_dir, "trips"))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct route counts per day, per month and overall from stored daily sketches."""
    sketches = routes.daily_route_sketches(read_table(spark, data_dir, "trips"))
    stored = save_result(
        sketches, make_temp_path(spark, "sketches"), "daily_route_sketches"
    )
    return routes.estimate_distinct_routes(stored)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each trip column."""
    return column_cardinalities(read_table(spark, data_dir, "trips"), TRIP_COLUMNS)


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.1% of trips."""
    return routes.heavy_hitter_routes(read_table(spark, data_dir, "trips"))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, weighted 1% sample stratified by pick-up location and month."""
    return measures.weighted_sample(read_table(spark, data_dir, "trips"))


def tip_ranking_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap each weekday's probability of ranking in its month's top five by mean tip rate."""
    probabilities = measures.tip_ranking_probabilities(
        read_table(spark, data_dir, "trips"), k=5
    )
    return probabilities.withColumnRenamed("chance", "top_five_chance")
