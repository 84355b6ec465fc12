"""Graph queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.plans.network import routes
from cabstand.sources.tables import read_table, read_tables


def zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's PageRank in the trip graph."""
    return routes.compute_location_pagerank(read_table(spark, data_dir, "trips"))


def zone_fastest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest paths by typical travel time between all connected locations."""
    return routes.find_fastest_connections(read_table(spark, data_dir, "trips"))


def zone_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components in the graph of major flows between locations."""
    return routes.find_strongly_connected_locations(
        read_table(spark, data_dir, "trips")
    )


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities (service areas) that keep trips internal at least as well as boroughs."""
    return routes.detect_service_areas(*read_tables(spark, data_dir, "trips", "zones"))


def flow_matrix_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's June trip count with the count expected from the previous months."""
    flows = routes.estimate_expected_flows(read_table(spark, data_dir, "trips"))
    return flows.withColumnRenamed("actual_trips", "june_trips")
