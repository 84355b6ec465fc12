"""Graph analyses. Each aggregates trips by route in one scan, then iterates only on the routes."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, pmod

from cabstand.functions.trips import (
    duration_whole_seconds,
    has_route,
    is_plausible_duration,
)
from cabstand.operators.balancing import fit_marginals
from cabstand.operators.cleaning import clean
from cabstand.operators.communities import refine_communities
from cabstand.operators.components import get_nodes, strong_components
from cabstand.operators.cumulative import exact_quantiles
from cabstand.operators.graphs import pagerank, shortest_paths
from cabstand.period import DEFAULT_PERIOD, Period
from cabstand.schema import ROUTE_KEY
from cabstand.sources.workspace import materialize

_EDGE_KEY = ("src", "dst")

_CELLS_PER_TASK = 1_000_000


def build_route_edges(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Build one ``src`` to ``dst`` edge per route, with its clean trip count as ``weight``."""
    return (
        clean(trips, period)
        .where(has_route())
        .groupBy(*ROUTE_KEY)
        .count()
        .toDF(*_EDGE_KEY, "weight")
    )


def compute_location_pagerank(
    trips: DataFrame, damping: float = 0.85, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each location's PageRank in the route graph, weighted by trip count."""
    return pagerank(build_route_edges(trips, period), damping).toDF(
        "locationid", "score"
    )


def find_fastest_connections(
    trips: DataFrame, min_trips: int = 3, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute all-pairs shortest travel times, along with the direct time where there is one.

    Edges are weighted by the route's lower median duration. Routes with fewer than ``min_trips``
    trips of plausible duration are excluded.
    """
    durations = (
        clean(trips, period)
        .where("pulocationid != dolocationid")
        .withColumn("seconds", duration_whole_seconds())
        .where(is_plausible_duration(col("seconds")))
    )
    edges = materialize(
        exact_quantiles(durations, ROUTE_KEY, "seconds", {"median": Fraction(1, 2)})
        .where(col("n_values") >= min_trips)
        .select(*ROUTE_KEY, "median")
        .toDF(*_EDGE_KEY, "weight")
    )
    return (
        shortest_paths(edges)
        .join(edges.withColumnRenamed("weight", "direct"), list(_EDGE_KEY), "left")
        .toDF(
            "origin_id", "destination_id", "best_seconds", "n_links", "direct_seconds"
        )
    )


def find_strongly_connected_locations(
    trips: DataFrame,
    min_share: Fraction = Fraction(1, 50),
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Find the strongly connected components of the graph of major routes.

    A route is major if it carries at least ``min_share`` of the trips that leave its origin.
    """
    edges = materialize(build_route_edges(trips, period).where("src != dst"))
    major_edges = edges.withColumn(
        "leaving", F.sum("weight").over(Window.partitionBy("src"))
    ).where(f"weight * {min_share.denominator} >= leaving * {min_share.numerator}")
    node_components = materialize(strong_components(major_edges))
    components = node_components.groupBy("component").agg(
        F.min("node").alias("name"), count("*").alias("n")
    )
    return (
        get_nodes(edges)
        .join(node_components.join(components, "component"), "node", "left")
        .selectExpr(
            "node AS locationid",
            "coalesce(name, node) AS component_id",
            "coalesce(n, 1) AS component_size",
        )
    )


def detect_service_areas(
    trips: DataFrame, zones: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Detect location communities by refining the boroughs until modularity stops improving."""
    boroughs = zones.selectExpr("locationid AS node", "borough AS label")
    communities = refine_communities(build_route_edges(trips, period), boroughs)
    return communities.toDF("locationid", "community_id")


def estimate_expected_flows(
    trips: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate the last month's trips per route, assuming only the marginal totals changed.

    The origin-destination matrix of the earlier months, with add-one smoothing, is scaled to the
    last month's totals by origin and by destination. Returns the dense matrix for that month,
    including routes with no trips.
    """
    _, last_month = period.split_last_month()
    routes = materialize(
        clean(trips, period)
        .where(has_route())
        .groupBy(*ROUTE_KEY)
        .agg(count_if(~last_month.covers()), count_if(last_month.covers()))
        .toDF("row", "col", "prior", "target")
    )
    cells = (
        _build_dense_matrix(routes.where("target > 0"))
        .join(routes, ["row", "col"], "left")
        .fillna(0, ["prior", "target"])
        .selectExpr("row", "col", "target", "prior + 1 AS seed")
    )
    return (
        fit_marginals(cells)
        .selectExpr("row", "col", "seed - 1", "target", "fitted")
        .toDF(*ROUTE_KEY, "prior_trips", "actual_trips", "expected_trips")
    )


def _build_dense_matrix(routes: DataFrame) -> DataFrame:
    """Build the cross product of distinct ``row`` and ``col`` values in task-sized partitions."""
    rows, cols = (routes.select(axis).distinct() for axis in ("row", "col"))
    n_rows, n_cols = routes.agg(count_distinct("row"), count_distinct("col")).first()
    n_partitions = 1 + n_rows * n_cols // _CELLS_PER_TASK
    return (
        rows.withColumn("strip", pmod(F.hash("row"), n_partitions))
        .repartitionById(n_partitions, "strip")
        .join(
            cols.withColumn("strip", expr(f"explode(sequence(0, {n_partitions - 1}))")),
            "strip",
        )
    )
