"""Grid-based single-linkage clustering of 2D points, without pairwise comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    expr,
    inline,
    lag,
    lead,
    least,
    monotonically_increasing_id,
)

from cabstand.functions.numbers import floor_div
from cabstand.operators.components import connected_components
from cabstand.sources.workspace import materialize

# Width of the x-axis strips used to prune isolated points, as a multiple of the radius.
_STRIP_WIDTH = 360


def single_linkage_clusters(
    points: DataFrame, by: Sequence[str], radius: int
) -> DataFrame:
    """Cluster the rows of each group by their integer coordinates ``x`` and ``y``.

    Two rows are linked if both coordinates differ by at most ``radius``, and each connected
    component is a cluster. Returns the distinct points with their ``n_rows`` and a ``cluster`` ID.
    Most single-row clusters are pruned; larger clusters are always retained.

    Points are binned into square grid cells of side ``radius``. All points in a cell are linked, so
    the graph has one node and at most four edges per cell, regardless of point density.
    """
    distinct_points = points.groupBy(*by, "x", "y").agg(count("*").alias("n_rows"))
    cell_window = Window.partitionBy(*by, "strip", "col", "row")
    binned_points = materialize(
        _drop_isolated_points(distinct_points, by, radius)
        .withColumns(
            {
                "col": floor_div(col("x"), radius),
                "row": floor_div(col("y"), radius),
                "serial": monotonically_increasing_id(),
            }
        )
        .select(
            *by,
            "x",
            "y",
            "n_rows",
            "col",
            "row",
            F.min("serial").over(cell_window).alias("node"),
        )
    )
    components = connected_components(_link_adjacent_cells(binned_points, by, radius))
    return binned_points.join(components, "node", "left").select(
        *by, "x", "y", "n_rows", coalesce("component", "node").alias("cluster")
    )


def _drop_isolated_points(
    points: DataFrame, by: Sequence[str], radius: int
) -> DataFrame:
    """Drop single-row points that are guaranteed to have no neighbour within range in ``x``."""
    width = _STRIP_WIDTH * radius
    strip_window = Window.partitionBy(*by, "strip").orderBy("x", "y")
    # The window excludes adjacent strips, so conservatively assume a neighbour at each boundary.
    prev_x = coalesce(lag("x").over(strip_window), col("strip") * width)
    next_x = coalesce(lead("x").over(strip_window), (col("strip") + 1) * width)
    return (
        points.withColumn("strip", floor_div(col("x"), width))
        .withColumn("nearest", least(col("x") - prev_x, next_x - col("x")))
        .where(f"n_rows > 1 OR nearest <= {radius}")
    )


def _link_adjacent_cells(
    points: DataFrame, by: Sequence[str], radius: int
) -> DataFrame:
    """Return the edges between adjacent cells, using a sweep line over each 2x2 block of cells.

    Each block checks its southern, western and two diagonal cell pairs. Western points are shifted
    east by ``radius`` and the block is swept from east to west, so each eastern point's window
    frame contains exactly those western points within range in ``x``. Their minimum or maximum
    ``y`` then determines whether the cells are linked.
    """
    corners = "('sw', 0, 0), ('se', 1, 0), ('nw', 0, 1), ('ne', 1, 1)"
    block_keys = [*by, "col", "row"]
    block_points = points.selectExpr(
        "*", f"inline(array({corners})) AS (corner, east, north)"
    ).withColumns({"col": expr("col - east"), "row": expr("row - north")})
    window = Window.partitionBy(*block_keys).orderBy(
        expr(f"x + (1 - east) * {radius}L").desc()
    )
    flagged = block_points.withColumns(
        {
            "sees_sw": col("y") - expr("max(if(corner = 'sw', y, NULL))").over(window)
            <= radius,
            "sees_nw": expr("min(if(corner = 'nw', y, NULL))").over(window) - col("y")
            <= radius,
        }
    )
    conditions = {
        ("sw", "se"): "bool_or(corner = 'se' AND sees_sw)",
        ("sw", "ne"): "bool_or(corner = 'ne' AND sees_sw)",
        ("nw", "se"): "bool_or(corner = 'se' AND sees_nw)",
        (
            "sw",
            "nw",
        ): f"{_corner_aggregate_sql('min(y)', 'nw')} - {_corner_aggregate_sql('max(y)', 'sw')} <= {radius}",
    }
    links = [
        expr(f"if({cond}, {_node_pair_sql(a, b)}, NULL)")
        for (a, b), cond in conditions.items()
    ]
    edges = flagged.groupBy(*block_keys).agg(
        array_compact(array(*links)).alias("links")
    )
    return edges.select(inline("links"))


def _corner_aggregate_sql(aggregate: str, corner: str) -> str:
    return f"{aggregate} FILTER (WHERE corner = '{corner}')"


def _node_pair_sql(a: str, b: str) -> str:
    return f"named_struct('src', {_corner_aggregate_sql('min(node)', a)}, 'dst', {_corner_aggregate_sql('min(node)', b)})"
