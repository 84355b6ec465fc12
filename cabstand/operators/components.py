"""Connected components of a graph whose edges have ``bigint`` endpoints ``src`` and ``dst``."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, monotonically_increasing_id, xxhash64

from cabstand.sources.workspace import checkpoint, materialize


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``node``."""
    return edges.selectExpr("explode(array(src, dst)) AS node").distinct()


def with_endpoint_attribute(
    edges: DataFrame, nodes: DataFrame, column: str
) -> DataFrame:
    """Join a column of ``nodes`` onto the edges as ``src_<column>`` and ``dst_<column>``."""
    for endpoint in ("src", "dst"):
        edges = edges.join(
            nodes.selectExpr(f"node AS {endpoint}", f"{column} AS {endpoint}_{column}"),
            endpoint,
        )
    return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in ``edges`` a ``component``, labelled with one of its node ids.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node picks its first
    neighbour in a random order as its representative, and the graph is contracted accordingly.
    Each iteration shrinks the graph by a constant factor, so even a long chain takes a logarithmic
    number of iterations.
    """
    contractions = []
    edges = materialize(edges.select("src", "dst"))
    for seed in count():
        representatives = materialize(
            edges.selectExpr(
                "explode(array(src, dst)) AS node",
                f"if(xxhash64(src, {seed}) < xxhash64(dst, {seed}), src, dst) AS candidate",
            )
            .groupBy("node")
            .agg(
                expr(f"min_by(candidate, xxhash64(candidate, {seed}))").alias(
                    "component"
                )
            )
        )
        contractions.append(representatives)
        edges = materialize(
            with_endpoint_attribute(edges, representatives, "component")
            .selectExpr(
                "least(src_component, dst_component) AS src",
                "greatest(src_component, dst_component) AS dst",
            )
            .where("src != dst")
            .distinct()
        )
        if edges.isEmpty():
            break

    components = contractions.pop()
    for representatives in reversed(contractions):
        merged = components.selectExpr("node AS component", "component AS merged")
        components = representatives.join(merged, "component", "left").selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return components


def strong_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in ``edges`` the id of its strongly connected ``component``.

    Nodes are ranked, then labelled with the minimum rank among their ancestors and among their
    descendants. If the two labels match, they identify the node's component. An edge whose
    endpoints have different labels cannot be on a cycle and is removed. The search then repeats
    on the remaining edges.
    """
    edges = materialize(edges.select("src", "dst"))
    nodes = materialize(_rank_nodes_by_in_degree(edges))
    active_edges = materialize(
        with_endpoint_attribute(edges, nodes, "number").selectExpr(
            "src_number AS src", "dst_number AS dst"
        )
    )
    roots = nodes.selectExpr("number", "number AS root")
    while not active_edges.isEmpty():
        labels = (
            _propagate_min_labels(active_edges)
            .groupBy("node")
            .agg(
                expr(
                    "(max_by(first, forward) AS up, min_by(first, forward) AS down) AS ends"
                )
            )
        )
        roots = roots.union(
            labels.where("ends.up = ends.down").select("node", "ends.up")
        )
        remaining_edges = checkpoint(
            with_endpoint_attribute(active_edges, labels, "ends")
            .where("src_ends = dst_ends AND src_ends.up != src_ends.down")
            .select("src", "dst")
        )
        # Also prune edges with no predecessor or no successor, since they cannot be on a cycle.
        active_edges = materialize(
            remaining_edges.join(
                remaining_edges.selectExpr("dst AS src").distinct(), "src", "left_semi"
            ).join(
                remaining_edges.selectExpr("src AS dst").distinct(), "dst", "left_semi"
            )
        )
    components = roots.groupBy("number").agg(F.min("root").alias("component"))
    return nodes.join(components, "number").drop("number")


def _rank_nodes_by_in_degree(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a unique ``number``, ordered by descending log2 in-degree bucket.

    Hubs are close to most nodes, so their labels propagate in few iterations. The order within a
    bucket is random, which splits a long chain of components in many places at once.
    """
    return (
        edges.selectExpr("stack(2, src, 0, dst, 1) AS (node, incoming)")
        .groupBy("node")
        .agg(expr("floor(log2(1 + sum(incoming))) AS magnitude"))
        .orderBy(desc("magnitude"), xxhash64("node"))
        .select("node", monotonically_increasing_id().alias("number"))
    )


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Propagate the minimum node id along the edges (``forward``) and, separately, in reverse."""
    bidirectional_edges = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, via, node)"
    )
    self_loops = get_nodes(edges).selectExpr(
        "explode(array(true, false))", "node AS via", "node"
    )
    labels = materialize(
        bidirectional_edges.union(self_loops)
        .groupBy("forward", "node")
        .agg(F.min("via").alias("first"))
    )
    while True:
        # Pointer jumping speeds up long paths: read from neighbours and from the current label's node.
        messages = bidirectional_edges.union(
            labels.select("forward", "first", "node")
        ).join(labels.selectExpr("forward", "node AS via", "first"), ["forward", "via"])
        labels = materialize(
            messages.unionByName(
                labels.selectExpr("*", "first AS previous"), allowMissingColumns=True
            )
            .groupBy("forward", "node")
            .agg(
                F.min("first").alias("first"),
                expr("min(first) < min(previous) AS changed"),
            )
        )
        if labels.where("changed").isEmpty():
            return labels
