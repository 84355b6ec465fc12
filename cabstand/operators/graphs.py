"""PageRank and shortest paths over directed edges with ``src``, ``dst`` and ``weight`` columns."""

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cabstand.operators.fixed_point import find_fixed_point
from cabstand.operators.joins import broadcast_within_limit
from cabstand.sources.workspace import materialize

# Row sizes: one 8-byte word per column, plus one for the null bitmap.
_SCORE_BYTES = 24
_PATH_BYTES = 40


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``, normalised to sum to 1.

    Dangling nodes distribute their score uniformly. Like teleportation, this adds the same amount
    to every node, so it only affects the scale and is handled by the final normalisation.
    Iteration stops when a step changes a typical score by at most the relative ``tolerance``.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.selectExpr("stack(2, src, weight, dst, NULL) AS (src, weight)")
        .groupBy("src")
        .agg(F.sum("weight").alias("out"))
    )
    # Add zero-weight self-loops so that nodes with no incoming edges are not dropped.
    transitions = materialize(
        edges.join(nodes, "src")
        .select("src", "dst", (damping * col("weight") / col("out")).alias("share"))
        .union(nodes.selectExpr("src", "src", "0"))
    )

    def update_scores(scores: DataFrame) -> DataFrame:
        contributions = transitions.join(scores, expr("src = key")).groupBy(
            expr("dst AS key")
        )
        return contributions.agg(expr(f"{1 - damping}D + sum(share * value) AS value"))

    initial_scores = nodes.selectExpr("src AS key", "1D AS value")
    n_nodes = nodes.count()
    scores = find_fixed_point(
        update_scores,
        initial_scores,
        _SCORE_BYTES * n_nodes,
        tolerance * n_nodes**0.5,
        linear=True,
    )
    total = scores.agg(F.sum("value")).scalar()
    return scores.select(
        col("key").alias("node"), (col("value") / total).alias("score")
    )


def shortest_paths(edges: DataFrame, max_suffixes: int = 250_000) -> DataFrame:
    """Return the shortest path's ``weight`` and ``n_links`` for each reachable ``src != dst`` pair.

    Ties on weight are broken by hop count. Weights must be positive integers, and each
    (``src``, ``dst``) pair may have at most one edge.

    Every prefix of a shortest path is itself a shortest path, so each iteration only extends paths
    with the highest hop count explored so far. Appending all known paths doubles that hop count.
    With more than ``max_suffixes`` known paths, only those with few hops are appended, which takes
    more iterations but far less work per iteration.
    """
    paths = edges.where("src != dst").selectExpr("src", "dst", "weight", "1 AS n_links")
    max_hops = 1
    while max_hops in (counts := dict(paths.groupBy("n_links").count().collect())):
        cumulative_counts = list(
            accumulate(counts.get(hops, 0) for hops in range(1, max_hops + 1))
        )
        stride = max(1, bisect_right(cumulative_counts, max_suffixes))
        suffixes = broadcast_within_limit(
            paths.where(col("n_links") <= stride),
            cumulative_counts[stride - 1] * _PATH_BYTES,
        )
        extended = _extend_paths(paths.where(col("n_links") == max_hops), suffixes)
        max_hops += stride
        paths = materialize(_shortest_path_per_pair(paths.union(extended), max_hops))
    return paths


def _extend_paths(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    # Repartition explicitly: the join fans out, so input size is a poor guide to the task count.
    repartitioned = prefixes.repartition(
        prefixes.sparkSession.sparkContext.defaultParallelism, "src"
    )
    return (
        repartitioned.toDF("origin", "via", "head_weight", "head_links")
        .join(suffixes, expr("via = src AND origin != dst"))
        .selectExpr("origin", "dst", "head_weight + weight", "head_links + n_links")
    )


def _shortest_path_per_pair(paths: DataFrame, max_hops: int) -> DataFrame:
    # Pack (weight, hop count) into one sortable integer so that min stays a hash aggregate.
    base = max_hops + 1
    return (
        paths.groupBy("src", "dst")
        .agg(expr(f"min(weight * {base}L + n_links) AS best"))
        .selectExpr(
            "src", "dst", f"best div {base} AS weight", f"int(best % {base}) AS n_links"
        )
    )
