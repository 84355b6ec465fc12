"""Modularity optimisation of graph communities using batched node moves and merges."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, desc, expr, first

from cabstand.operators.joins import broadcast_within_limit, measure_bytes
from cabstand.operators.ranking import top_k_per_group
from cabstand.sources.workspace import checkpoint, materialize


def refine_communities(
    edges: DataFrame, initial_labels: DataFrame, min_gain: float = 9e-4
) -> DataFrame:
    """Assign each non-isolated ``node`` a ``community``, labelled with its minimum node id.

    ``edges`` has ``src``, ``dst`` and an integer ``weight``. Edges are treated as undirected and
    self-loops are ignored. ``initial_labels`` has a ``label`` per ``node``; missing nodes get a
    null label. Modularity increases monotonically from that assignment until no single node move
    or merge of two communities gains more than ``min_gain``. The result depends only on the input
    rows.
    """
    # Add a zero-weight self-loop per node to represent moving to a singleton community.
    edges = materialize(
        edges.where("src != dst")
        .selectExpr(
            "stack(4, src, dst, weight, dst, src, weight, src, src, NULL, dst, dst, NULL)"
            " AS (src, dst, weight)"
        )
        .groupBy("src", "dst")
        .agg(expr("coalesce(sum(weight), 0) AS weight"))
    )
    assignments = _with_community_volumes(
        edges.groupBy(col("src").alias("node"))
        .agg(F.sum("weight").alias("volume"))
        .join(initial_labels, "node", "left")
        .selectExpr("node", "volume", "xxhash64(label) AS community")
    )
    total_volume = assignments.agg(F.sum("volume")).first()[0] or 1

    for iteration in count():
        candidates = _score_candidate_moves(
            edges, assignments, total_volume, iteration
        ).where(col("gain") > min_gain)
        updates = checkpoint(_select_compatible_moves(candidates, total_volume))
        if not (n_bytes := measure_bytes(updates)):
            return assignments.selectExpr("node", "smallest AS community")
        updates = broadcast_within_limit(updates, n_bytes)
        moves = updates.where("node IS NOT NULL").selectExpr("node", "target AS moved")
        merges = updates.where("node IS NULL").selectExpr(
            "source AS community", "target AS merged"
        )
        assignments = _with_community_volumes(
            assignments.join(moves, "node", "left")
            .join(merges, "community", "left")
            .selectExpr(
                "node", "volume", "coalesce(moved, merged, community) AS community"
            )
        )


def _with_community_volumes(assignments: DataFrame) -> DataFrame:
    totals = assignments.groupBy("community").agg(
        F.sum("volume").alias("community_volume"), F.min("node").alias("smallest")
    )
    return materialize(assignments.join(totals, "community"))


def _score_candidate_moves(
    edges: DataFrame, assignments: DataFrame, total_volume: int, iteration: int
) -> DataFrame:
    """Compute the modularity ``gain`` of moving each ``node`` from ``source`` to ``target``.

    A null ``node`` represents merging the entire ``source`` community into ``target``.
    """
    src_nodes = assignments.selectExpr(
        "node", "volume", "community AS source", "community_volume AS source_volume"
    )
    dst_nodes = assignments.selectExpr("node AS dst", "community", "community_volume")
    community_edges = (
        edges.join(src_nodes, expr("src = node"))
        .join(dst_nodes, "dst")
        .selectExpr(
            *src_nodes.columns,
            f"if(src = dst, xxhash64(node, {iteration}), community) AS target",
            "if(src = dst, 0, community_volume) AS target_volume",
            "weight",
        )
    )
    merge_keys = ["source", "source_volume", "target", "target_volume"]
    move_keys = ["node", "volume", *merge_keys]
    internal_weight = expr("sum(if(source = target, won, 0))").over(
        Window.partitionBy("node", "source")
    )
    expected_delta = (
        f"volume / {total_volume} * (target_volume - source_volume + volume)"
    )
    return (
        community_edges.groupingSets([move_keys, merge_keys], *move_keys)
        .agg(F.sum("weight").alias("won"))
        .withColumns(
            {"lost": internal_weight, "volume": coalesce("volume", "source_volume")}
        )
        .where("source != target")
        .withColumn(
            "gain",
            expr(
                f"2 * (won - if(node IS NULL, 0, lost) - {expected_delta}) / {total_volume}"
            ),
        )
        .select("node", "source", "target", "volume", "gain")
    )


def _select_compatible_moves(candidates: DataFrame, total_volume: int) -> DataFrame:
    """Select a batch of moves, including the best one, that is guaranteed to increase modularity.

    Each community gets a single role, set by its highest-gain move: losing nodes, receiving nodes
    or merging into another. Moves can then reduce each other's gain only by sharing a source or
    target community, and that penalty can be computed.
    """
    gain_order = [desc("gain"), "node", "source", "target"]
    roles = top_k_per_group(candidates, ["node", "source"], gain_order, 1).selectExpr(
        "*",
        "stack(2, source, if(node IS NULL, 'dissolves', 'gives'), target, 'takes')"
        " AS (community, role)",
    )
    window = Window.partitionBy("community").orderBy(*gain_order)
    return (
        roles.withColumn("agreed", col("role") == first("role").over(window))
        .withColumn(
            "crowd", expr("sum(if(agreed, volume, 0))").over(window) - col("volume")
        )
        .groupBy("node", "source", "target", "volume", "gain")
        .agg(bool_and("agreed").alias("agreed"), F.sum("crowd").alias("crowd"))
        .where(
            f"agreed AND gain > 2 * (volume / {total_volume}) * (crowd / {total_volume})"
        )
        .select("node", "source", "target")
    )
