"""Distributed connected components using iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, xxhash64

from cabstand.llm.frames import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (lowest reachable id) for each node of the ``a``-``b`` edges.

    Each iteration labels every node with the lowest-hash node among itself and its neighbours, then
    merges nodes that share a label. Cliques collapse in one iteration, stars in two, and paths
    shrink by a constant factor. Adjacency lists are never collected, so high-degree nodes do not
    overload a task.
    """
    labels = None
    while labels is None or not edges.isEmpty():
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (id, neighbour)"
        )
        min_hash_neighbour = min_by("neighbour", xxhash64("neighbour")).alias(
            "component"
        )
        new_labels = stored(neighbours.groupBy("id").agg(min_hash_neighbour))
        labels = (
            new_labels if labels is None else renamed(labels, "component", new_labels)
        )
        edges = stored(contract_edges(edges, new_labels))
    labels = stored(labels)
    min_ids = labels.groupBy("component").agg(F.min("id")).toDF("id", "component")
    return renamed(labels, "component", stored(min_ids))


def contract_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Map edge endpoints to their components, dropping self-loops and duplicate edges."""
    cross_edges = renamed(renamed(edges, "a", components), "b", components).where(
        "a != b"
    )
    return cross_edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def renamed(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` with their component ids, leaving unmatched ids unchanged."""
    labels = components.select(
        col("id").alias(column), col("component").alias("new_name")
    )
    joined = df.join(labels, column, "left")
    return joined.withColumn(column, coalesce("new_name", column)).select(*df.columns)
