"""Single-machine reference implementations of the library's Spark algorithms."""

import numpy as np
import pandas as pd

from tests.comparison import compute_expected_rows


def clean_trips(data_dir: str) -> pd.DataFrame:
    """Return the clean trips with calendar fields and ``duration``, preserving ID precision."""
    return compute_expected_rows("clean", data_dir).to_pandas(integer_object_nulls=True)


def transitive_closure(adjacency: np.ndarray) -> np.ndarray:
    """Return the reachability matrix, treating each node as reachable from itself."""
    reachable = adjacency | np.eye(len(adjacency), dtype=bool)
    while not np.array_equal(
        expanded := reachable.astype(float) @ reachable > 0, reachable
    ):
        reachable = expanded
    return reachable


def build_route_matrix(trips: pd.DataFrame) -> tuple[list[int], np.ndarray]:
    """Return the sorted location IDs and the origin-destination matrix of trip counts."""
    routes = trips[["pulocationid", "dolocationid"]].dropna().to_numpy(dtype=np.int64)
    ids, indices = np.unique(routes, return_inverse=True)
    matrix = np.zeros((len(ids), len(ids)))
    np.add.at(matrix, (indices[:, 0], indices[:, 1]), 1)
    return ids.tolist(), matrix


def pagerank(weights: np.ndarray, damping: float = 0.85) -> np.ndarray:
    n = len(weights)
    weights = np.where(weights.sum(axis=1, keepdims=True) > 0, weights, 1)
    transitions = weights / weights.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(n) - damping * transitions.T, np.full(n, (1 - damping) / n)
    )


def shortest_paths(
    edges: dict[tuple[int, int], int],
) -> list[tuple[int, int, int, int]]:
    """Return (source, destination, distance, hops) via Floyd-Warshall; fewest hops breaks ties."""
    ids = sorted({node for edge in edges for node in edge})
    n = len(ids)
    costs = np.full((n, n), np.inf)
    for (src, dst), weight in edges.items():
        costs[ids.index(src), ids.index(dst)] = weight * n + 1
    for via in range(n):
        costs = np.minimum(costs, costs[:, via, None] + costs[via])
    return [
        (ids[i], ids[j], *divmod(int(costs[i, j]), n))
        for i, j in np.argwhere(np.isfinite(costs))
        if i != j
    ]


class GraphPartition:
    """Compute a weighted graph partition's modularity and its best gain from one move or merge."""

    def __init__(self, weights: np.ndarray, labels: list) -> None:
        undirected = weights + weights.T
        np.fill_diagonal(undirected, 0)
        normalized = undirected / undirected.sum()
        self._surplus = normalized - np.outer(
            normalized.sum(axis=0), normalized.sum(axis=0)
        )
        codes, communities = pd.factorize(
            np.array(labels, dtype=object), use_na_sentinel=False
        )
        self._members = np.eye(len(communities))[codes]

    def modularity(self) -> float:
        return np.trace(self._members.T @ self._surplus @ self._members)

    def best_step(self) -> float:
        community_matrix = self._members.T @ self._surplus @ self._members
        affinity = (self._surplus - np.diag(np.diag(self._surplus))) @ self._members
        move_gains = affinity - (affinity * self._members).sum(axis=1, keepdims=True)
        return 2 * max(
            move_gains.max(),
            (community_matrix - np.diag(np.diag(community_matrix))).max(),
        )
