"""Fixed-point iteration over a distributed vector."""

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cabstand.operators.joins import broadcast_within_limit, can_broadcast
from cabstand.session import temporary_settings
from cabstand.sources.workspace import materialize

_STEPS_PER_CYCLE = 6
_MAX_CYCLES = 200
_VECTOR_BYTES_PER_TASK = 256 * 1024


def find_fixed_point(
    step_fn: Callable[[DataFrame], DataFrame],
    initial_vector: DataFrame,
    n_bytes: int,
    tolerance: float,
    linear: bool = False,
) -> DataFrame:
    """Apply ``step_fn`` repeatedly until the residual norm is at most ``tolerance``.

    The vector has ``key`` and ``value`` columns. ``step_fn`` must converge without acceleration and
    preserve the keys, which must be non-null. Its input has a broadcast hint if ``n_bytes`` is
    within the limit.

    Each cycle chains several steps into one materialized table, then extrapolates to the
    combination of iterates with the smallest residual (reduced rank extrapolation). Computing the
    weights requires only the residuals' inner products. An extrapolation that fails to reduce the
    residual is rolled back.
    """
    # When the vector is broadcast, each step shuffles only partial sums of known size. Adaptive
    # query execution would have nothing to optimise and would run each shuffle as a separate job.
    static_plan_settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": n_bytes // _VECTOR_BYTES_PER_TASK + 1,
    }
    with temporary_settings(
        initial_vector.sparkSession,
        static_plan_settings if can_broadcast(n_bytes) else {},
    ):
        return _iterate(step_fn, initial_vector, n_bytes, tolerance, linear)


def _iterate(
    step_fn: Callable[[DataFrame], DataFrame],
    initial_vector: DataFrame,
    n_bytes: int,
    tolerance: float,
    linear: bool,
) -> DataFrame:
    vector = initial_vector
    fallback_vector = initial_vector
    fallback_residual = math.inf
    for _ in range(_MAX_CYCLES):
        iterates = [vector]
        for _ in range(_STEPS_PER_CYCLE):
            # The next step's join implies this null filter. Adding it lets both uses share a shuffle.
            next_vector = step_fn(broadcast_within_limit(iterates[-1], n_bytes))
            iterates.append(next_vector.where("key IS NOT NULL"))
        history = materialize(_pivot_iterates(iterates))
        last_iterate = history.selectExpr("key", f"x{_STEPS_PER_CYCLE} AS value")
        gram_matrix = _residual_gram_matrix(history)
        residual = math.sqrt(gram_matrix[-1, -1])
        if residual <= tolerance:
            return last_iterate
        if not residual < fallback_residual:
            vector = fallback_vector
            fallback_residual = math.inf
            continue

        fallback_vector = last_iterate
        fallback_residual = residual
        vector, estimated_residual = _anderson_extrapolate(history, gram_matrix)
        # The estimate is exact for a linear step; otherwise allow for a second-order error term.
        if estimated_residual + (0 if linear else gram_matrix[0, 0]) <= tolerance:
            return vector
    raise ArithmeticError(
        f"No fixed point after {_MAX_CYCLES * _STEPS_PER_CYCLE} steps"
    )


def _pivot_iterates(iterates: list[DataFrame]) -> DataFrame:
    """Pivot the iterates to one row per key, with columns ``x0``, ``x1`` and so on."""
    # Replace null with NaN so that undefined values propagate through sums instead of being skipped.
    indexed_iterates = [
        vector.selectExpr("key", "coalesce(value, double('nan')) AS value", f"{i} AS i")
        for i, vector in enumerate(iterates)
    ]
    columns = [
        expr(f"max(value) FILTER (WHERE i = {i}) AS x{i}") for i in range(len(iterates))
    ]
    return reduce(DataFrame.union, indexed_iterates).groupBy("key").agg(*columns)


def _residual_gram_matrix(history: DataFrame) -> np.ndarray:
    residuals = [f"(x{i + 1} - x{i})" for i in range(_STEPS_PER_CYCLE)]
    inner_products = [
        f"coalesce(sum({a} * {b}), 0)" for a in residuals for b in residuals
    ]
    return np.reshape(history.selectExpr(*inner_products).first(), (len(residuals), -1))


def _anderson_extrapolate(
    history: DataFrame, gram_matrix: np.ndarray
) -> tuple[DataFrame, float]:
    """Return the weighted mean of iterates that minimises the combined residual norm, and that norm."""
    # Normalise and regularise, because the residuals decay quickly and are nearly collinear.
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-13 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    terms = [
        f"{weight:.17e} * x{i + 1}" for i, weight in enumerate(weights / weights.sum())
    ]
    return (
        history.selectExpr("key", f"{' + '.join(terms)} AS value"),
        weights.sum() ** -0.5,
    )
