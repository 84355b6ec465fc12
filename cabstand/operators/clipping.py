"""Iterative outlier removal using sigma clipping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from cabstand.operators.joins import (
    broadcast_within_limit,
    join_null_safe,
    measure_bytes,
)
from cabstand.sources.workspace import checkpoint


def sigma_clip(
    df: DataFrame, group_cols: Sequence[str], value_col: str, sigmas: float = 3.0
) -> DataFrame:
    """Iteratively remove values more than ``sigmas`` standard deviations from their group's mean.

    Returns one row per group with ``n_values``, ``n_kept``, ``n_passes`` (passes that removed
    values), and the ``mean`` and population ``stddev`` of the remaining values. Values must be
    finite.

    The input is scanned once to count each distinct value. A group's remaining values always form
    an interval, so each pass is a single filtered aggregation over those counts.
    """
    if sigmas <= 1:
        raise ValueError(
            f"Clipping at {sigmas} standard deviations could remove a whole group"
        )
    counts = checkpoint(
        df.groupBy(*group_cols, col(value_col).alias("x")).agg(count("*").alias("n"))
    )
    stats = checkpoint(
        counts.groupBy(*group_cols).agg(
            expr("sum(n) AS n_values"),
            expr("sum(n) AS n_kept"),
            expr("0 AS n_passes"),
            expr("sum(n * x) / sum(n) AS mean"),
            expr("double(NULL) AS stddev"),
            expr("min(x) AS low"),
            expr("max(x) AS high"),
        )
    )
    n_bytes = measure_bytes(stats)
    not_converged = f"stddev IS NULL OR greatest(mean - low, high - mean) > {_clip_threshold_sql(sigmas)}"
    while not stats.where(not_converged).isEmpty():
        stats = checkpoint(
            _clip_once(
                counts, broadcast_within_limit(stats, n_bytes), group_cols, sigmas
            )
        )
    return stats.drop("low", "high")


def _clip_threshold_sql(sigmas: float) -> str:
    """Return SQL for the maximum deviation from the mean, with a tolerance for rounding error."""
    return f"({sigmas}D * stddev * (1 + 1e-12) + 1e-15 * abs(mean))"


def _clip_once(
    counts: DataFrame, stats: DataFrame, group_cols: Sequence[str], sigmas: float
) -> DataFrame:
    """Clip each group that has a ``stddev`` and recompute statistics for the remaining values.

    Deviations are summed around the previous mean. That sum loses precision if the mean shifts by
    far more than the new standard deviation, so ``stddev`` is then left null for the next pass.
    """
    within_limits = f"stddev IS NULL OR abs(x - mean) <= {_clip_threshold_sql(sigmas)}"
    stddev = expr("""CASE WHEN low = high THEN 0
                WHEN clipped AND shift * shift > 0.9999 * square THEN NULL
                ELSE sqrt(square - shift * shift) END""")
    return (
        join_null_safe(counts, stats, group_cols)
        .where("x BETWEEN low AND high")
        .where(within_limits)
        .groupBy(*group_cols)
        .agg(
            expr("first(n_values) AS n_values"),
            expr("sum(n) AS n_kept"),
            expr("sum(n) < first(n_kept) AS clipped"),
            expr("first(n_passes) AS n_passes"),
            expr("sum(n * x) / sum(n) AS mean"),
            expr("sum(n * (x - mean)) / sum(n) AS shift"),
            expr("sum(n * (x - mean) * (x - mean)) / sum(n) AS square"),
            expr("min(x) AS low"),
            expr("max(x) AS high"),
        )
        .withColumns(
            {
                "n_passes": expr("n_passes + int(clipped)"),
                "mean": expr("if(low = high, low, mean)"),
                "stddev": stddev,
            }
        )
        .select(*stats.columns)
    )
