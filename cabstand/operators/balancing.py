"""Iterative proportional fitting of a matrix that is stored as one row per cell."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cabstand.operators.fixed_point import find_fixed_point
from cabstand.operators.joins import broadcast_within_limit, measure_bytes
from cabstand.sources.workspace import materialize


def fit_marginals(cells: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Add ``fitted``: each cell's ``seed`` scaled by a ``row`` factor and a ``col`` factor.

    The row and column sums of ``fitted`` match those of ``target`` within the relative
    ``tolerance``. Seeds and target sums must be positive. Only the log factors are iterated; the
    cells are materialized once and never shuffled as long as the factors can be broadcast.
    """
    seeds = materialize(cells).withColumn("fitted", col("seed"))
    n_bytes = measure_bytes(seeds.selectExpr("stack(2, 0, row, 1, col)").distinct())

    def compute_log_factors(axis: str, df: DataFrame) -> DataFrame:
        log_factor = expr("ln(try_divide(sum(target), sum(fitted))) AS value")
        return df.groupBy(col(axis).alias("key")).agg(log_factor)

    def scale(df: DataFrame, axis: str, factors: DataFrame) -> DataFrame:
        joined = df.join(
            broadcast_within_limit(factors, n_bytes), expr(f"{axis} = key")
        )
        return joined.withColumn("fitted", expr("fitted * exp(value)")).drop(
            "key", "value"
        )

    def update_factors(row_factors: DataFrame) -> DataFrame:
        col_factors = compute_log_factors("col", scale(seeds, "row", row_factors))
        return compute_log_factors("row", scale(seeds, "col", col_factors))

    initial_factors = materialize(compute_log_factors("row", seeds))
    row_scaled = scale(
        seeds,
        "row",
        find_fixed_point(update_factors, initial_factors, n_bytes, tolerance),
    )
    return scale(row_scaled, "col", compute_log_factors("col", row_scaled))
