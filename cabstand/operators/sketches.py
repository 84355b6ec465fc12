"""Approximate aggregations using fixed-size sketches.

With few groups and many map tasks, merging one sketch per task would overload a few reducers.
Sketches are therefore merged in two stages: first per salt bucket (``_lane``), then across buckets.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    spark_partition_id,
)

from cabstand.functions.names import quoted
from cabstand.operators.profiling import aggregate_each_column

_LANES = 64

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_LOG_REGISTERS = 14


def fingerprint(*columns: str) -> Column:
    """Hash columns of any type into a 64-bit sketch input, or null if any column is null.

    -0.0 and 0.0 have the same hash, as do all NaN values.
    """
    names = [quoted(name) for name in columns]
    all_non_null = " AND ".join(f"{name} IS NOT NULL" for name in names)
    return expr(f"if({all_non_null}, xxhash64({', '.join(names)}), NULL)")


def distinct_sketch(fingerprints: Column | str) -> Column:
    """Return an aggregate that builds a HyperLogLog sketch of the non-null fingerprints."""
    return hll_sketch_agg(fingerprints, _LOG_REGISTERS)


def distinct_estimate(sketch: str) -> Column:
    """Return an aggregate that merges sketches and estimates their distinct count."""
    merged = hll_union_agg(sketch)
    # An unmerged sketch's estimate also depends on insertion order. Merging it with itself makes
    # the estimate depend only on the set of values.
    return hll_sketch_estimate(hll_union(merged, merged))


def column_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""

    def build_aggregates(name: str) -> dict[str, Column]:
        return {"n": count(name), "sketch": distinct_sketch(name)}

    # Hash in a separate projection so it benefits from codegen, which sketch aggregates don't use.
    hashed = df.select(_lane(), *(fingerprint(name).alias(name) for name in columns))
    partials = aggregate_each_column(
        hashed, columns, build_aggregates, by=["_lane"]
    ).drop("_lane")
    # An empty table has no partial aggregates, so add a placeholder row for each column.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))), lit(0), lit(None)
    )
    return (
        partials.union(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_values"),
            distinct_estimate("sketch").alias("est_distinct"),
        )
    )


def approximate_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Return ``estimate`` and exact ``n_values`` per group, ``column_name`` and ``percent_point``.

    The estimate is one of the non-null values, and its rank is off by at most
    ``rank_error * n_values + 1``. Each salt bucket produces evenly spaced quantiles that represent
    equal shares of its values. Half the error budget goes to its sketch and half to that spacing.
    """
    resolution = math.ceil(2 / rank_error)
    midpoints = ",".join(str((i + 0.5) / resolution) for i in range(resolution))
    probabilities_sql = f"CAST(split('{midpoints}', ',') AS ARRAY<DOUBLE>)"

    def build_aggregates(name: str) -> dict[str, Column]:
        quantiles = expr(
            f"percentile_approx({quoted(name)}, {probabilities_sql}, {resolution})"
        )
        return {"n": count(name), "points": quantiles}

    group_keys = [*by, "column_name"]
    cumulative_window = Window.partitionBy(*group_keys).orderBy("point")
    cumulative_weights = (
        aggregate_each_column(
            df.select("*", _lane()), columns, build_aggregates, by=[*by, "_lane"]
        )
        .select(*group_keys, "n", explode("points").alias("point"))
        .select(
            *group_keys,
            "point",
            F.sum("n").over(cumulative_window).alias("reached"),
            F.sum("n").over(Window.partitionBy(*group_keys)).alias("whole"),
        )
    )
    return (
        cumulative_weights.withColumn("percent_point", explode(lit(list(percentiles))))
        .where("reached / whole >= percent_point / 100")
        .groupBy(*group_keys, "percent_point")
        .agg(
            expr(f"max(whole) div {resolution} AS n_values"),
            F.min("point").alias("estimate"),
        )
    )


def _lane() -> Column:
    return (spark_partition_id() % _LANES).alias("_lane")
