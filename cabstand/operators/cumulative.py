"""Running totals and exact quantiles over groups of any size."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    from_json,
    get,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from cabstand.operators.joins import broadcast_within_limit, join_null_safe, total_bytes
from cabstand.sources.workspace import checkpoint, materialize

_SAMPLES_PER_PARTITION = 50


def with_grand_total(df: DataFrame, column: str) -> DataFrame:
    """Add ``total_<column>``, the sum over all rows. ``df`` is evaluated once, eagerly."""
    checkpointed = checkpoint(df)
    return checkpointed.withColumn(
        f"total_{column}", checkpointed.agg(F.sum(column)).scalar()
    )


def with_running_totals(
    df: DataFrame,
    columns: Sequence[str],
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add per-group ``running_<name>`` and ``total_<name>`` for ``columns``, which must be non-null.

    A plain window processes an entire group in one task. Instead, this splits the rows into range
    partitions of similar size, sums each independently, and adds the sums of preceding partitions
    as offsets. Rows that tie on ``order_cols`` share a partition, so the sort key should be nearly
    unique.

    The rows are shuffled once, but their keys are scanned beforehand. ``df`` must therefore be
    deterministic, and should be materialized first if it is expensive to compute.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_key = struct(*group_cols, *order_cols)
    boundaries = _sample_range_boundaries(df, sort_key, n_partitions)
    partitioned = _with_range_partition(df, sort_key, boundaries, n_partitions)
    partition_cols = ["_slice", *group_cols]
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    local_sums, global_sums = {}, {}
    for name in columns:
        running_col = f"running_{name}"
        total_col = f"total_{name}"
        local_sums[running_col] = F.sum(name).over(running_window)
        local_sums[total_col] = F.sum(name).over(full_window)
        global_sums[running_col] = col(running_col) + coalesce(
            f"_before_{name}", lit(0)
        )
        global_sums[total_col] = coalesce(f"_all_{name}", total_col)

    # Use one task per range; hash partitioning would assign several ranges to some tasks.
    summed = partitioned.repartitionById(n_partitions, "_slice").withColumns(local_sums)
    if boundaries is None:
        # A single partition needs no offsets, and its constant id would not work as a join key.
        return summed.select(*df.columns, *local_sums)
    # Safe to broadcast: only a partition's first and last group can span others (two rows at most).
    offsets = broadcast(_compute_partition_offsets(partitioned, columns, group_cols))
    joined = join_null_safe(summed, offsets, partition_cols, "left")
    return joined.withColumns(global_sums).select(*df.columns, *global_sums)


def _sample_range_boundaries(
    df: DataFrame, sort_key: Column, n_partitions: int
) -> Column | None:
    """Return the range partition boundaries in ascending order, or None if there are none.

    The boundaries are sampled once. They affect only task balance, not correctness.
    """
    fraction = min(1.0, _SAMPLES_PER_PARTITION * n_partitions / max(df.count(), 1))
    sample = df.select(sort_key.alias("key")).sample(fraction=fraction, seed=0)
    sorted_keys = sample.agg(sort_array(collect_list("key")).alias("keys"))
    boundaries_sql = f"transform(sequence(1L, {n_partitions}), i -> get(keys, int(size(keys) * i / {n_partitions})))"
    boundaries_json = sorted_keys.selectExpr(
        f"to_json(array_compact({boundaries_sql}))"
    ).first()[0]
    if boundaries_json == "[]":
        return None
    return sort_array(
        from_json(lit(boundaries_json), sorted_keys.schema["keys"].dataType)
    )


def _with_range_partition(
    df: DataFrame, sort_key: Column, boundaries: Column | None, n_partitions: int
) -> DataFrame:
    """Add the partition id ``_slice``: the number of boundaries at or below the row's sort key."""
    df = df.withColumn("_slice", lit(0))
    partition_id = col("_slice")
    if boundaries is None:
        return df
    for bit in reversed(range((n_partitions - 1).bit_length())):
        at_or_above_boundary = get(boundaries, partition_id + (2**bit - 1)) <= sort_key
        df = df.withColumn(
            "_slice", partition_id + when(at_or_above_boundary, 2**bit).otherwise(0)
        )
    return df


def _compute_partition_offsets(
    partitioned: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute preceding-partition sums and overall totals for groups that span partitions."""
    window = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        partitioned.groupBy("_slice", *group_cols)
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            "_slice",
            *group_cols,
            count("*").over(full_window).alias("_n_slices"),
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in columns
            ),
            *(F.sum(name).over(full_window).alias(f"_all_{name}") for name in columns),
        )
        .where("_n_slices > 1")
    )


def with_part_numbers(
    df: DataFrame,
    starts: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based part number per group as ``output_col``, incremented at each row of ``starts``.

    Parts are assigned by binary search, so the rows are never sorted, and are not shuffled if
    ``starts`` is small enough to broadcast. ``starts`` is evaluated once, eagerly.
    """
    sort_key = struct(*order_cols)
    starts = checkpoint(starts.select(*group_cols, *order_cols))
    n_starts, n_bytes = starts.agg(count("*"), total_bytes(starts)).first()
    boundaries = starts.groupBy(*group_cols).agg(
        sort_array(collect_list(sort_key)).alias("_borders")
    )
    joined = join_null_safe(
        df, broadcast_within_limit(boundaries, n_bytes), group_cols, "left"
    )
    partitioned = _with_range_partition(joined, sort_key, col("_borders"), n_starts + 1)
    return partitioned.withColumn(output_col, col("_slice") + 1).drop(
        "_slice", "_borders"
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    weight_col: str | None = None,
) -> DataFrame:
    """Return ``n_values`` and one column per named quantile of ``value_col`` for each group.

    Uses the nearest-rank method: quantile q is the value at 1-based ascending rank ceil(q * n),
    without interpolation. Nulls are ignored, and ``weight_col`` gives each row's frequency. Equal
    values are counted before the shuffle, and unlike ``percentile``, no task holds an entire group.
    """
    n_values = F.sum(weight_col) if weight_col else count("*")
    histogram = (
        df.where(isnotnull(value_col))
        .groupBy(*group_cols, value_col)
        .agg(n_values.alias("n"))
    )
    quantile_exprs = [
        F.min(
            when(
                expr(f"running_n * {q.denominator} >= total_n * {q.numerator}"),
                col(value_col),
            )
        ).alias(name)
        for name, q in quantiles.items()
    ]
    return (
        with_running_totals(materialize(histogram), ["n"], [value_col], group_cols)
        .groupBy(*group_cols)
        .agg(F.sum("n").alias("n_values"), *quantile_exprs)
    )
