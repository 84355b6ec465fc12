"""Top-k, latest-record and maximum-value row selection per group."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    explode,
    isnan,
    isnotnull,
    lit,
    when,
)

from cabstand.operators.joins import broadcast_within_limit, join_null_safe, total_bytes
from cabstand.sources.workspace import checkpoint


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in every map task before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so even a hot key shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).where(col("place") <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version. Nulls sort lowest."""
    return top_k_per_group(df, keys, [desc(name) for name in version_columns], 1).drop(
        "place"
    )


def max_rows_per_group(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return all rows with their group's maximum of a numeric column. NaN sorts highest.

    The maxima are computed eagerly, scanning only the required columns. The returned plan scans
    again for the matching rows and skips Parquet row groups that fall below every maximum.
    Unlike a window function, this does not sort or shuffle the rows, regardless of how many tie.
    """
    if not by:
        return df.where(_is_at_least(column, df.agg(F.max(column)).first()[0]))

    maxima = checkpoint(
        df.groupBy(*by).agg(F.max(column).alias(column)).where(isnotnull(column))
    )
    lowest, highest, n_bytes = maxima.agg(
        F.min(column), F.max(column), total_bytes(maxima)
    ).first()
    # Parquet statistics may omit NaN, so row groups can't be skipped if any maximum is NaN.
    candidates = df if _is_nan(highest) else df.where(_is_at_least(column, lowest))
    return join_null_safe(
        candidates, broadcast_within_limit(maxima, n_bytes), [*by, column], "left_semi"
    )


def max_rows_per_column(
    df: DataFrame, columns: Sequence[str], label_column: str
) -> DataFrame:
    """Like an ungrouped ``max_rows_per_group``, but for several columns in the same two scans.

    A row appears once per column in which it has the maximum, with that name in ``label_column``.
    """
    maxima = df.agg(*(F.max(name) for name in columns)).first()
    is_max = {
        name: _is_at_least(name, value)
        for name, value in zip(columns, maxima, strict=True)
    }
    labels = array_compact(array(*(when(cond, name) for name, cond in is_max.items())))
    return df.where(reduce(or_, is_max.values())).select(
        explode(labels).alias(label_column), "*"
    )


def _is_nan(number: float | None) -> bool:
    return isinstance(number, float) and math.isnan(number)


def _is_at_least(column: str, bound: float | None) -> Column:
    """Build ``column >= bound`` so that Parquet predicate pushdown preserves Spark's semantics."""
    if _is_nan(bound):
        return isnan(column)
    if isinstance(bound, float) and bound == 0:
        # Parquet orders -0.0 below 0.0, so compare with the next smaller float to match both.
        return col(column) > math.nextafter(bound, -math.inf)
    return col(column) >= lit(bound)
