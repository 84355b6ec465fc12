"""Helpers for joining a large table to a lookup or summary table of unknown size.

Unless a table is read directly from files, Spark can only estimate its size, and gets runtime
statistics after it has already shuffled the large side. These helpers measure the table first.
Tables too large to broadcast use a shuffle join, where adaptive query execution handles skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from cabstand.functions.names import quoted

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_WORD_BYTES = 8


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates the in-memory size of a table without nested columns."""
    variable_width_cols = [
        name for name, data_type in df.dtypes if data_type in ("string", "binary")
    ]
    sizes = [
        f"coalesce(octet_length({quoted(name)}), 0)" for name in variable_width_cols
    ]
    row_size = " + ".join([str(_WORD_BYTES * (len(df.columns) + 1)), *sizes])
    return expr(f"coalesce(sum({row_size}), 0)")


def can_broadcast(n_bytes: int) -> bool:
    return n_bytes <= MAX_BROADCAST_BYTES


def broadcast_within_limit(df: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if its known size is within the broadcast limit."""
    return broadcast(df) if can_broadcast(n_bytes) else df


def measure_bytes(df: DataFrame) -> int:
    return df.agg(total_bytes(df)).first()[0]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Eagerly measure ``df`` and add a broadcast hint if it is small enough.

    The join evaluates ``df`` again, so checkpoint it first if it is expensive to compute.
    """
    return broadcast_within_limit(df, measure_bytes(df))


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on the shared ``on`` columns using null-safe equality."""
    key_aliases = {name: f"_right_{name}" for name in on}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in key_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined.drop(*key_aliases.values())
