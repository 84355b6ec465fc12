"""Numeric expressions with explicit handling of nulls, NaN and negative values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from cabstand.functions.names import quoted


def is_finite(*columns: str) -> Column:
    """Check whether all the columns are finite (not NaN or positive or negative infinity)."""
    # Spark orders NaN above infinity, so one comparison excludes NaN and both infinities.
    return expr(
        " AND ".join(f"abs({quoted(name)}) < double('inf')" for name in columns)
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    divisor_col = lit(divisor)
    return call_function("div", value - pmod(value, divisor_col), divisor_col)


def log_bucket(column: str, buckets_per_doubling: int) -> Column:
    """Return the log-scale bucket index, or null unless the value is finite and positive."""
    name = quoted(column)
    return expr(
        f"if({name} < double('inf'), floor(log2({name}) * {buckets_per_doubling}), NULL)"
    )


def hashed_uniform(*key_columns: Column | str) -> Column:
    """Hash ``key_columns`` to a pseudorandom uniform value in the open interval (0, 1).

    Unlike ``rand``, the result is deterministic across task retries and repartitioning.
    """
    return (shiftrightunsigned(xxhash64(*key_columns), 12) + 0.5) / float(2**52)
