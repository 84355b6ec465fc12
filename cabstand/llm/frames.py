"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode_outer,
    lit,
    transform,
    xxhash64,
)

from cabstand.session import temporary_settings
from cabstand.sources.workspace import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` as a table in shared storage, so that it survives executor loss.

    Shuffle files are cleaned up as soon as the table is written, so a job's local disk usage is
    bounded by its largest step rather than the sum of all steps.

    Materialize an aggregate before joining it back to its source rows: adaptive query execution
    only splits a skewed key if both sides of the join read directly from a shuffle.
    """
    with temporary_settings(df.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        return materialize(df)


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand the fields of ``struct`` into columns, overwriting columns with the same names."""
    temp_name = _temp_column_name(df)
    struct_df = df.withColumn(temp_name, struct)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def with_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``df`` to ``lookup_df`` and add columns derived from the matching row.

    ``join_keys`` maps the lookup's key columns to expressions over ``df``; the join is null-safe.
    ``derive_columns`` receives the matching row as a struct, or null if there is no match. Lookup
    column names cannot collide with those of ``df``.
    """
    temp_name = _temp_column_name(df)
    lookup_row = col(temp_name)
    join_conditions = [
        lookup_row[key].eqNullSafe(value) for key, value in join_keys.items()
    ]
    joined = df.join(
        lookup_df.select(F.struct("*").alias(temp_name)), join_conditions, "left"
    )
    return joined.withColumns(derive_columns(lookup_row)).drop(temp_name)


def document_key() -> dict[str, Column]:
    """Return a composite key that identifies a document even if its id is null or not unique."""
    return {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. For use inside higher-order functions."""
    return transform(array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that Spark does not recompute it in a downstream filter."""
    return explode_outer(array(value))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide a non-negative integer, rounding up."""
    return floor_div(dividend + divisor - 1, divisor)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide a non-negative integer, rounding down."""
    return call_function("div", dividend, lit(divisor))


def _temp_column_name(df: DataFrame) -> str:
    return "_" * (1 + max(map(len, df.columns)))
