"""Data profiling for arbitrary tables. Each profile scans its input once."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    avg,
    bit_count,
    bit_get,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    grouping,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from cabstand.functions.names import quoted
from cabstand.functions.numbers import is_finite
from cabstand.operators.cumulative import with_grand_total
from cabstand.operators.ranking import top_k_per_group


def count_missing(field: StructField) -> Column:
    """Return an aggregate that counts nulls, plus NaN values for floating-point columns."""
    name = quoted(field.name)
    if isinstance(field.dataType, FloatType | DoubleType):
        return expr(f"count_if({name} IS NULL OR isnan({name}))")
    return expr(f"count_if({name} IS NULL)")


def count_negative(column: str) -> Column:
    return expr(f"count_if({quoted(column)} < 0)")


def count_all_null(columns: Sequence[str]) -> Column:
    """Return an aggregate that counts rows where all of ``columns`` are null."""
    return count_if(expr(" AND ".join(f"{quoted(name)} IS NULL" for name in columns)))


def aggregate_each_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute named aggregates for each column, returning one row per group and ``column_name``.

    The result is unpivoted after aggregation, which avoids exploding the input rows.
    """
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            *(
                aggregate.alias(label)
                for label, aggregate in build_aggregates(name).items()
            ),
        )
        for name in columns
    ]
    return (
        df.groupBy(*by)
        .agg(array(*column_structs).alias("_rows"))
        .select(*by, inline("_rows"))
    )


def profile_tables(
    tables: Mapping[str, DataFrame], profiler: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``profiler`` to each table and union the results, labelled by ``table_name``."""
    profiles = [
        profiler(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    return profile_tables(tables, lambda df: df.agg(count("*").alias("n_rows")))


def column_types(df: DataFrame) -> DataFrame:
    """Return the schema as rows of 1-based ``position``, ``column_name`` and ``data_type``."""
    names, types = zip(*df.dtypes, strict=True)
    schema_info = {
        "position": range(1, len(names) + 1),
        "column_name": names,
        "data_type": types,
    }
    return df.sparkSession.createDataFrame(pa.table(schema_info))


def missing_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each column's data type and missing-value count, even if the table is empty."""

    def build_aggregates(name: str) -> dict[str, Column]:
        field = df.schema[name]
        return {
            "data_type": lit(field.dataType.simpleString()),
            "n_rows": expr("count(*)"),
            "n_missing": count_missing(field),
        }

    return aggregate_each_column(df, columns or df.columns, build_aggregates)


def profile_negative_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the negative values in each column."""
    return aggregate_each_column(
        df, columns, lambda name: {"n_negative": count_negative(name)}
    )


def all_null_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows where all of ``columns`` are null."""
    return df.agg(count_all_null(columns).alias("n_rows"))


def histogram(df: DataFrame, key: Column | str) -> DataFrame:
    """Count rows per value of ``key``, sorted by ascending key with nulls last."""
    counts = df.groupBy(key).agg(count("*").alias("n_rows"))
    return counts.orderBy(asc_nulls_last(counts.columns[0]))


def finite_statistics(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, range, mean and sample standard deviation of each column's finite values."""

    def build_aggregates(name: str) -> dict[str, Column]:
        return {
            "n_values": count(name),
            "n_negative": count_negative(name),
            "n_zero": count_if(col(name) == 0),
            "min_value": F.min(name),
            "max_value": F.max(name),
            "mean_value": avg(name),
            "stddev_value": stddev_samp(name),
        }

    return aggregate_each_column(
        nullify_non_finite(df, columns), columns, build_aggregates, by
    )


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values in ``columns`` with null."""
    return df.withColumns({name: when(is_finite(name), col(name)) for name in columns})


def null_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and share of each combination of null columns (up to 63 columns)."""
    if len(columns) > 63:
        raise ValueError(f"At most 63 columns fit a null pattern, got {len(columns)}")
    bits = {name: 1 << position for position, name in enumerate(columns)}
    mask = " + ".join(
        f"if({quoted(name)} IS NULL, {bit}L, 0L)" for name, bit in bits.items()
    )
    counts = df.groupBy(expr(mask).alias("mask")).agg(count("*").alias("n_rows"))
    names = F.filter(
        lit(list(columns)), lambda _, position: bit_get("mask", position) == 1
    )
    return with_grand_total(counts, "n_rows").select(
        array_join(names, ",").alias("null_columns"),
        bit_count("mask").alias("n_columns"),
        "n_rows",
        (col("n_rows") / col("total_n_rows")).alias("row_share"),
    )


def frequent_values(df: DataFrame, columns: Sequence[str], k: int = 5) -> DataFrame:
    """Return each column's ``k`` most frequent values as ``value_text``, with a 1-based ``place``.

    Null counts as a value. Ties are broken by ascending value in the original type, nulls last.
    """
    # Each grouping set nulls out the other columns, so only its own column affects the sort order.
    column_name = coalesce(*(when(grouping(name) == 0, name) for name in columns))
    counts = df.groupingSets([[name] for name in columns], *columns).agg(
        column_name.alias("column_name"), count("*").alias("n_rows")
    )
    order = [desc("n_rows"), *(asc_nulls_last(name) for name in columns)]
    value_text = coalesce(*(col(name).cast("string") for name in columns))
    return top_k_per_group(counts, ["column_name"], order, k).select(
        "column_name", "place", value_text.alias("value_text"), "n_rows"
    )
