"""Parquet readers that validate files against a declared schema to prevent silent data loss.

By default, Spark skips non-partition subdirectories and reads a column missing from a file as
nulls, so cleaning would then drop every row of that file.
"""

import math
import re
from collections.abc import Iterable
from functools import reduce
from operator import or_
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, isnull, lit, raise_error, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from cabstand.sources.filesystem import Folder, uri_to_literal_path

# Declared type -> other source types that the Parquet reader converts to it losslessly.
# A timezone-aware timestamp is read as its UTC wall-clock time.
_COMPATIBLE_SOURCE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
    "timestamp_ntz": {"timestamp"},
}

# Declared type -> an arbitrary, very low sentinel that the reader fills in for a missing column.
_MISSING_COLUMN_SENTINELS = {
    "int": "-2147483641",
    "bigint": "-9223372036854775783L",
    "double": "-1.2345678901234567E308",
    "string": "' (no such column in this file)'",
    "date": "DATE '1583-02-03'",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-02-03 04:05:06.070809'",
}

# Up to this many files are checked individually; above it, executors first group them by schema.
_FILE_COUNT_THRESHOLD = 8
_FOOTERS_PER_TASK = 256


class LayoutError(ValueError):
    """A file has a missing column or incompatible type, or is outside the partition directories."""


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, check: bool = True
) -> DataFrame:
    """Read a file, or a directory recursively, validating each file unless ``check`` is false.

    Column names are case-insensitive, and ``name=value`` directories become partition columns.
    The number of Spark jobs needed for validation does not grow with the number of files.
    """
    df = spark.read.schema(schema).parquet(path, recursiveFileLookup=True)
    files = df.inputFiles()
    depth = Folder(spark, path).depth()
    partition_cols_by_file = {
        file: _parse_partition_columns(file, depth) for file in files
    }
    if partition_cols := set().union(*partition_cols_by_file.values()):
        if unpartitioned := [
            file for file, names in partition_cols_by_file.items() if not names
        ]:
            raise LayoutError(
                f"{min(unpartitioned)} lies outside the name=value folders of {path}"
            )
        df = spark.read.schema(schema).parquet(path)
    if check:
        data_schema = StructType(
            [field for field in schema if field.name not in partition_cols]
        )
        for file in _find_suspect_files(spark, path, files, data_schema):
            _check_layout(
                file, spark.read.parquet(uri_to_literal_path(file)).schema, data_schema
            )
    return df


def stream_parquet(
    reader: DataStreamReader, path: str, schema: StructType
) -> DataFrame:
    """Stream Parquet files. A batch that uses a missing column fails, naming file and column."""

    def require_column(field: StructField) -> Column:
        message = lit(f" does not fit the schema: column {field.name} is missing")
        error = raise_error(concat("_metadata.file_path", message))
        return (
            when(_is_possibly_missing(field), error)
            .otherwise(col(field.name))
            .alias(field.name)
        )

    return (
        reader.schema(_with_sentinel_defaults(schema))
        .parquet(path)
        .select(*map(require_column, schema))
    )


def _parse_partition_columns(file: str, depth: int) -> set[str]:
    """Return the column names of the ``name=value`` directories below ``depth`` in a file path."""
    segments = urlsplit(file).path.split("/")[depth + 1 : -1]
    return {segment.partition("=")[0].lower() for segment in segments if "=" in segment}


def _check_layout(
    file: str, file_schema: StructType, expected_schema: StructType
) -> None:
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in file_schema
    }
    errors = []
    for field in expected_schema:
        actual = actual_types.get(field.name)
        expected = field.dataType.simpleString()
        if actual is None:
            errors.append(f"column {field.name} is missing")
        elif actual != expected and actual not in _COMPATIBLE_SOURCE_TYPES.get(
            expected, ()
        ):
            errors.append(f"column {field.name} is {actual}, expected {expected}")
    if errors:
        raise LayoutError(f"{file} does not fit the schema: {'; '.join(errors)}")


def _find_suspect_files(
    spark: SparkSession, path: str, files: list[str], schema: StructType
) -> list[str]:
    """Return sample files for Spark to validate, covering each schema that may not match."""
    expected = str([to_arrow_type(field.dataType) for field in schema])
    names = schema.names

    # Nested so that they are pickled by value and executors don't need this package installed.
    def read_signature(uri: str) -> str | None:
        try:
            file_schema = pq.read_schema(uri.replace("s3a://", "s3://", 1))
        except (OSError, pa.ArrowException):
            # Arrow supports fewer file systems than Spark and ignores its Hadoop configuration.
            return None
        return str(
            list(
                map(
                    {field.name.lower(): field.type for field in file_schema}.get, names
                )
            )
        )

    def add_signatures(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            signatures = [read_signature(uri) for uri in batch["file"].to_pylist()]
            yield batch.append_column("layout", pa.array(signatures, pa.string()))

    if len(files) <= _FILE_COUNT_THRESHOLD:
        return [
            uri
            for uri in files
            if not uri.startswith("file:") or read_signature(uri) != expected
        ]
    file_by_signature = dict(
        spark.createDataFrame(pa.table({"file": files}))
        .repartition(math.ceil(len(files) / _FOOTERS_PER_TASK))
        .mapInArrow(add_signatures, "file string, layout string")
        .groupBy("layout")
        .agg(F.min("file"))
        .collect()
    )
    if None in file_by_signature:
        return _scan_for_missing_columns(spark, path, schema)
    return sorted(
        file for signature, file in file_by_signature.items() if signature != expected
    )


def _scan_for_missing_columns(
    spark: SparkSession, path: str, schema: StructType
) -> list[str]:
    """Search all files for missing-column sentinels in one scan, using Spark's own reader.

    For valid files, footer statistics rule out the sentinels. Predicate pushdown is unavailable
    for ``timestamp_ntz``, so those columns are filtered separately and only their data is read.
    """
    df = spark.read.schema(_with_sentinel_defaults(schema)).parquet(
        path, recursiveFileLookup=True
    )
    filters = {}
    for field in schema:
        filters.setdefault(field.dataType == TimestampNTZType(), []).append(
            _is_possibly_missing(field)
        )
    matches = [
        df.where(reduce(or_, group)).select("_metadata.file_path")
        for group in filters.values()
    ]
    try:
        suspect_files = (
            reduce(DataFrame.union, matches)
            .distinct()
            .sort("file_path")
            .head(_FILE_COUNT_THRESHOLD)
        )
    except Py4JJavaError as error:
        # A type mismatch fails the scan, and the error message names the file.
        if path_match := re.search(r"while reading file (\S+)\. ", str(error)):
            return [path_match[1]]
        raise
    return [row.file_path for row in suspect_files]


def _with_sentinel_defaults(schema: StructType) -> StructType:
    def with_default(field: StructField) -> StructField:
        sentinel = _MISSING_COLUMN_SENTINELS.get(field.dataType.simpleString())
        return StructField(
            field.name, field.dataType, True, sentinel and {"EXISTS_DEFAULT": sentinel}
        )

    return StructType([with_default(field) for field in schema])


def _is_possibly_missing(field: StructField) -> Column:
    """Test for the field's sentinel. Types without one, such as boolean, treat null as missing."""
    sentinel = _MISSING_COLUMN_SENTINELS.get(field.dataType.simpleString())
    return col(field.name) == expr(sentinel) if sentinel else isnull(field.name)
