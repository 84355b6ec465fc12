"""Read and write directories of Parquet trip files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, regexp_extract, struct

from cabstand.schema import TRIP_COLUMNS, TRIP_SCHEMA
from cabstand.sources.parquet_files import read_parquet
from cabstand.sources.partitioned_files import write_partitioned

# Match file_month=2022-03-01/part-0.parquet first, then trips_2022-03.parquet or 2022-03/a.parquet.
_MONTH_PATTERNS = (
    r"/file_month=([^/]+)/",
    r".*[/_=]([0-9]{4}-[0-9]{2})(?:-[0-9]{2})?[/_.]",
)


def read_trips(spark: SparkSession, path: str, check: bool = True) -> DataFrame:
    """Read a trip file, or a directory of them recursively, with the declared schema.

    An incompatible file raises ``LayoutError``, unless ``check`` is false.
    """
    return read_parquet(spark, path, TRIP_SCHEMA, check)


def write_monthly_files(trips: DataFrame, path: str) -> None:
    """Write trips to a new directory in the source layout, with the month only in the path."""
    write_partitioned(trips.select(*TRIP_COLUMNS, "file_month"), path, ["file_month"])


def file_month_from_path(path_col: str) -> Column:
    """Parse the month in a file path and return its first day, or null if there is none."""
    matches = [regexp_extract(path_col, pattern, 1) for pattern in _MONTH_PATTERNS]
    return coalesce(*(match.try_cast("date") for match in matches))


def with_file_month(trips: DataFrame) -> DataFrame:
    """Add ``file_month`` to the direct output of ``read_trips`` unless already partitioned by it."""
    if "file_month" in trips.columns:
        return trips
    return trips.withColumn("file_month", file_month_from_path("_metadata.file_path"))


def row_position() -> Column:
    """Return a record's source file name and row index, which distinguish duplicate records."""
    return struct("_metadata.file_name", "_metadata.row_index")
