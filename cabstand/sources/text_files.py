"""Read and write source CSV files as DataFrames of raw lines for the strict parsers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    struct,
)

# Matches paths such as zones_2022-04-01.csv or edition=2022-04-01/part-0.txt.
_PATH_DATE_PATTERN = r".*[/_=]([0-9]{4}-[0-9]{2}-[0-9]{2})[/_.]"


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read all files under a directory as rows of ``line_id``, ``file_name`` and ``raw_line``.

    ``line_id`` is a struct that orders the lines of a file, even when it is split across tasks.
    Without ``line_end``, the line separator is LF, CR or CRLF.
    """
    position = struct(
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
    )
    return spark.read.text(path, lineSep=line_end, recursiveFileLookup=True).select(
        position.alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        col("value").alias("raw_line"),
    )


def read_editions(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read lines from one file per ``edition``, parsed from the last date in the file's path."""
    edition = coalesce(
        regexp_extract("file_name", _PATH_DATE_PATTERN, 1).try_cast("date"),
        raise_error(concat(lit("No edition date in the path "), "file_name")),
    )
    return read_lines(spark, path, line_end).select(
        "line_id", edition.alias("edition"), "raw_line"
    )


def write_editions(lines: DataFrame, path: str) -> None:
    """Write lines to a new directory readable by ``read_editions``. Nulls become empty lines."""
    (
        lines.repartition("edition")
        .sortWithinPartitions("edition", "line_id")
        .select("edition", "raw_line")
        .write.partitionBy("edition")
        .text(path)
    )
