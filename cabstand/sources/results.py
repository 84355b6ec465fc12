"""Save each result to its own directory, as Parquet or as CSV that round-trips losslessly."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from cabstand.sources.filesystem import Folder
from cabstand.sources.partitioned_files import write_partitioned

FORMATS = ("parquet", "csv")

# Sibling directory of the results, with an empty marker file for each one this module manages.
_REGISTRY_DIR = "_results"
# Sibling directories for in-progress or failed writes, and for backups of previous results.
_STAGING_DIR = "_drafts"
_BACKUP_DIR = "_replaced"

# Quotes are doubled inside quoted fields. An empty field is null, and "" is an empty string.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def get_result_path(output_dir: str, name: str) -> str:
    """Return the directory of a named result, which is always strictly inside ``output_dir``."""
    if not name.isidentifier():
        raise ValueError(f"A result's name must be a plain word, got {name!r}")
    return f"{output_dir.rstrip('/')}/{name}"


def save_result(
    df: DataFrame,
    output_dir: str,
    name: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Save ``df`` to ``output_dir/name``, replacing any previous result, and read it back.

    The previous result stays until the new one is complete, and then moves to ``_replaced``.
    Nothing is deleted, so set a retention policy on that directory and on ``_drafts``.

    Part files of a sorted result are numbered in sort order. If the path exists but is not a
    registered result, it is left untouched and ``FileExistsError`` is raised.
    """
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
        )
    path = get_result_path(output_dir, name)
    output = Folder(df.sparkSession, output_dir)
    _register_result(output, name, path)
    attempt_id = f"{name}-{uuid.uuid4().hex}"
    options = {}
    reader = df.sparkSession.read.format(file_format)
    if file_format == "csv":
        options = _CSV_OPTIONS
        reader = build_lossless_csv_reader(df.sparkSession)
    staging_path = f"{output_dir.rstrip('/')}/{_STAGING_DIR}/{attempt_id}"
    write_partitioned(df, staging_path, partition_by, file_format, **options)
    _commit_staged_result(output, name, attempt_id)
    return reader.schema(df.schema).load(path)


def build_lossless_csv_reader(spark: SparkSession) -> DataFrameReader:
    """Build a reader for CSV files written by ``save_result``."""
    # Spark reads "" as null unless nullValue is overridden, so use a value found in no file.
    null_sentinel = uuid.uuid4().hex
    return spark.read.format("csv").options(
        **_CSV_OPTIONS, multiLine=True, nullValue=null_sentinel
    )


def _register_result(output: Folder, name: str, path: str) -> None:
    """Register a result name before its first write, since that write may fail partway."""
    marker_file = f"{_REGISTRY_DIR}/{name}"
    if output.has(marker_file):
        return
    if output.has(name):
        raise FileExistsError(
            f"{path} is not an earlier result, so it will not be replaced"
        )
    output.create_text(marker_file, "")


def _commit_staged_result(output: Folder, name: str, attempt_id: str) -> None:
    has_previous = output.has(name)
    if has_previous:
        output.rename(name, f"{_BACKUP_DIR}/{attempt_id}")
    try:
        output.rename(f"{_STAGING_DIR}/{attempt_id}", name)
    except BaseException:
        if has_previous:
            output.rename(f"{_BACKUP_DIR}/{attempt_id}", name)
        raise
