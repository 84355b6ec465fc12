"""Read and write the zone lookup as CSV files with a header."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, isnull, monotonically_increasing_id, struct, when
from pyspark.sql.types import StringType, StructField, StructType

from cabstand.operators.ranking import latest_per_key
from cabstand.schema import ZONE_COLUMNS
from cabstand.sources.results import (
    build_lossless_csv_reader,
    get_result_path,
    save_result,
)
from cabstand.sources.workspace import materialize

_RAW_ZONE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ZONE_COLUMNS]
)


def read_zones(spark: SparkSession, path: str, exported: bool = False) -> DataFrame:
    """Read the lookup as strings and cast its IDs to bigint; a malformed ID becomes null.

    Columns are matched by header name, ignoring case and order. All files in a directory must have
    the same header. Rows are deduplicated by ID, keeping the last one by file path and line order.

    In source files, an empty field is null whether or not it is quoted. Set ``exported`` for files
    from ``export_zones``, which distinguish empty strings from nulls and need no deduplication.
    """
    id_cast = {"locationid": col("locationid").try_cast("bigint")}
    if exported:
        return (
            build_lossless_csv_reader(spark)
            .schema(_RAW_ZONE_SCHEMA)
            .load(path)
            .withColumns(id_cast)
        )

    raw_df = _build_raw_csv_reader(spark).load(path)
    if missing := set(ZONE_COLUMNS).difference(map(str.lower, raw_df.columns)):
        raise ValueError(
            f"The header of {path} needs exactly one {', '.join(sorted(missing))}"
        )
    position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    zones = raw_df.select(*ZONE_COLUMNS, position.alias("line")).withColumns(id_cast)
    # Give each row with a null ID a unique key so that deduplication keeps them all.
    zones = zones.withColumn("own", when(isnull("locationid"), col("line")))
    return materialize(
        latest_per_key(zones, ["locationid", "own"], ["line"]).select(*ZONE_COLUMNS)
    )


def read_zones_inferred(
    spark: SparkSession, path: str, exported: bool = False
) -> DataFrame:
    """Read the lookup with column names from its header and types inferred by Spark."""
    reader = (
        build_lossless_csv_reader(spark) if exported else _build_raw_csv_reader(spark)
    )
    return reader.option("inferSchema", True).load(path)


def export_zones(zones: DataFrame, output_dir: str) -> str:
    """Write the lookup as CSV under ``output_dir`` and return the path of its directory."""
    save_result(zones.select(*ZONE_COLUMNS), output_dir, "zones", "csv")
    return get_result_path(output_dir, "zones")


def _build_raw_csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.format("csv").options(
        header=True, enforceSchema=False, escape='"'
    )
