"""Read tables from a data directory, which has one ``<table>.parquet`` path per table."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.schema import TABLE_SCHEMAS
from cabstand.sources.parquet_files import read_parquet


def get_table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, raising ``LayoutError`` for an incompatible file."""
    return read_parquet(spark, get_table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
