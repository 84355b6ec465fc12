"""Partitioned writes for low-cardinality keys with many rows each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cabstand.session import temporary_settings

_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 64}


def write_partitioned(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    file_format: str = "parquet",
    **options: str
) -> None:
    """Write ``rows`` to a new ``path``, partitioned by ``keys``, without a shuffle.

    By default, Spark sorts each task's rows by partition key, buffering them all uncompressed.
    Concurrent writers keep one file open per key instead. A task only falls back to sorting its
    remaining rows if it hits the writer limit.
    """
    with temporary_settings(
        rows.sparkSession, _CONCURRENT_WRITERS_CONF if keys else {}
    ):
        rows.write.format(file_format).options(**options).partitionBy(*keys).save(path)
