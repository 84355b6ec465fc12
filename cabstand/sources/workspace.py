"""Store intermediate results in the cluster's shared directory so they survive executor loss.

Each application has its own subdirectory. This module never deletes it, since returned DataFrames
read from it lazily; it can be cleaned up once the application has ended.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONF_KEY} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="cabstand-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_dir(spark)}/cabstand-{app_id}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` and truncate its lineage. The cheapest way to reuse an aggregate."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    This costs more than ``checkpoint`` for small DataFrames, but is more compact for large ones.
    It also gives the optimizer accurate size statistics, whereas a checkpoint keeps an estimate
    that is inflated by every join in an iterative job.
    """
    path = make_temp_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
