"""Aggregation on high-cardinality keys, such as entire records.

A plain ``groupBy`` partially aggregates each input split. With nearly unique keys, this does not
shrink the shuffle and holds the entire split in a hash table. Each reducer then holds a fixed
fraction of all rows.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, rand, xxhash64

ROWS_PER_TASK = 500_000

_SAMPLES_PER_TASK = 100
# More tasks make shuffle blocks too small. A higher spark.sql.shuffle.partitions raises this cap.
_MAX_TASKS = 20_000
# Spark streams shuffle output to disk up to this partition count; above it, each split is buffered.
_BYPASS_MERGE_THRESHOLD_CONF = "spark.shuffle.sort.bypassMergeThreshold"


def is_sampled(task_size: float = 1.0) -> Column:
    """Return a sampling predicate that targets ``task_size * ROWS_PER_TASK`` rows per task."""
    return rand(seed=0) < _SAMPLES_PER_TASK / (task_size * ROWS_PER_TASK)


def aggregate_in_balanced_partitions(
    df: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
    sample: DataFrame | None = None,
    task_size: float = 1.0,
) -> DataFrame:
    """Apply ``agg_fn`` to ``df`` in tasks of about ``ROWS_PER_TASK`` rows each.

    ``agg_fn`` must only combine rows with equal ``keys``. Hot keys that would fill a task on their
    own are still partially aggregated before the shuffle to avoid skew.

    Keys are sampled eagerly. The sample affects only task balance, not the result. Callers that
    already scan ``df`` can avoid another scan by passing the rows selected by ``is_sampled`` as
    ``sample``. If the matching ``task_size`` is also passed, small tasks may grow to full size to
    stay within the shuffle bypass merge threshold.
    """
    key_hash = xxhash64(*keys)
    if sample is None:
        sample = df.sample(fraction=_SAMPLES_PER_TASK / ROWS_PER_TASK, seed=0)
    n_sampled, hot_key_hashes = (
        sample.groupBy(key_hash.alias("key"))
        .agg(count("*").alias("n"))
        .selectExpr(
            "coalesce(sum(n), 0)",
            f"collect_list(if(n >= {_SAMPLES_PER_TASK}, key, NULL))",
        )
        .first()
    )
    if n_sampled <= _SAMPLES_PER_TASK:
        return agg_fn(df)

    n_tasks = _task_count(
        df.sparkSession, math.ceil(n_sampled / _SAMPLES_PER_TASK), task_size
    )
    if not hot_key_hashes:
        return agg_fn(df.repartition(n_tasks, *keys))
    non_skewed_df = df.where(~key_hash.isin(hot_key_hashes)).repartition(n_tasks, *keys)
    return agg_fn(non_skewed_df).union(agg_fn(df.where(key_hash.isin(hot_key_hashes))))


def _task_count(spark: SparkSession, target_tasks: int, task_size: float) -> int:
    bypass_threshold = int(
        spark.sparkContext.getConf().get(_BYPASS_MERGE_THRESHOLD_CONF, "200")
    )
    if target_tasks * task_size <= bypass_threshold:
        target_tasks = min(target_tasks, bypass_threshold)
    max_tasks = max(_MAX_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return min(max(target_tasks, spark.sparkContext.defaultParallelism), max_tasks)
