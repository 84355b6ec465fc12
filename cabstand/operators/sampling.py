"""Stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, sqrt

from cabstand.functions.numbers import hashed_uniform
from cabstand.operators.cumulative import with_running_totals
from cabstand.operators.joins import broadcast_within_limit, join_null_safe, total_bytes
from cabstand.sources.workspace import checkpoint, materialize


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int, row_key: str, margin: float = 6.0
) -> DataFrame:
    """Sample ``ceil(n / one_in)`` rows from each stratum of n rows and add ``sample_weight``.

    Sampling is uniform, without replacement and determined by a hash of ``row_key``, which must be
    unique. The rows with the smallest hashes are selected. Only rows below a hash threshold are
    sorted, and the threshold oversamples by ``margin`` standard deviations. If any stratum still
    has too few candidates, sampling is retried with a higher threshold.
    """
    stratum_sizes = checkpoint(
        df.groupBy(*strata)
        .agg(count("*").alias("_size"))
        .withColumn("_quota", expr(f"(_size + {one_in - 1}) div {one_in}"))
    )
    target_size, n_bytes = stratum_sizes.agg(
        F.sum("_quota"), total_bytes(stratum_sizes)
    ).first()
    hashed = join_null_safe(
        df, broadcast_within_limit(stratum_sizes, n_bytes), strata
    ).withColumn("_draw", hashed_uniform(row_key))
    while True:
        candidates = materialize(
            hashed.where(col("_draw") <= _sampling_threshold(margin))
        )
        counts = candidates.groupBy(*strata).agg(
            expr("least(count(*), max(_quota)) AS _found")
        )
        if counts.agg(F.sum("_found")).first()[0] == target_size:
            break
        margin = 2 * margin + 1

    with_unit_count = candidates.withColumn("n_drawn", lit(1))
    return (
        with_running_totals(with_unit_count, ["n_drawn"], ["_draw", row_key], strata)
        .where("running_n_drawn <= _quota")
        .select(*df.columns, expr("_size / _quota AS sample_weight"))
    )


def _sampling_threshold(margin: float) -> Column:
    return (col("_quota") + margin * sqrt("_quota") + margin**2 / 2) / col("_size")
