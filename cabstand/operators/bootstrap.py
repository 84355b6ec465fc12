"""Bootstrap replicates of group means, at a cost per replicate that doesn't grow with the data."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    rint,
    stddev_pop,
    struct,
    var_pop,
    xxhash64,
)

from cabstand.operators.joins import broadcast_if_small, join_null_safe
from cabstand.sources.workspace import checkpoint

# Number of bins per standard deviation near the mean, and per doubling of a value's magnitude.
_BINS_PER_UNIT = 64


def bootstrap_means(
    df: DataFrame, group_cols: Sequence[str], value_col: str, n_replicates: int = 1000
) -> DataFrame:
    """Return ``n_values``, ``mean`` and ``resampled_mean`` for each group and ``replicate``.

    Spark aggregates each group into narrow histogram bins, a few hundred regardless of data size.
    Each replicate resamples all n values from the bins with one exact multinomial draw. Gaussian
    noise accounts for the within-bin variance, which is under 0.02% of the total.
    """
    df = df.select(*group_cols, col(value_col).cast("double").alias("x"))
    moments = df.groupBy(*group_cols).agg(
        count("*").alias("n_values"),
        avg("x").alias("mean"),
        stddev_pop("x").alias("stddev"),
    )
    bin_key = struct(
        rint(expr("asinh(try_divide(x - mean, stddev))") * _BINS_PER_UNIT),
        rint(expr("log2(abs(x))") * _BINS_PER_UNIT),
    )
    summary_cols = [*group_cols, "n_values", "mean"]
    bins = (
        join_null_safe(df, broadcast_if_small(checkpoint(moments)), group_cols)
        .groupBy(*summary_cols, bin_key.alias("cell"))
        .agg(
            count("*").alias("n"),
            avg("x").alias("centre"),
            var_pop("x").alias("variance"),
        )
        .select(
            *summary_cols,
            "n",
            "centre",
            "variance",
            xxhash64(*group_cols, lit(0)).alias("seed"),
        )
    )

    # Spark has no multinomial sampler. Nested so that executors don't need this package installed.
    def resample_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("centre")
        counts, bin_means, variances = (
            group[c].to_numpy() for c in ("n", "centre", "variance")
        )
        rng = np.random.default_rng(group["seed"][0].as_py() % 2**64)
        n = counts.sum()
        draws = rng.multinomial(n, counts / n, n_replicates)
        sums = draws @ bin_means + np.sqrt(draws @ variances) * rng.normal(
            size=n_replicates
        )
        rows = group.select(summary_cols).take(np.zeros(n_replicates, int))
        rows = rows.append_column(
            "replicate", pa.array(range(n_replicates), pa.int32())
        )
        return rows.append_column("resampled_mean", pa.array(sums / n))

    schema = f"{bins.select(summary_cols).schema.toDDL()}, replicate int, resampled_mean double"
    return bins.groupBy(*group_cols).applyInArrow(
        resample_group, schema.replace(" NOT NULL", "")
    )
