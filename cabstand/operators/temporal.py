"""Temporal joins and aggregations that use sweep-line algorithms instead of pairwise comparisons.

Timestamps are integers, such as ``epoch_micros``. Events with the same timestamp are pre-aggregated
before the first shuffle, and each sweep covers one group in one time bucket, so a hot key is spread
across as many tasks as it has buckets. ``forward_asof_join`` pre-aggregates only hot keys, so it
shuffles the remaining events just once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    sequence,
)

from cabstand.functions.numbers import floor_div
from cabstand.operators.grouping import aggregate_in_balanced_partitions, is_sampled


def peak_running_total(
    changes: DataFrame, by: Sequence[str], bucket_length: int
) -> DataFrame:
    """Return each group's ``peak`` running sum of ``change`` and its earliest timestamp, ``at``.

    Each bucket is first reduced to its net change and local peak, leaving one row per bucket.
    """
    net_changes = (
        changes.groupBy(*by, "at")
        .agg(F.sum("change").alias("change"))
        .withColumn("bucket", floor_div(col("at"), bucket_length))
    )
    bucket_running_total = F.sum("change").over(
        Window.partitionBy(*by, "bucket").orderBy("at")
    )
    buckets = (
        net_changes.withColumn("rise", bucket_running_total)
        .groupBy(*by, "bucket")
        .agg(
            F.sum("change").alias("change"),
            F.max("rise").alias("rise"),
            expr("max_by(at, (rise, -at))").alias("at"),
        )
    )
    closing_total = F.sum("change").over(Window.partitionBy(*by).orderBy("bucket"))
    return (
        buckets.withColumn("level", closing_total - col("change") + col("rise"))
        .groupBy(*by)
        .agg(F.max("level").alias("peak"), expr("max_by(at, (level, -at))").alias("at"))
    )


def forward_asof_join(
    events: DataFrame, by: Sequence[str], tolerance: int
) -> DataFrame:
    """Perform a forward as-of self-join on events with a timestamp ``at`` and a flag ``waits``.

    Returns one row per group and timestamp with waiting events: ``n_waiting`` and the ``wait``
    until the next strictly later arrival (non-waiting event), or null if it exceeds ``tolerance``.

    The events are sampled eagerly to size the tasks and detect time ranges too large for one task.
    """
    # Partition by time ranges (``stretch``) of several buckets. Only arrivals in a range's first
    # bucket can match events in the previous range, so only those are replicated to both.
    range_length = 12 * tolerance
    needs_replication = (
        f"waits IS NOT TRUE AND pmod(at, {range_length}L) < {tolerance}L"
    )
    target_ranges = expr(
        f"if({needs_replication}, array(stretch, stretch - 1), array(stretch))"
    )
    replicated = events.withColumn(
        "stretch", floor_div(col("at"), range_length)
    ).select("waits", *by, explode(target_ranges).alias("stretch"), "at")
    # Keep tasks small, since each buffers its timestamps for both aggregation and sorting.
    keys = [*by, "stretch"]
    sample = replicated.where(is_sampled(task_size=0.25))
    return aggregate_in_balanced_partitions(
        replicated,
        keys,
        lambda subset: _compute_wait_times(subset, keys, tolerance),
        sample,
    ).drop("stretch")


def _compute_wait_times(
    events: DataFrame, by: Sequence[str], tolerance: int
) -> DataFrame:
    # A match is at most one bucket ahead, so each arrival is also copied to the end of the
    # previous bucket, where the aggregation keeps only the earliest.
    original = "named_struct('bucket', bucket, 'at', at)"
    replica = f"named_struct('bucket', bucket - 1, 'at', bucket * {tolerance}L)"
    positions = expr(f"if(waits, array({original}), array({original}, {replica}))")
    event_counts = (
        events.withColumn("bucket", floor_div(col("at"), tolerance))
        .select(
            *by,
            "waits",
            expr("if(waits, NULL, at)").alias("arrival"),
            inline(positions),
        )
        .groupBy(*by, "bucket", "at")
        .agg(count_if("waits").alias("n_waiting"), F.min("arrival").alias("arrival"))
    )
    lookahead_window = (
        Window.partitionBy(*by, "bucket")
        .orderBy(desc("at"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        event_counts.withColumn(
            "wait", F.min("arrival").over(lookahead_window) - col("at")
        )
        .where("n_waiting > 0")
        .select(
            *by,
            "at",
            "n_waiting",
            expr(f"if(wait <= {tolerance}L, wait, NULL) AS wait"),
        )
    )


def count_neighbours(
    events: DataFrame, by: Sequence[str], radius: int, labels: Sequence[str] = ()
) -> DataFrame:
    """Count the matches of a range self-join without materializing the pairs.

    Returns one row per group, timestamp ``at`` and combination of ``labels``, with ``n_events`` and
    ``n_neighbours``, the number of other events in the group within ``radius`` of each such event.
    """
    bucket_length = 12 * radius
    at = col("at")
    # Replicate events near a boundary to the adjacent bucket so they are counted there too.
    buckets = sequence(
        *(floor_div(bound, bucket_length) for bound in (at - radius, at + radius))
    )
    counts = (
        events.groupBy(*by, "at", *labels)
        .agg(count("*").alias("n_events"))
        .withColumn("bucket", explode(buckets))
    )
    # Spark recomputes a sliding frame for every row, but updates an expanding frame incrementally.
    window = Window.partitionBy(*by, "bucket").orderBy("at")
    n_through_end, n_before_start = (
        F.sum("n_events").over(window.rangeBetween(Window.unboundedPreceding, bound))
        for bound in (radius, -radius - 1)
    )
    return (
        counts.withColumn(
            "n_neighbours", n_through_end - coalesce(n_before_start, lit(0)) - 1
        )
        .where(col("bucket") == floor_div(at, bucket_length))
        .drop("bucket")
    )


def to_spans(events: DataFrame, by: Sequence[str], max_gap: int) -> DataFrame:
    """Pre-aggregate events for ``merge_spans`` into one span per group and ``max_gap`` bucket.

    Each group has at most one span per time bucket, regardless of its event count.
    """
    return (
        events.groupBy(*by, floor_div(col("at"), max_gap).alias("stretch"))
        .agg(
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            count("*").alias("n_events"),
        )
        .drop("stretch")
    )


def merge_spans(spans: DataFrame, by: Sequence[str], max_gap: int) -> DataFrame:
    """Merge the spans in each group that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy(*by).orderBy("first")
    prev_max_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", col("first") - prev_max_end > max_gap)
        .withColumn("run", count_if("opens").over(window))
        .groupBy(*by, "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("n_events").alias("n_events"),
        )
        .drop("run")
    )
