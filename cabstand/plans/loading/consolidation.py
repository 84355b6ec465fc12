"""Consolidate all trip sources into one deduplicated table of valid trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    elt,
    expr,
    find_in_set,
    isnull,
    lit,
    when,
)

from cabstand.operators.cleaning import is_clean, rejection_reasons
from cabstand.operators.grouping import is_sampled
from cabstand.operators.ranking import latest_per_key
from cabstand.period import DEFAULT_PERIOD, Period
from cabstand.plans.loading.reissues import get_latest_deliveries
from cabstand.plans.loading.trip_batches import parse_trip_lines
from cabstand.plans.quality.duplicates import (
    filter_identifiable_trips,
    aggregate_by_record,
)
from cabstand.schema import RIDE_KEY, TRIP_COLUMNS
from cabstand.session import temporary_settings
from cabstand.sources.results import save_result
from cabstand.sources.workspace import materialize

# In priority order: a record found in several sources is attributed to the first.
SOURCES = ("reissue", "file", "csv", "feed")

_COLUMNS = (*TRIP_COLUMNS, "source", "n_copies")
# Without this, Spark reshuffles a join input unless it is partitioned by all the join keys.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def union_trip_sources(
    trips: DataFrame, reissues: DataFrame, lines: DataFrame, messages: DataFrame
) -> DataFrame:
    """Union the current trips from each ``source``, keeping duplicates.

    Includes the latest issue of each delivery, the CSV lines that parse, and each ride's latest
    message unless it withdraws the ride. The last two are expensive to compute, so they are
    materialized eagerly.
    """
    latest_messages = latest_per_key(messages, ["ride_id"], ["sent_at", "message_id"])
    sources = [
        (
            get_latest_deliveries(trips, reissues),
            expr("if(issue_no IS NULL, 'file', 'reissue')"),
        ),
        (parse_trip_lines(lines).where("status = 'ok'"), lit("csv")),
        (latest_messages.where("NOT withdrawn"), lit("feed")),
    ]
    file_trips, csv_trips, feed_trips = (
        df.select(*TRIP_COLUMNS, label.alias("source")) for df, label in sources
    )
    return file_trips.union(materialize(csv_trips.union(feed_trips)))


def consolidate(
    trips: DataFrame, output_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Deduplicate and write the output of ``union_trip_sources``, and return the valid records.

    In ``output_dir/consolidated_trips``, ``outcome=kept`` holds the valid records, and
    ``outcome=quarantined`` holds invalid records and reversed charges, with their ``reasons``. Both
    partitions are committed atomically, so a failed run leaves the previous output intact.
    """
    # A single column-pruned scan finds the reversals and samples rows to size the tasks. Tasks get
    # half the usual row count because they also sort their records for the join.
    task_size = 0.5
    sample_and_reversals = materialize(
        trips.select(*RIDE_KEY, "total_amount", is_sampled(task_size).alias("sampled"))
        .where("sampled OR total_amount < 0")
        .hint("rebalance")
    )
    cancelled_charges = (
        filter_identifiable_trips(sample_and_reversals.where("total_amount < 0"))
        .selectExpr(
            *RIDE_KEY, "-total_amount AS total_amount", "'cancelled' AS cancellation"
        )
        .distinct()
    )
    source_priority = F.min(find_in_set("source", lit(",".join(SOURCES))))
    deduplicated = aggregate_by_record(
        trips,
        elt(source_priority, *map(lit, SOURCES)).alias("source"),
        count("*").alias("n_copies"),
        share_by=RIDE_KEY,
        sample=sample_and_reversals.where("sampled"),
        task_size=task_size,
        then=lambda df: df.join(cancelled_charges, [*RIDE_KEY, "total_amount"], "left"),
    )
    is_valid = is_clean(period) & isnull("cancellation")
    classified = deduplicated.select(
        *_COLUMNS,
        concat_ws(",", "cancellation", rejection_reasons(period)).alias("reasons"),
        when(is_valid, "kept").otherwise("quarantined").alias("outcome"),
    )
    with temporary_settings(trips.sparkSession, _COPARTITIONED_JOIN_CONF):
        saved = save_result(
            classified, output_dir, "consolidated_trips", partition_by=["outcome"]
        )
    return saved.where("outcome = 'kept'").select(*_COLUMNS)
