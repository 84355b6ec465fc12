"""Streaming jobs for the live feed, whose messages can be late, duplicated or out of order."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, to_date, unix_date
from pyspark.sql.streaming import DataStreamWriter

from cabstand.functions.numbers import floor_div
from cabstand.functions.times import (
    HOUR,
    SECOND,
    epoch_micros,
    hour_start,
    micros_between,
)
from cabstand.operators.ranking import latest_per_key
from cabstand.plans.quality.duplicates import filter_identifiable_trips
from cabstand.schema import DROPOFF, RIDE_KEY, TRIP_COLUMNS
from cabstand.sources.results import get_result_path
from cabstand.sources.stored_table import ChangeId, StoredTable
from cabstand.sources.workspace import materialize
from cabstand.streaming.runner import (
    StreamJob,
    build_idempotent_writer,
    get_result_table,
)

_DELAY_COUNT_COLUMNS = ("n_early", "n_on_time", "n_late")


def current_rides(messages: DataFrame, output_dir: str) -> StreamJob:
    """Upsert the latest message for each ride, excluding withdrawn rides from the result.

    Each batch only appends its own latest messages, so its cost does not grow with the table.
    Superseded messages are filtered out on read and dropped during compaction.
    Withdrawals are kept as tombstones so that a late, older message can't restore the ride.
    """
    table = get_result_table(messages, output_dir, ["ride_id"])

    def get_latest_messages(df: DataFrame) -> DataFrame:
        return latest_per_key(df, ["ride_id"], ["sent_at", "message_id"])

    def read_active_rides() -> DataFrame:
        active_rides = get_latest_messages(table.read()).where("NOT withdrawn")
        return active_rides.select("ride_id", "message_id", "sent_at", *TRIP_COLUMNS)

    def upsert(batch: DataFrame, change: ChangeId) -> None:
        table.append(get_latest_messages(batch), change, condense=get_latest_messages)

    writer = build_idempotent_writer(messages, table, upsert)
    return StreamJob(messages.sparkSession, writer, output_dir, read_active_rides)


def hourly_delays(
    messages: DataFrame, output_dir: str, late_seconds: int = 7200
) -> StreamJob:
    """Count distinct early, on-time and late messages per drop-off hour.

    Each late message is also appended exactly once to the table ``output_dir/late_messages``.
    """
    dropoffs = messages.where(f"NOT withdrawn AND {DROPOFF} IS NOT NULL")
    delay = micros_between(DROPOFF, "sent_at")
    late_threshold = late_seconds * SECOND

    def count_by_hour(df: DataFrame) -> DataFrame:
        return df.groupBy(hour_start(DROPOFF).alias("hour_start")).agg(
            count_if(delay < 0).alias("n_early"),
            count_if(delay.between(0, late_threshold)).alias("n_on_time"),
            count_if(delay > late_threshold).alias("n_late"),
        )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in _DELAY_COUNT_COLUMNS)
        )

    counts_table = get_result_table(count_by_hour(dropoffs), output_dir, ["hour_start"])
    late_table = StoredTable(
        dropoffs.sparkSession,
        get_result_path(output_dir, "late_messages"),
        dropoffs.schema,
    )

    def process_batch(new_df: DataFrame, _: DataFrame, change: ChangeId) -> None:
        late_table.append(new_df.where(delay > late_threshold), change)
        counts_table.merge(count_by_hour(new_df), sum_counts, change)

    writer = _build_deduplicating_writer(
        dropoffs, output_dir, ["message_id"], process_batch
    )
    return StreamJob(messages.sparkSession, writer, output_dir, counts_table.read)


def matched_voids(
    messages: DataFrame, output_dir: str, max_hours: int = 24
) -> StreamJob:
    """Append each matching charge and reversal sent within ``max_hours`` of each other.

    A pair is emitted by the batch in which the second of its two messages arrives.
    """
    max_gap = max_hours * HOUR
    transactions = filter_identifiable_trips(messages.where("NOT withdrawn")).select(
        "message_id", *RIDE_KEY, "total_amount", epoch_micros("sent_at").alias("sent")
    )
    table = get_result_table(
        _join_charges_to_reversals(transactions, transactions, max_gap), output_dir
    )

    def append_matches(new_df: DataFrame, seen_df: DataFrame, change: ChangeId) -> None:
        new_charge_pairs = _join_charges_to_reversals(
            new_df, new_df.unionByName(seen_df), max_gap
        )
        table.append(
            new_charge_pairs.union(
                _join_charges_to_reversals(seen_df, new_df, max_gap)
            ),
            change,
        )

    writer = _build_deduplicating_writer(
        transactions, output_dir, transactions.columns, append_matches
    )
    return StreamJob(messages.sparkSession, writer, output_dir, table.read)


def _join_charges_to_reversals(
    charge_source: DataFrame, reversal_source: DataFrame, max_gap: int
) -> DataFrame:
    """Join charges to reversals on ride key, amount and send-time bucket.

    Each reversal is exploded into both buckets within ``max_gap`` microseconds of it. This is a
    batch join, so adaptive query execution can split a skewed ride key on either side.
    """
    sent, bucket_size = col("sent"), 2 * max_gap
    charges = charge_source.where("total_amount > 0").select(
        *RIDE_KEY,
        col("total_amount").alias("amount"),
        floor_div(sent, bucket_size).alias("stretch"),
        col("message_id").alias("charge_message_id"),
        sent.alias("charge_sent"),
    )
    buckets = array(
        floor_div(sent - max_gap, bucket_size), floor_div(sent + max_gap, bucket_size)
    )
    reversals = reversal_source.where("total_amount < 0").select(
        *RIDE_KEY,
        (-col("total_amount")).alias("amount"),
        explode(buckets).alias("stretch"),
        col("message_id").alias("reversal_message_id"),
        sent.alias("reversal_sent"),
    )
    return (
        charges.join(reversals, [*RIDE_KEY, "amount", "stretch"])
        .where(f"abs(charge_sent - reversal_sent) <= {max_gap}")
        .select("charge_message_id", "reversal_message_id", DROPOFF, "amount")
    )


def _build_deduplicating_writer(
    messages: DataFrame,
    output_dir: str,
    state_cols: Sequence[str],
    process_batch: Callable[[DataFrame, DataFrame, ChangeId], None],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` with new messages, seen ones and the change ID.

    Messages must have a drop-off time. The ``state_cols`` of every message are stored in
    ``output_dir/seen_messages``, and each batch reads back only its own drop-off days. A state
    store would have to retain them indefinitely, and would shuffle all duplicates of a message to
    one task.
    """
    messages_with_day = messages.withColumn("day", unix_date(to_date(DROPOFF)))
    seen_table = StoredTable(
        messages.sparkSession,
        get_result_path(output_dir, "seen_messages"),
        messages_with_day.select("day", *state_cols).schema,
        ["day", "message_id"],
    )

    def deduplicate_and_process(batch: DataFrame, change: ChangeId) -> None:
        days = [row.day for row in batch.select("day").distinct().collect()]
        seen_df = seen_table.read().where(col("day").isin(days))
        new_df = materialize(
            batch.dropDuplicates(["message_id"]).join(seen_df, "message_id", "anti")
        )
        process_batch(new_df.drop("day"), seen_df.drop("day"), change)
        # Mark messages as seen last, so that a retry after a partial failure treats them as new.
        seen_table.append(new_df, change)

    return build_idempotent_writer(
        messages_with_day, seen_table, deduplicate_and_process
    )
