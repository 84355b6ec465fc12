"""Streaming trip jobs that share their transformations with the batch reports."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from cabstand.functions.times import SECOND, epoch_micros, from_epoch_micros
from cabstand.operators.cleaning import clean
from cabstand.operators.ranking import latest_per_key
from cabstand.operators.temporal import merge_spans, to_spans
from cabstand.operators.windows import WindowGrid
from cabstand.operators.zones import with_zone, with_zone_names
from cabstand.period import DEFAULT_PERIOD, Period
from cabstand.plans.reports import core
from cabstand.schema import DROPOFF, TRIP_COLUMNS
from cabstand.sources.stored_table import ChangeId
from cabstand.sources.workspace import checkpoint
from cabstand.streaming.runner import (
    StreamJob,
    build_append_job,
    build_idempotent_writer,
    get_result_table,
)


def clean_ingest(
    trips: DataFrame, zones: DataFrame, output_dir: str, period: Period = DEFAULT_PERIOD
) -> StreamJob:
    """Append each clean trip, with its zone names, exactly once to a Parquet table."""
    enriched_df = with_zone_names(
        clean(trips, period).select(*TRIP_COLUMNS), zones, how="left"
    )
    return build_append_job(enriched_df, output_dir)


def cross_zone_averages(
    trips: DataFrame,
    zones: DataFrame,
    output_dir: str,
    grid: WindowGrid = core.STANDARD_GRID,
    period: Period = DEFAULT_PERIOD,
) -> StreamJob:
    """Maintain the count and averages of cross-zone trips per window."""
    return _build_snapshot_job(
        core.cross_zone_averages(trips, zones, grid, period=period), output_dir
    )


def peak_hours(
    trips: DataFrame,
    output_dir: str,
    k: int = core.TOP_HOURS,
    period: Period = DEFAULT_PERIOD,
) -> StreamJob:
    """Maintain the top ``k`` hours per weekday by maximum passenger count in a single trip."""

    def rank(hourly_max_df: DataFrame) -> DataFrame:
        columns = ["dropoff_day", "place", "dropoff_hour", "max_passenger_count"]
        return core.rank_hours(hourly_max_df, k).select(*columns)

    return _build_snapshot_job(
        core.compute_hourly_max_passengers(trips, period), output_dir, rank
    )


def top_tip_weekdays(
    trips: DataFrame,
    output_dir: str,
    k: int = core.TOP_DAYS,
    period: Period = DEFAULT_PERIOD,
) -> StreamJob:
    """Maintain the top ``k`` weekdays per month by average tip percentage.

    All seven weekdays stay in state, so any of them can re-enter the top ``k``.
    """

    def rank(averages_df: DataFrame) -> DataFrame:
        columns = ["dropoff_month", "place", "dropoff_day", "avg_tip_pct"]
        return core.rank_days(averages_df, k).select(*columns)

    return _build_snapshot_job(
        core.compute_daily_tip_averages(trips, period=period), output_dir, rank
    )


def max_toll_trips(
    trips: DataFrame, output_dir: str, period: Period = DEFAULT_PERIOD
) -> StreamJob:
    """Maintain each month's highest-toll trips by merging each batch's top trips into the table."""
    tolled_df = core.filter_tolled_trips(trips, period)
    table = get_result_table(tolled_df, output_dir, ["dropoff_month"], partitioned=True)

    def merge_batch(batch_df: DataFrame, change_id: ChangeId) -> None:
        table.merge(
            checkpoint(core.highest_tolls(batch_df)), core.highest_tolls, change_id
        )

    writer = build_idempotent_writer(tolled_df, table, merge_batch)
    return StreamJob(trips.sparkSession, writer, output_dir, table.read)


def sliding_borough_demand(
    trips: DataFrame,
    zones: DataFrame,
    output_dir: str,
    length: str = "60 minutes",
    slide: str = "15 minutes",
    period: Period = DEFAULT_PERIOD,
) -> StreamJob:
    """Maintain drop-off counts and revenue per borough and sliding window of stored timestamps.

    Only the windows updated by a batch are emitted and upserted into the result table.
    """
    demand_df = (
        with_zone(
            clean(trips, period),
            zones.where("borough IS NOT NULL"),
            "dropoff",
            ["borough"],
        )
        .groupBy("dropoff_borough", window(DROPOFF, length, slide))
        .agg(
            count("*").alias("n_trips"), F.sum("total_amount").alias("sum_total_amount")
        )
        .selectExpr(
            "dropoff_borough AS borough",
            "window.start AS window_start",
            "window.end AS window_end",
            "n_trips",
            "sum_total_amount",
        )
    )
    keys = ["window_start", "borough"]
    table = get_result_table(demand_df, output_dir, keys)

    def upsert_batch(batch_df: DataFrame, change_id: ChangeId) -> None:
        # A window's count only increases, so the row with the highest count is the latest.
        table.merge(
            batch_df, lambda df: latest_per_key(df, keys, ["n_trips"]), change_id
        )

    writer = build_idempotent_writer(demand_df, table, upsert_batch, "update")
    return StreamJob(trips.sparkSession, writer, output_dir, table.read)


def busy_spells(
    trips: DataFrame,
    output_dir: str,
    max_gap_seconds: int = 600,
    min_trips: int = 3,
    period: Period = DEFAULT_PERIOD,
) -> StreamJob:
    """Sessionize drop-offs per location, allowing gaps of up to ``max_gap_seconds``.

    Sessions with fewer than ``min_trips`` trips are stored but not reported, since a late trip can
    extend or merge them. A location has at most one session per gap-length interval in the period.
    """
    max_gap = max_gap_seconds * SECOND
    keys = ["dolocationid"]
    dropoffs_df = (
        clean(trips, period)
        .where("dolocationid IS NOT NULL")
        .select(*keys, epoch_micros(DROPOFF).alias("at"))
    )
    table = get_result_table(to_spans(dropoffs_df, keys, max_gap), output_dir, keys)

    def merge_batch(batch_df: DataFrame, change_id: ChangeId) -> None:
        spans_df = to_spans(batch_df, keys, max_gap)
        table.merge(spans_df, lambda df: merge_spans(df, keys, max_gap), change_id)

    def read_sessions() -> DataFrame:
        sessions_df = table.read().where(col("n_events") >= min_trips)
        return sessions_df.select(
            *keys,
            from_epoch_micros(col("first")).alias("first_dropoff"),
            from_epoch_micros(col("last")).alias("last_dropoff"),
            col("n_events").alias("n_trips"),
        )

    writer = build_idempotent_writer(dropoffs_df, table, merge_batch)
    return StreamJob(trips.sparkSession, writer, output_dir, read_sessions)


def _build_snapshot_job(
    aggregate_df: DataFrame,
    output_dir: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Build a job that overwrites its result with the transformed aggregate after each batch.

    Uses complete output mode, so it is intended for low-cardinality aggregates.
    """
    table = get_result_table(transform(aggregate_df), output_dir)

    def write_snapshot(batch_df: DataFrame, change_id: ChangeId) -> None:
        table.replace(transform(batch_df), change_id)

    writer = build_idempotent_writer(aggregate_df, table, write_snapshot, "complete")
    # Avoid an empty state store for each of a cluster's thousands of shuffle partitions.
    return StreamJob(
        aggregate_df.sparkSession, writer, output_dir, table.read, state_partitions=4
    )
