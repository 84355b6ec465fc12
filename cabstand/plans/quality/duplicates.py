"""Detection of exact duplicates, near-duplicates and reversals in raw trip records."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, min_by, struct

from cabstand.functions.numbers import is_finite
from cabstand.functions.times import SECOND, epoch_micros, from_epoch_micros
from cabstand.operators.cleaning import is_clean
from cabstand.operators.grouping import aggregate_in_balanced_partitions
from cabstand.operators.proximity import single_linkage_clusters
from cabstand.period import DEFAULT_PERIOD, Period
from cabstand.schema import DROPOFF, PICKUP, RIDE_KEY, ROUTE_KEY, TRIP_COLUMNS

# Key that matches a charge to its reversal.
_CHARGE_KEY = (*RIDE_KEY, "amount")


def filter_identifiable_trips(trips: DataFrame) -> DataFrame:
    """Keep records with a complete ride key and a finite total."""
    return trips.where(_has_complete_ride_key() & is_finite("total_amount"))


def aggregate_by_record(
    trips: DataFrame,
    *aggregates: Column,
    share_by: Sequence[str] = TRIP_COLUMNS,
    sample: DataFrame | None = None,
    task_size: float = 1.0,
    then: Callable[[DataFrame], DataFrame] = lambda records: records,
) -> DataFrame:
    """Return one row per distinct record, with ``aggregates`` computed over its duplicates.

    Trips are partitioned by the trip columns in ``share_by``; see
    ``aggregate_in_balanced_partitions``. ``then`` is applied to the aggregated records while they
    still have that partitioning, which can avoid a shuffle.
    """
    return aggregate_in_balanced_partitions(
        trips,
        share_by,
        lambda df: then(df.groupBy(*TRIP_COLUMNS).agg(*aggregates)),
        sample,
        task_size,
    )


def deduplicate(trips: DataFrame) -> DataFrame:
    """Deduplicate trips, adding each record's occurrence count and earliest file month."""
    return aggregate_by_record(
        trips,
        count("*").alias("n_copies"),
        F.min("file_month").alias("first_file_month"),
    )


def net_reversals(trips: DataFrame) -> DataFrame:
    """Count the cancelled charges for each ride and amount that has a reversal.

    Cleaning drops the negative record but keeps the charge, so reports include cancelled revenue.
    """
    count_exprs = [
        expr("count_if(total_amount > 0) AS n_charges"),
        expr("count_if(total_amount < 0) AS n_reversals"),
    ]
    transactions = filter_identifiable_trips(trips).withColumn(
        "amount", F.abs("total_amount")
    )
    return (
        aggregate_in_balanced_partitions(
            transactions,
            _CHARGE_KEY,
            lambda df: df.groupBy(*_CHARGE_KEY).agg(*count_exprs),
        )
        .where("n_reversals > 0")
        .withColumn("n_cancelled", least("n_charges", "n_reversals"))
    )


def settled_revenue(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Compute monthly clean trip counts and revenue, gross and net of duplicates and reversals.

    Both charges and reversals are deduplicated. Each reversal then cancels one clean charge with
    the same ride key and amount. Trips with a non-finite total are excluded.
    """
    transactions = (
        trips.where(period.covers() & is_finite("total_amount"))
        .where(
            is_clean(period) | (_has_complete_ride_key() & (col("total_amount") < 0))
        )
        .withColumn("amount", F.abs("total_amount"))
    )
    return (
        aggregate_in_balanced_partitions(
            transactions, _CHARGE_KEY, _compute_net_charges
        )
        .where("n_distinct > 0")
        .groupBy(period.dropoff("month"))
        .agg(
            expr("sum(n_reported) AS n_trips"),
            expr("sum(n_reported - n_distinct) AS n_copies"),
            expr("sum(n_distinct - n_standing) AS n_cancelled"),
            expr("sum(n_reported * amount) AS reported_revenue"),
            expr("sum(n_standing * amount) AS settled_revenue"),
        )
    )


def _compute_net_charges(transactions: DataFrame) -> DataFrame:
    distinct_records = transactions.groupBy(*TRIP_COLUMNS, "amount").agg(
        count("*").alias("n_copies")
    )
    return distinct_records.groupBy(*_CHARGE_KEY).agg(
        expr("sum(n_copies) FILTER (WHERE total_amount >= 0) AS n_reported"),
        expr("count_if(total_amount >= 0) AS n_distinct"),
        expr("greatest(0, sum(if(total_amount >= 0, 1, -1))) AS n_standing"),
    )


def find_near_duplicate_groups(
    trips: DataFrame, max_drift_seconds: int = 10
) -> DataFrame:
    """Group near-duplicate records by single-linkage clustering on pickup and drop-off times.

    Records must match on vendor, route and total. Each group is represented by its earliest record.
    """
    match_keys = ["vendorid", *ROUTE_KEY, "total_amount"]
    points = filter_identifiable_trips(trips).select(
        *match_keys, epoch_micros(PICKUP).alias("x"), epoch_micros(DROPOFF).alias("y")
    )
    return (
        single_linkage_clusters(points, match_keys, max_drift_seconds * SECOND)
        .groupBy(*match_keys, "cluster")
        .agg(
            from_epoch_micros(F.min("x")).alias(PICKUP),
            from_epoch_micros(min_by("y", struct("x", "y"))).alias(DROPOFF),
            F.sum("n_rows").alias("n_rows"),
            from_epoch_micros(F.max("x")).alias("last_pickup"),
        )
        .where("n_rows > 1")
        .drop("cluster")
    )


def _has_complete_ride_key() -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in RIDE_KEY))
