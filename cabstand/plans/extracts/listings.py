"""Extracts with one row per clean trip."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from cabstand.functions.trips import tip_percentage
from cabstand.operators.cleaning import clean
from cabstand.operators.cumulative import with_running_totals
from cabstand.period import DEFAULT_PERIOD, Period
from cabstand.schema import DROPOFF


def tip_percentages(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Return each clean trip's tip as a percentage of its fare, or null if the fare is zero."""
    return clean(trips, period).select(
        DROPOFF,
        "payment_type",
        "fare_amount",
        "tip_amount",
        tip_percentage().alias("tip_pct"),
    )


def build_revenue_ledger(
    trips: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Number the clean trips by drop-off time, then total amount, and add cumulative revenue.

    ``trips`` must be partitioned deterministically across reads, as file sources are.
    """
    order = [DROPOFF, "total_amount"]
    # A unique tiebreaker lets many rows with the same sort key spread across tasks. Sorting first
    # keeps the generated IDs deterministic across repeated reads and task retries.
    entries = (
        clean(trips, period)
        .select(*order)
        .sortWithinPartitions(*order)
        .withColumns({"serial": monotonically_increasing_id(), "trips": lit(1)})
    )
    return with_running_totals(
        entries, ["trips", "total_amount"], [*order, "serial"]
    ).select(
        col("running_trips").alias("trip_no"),
        *order,
        col("running_total_amount").alias("running_total"),
    )
