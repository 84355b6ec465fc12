"""Approximate statistics for trip measures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first, lit, row_number, xxhash64

from cabstand.functions.trips import has_valid_tip_rate, tip_percentage
from cabstand.operators.bootstrap import bootstrap_means
from cabstand.operators.cleaning import clean
from cabstand.operators.profiling import nullify_non_finite
from cabstand.operators.sampling import stratified_sample
from cabstand.operators.sketches import approximate_percentiles
from cabstand.period import DEFAULT_PERIOD, Period
from cabstand.plans.reports.core import TOP_DAYS
from cabstand.schema import CONTINUOUS_MEASURES, RIDE_KEY, TRIP_COLUMNS
from cabstand.sources.trip_files import row_position


def monthly_percentiles(
    trips: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Estimate monthly percentiles of finite distances and amounts, within 0.1% rank error."""
    measures = clean(trips, period).select(
        period.dropoff("month"), *CONTINUOUS_MEASURES
    )
    return approximate_percentiles(
        nullify_non_finite(measures, CONTINUOUS_MEASURES),
        CONTINUOUS_MEASURES,
        percentiles,
        by=["dropoff_month"],
    )


def weighted_sample(
    trips: DataFrame, one_in: int = 100, seed: int = 0, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return a weighted sample of clean trips, stratified by pick-up location and month.

    Trips have no primary key, so they must be read directly from Parquet files, where row position
    distinguishes duplicates. The sample is deterministic for the same files and ``seed``.
    """
    row_key = xxhash64(lit(seed), row_position(), *RIDE_KEY).alias("key")
    keyed_trips = clean(trips, period).select(
        *TRIP_COLUMNS, period.dropoff("month"), row_key
    )
    sample = stratified_sample(
        keyed_trips, ["dropoff_month", "pulocationid"], one_in, "key"
    )
    return sample.drop("dropoff_month", "key")


def tip_ranking_probabilities(
    trips: DataFrame, k: int = TOP_DAYS, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Bootstrap each weekday's ``chance`` of ranking in its month's top ``k`` by mean tip rate."""
    group_keys = ["dropoff_month", "dropoff_day"]
    tip_rates = (
        clean(trips, period)
        .where(has_valid_tip_rate())
        .select(
            period.dropoff("month"),
            period.dropoff("weekday"),
            tip_percentage().alias("pct"),
        )
    )
    # Round so that equal means tie regardless of floating-point summation order.
    rank_window = Window.partitionBy("dropoff_month", "replicate").orderBy(
        F.round("resampled_mean", 9).desc(), "dropoff_day"
    )
    return (
        bootstrap_means(tip_rates, group_keys, "pct")
        .withColumn("leads", row_number().over(rank_window) <= k)
        .groupBy(*group_keys)
        .agg(
            first("n_values").alias("n_trips"),
            first("mean").alias("avg_tip_pct"),
            expr("count_if(leads) / count(*) AS chance"),
        )
    )
