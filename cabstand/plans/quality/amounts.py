"""Data quality checks on fares and other trip amounts."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from cabstand.functions.numbers import is_finite
from cabstand.functions.trips import billing_discrepancy, has_route
from cabstand.operators.cleaning import clean
from cabstand.operators.clipping import sigma_clip
from cabstand.operators.cumulative import exact_quantiles, with_running_totals
from cabstand.operators.joins import broadcast_if_small
from cabstand.period import DEFAULT_PERIOD, Period
from cabstand.schema import CONTINUOUS_MEASURES, DELIVERY_KEY, DROPOFF, ROUTE_KEY
from cabstand.sources.workspace import checkpoint, materialize


def reconcile_totals(trips: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Count raw trips whose total differs from their summed charges, per monthly file and vendor.

    A missing charge counts as 0. Trips without a total, or with a non-finite amount, are skipped.
    """
    discrepancy = col("gap")
    return (
        trips.withColumn("gap", billing_discrepancy())
        .where(is_finite("gap"))
        .groupBy(*DELIVERY_KEY)
        .agg(
            count("*").alias("n_checked"),
            count_if(discrepancy > tolerance).alias("n_over"),
            count_if(discrepancy < -tolerance).alias("n_under"),
            F.sum(
                when(F.abs(discrepancy) > tolerance, F.abs(discrepancy)).otherwise(0.0)
            ).alias("sum_abs_gap"),
        )
    )


def find_fare_outliers(
    trips: DataFrame,
    min_trips: int = 10,
    iqr_multiplier: float = 1.5,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Find clean trips with fares over ``iqr_multiplier`` IQRs outside their route's quartiles."""
    fares = (
        clean(trips, period)
        .where(has_route() & is_finite("fare_amount"))
        .select(*ROUTE_KEY, DROPOFF, "fare_amount")
    )
    quartiles = {"q1_fare": Fraction(1, 4), "q3_fare": Fraction(3, 4)}
    route_quartiles = (
        exact_quantiles(fares, ROUTE_KEY, "fare_amount", quartiles)
        .where(col("n_values") >= min_trips)
        .drop("n_values")
    )
    margin = iqr_multiplier * (col("q3_fare") - col("q1_fare"))
    in_bounds = col("fare_amount").between(
        col("q1_fare") - margin, col("q3_fare") + margin
    )
    return fares.join(
        broadcast_if_small(checkpoint(route_quartiles)), list(ROUTE_KEY)
    ).where(~in_bounds)


def sigma_clip_fare_per_mile(
    trips: DataFrame, n_sigmas: float = 3.0, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the monthly mean and standard deviation of fare per mile after sigma clipping."""
    rates = (
        clean(trips, period)
        .where(is_finite("fare_amount", "trip_distance"))
        .where("fare_amount > 0 AND trip_distance > 0")
        .select(period.dropoff("month"), expr("fare_amount / trip_distance AS rate"))
    )
    return sigma_clip(rates, ["dropoff_month"], "rate", n_sigmas).withColumnsRenamed(
        {
            "n_values": "n_trips",
            "n_passes": "n_rounds",
            "mean": "mean_fare_per_mile",
            "stddev": "stddev_fare_per_mile",
        }
    )


def measure_drift(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Compute the exact month-over-month Kolmogorov-Smirnov distance for each measure."""
    counts = (
        clean(trips, period)
        .select(period.dropoff("month"), *CONTINUOUS_MEASURES)
        .unpivot("dropoff_month", list(CONTINUOUS_MEASURES), "column_name", "value")
        .where(is_finite("value"))
        .groupBy("column_name", "dropoff_month", "value")
        .agg(count("*").alias("n"))
    )
    # Emit each month's counts twice: for its own comparison and as the next month's baseline.
    group_keys = ["column_name", "dropoff_month"]
    paired_counts = (
        counts.selectExpr(
            "column_name",
            "value",
            "stack(2, dropoff_month, n, 0L, dropoff_month + 1, 0L, n) AS (dropoff_month, new, old)",
        )
        .groupBy(*group_keys, "value")
        .agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    )
    return (
        with_running_totals(
            materialize(paired_counts), ["new", "old"], ["value"], group_keys
        )
        .where("total_new > 0 AND total_old > 0")
        .groupBy(*group_keys)
        .agg(
            F.sum("new").alias("n_values"),
            F.sum("old").alias("n_previous"),
            expr(
                "max(abs(running_new / total_new - running_old / total_old)) AS ks_distance"
            ),
        )
    )
