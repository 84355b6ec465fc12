"""Profiles that trace data quality issues to a monthly file, vendor or time window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from cabstand.operators.cleaning import is_clean
from cabstand.operators.windows import WindowGrid, aggregate_by_window
from cabstand.period import DEFAULT_PERIOD, Period
from cabstand.schema import DELIVERY_KEY, DROPOFF, MEASURES


def compute_cleaning_yield(
    trips: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count trips before and after cleaning."""
    return trips.agg(
        count("*").alias("n_rows"), count_if(is_clean(period)).alias("n_kept")
    )


def compute_yield_by_delivery(
    trips: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count clean rows, and rejected rows by first failed check, per monthly file and vendor."""
    in_period = period.covers().eqNullSafe(True)
    has_null_measure = expr(" OR ".join(f"{name} IS NULL" for name in MEASURES))
    is_valid = is_clean(period)
    return (
        trips.groupBy(*DELIVERY_KEY)
        .agg(
            count("*").alias("n_rows"),
            count_if(~in_period).alias("n_out_of_period"),
            count_if(in_period & has_null_measure).alias("n_null_measure"),
            count_if(in_period & ~has_null_measure & ~is_valid).alias(
                "n_negative_measure"
            ),
            count_if(is_valid).alias("n_kept"),
        )
        .withColumn("kept_share", col("n_kept") / col("n_rows"))
    )


def count_dropoff_months_by_file(
    trips: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count trips by file month and drop-off month, with the lag between the two.

    Positive ``months_late`` values indicate late-arriving trips; negative ones imply clock errors.
    """
    return (
        trips.groupBy("file_month", period.dropoff("year"), period.dropoff("month"))
        .agg(count("*").alias("n_rows"))
        .selectExpr(
            "file_month",
            "dropoff_year",
            "dropoff_month",
            "12 * (year(file_month) - dropoff_year) + month(file_month) - dropoff_month"
            " AS months_late",
            "n_rows",
        )
    )


def find_unmatched_locations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Find pickup and drop-off location IDs, including null, with no match in the zone lookup."""
    endpoints = trips.selectExpr(
        "file_month", "pulocationid AS pickup", "dolocationid AS dropoff"
    )
    return (
        endpoints.unpivot("file_month", ["pickup", "dropoff"], "trip_end", "locationid")
        .groupBy("trip_end", "locationid")
        .agg(
            count("*").alias("n_trips"),
            F.min("file_month").alias("first_file_month"),
            F.max("file_month").alias("last_file_month"),
        )
        .join(
            zones.selectExpr("locationid AS known"),
            expr("locationid = known"),
            "left_anti",
        )
    )


def count_trips_by_window(trips: DataFrame, grid: WindowGrid) -> DataFrame:
    """Count raw trips per time window, with each window's first and last drop-off time."""
    return aggregate_by_window(
        trips,
        grid,
        count("*").alias("n_rows"),
        F.min(DROPOFF).alias("first_dropoff"),
        F.max(DROPOFF).alias("last_dropoff"),
    )
