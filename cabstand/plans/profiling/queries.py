"""Profiling queries over the tables in a data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cabstand.functions.times import midnight
from cabstand.operators import profiling
from cabstand.operators.windows import WindowGrid
from cabstand.period import DEFAULT_PERIOD
from cabstand.plans.profiling import deliveries, overview
from cabstand.plans.reports.core import LOCAL_TIME_ZONE
from cabstand.schema import MEASURES, OPTIONAL_COLUMNS, ROUTE_KEY, TRIP_COLUMNS
from cabstand.sources.inputs import InputFiles
from cabstand.sources.tables import read_table, read_tables
from cabstand.sources.workspace import make_temp_path

_CODE_COLUMNS = ("vendorid", "store_and_fwd_flag", *ROUTE_KEY, "payment_type")


def input_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile sizes, missing and negative values, dates, cleaning yield and repeated zone names."""
    inputs = InputFiles.from_tables(spark, data_dir)
    return overview.run_profile(inputs, make_temp_path(spark, "profile"))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the trips and zones tables."""
    return profiling.row_counts(_read_inputs(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and missing values of every trip and zone column."""
    return profiling.profile_tables(
        _read_inputs(spark, data_dir), profiling.missing_profile
    )


def negative_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative values in each of the six measures."""
    return profiling.profile_negative_values(
        read_table(spark, data_dir, "trips"), MEASURES
    )


def incomplete_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips where all five optional columns are null."""
    return profiling.all_null_count(
        read_table(spark, data_dir, "trips"), OPTIONAL_COLUMNS
    )


def null_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips for each combination of null columns."""
    return profiling.null_patterns(read_table(spark, data_dir, "trips"), TRIP_COLUMNS)


def frequent_code_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values of each ID and code column to expose data skew."""
    return profiling.frequent_values(
        read_table(spark, data_dir, "trips"), _CODE_COLUMNS
    )


def measure_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute negative and zero counts, range, mean and spread per measure and monthly file."""
    trips = read_table(spark, data_dir, "trips")
    return profiling.finite_statistics(trips, MEASURES, by=["file_month"])


def dropoff_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw trips per drop-off year."""
    trips = read_table(spark, data_dir, "trips")
    return profiling.histogram(trips, DEFAULT_PERIOD.dropoff("year"))


def dropoff_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw trips per drop-off month, across all years."""
    trips = read_table(spark, data_dir, "trips")
    return profiling.histogram(trips, DEFAULT_PERIOD.dropoff("month"))


def file_month_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips in each monthly file by their actual drop-off month."""
    return deliveries.count_dropoff_months_by_file(read_table(spark, data_dir, "trips"))


def overall_cleaning_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips before and after cleaning."""
    return deliveries.compute_cleaning_yield(read_table(spark, data_dir, "trips"))


def cleaning_yield_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cleaning yield and rejection reasons for each vendor's monthly delivery."""
    return deliveries.compute_yield_by_delivery(read_table(spark, data_dir, "trips"))


def unknown_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location IDs missing from the zone lookup. Zone reports drop the affected trips."""
    return deliveries.find_unmatched_locations(
        *read_tables(spark, data_dir, "trips", "zones")
    )


def tumbling_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw trips of any date in 15-day tumbling windows anchored at 1 January 2022."""
    grid = WindowGrid(midnight(DEFAULT_PERIOD.start))
    return deliveries.count_trips_by_window(read_table(spark, data_dir, "trips"), grid)


def local_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw trips in each of the period's thirteen 15-day windows, in Athens time."""
    grid = WindowGrid.covering(replace(DEFAULT_PERIOD, tz=LOCAL_TIME_ZONE))
    counts = deliveries.count_trips_by_window(
        read_table(spark, data_dir, "trips"), grid
    )
    return counts.select("window_start", "window_end", "n_rows")


def _read_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in ("trips", "zones")}
