"""Report queries over a data directory. Jobs write to the shared directory and read it back."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.plans.reports import core
from cabstand.plans.reports.jobs import publish_reports, run_report
from cabstand.plans.reports.restatement import VersionedReports
from cabstand.sources.inputs import InputFiles
from cabstand.sources.tables import read_table, read_tables
from cabstand.sources.workspace import make_temp_path


def max_tip_trips_in_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips with the highest tip among March drop-offs in Battery Park."""
    return _run_report_in_temp_dir(spark, data_dir, "max_tip_trips_in_zone", zones=True)


def max_toll_trips_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips with the highest toll in each month."""
    return _run_report_in_temp_dir(spark, data_dir, "max_toll_trips_per_month")


def cross_zone_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean distance and total amount of cross-zone trips per 15-day window."""
    return _run_report_in_temp_dir(
        spark, data_dir, "cross_zone_window_averages", zones=True
    )


def cross_zone_window_averages_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-zone means in Athens time, using null-safe zone name comparison."""
    return _run_report_in_temp_dir(
        spark, data_dir, "cross_zone_window_averages_local", zones=True
    )


def peak_passenger_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three hours per weekday by maximum passenger count in a single trip."""
    return _run_report_in_temp_dir(spark, data_dir, "peak_passenger_hours")


def top_tip_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five weekdays per month by mean tip percentage."""
    return _run_report_in_temp_dir(spark, data_dir, "top_tip_weekdays")


def top_tip_monthdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five calendar days per month by mean tip percentage."""
    return core.find_top_tip_days(read_table(spark, data_dir, "trips"), day="monthday")


def publish_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six standard reports and return the row count and primary metric sum of each."""
    return publish_reports(
        InputFiles.from_tables(spark, data_dir), make_temp_path(spark, "reports")
    )


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six reports, apply the reissues, and compare metrics between the versions."""
    reports = VersionedReports(spark, make_temp_path(spark, "reports"))
    reports.start_from(*read_tables(spark, data_dir, "trips", "zones"))
    reports.apply_reissues(read_table(spark, data_dir, "trip_reissues"))
    return reports.changes()


def weekday_hour_max_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum single-trip passenger count per weekday and hour, unranked."""
    return core.compute_hourly_max_passengers(read_table(spark, data_dir, "trips"))


def month_weekday_tip_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean tip percentage per month and weekday, unranked."""
    return core.compute_daily_tip_averages(read_table(spark, data_dir, "trips"))


def _run_report_in_temp_dir(
    spark: SparkSession, data_dir: str, name: str, zones: bool = False
) -> DataFrame:
    inputs = InputFiles.from_tables(spark, data_dir, zones)
    return run_report(name, inputs, make_temp_path(spark, "reports"))
