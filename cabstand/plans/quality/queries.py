"""Data quality queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.plans.quality import amounts, anomalies, duplicates, vendors
from cabstand.sources.tables import read_table, read_tables


def deduplicated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct trip records with their occurrence counts."""
    return duplicates.deduplicate(read_table(spark, data_dir, "trips"))


def voided_trip_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reversals to the charges they cancel."""
    return duplicates.net_reversals(read_table(spark, data_dir, "trips"))


def near_duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that were submitted multiple times with a few seconds of clock drift."""
    return duplicates.find_near_duplicate_groups(read_table(spark, data_dir, "trips"))


def total_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often, and by how much, each vendor's totals differ from the summed charges."""
    return amounts.reconcile_totals(read_table(spark, data_dir, "trips"))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose fare is an outlier for their route."""
    return amounts.find_fare_outliers(read_table(spark, data_dir, "trips"))


def fare_per_mile_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly fare-per-mile statistics, sigma clipping until no outliers remain."""
    return amounts.sigma_clip_fare_per_mile(read_table(spark, data_dir, "trips"))


def monthly_measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift in distance, fare, tip and total."""
    return amounts.measure_drift(read_table(spark, data_dir, "trips"))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean trip with its anomaly score and most anomalous feature."""
    return anomalies.compute_anomaly_scores(read_table(spark, data_dir, "trips"))


def settled_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicates and cancelled charges inflate monthly clean trips and revenue."""
    return duplicates.settled_revenue(read_table(spark, data_dir, "trips"))


def reissue_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unchanged, removed and added records and the revenue change per reissued month."""
    return vendors.diff_reissues(
        *read_tables(spark, data_dir, "trips", "trip_reissues")
    )


def feed_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-vendor percentiles of the delay from drop-off to a ride's first report."""
    return vendors.compute_reporting_delays(read_table(spark, data_dir, "trip_feed"))
