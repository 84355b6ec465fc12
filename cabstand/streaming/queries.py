"""Streaming jobs over a data directory. Each processes available data and returns its result."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.schema import FEED_SCHEMA, TRIP_SCHEMA
from cabstand.sources.tables import read_table, get_table_path
from cabstand.sources.workspace import make_temp_path
from cabstand.streaming import feed, trips
from cabstand.streaming.runner import read_file_stream


def stream_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and label trip files as they land, and store each trip exactly once."""
    zones = read_table(spark, data_dir, "zones")
    return trips.clean_ingest(
        _read_trip_stream(spark, data_dir), zones, _output(spark)
    ).catch_up()


def stream_cross_zone_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the 15-day cross-zone averages."""
    zones = read_table(spark, data_dir, "zones")
    return trips.cross_zone_averages(
        _read_trip_stream(spark, data_dir), zones, _output(spark)
    ).catch_up()


def stream_max_toll_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each month's highest-toll trips."""
    return trips.max_toll_trips(
        _read_trip_stream(spark, data_dir), _output(spark)
    ).catch_up()


def stream_peak_passenger_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each weekday's three peak passenger hours."""
    return trips.peak_hours(
        _read_trip_stream(spark, data_dir), _output(spark)
    ).catch_up()


def stream_top_tip_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each month's top five weekdays for tips."""
    return trips.top_tip_weekdays(
        _read_trip_stream(spark, data_dir), _output(spark)
    ).catch_up()


def stream_sliding_borough_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate drop-offs and revenue per borough in one-hour windows sliding every 15 minutes."""
    zones = read_table(spark, data_dir, "zones")
    return trips.sliding_borough_demand(
        _read_trip_stream(spark, data_dir), zones, _output(spark)
    ).catch_up()


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of sustained arrivals at each location."""
    return trips.busy_spells(
        _read_trip_stream(spark, data_dir), _output(spark)
    ).catch_up()


def stream_ride_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each ride's latest record from a feed of new, corrected and withdrawn trips."""
    return feed.current_rides(
        _read_feed_stream(spark, data_dir), _output(spark)
    ).catch_up()


def stream_hourly_late_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor feed delays per drop-off hour and write late messages to a separate table."""
    return feed.hourly_delays(
        _read_feed_stream(spark, data_dir), _output(spark)
    ).catch_up()


def stream_void_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reversal in the feed to the charge it cancels, regardless of arrival order."""
    return feed.matched_voids(
        _read_feed_stream(spark, data_dir), _output(spark)
    ).catch_up()


def _read_trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_file_stream(spark, get_table_path(data_dir, "trips"), TRIP_SCHEMA)


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_file_stream(spark, get_table_path(data_dir, "trip_feed"), FEED_SCHEMA)


def _output(spark: SparkSession) -> str:
    return make_temp_path(spark, "stream")
