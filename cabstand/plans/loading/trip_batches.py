"""Summarize, parse, store and export trip deliveries."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, size, split, when

from cabstand.functions.csv_text import matches_schema
from cabstand.operators.cleaning import clean, get_rejected_trips
from cabstand.operators.zones import with_zone_names
from cabstand.period import DEFAULT_PERIOD, Period
from cabstand.schema import DROPOFF, PICKUP, TRIP_COLUMNS, TRIP_SCHEMA
from cabstand.sources.results import save_result
from cabstand.sources.trip_files import file_month_from_path, read_trips


def summarize_trip_folder(spark: SparkSession, path: str) -> DataFrame:
    """Return row counts and the drop-off time range per month, as parsed from the file paths."""
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in TRIP_COLUMNS))
    # Aggregate by file first so that each path is parsed once instead of once per row.
    file_stats = (
        read_trips(spark, path)
        .groupBy(col("_metadata.file_path").alias("path"))
        .agg(
            count("*").alias("n_rows"),
            count_if(is_complete).alias("n_complete"),
            F.min(DROPOFF).alias("first_dropoff"),
            F.max(DROPOFF).alias("last_dropoff"),
        )
    )
    return file_stats.groupBy(file_month_from_path("path").alias("file_month")).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_complete").alias("n_complete"),
        F.min("first_dropoff").alias("first_dropoff"),
        F.max("last_dropoff").alias("last_dropoff"),
    )


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into ``status`` and the trip columns, dropping empty lines and headers.

    The status is ``field_count`` unless there are exactly 19 fields, ``bad_value`` if a field is
    invalid for its type, and otherwise ``ok``. The trip columns are null unless it is ``ok``.
    """
    raw_exprs = {
        name: f"nullif(get(_fields, {i}), '')" for i, name in enumerate(TRIP_COLUMNS)
    }
    cast_exprs = {
        field.name: f"try_cast({raw_exprs[field.name]} AS {field.dataType.simpleString()})"
        for field in TRIP_SCHEMA
    }
    # A date such as 30 February passes the format check; only the cast detects that it is invalid.
    timestamp_checks = [
        expr(f"{raw_exprs[name]} IS NULL OR {cast_exprs[name]} IS NOT NULL")
        for name in (PICKUP, DROPOFF)
    ]
    status = (
        when(size("_fields") != len(TRIP_COLUMNS), "field_count")
        .when(
            reduce(
                and_, timestamp_checks, matches_schema(col("raw_line"), TRIP_SCHEMA)
            ),
            "ok",
        )
        .otherwise("bad_value")
    )
    columns = [
        f"if(status = 'ok', {cast_exprs[name]}, NULL) AS {name}"
        for name in TRIP_COLUMNS
    ]
    return (
        lines.where("raw_line != '' AND raw_line NOT RLIKE '^(?i)vendorid,'")
        .withColumn("_fields", split("raw_line", ","))
        .withColumn("status", status)
        .selectExpr("*", *columns)
        .drop("_fields")
    )


def ingest_trip_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse CSV lines once and write them as Parquet to ``output_dir/ingested_trips``.

    The ``outcome=accepted`` partition holds trip files. ``outcome=quarantined`` holds malformed
    lines with their file name, raw text and status. Returns both, read back from storage.
    """
    is_valid = col("status") == "ok"
    classified = parse_trip_lines(lines).withColumns(
        {
            "raw_line": when(~is_valid, col("raw_line")),
            "outcome": when(is_valid, "accepted").otherwise("quarantined"),
        }
    )
    return save_result(
        classified, output_dir, "ingested_trips", partition_by=["outcome"]
    )


def store_clean_trips(
    trips: DataFrame, output_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Write the clean trips to ``output_dir/clean_trips``, partitioned by drop-off month.

    Each input file covers roughly one month, so the rows are not shuffled before the write.
    """
    clean_trips = clean(trips, period).select(*TRIP_COLUMNS, period.dropoff("month"))
    return save_result(
        clean_trips, output_dir, "clean_trips", partition_by=["dropoff_month"]
    )


def quarantine_rejected_trips(
    trips: DataFrame, output_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Write the trips that fail cleaning, with the reasons, to ``output_dir/rejected_trips``."""
    return save_result(get_rejected_trips(trips, period), output_dir, "rejected_trips")


def export_trips(
    trips: DataFrame, zones: DataFrame, output_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Write the clean trips with their zone names as CSV to ``output_dir/trip_export``."""
    enriched_trips = with_zone_names(clean(trips, period), zones, how="left").select(
        DROPOFF, "pickup_zone", "dropoff_zone", "trip_distance", "total_amount"
    )
    return save_result(enriched_trips, output_dir, "trip_export", "csv")
