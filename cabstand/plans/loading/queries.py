"""Load jobs over a data directory. Each writes to the shared workspace and reads that back."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.plans.loading import trip_batches, zone_editions
from cabstand.plans.loading.compaction import TripTable
from cabstand.plans.loading.consolidation import consolidate, union_trip_sources
from cabstand.plans.loading.daily_summary import DailySummary
from cabstand.plans.loading.edition_audit import audit_zone_lookup_versions
from cabstand.plans.loading.reissues import TripArchive
from cabstand.schema import TRIP_COLUMNS, ZONE_COLUMNS
from cabstand.sources.tables import read_table, read_tables
from cabstand.sources.text_files import read_editions, write_editions
from cabstand.sources.trip_files import write_monthly_files
from cabstand.sources.workspace import make_temp_path


def trip_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips as monthly files, validate them and summarize each month's rows."""
    trips_dir = make_temp_path(spark, "trip-files")
    write_monthly_files(read_table(spark, data_dir, "trips"), trips_dir)
    return trip_batches.summarize_trip_folder(spark, trips_dir)


def trip_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV lines as trips, quarantine malformed ones and return one row per line."""
    lines = read_table(spark, data_dir, "trip_lines")
    ingested = trip_batches.ingest_trip_lines(lines, make_temp_path(spark, "ingest"))
    return ingested.select("line_id", "status", *TRIP_COLUMNS)


def trip_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean trips with their zone names as CSV that round-trips losslessly."""
    trips, zones = read_tables(spark, data_dir, "trips", "zones")
    return trip_batches.export_trips(trips, zones, make_temp_path(spark, "export"))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips that pass the cleaning rule, partitioned by drop-off month."""
    trips = read_table(spark, data_dir, "trips")
    return trip_batches.store_clean_trips(trips, make_temp_path(spark, "cleaning"))


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the trips that fail the cleaning rule, with all their rejection reasons."""
    trips = read_table(spark, data_dir, "trips")
    return trip_batches.quarantine_rejected_trips(
        trips, make_temp_path(spark, "cleaning")
    )


def monthly_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the monthly files into a stored summary per day and location."""
    summary = DailySummary(spark, make_temp_path(spark, "summary"))
    summary.load_by_file_month(read_table(spark, data_dir, "trips"))
    return summary.read()


def reissued_trips_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trips, then overwrite the vendor-month partitions that were reissued."""
    archive = TripArchive(spark, make_temp_path(spark, "archive"))
    archive.start_from(read_table(spark, data_dir, "trips"))
    archive.apply_reissues(read_table(spark, data_dir, "trip_reissues"))
    return archive.read()


def consolidated_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated valid trips from files, reissues, CSV deliveries and the feed."""
    inputs = read_tables(
        spark, data_dir, "trips", "trip_reissues", "trip_lines", "trip_feed"
    )
    return consolidate(
        union_trip_sources(*inputs), make_temp_path(spark, "consolidation")
    )


def trip_files_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips as small daily files, then compact each month into time-sorted files."""
    table = TripTable(spark, make_temp_path(spark, "compaction"))
    table.add("all trips", read_table(spark, data_dir, "trips"))
    table.compact()
    return table.read()


def zone_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the zone lookup CSV files. Malformed ids become null instead of failing the job."""
    return zone_editions.parse_entries(_read_edition_files(spark, data_dir)).select(
        "edition", *ZONE_COLUMNS
    )


def zone_csv_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each lookup file's schema, showing when a malformed id changes the join key's type."""
    return zone_editions.infer_column_types(_read_edition_files(spark, data_dir))


def zone_lookup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial zone lookup and upsert its later editions."""
    lookup = zone_editions.ZoneLookup(spark, make_temp_path(spark, "lookup"))
    lookup.start_from(read_table(spark, data_dir, "zones"))
    lookup.apply_editions(read_table(spark, data_dir, "zone_lines"))
    return lookup.read()


def zone_edition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each lookup file's header and report the file's impact on cross-zone trip counts."""
    zones, trips = read_tables(spark, data_dir, "zones", "trips")
    return audit_zone_lookup_versions(
        _read_edition_files(spark, data_dir),
        zones,
        trips,
        make_temp_path(spark, "audit"),
    )


def _read_edition_files(spark: SparkSession, data_dir: str) -> DataFrame:
    editions_dir = make_temp_path(spark, "editions")
    write_editions(read_table(spark, data_dir, "zone_lines"), editions_dir)
    return read_editions(spark, editions_dir, line_end="\n")
