"""The subcommands. Each runs a job and returns its result; its docstring is its help text."""

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter

from pyspark.sql import DataFrame, SparkSession

from cabstand.catalog import all_queries
from cabstand.cli import options
from cabstand.plans.loading import consolidation, trip_batches
from cabstand.plans.loading.compaction import TripTable
from cabstand.plans.loading.daily_summary import DailySummary
from cabstand.plans.loading.edition_audit import audit_zone_lookup_versions
from cabstand.plans.loading.reissues import TripArchive
from cabstand.plans.loading.zone_editions import ZoneLookup, infer_column_types
from cabstand.plans.profiling.overview import run_profile
from cabstand.plans.reports.jobs import REPORTS, publish_reports, run_report
from cabstand.plans.reports.restatement import VersionedReports
from cabstand.schema import DELIVERY_KEY, FEED_SCHEMA, ISSUE_SCHEMA, TRIP_SCHEMA
from cabstand.sources.inputs import InputFiles
from cabstand.sources.parquet_files import read_parquet
from cabstand.sources.results import save_result
from cabstand.sources.stored_table import StoredTable
from cabstand.sources.text_files import read_editions, read_lines
from cabstand.sources.trip_files import read_trips, with_file_month
from cabstand.sources.zone_files import read_zones
from cabstand.streaming import feed, trips
from cabstand.streaming.runner import read_file_stream

# Streaming job -> the function that builds it, its input's schema, and whether it needs the zones.
_STREAMS = {
    "clean_ingest": (trips.clean_ingest, TRIP_SCHEMA, True),
    "cross_zone_averages": (trips.cross_zone_averages, TRIP_SCHEMA, True),
    "sliding_borough_demand": (trips.sliding_borough_demand, TRIP_SCHEMA, True),
    "max_toll_trips": (trips.max_toll_trips, TRIP_SCHEMA, False),
    "peak_hours": (trips.peak_hours, TRIP_SCHEMA, False),
    "top_tip_weekdays": (trips.top_tip_weekdays, TRIP_SCHEMA, False),
    "busy_spells": (trips.busy_spells, TRIP_SCHEMA, False),
    "current_rides": (feed.current_rides, FEED_SCHEMA, False),
    "hourly_delays": (feed.hourly_delays, FEED_SCHEMA, False),
    "matched_voids": (feed.matched_voids, FEED_SCHEMA, False),
}


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one report and save it."""
    inputs = InputFiles(spark, args.trips, args.zones)
    return run_report(
        args.name, inputs, args.output, options.build_report_settings(args), args.format
    )


def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the six standard reports and save each; stop at the first that fails."""
    inputs = InputFiles(spark, args.trips, args.zones)
    return publish_reports(
        inputs, args.output, options.build_report_settings(args), args.format
    )


def profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile the raw trips and zones, and save the counts and the column types."""
    inputs = InputFiles(spark, args.trips, args.zones)
    counts = run_profile(inputs, args.output, options.period(args), args.format)
    return counts.orderBy("section", "item")


def scan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check a folder of trip files against the schema and count each month's rows."""
    return trip_batches.summarize_trip_folder(spark, args.trips).orderBy("file_month")


def scan_zones(spark: SparkSession, args: Namespace) -> DataFrame:
    """Infer the column types of each lookup edition, to see whether a bad id has changed one."""
    return infer_column_types(read_editions(spark, args.editions)).orderBy(
        "edition", "column_name"
    )


def clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the clean trips by month, and quarantine the others with the reasons."""
    raw = with_file_month(read_trips(spark, args.trips))
    period = options.period(args)
    trip_batches.quarantine_rejected_trips(raw, args.output, period)
    return trip_batches.store_clean_trips(raw, args.output, period)


def import_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn CSV trip files into Parquet, and quarantine the lines that don't fit."""
    lines = read_lines(spark, args.input)
    return trip_batches.ingest_trip_lines(lines, args.output).groupBy("status").count()


def export_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the clean trips with their zone names as CSV."""
    inputs = InputFiles(spark, args.trips, args.zones)
    return trip_batches.export_trips(
        inputs.trips, inputs.zones, args.output, options.period(args)
    )


def update_summary(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add one trip file to the stored daily summary, unless it is already in."""
    summary = DailySummary(spark, args.output, options.period(args))
    summary.load(args.file_id, read_trips(spark, args.trips))
    return summary.read()


def update_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the first delivery of trips, and apply the vendors' reissued months to it."""
    archive = TripArchive(spark, args.output)
    if args.trips:
        archive.start_from(with_file_month(read_trips(spark, args.trips)))
    if args.reissues:
        archive.apply_reissues(read_parquet(spark, args.reissues, ISSUE_SCHEMA))
    return (
        archive.read().groupBy(*DELIVERY_KEY, "issue_no").count().orderBy(*DELIVERY_KEY)
    )


def update_zones(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bring the stored zone lookup up to date from its later editions."""
    lookup = ZoneLookup(spark, args.output)
    if args.zones:
        lookup.start_from(read_zones(spark, args.zones))
    lookup.apply_editions(read_editions(spark, args.editions))
    return lookup.read().orderBy("locationid")


def audit_zones(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show what each new lookup edition would change, and set aside those with a bad header."""
    inputs = InputFiles(spark, args.trips, args.zones)
    lines = read_editions(spark, args.editions)
    audit = audit_zone_lookup_versions(
        lines, inputs.zones, inputs.trips, args.output, options.period(args)
    )
    saved = save_result(audit, args.output, "zone_edition_audit")
    return saved.where("change != 'same'").orderBy("edition", "locationid")


def restate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the standard reports as a first version, and restate them for reissued months."""
    reports = VersionedReports(spark, args.output)
    if args.trips:
        inputs = InputFiles(spark, args.trips, args.zones)
        reports.start_from(with_file_month(inputs.trips), inputs.zones)
    if args.reissues:
        reports.apply_reissues(read_parquet(spark, args.reissues, ISSUE_SCHEMA))
    return reports.changes().orderBy("report", "item")


def consolidate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build one table of valid trips from monthly files, reissues, CSV files and the feed."""
    pooled = consolidation.union_trip_sources(
        with_file_month(read_trips(spark, args.trips)),
        read_parquet(spark, args.reissues, ISSUE_SCHEMA),
        read_lines(spark, args.csv),
        read_parquet(spark, args.feed, FEED_SCHEMA),
    )
    return consolidation.consolidate(pooled, args.output, options.period(args))


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add any new trips to the stored trip files, and rewrite those as few per month."""
    table = TripTable(spark, args.output, options.period(args))
    if args.trips:
        table.add(
            args.file_id or args.trips, with_file_month(read_trips(spark, args.trips))
        )
    table.compact()
    return (
        table.read()
        .groupBy("dropoff_month", "file_no")
        .count()
        .sort("dropoff_month", "file_no")
    )


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job over the files that have landed since its last run."""
    build, schema, needs_zones = _STREAMS[args.name]
    inputs = [read_file_stream(spark, args.input, schema, args.files_per_batch)]
    if needs_zones:
        inputs.append(InputFiles(spark, args.input, args.zones).zones)
    period = {"period": options.period(args)} if schema is TRIP_SCHEMA else {}
    job = build(*inputs, args.output, **period)
    job.start(args.every).awaitTermination()
    return job.result()


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run any named query over a data folder, and save it if an output is given."""
    result = all_queries()[args.name](spark, args.data)
    return (
        save_result(result, args.output, args.name, args.format)
        if args.output
        else result
    )


def show_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Print a table that a streaming or updating job keeps."""
    return StoredTable.read_from(spark, args.table)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="cabstand", description="Taxi trip analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run, required: tuple[str, ...], *optional: str) -> ArgumentParser:
        command = subparsers.add_parser(
            run.__name__.replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        options.add_options(command, required, optional)
        command.set_defaults(run=run)
        return command

    reporting = ("format", *options.PERIOD_OPTIONS, *options.REPORT_OPTIONS)
    add(report, ("trips", "output"), "zones", *reporting).add_argument(
        "name", choices=REPORTS
    )
    add(publish, ("trips", "zones", "output"), *reporting)
    add(profile, ("trips", "zones", "output"), "format", *options.PERIOD_OPTIONS)
    add(scan, ("trips",))
    add(scan_zones, ("editions",))
    add(clean, ("trips", "output"), *options.PERIOD_OPTIONS)
    add(import_csv, ("input", "output"))
    add(export_csv, ("trips", "zones", "output"), *options.PERIOD_OPTIONS)
    add(update_summary, ("trips", "file-id", "output"), *options.PERIOD_OPTIONS)
    add(update_archive, ("output",), "trips", "reissues")
    add(update_zones, ("editions", "output"), "zones")
    add(audit_zones, ("editions", "zones", "trips", "output"), *options.PERIOD_OPTIONS)
    add(restate, ("output",), "trips", "zones", "reissues")
    add(
        consolidate,
        ("trips", "reissues", "csv", "feed", "output"),
        *options.PERIOD_OPTIONS,
    )
    add(compact, ("output",), "trips", "file-id", *options.PERIOD_OPTIONS)
    streaming = ("zones", "files-per-batch", "every", *options.PERIOD_OPTIONS)
    add(stream, ("input", "output"), *streaming).add_argument("name", choices=_STREAMS)
    add(show_table, ("table",))

    queries = all_queries()
    named = add(query, ("data",), "output", "format")
    named.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    named.epilog = "\n".join(
        f"{name}\n    {run.__doc__}" for name, run in queries.items()
    )
    return parser
