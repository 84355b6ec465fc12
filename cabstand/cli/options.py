"""Shared CLI option definitions and helpers that build settings from parsed arguments."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from cabstand.functions.times import midnight, to_stored
from cabstand.operators.windows import WindowGrid
from cabstand.period import DEFAULT_PERIOD, Period
from cabstand.plans.reports.jobs import STANDARD_SETTINGS, ReportSettings
from cabstand.sources.results import FORMATS
from cabstand.streaming.runner import FILES_PER_BATCH


def _path(help_text: str) -> dict:
    return {"metavar": "PATH", "help": help_text}


def _value(
    default: object, help_text: str, parse: Callable[[str], object] | None = None
) -> dict:
    help_text = f"{help_text} (default: {default})"
    return {"default": default, "type": parse or type(default), "help": help_text}


_OPTIONS = {
    "trips": _path("Parquet trip file, or folder of them"),
    "zones": _path("zone lookup: CSV file with a header, or folder of them"),
    "input": _path("folder in which the files land"),
    "editions": _path(
        "folder of lookup editions, each a CSV file with its date in its path"
    ),
    "reissues": _path("Parquet trip files with file_month and issue_no"),
    "csv": _path("folder of CSV trip files"),
    "feed": _path("Parquet files of feed messages"),
    "table": _path("folder of a stored table"),
    "data": _path("folder with one <table>.parquet per table"),
    "output": _path("folder in which each result gets a folder of its own"),
    "format": {"choices": FORMATS, **_value("parquet", "format of saved results")},
    "start": _value(
        DEFAULT_PERIOD.start, "first day of the period", date.fromisoformat
    ),
    "end": _value(DEFAULT_PERIOD.end, "first day after the period", date.fromisoformat),
    "tz": {"help": "take stored times as UTC and report in this time zone"},
    "zone": _value(STANDARD_SETTINGS.zone, "drop-off zone of the best-tip report"),
    "month": _value(STANDARD_SETTINGS.month, "month of the best-tip report"),
    "window-days": _value(STANDARD_SETTINGS.grid.days, "length of a window"),
    "window-anchor": {
        "type": datetime.fromisoformat,
        "help": "start of any one window (default: the period's first midnight in --local-tz)",
    },
    "local-tz": _value(
        STANDARD_SETTINGS.local_time_zone, "time zone of the local-time report"
    ),
    "top-hours": _value(STANDARD_SETTINGS.top_hours, "peak hours per weekday"),
    "top-days": _value(STANDARD_SETTINGS.top_days, "best-tipped days per month"),
    "file-id": {"help": "name under which the file is recorded as loaded"},
    "files-per-batch": _value(FILES_PER_BATCH, "most files to take in one batch"),
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running and look this often, as in '5 minutes'",
    },
    "master": {"help": "Spark master, if not given to spark-submit"},
    "show": _value(30, "rows of the result to print"),
}

PERIOD_OPTIONS = ("start", "end", "tz")
REPORT_OPTIONS = (
    "zone",
    "month",
    "window-days",
    "window-anchor",
    "local-tz",
    "top-hours",
    "top-days",
)


def add_options(
    parser: ArgumentParser, required: Sequence[str], optional: Sequence[str]
) -> None:
    for name in (*required, *optional, "master", "show"):
        parser.add_argument(f"--{name}", required=name in required, **_OPTIONS[name])


def period(args: Namespace) -> Period:
    return Period(args.start, args.end, args.tz)


def build_report_settings(args: Namespace) -> ReportSettings:
    default_anchor = to_stored(midnight(args.start), None if args.tz else args.local_tz)
    return ReportSettings(
        period=period(args),
        zone=args.zone,
        month=args.month,
        grid=WindowGrid(
            args.window_anchor or default_anchor, args.window_days, args.tz
        ),
        local_time_zone=args.local_tz,
        top_hours=args.top_hours,
        top_days=args.top_days,
    )
