"""Report jobs that read trip files and a zone lookup and write the results."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc_nulls_last, lit

from cabstand.operators.windows import WindowGrid
from cabstand.period import DEFAULT_PERIOD, Period
from cabstand.plans.reports import core
from cabstand.sources.inputs import InputFiles
from cabstand.sources.results import save_result

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportSettings:
    """Configuration for all reports."""

    period: Period = DEFAULT_PERIOD
    zone: str = core.TIP_ZONE
    month: int = core.TIP_MONTH
    grid: WindowGrid = core.STANDARD_GRID
    local_time_zone: str = core.LOCAL_TIME_ZONE
    top_hours: int = core.TOP_HOURS
    top_days: int = core.TOP_DAYS


STANDARD_SETTINGS = ReportSettings()


@dataclass(frozen=True)
class Report:
    """A report definition: its build function and primary metric column.

    If ``group_column`` is set, rows are sorted by it and then by ``main_column`` descending.
    Grouped reports have at most one row per day, hour or window, regardless of input size.
    """

    build: Callable[[InputFiles, ReportSettings], DataFrame]
    main_column: str
    group_column: str | None = None

    def in_order(self, df: DataFrame) -> DataFrame:
        if self.group_column is None:
            return df
        return df.orderBy(
            self.group_column, desc_nulls_last(self.main_column), *df.columns
        )

    def reread_in_order(self, saved_df: DataFrame) -> DataFrame:
        """Re-sort a small saved report in one partition to avoid sampling and a shuffle."""
        return self.in_order(saved_df.coalesce(1)) if self.group_column else saved_df


class ReportError(RuntimeError):
    """Raised when a report in a batch fails to build or save."""


def _build_max_tip_report(inputs: InputFiles, settings: ReportSettings) -> DataFrame:
    return core.find_max_tip_trips(
        inputs.trips, inputs.zones, settings.zone, settings.month, settings.period
    )


def _build_max_toll_report(inputs: InputFiles, settings: ReportSettings) -> DataFrame:
    return core.max_toll_trips(inputs.trips, settings.period)


def _build_cross_zone_report(inputs: InputFiles, settings: ReportSettings) -> DataFrame:
    return core.cross_zone_averages(
        inputs.trips, inputs.zones, settings.grid, period=settings.period
    ).drop("n_trips")


def _build_local_cross_zone_report(
    inputs: InputFiles, settings: ReportSettings
) -> DataFrame:
    period = replace(settings.period, tz=settings.local_time_zone)
    grid = WindowGrid.covering(period, settings.grid.days)
    return core.cross_zone_averages(
        inputs.trips, inputs.zones, grid, null_safe=True, period=period
    ).drop("n_trips")


def _build_peak_hours_report(inputs: InputFiles, settings: ReportSettings) -> DataFrame:
    return core.peak_hours(inputs.trips, settings.top_hours, settings.period)


def _build_tip_weekdays_report(
    inputs: InputFiles, settings: ReportSettings
) -> DataFrame:
    return core.find_top_tip_days(
        inputs.trips, settings.top_days, "weekday", settings.period
    )


def _build_tip_monthdays_report(
    inputs: InputFiles, settings: ReportSettings
) -> DataFrame:
    return core.find_top_tip_days(
        inputs.trips, settings.top_days, "monthday", settings.period
    )


STANDARD_REPORTS = {
    "max_tip_trips_in_zone": Report(_build_max_tip_report, "tip_amount"),
    "max_toll_trips_per_month": Report(_build_max_toll_report, "tolls_amount"),
    "cross_zone_window_averages": Report(
        _build_cross_zone_report, "avg_total_amount", "window_start"
    ),
    "cross_zone_window_averages_local": Report(
        _build_local_cross_zone_report, "avg_total_amount", "window_start"
    ),
    "peak_passenger_hours": Report(
        _build_peak_hours_report, "max_passenger_count", "dropoff_day"
    ),
    "top_tip_weekdays": Report(
        _build_tip_weekdays_report, "avg_tip_pct", "dropoff_month"
    ),
}
REPORTS = {
    **STANDARD_REPORTS,
    "top_tip_monthdays": Report(
        _build_tip_monthdays_report, "avg_tip_pct", "dropoff_month"
    ),
}


def run_report(
    name: str,
    inputs: InputFiles,
    output_dir: str,
    settings: ReportSettings = STANDARD_SETTINGS,
    file_format: str = "parquet",
) -> DataFrame:
    """Write a report to ``output_dir/name``, overwriting previous output, and read it back."""
    return REPORTS[name].reread_in_order(
        _save(name, inputs, output_dir, settings, file_format)
    )


def publish_reports(
    inputs: InputFiles,
    output_dir: str,
    settings: ReportSettings = STANDARD_SETTINGS,
    file_format: str = "parquet",
    names: Sequence[str] = tuple(STANDARD_REPORTS),
) -> DataFrame:
    """Write reports sequentially and return each saved report's row count and primary metric sum.

    Raises ``ReportError`` on the first failure. Completed reports are kept; the rest are skipped.
    """
    report_stats = []
    for name in names:
        try:
            saved_df = _save(name, inputs, output_dir, settings, file_format)
        except Exception as error:
            raise ReportError(f"Report {name} failed: {error}") from error
        report_stats.append(
            saved_df.agg(
                lit(name).alias("report"),
                count("*").alias("n_rows"),
                F.sum(REPORTS[name].main_column).alias("main_sum"),
            )
        )
    return reduce(DataFrame.unionByName, report_stats)


def _save(
    name: str,
    inputs: InputFiles,
    output_dir: str,
    settings: ReportSettings,
    file_format: str,
) -> DataFrame:
    report = REPORTS[name]
    start_time = time.monotonic()
    report_df = report.in_order(report.build(inputs, settings))
    saved_df = save_result(report_df, output_dir, name, file_format)
    log.info("Saved %s in %.2f s", name, time.monotonic() - start_time)
    return saved_df
