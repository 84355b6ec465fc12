"""Incremental restatement of the standard reports after vendors reissue monthly data.

A maximum cannot be corrected by subtraction, so each report stores partial aggregates per delivery
and is built by merging those of the latest issues. A reissue is aggregated on its own, without
rescanning the trips of other deliveries.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from cabstand.functions.trips import tip_percentage
from cabstand.operators.cleaning import clean
from cabstand.operators.joins import broadcast_if_small, join_null_safe
from cabstand.operators.ranking import max_rows_per_group
from cabstand.operators.windows import WindowGrid, aggregate_by_window
from cabstand.operators.zones import filter_cross_zone_trips, filter_by_dropoff_zone
from cabstand.period import DEFAULT_PERIOD, Period
from cabstand.plans.loading.reissues import get_latest_issue_numbers
from cabstand.plans.reports import core
from cabstand.plans.reports.jobs import STANDARD_REPORTS
from cabstand.schema import DELIVERY_KEY, DROPOFF, TRIP_COLUMNS
from cabstand.sources.filesystem import Folder
from cabstand.sources.results import get_result_path
from cabstand.sources.workspace import materialize

_ISSUE_KEY = [*DELIVERY_KEY, "issue_no"]
_LOCAL_PERIOD = replace(DEFAULT_PERIOD, tz=core.LOCAL_TIME_ZONE)
_MEAN_COLUMNS = ("trip_distance", "total_amount")


@dataclass(frozen=True)
class _IncrementalReportSpec:
    """A report's per-issue aggregation, merge function and SQL expression for its item key."""

    summarise: Callable[[DataFrame, DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    item: str


def _summarize_max_tips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    month_trips = clean(trips).where(DEFAULT_PERIOD.covers_month(core.TIP_MONTH))
    return max_rows_per_group(
        filter_by_dropoff_zone(month_trips, zones, core.TIP_ZONE),
        "tip_amount",
        _ISSUE_KEY,
    )


def _summarize_max_tolls(trips: DataFrame, _: DataFrame) -> DataFrame:
    tolled_trips = core.filter_tolled_trips(trips, columns=trips.columns)
    return max_rows_per_group(
        tolled_trips, "tolls_amount", [*_ISSUE_KEY, "dropoff_month"]
    )


def _make_window_summarizer(
    grid: WindowGrid, period: Period, null_safe: bool
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    def summarize(trips: DataFrame, zones: DataFrame) -> DataFrame:
        aggregates = [
            F.count("*").alias("n"),
            *(F.sum(name).alias(name) for name in _MEAN_COLUMNS),
        ]
        cross_zone_trips = filter_cross_zone_trips(
            clean(trips, period), zones, null_safe
        )
        return aggregate_by_window(cross_zone_trips, grid, *aggregates, by=_ISSUE_KEY)

    return summarize


def _merge_window_means(summaries: DataFrame) -> DataFrame:
    means = [expr(f"sum({name}) / sum(n) AS avg_{name}") for name in _MEAN_COLUMNS]
    return summaries.groupBy("window_start", "window_end").agg(*means)


def _summarize_max_passengers(trips: DataFrame, _: DataFrame) -> DataFrame:
    grouped = clean(trips).groupBy(
        *_ISSUE_KEY, *map(DEFAULT_PERIOD.dropoff, ("weekday", "hour"))
    )
    return grouped.agg(F.max("passenger_count").alias("most"))


def _merge_peak_hours(summaries: DataFrame) -> DataFrame:
    grouped = summaries.groupBy("dropoff_day", "dropoff_hour")
    return core.rank_hours(
        grouped.agg(F.max("most").alias("max_passenger_count"))
    ).drop("place")


def _summarize_tip_percentages(trips: DataFrame, _: DataFrame) -> DataFrame:
    grouped = clean(trips).groupBy(
        *_ISSUE_KEY, *map(DEFAULT_PERIOD.dropoff, ("month", "weekday"))
    )
    return grouped.agg(
        F.sum(tip_percentage()).alias("total"), F.count(tip_percentage()).alias("n")
    )


def _merge_top_tip_days(summaries: DataFrame) -> DataFrame:
    mean = expr("try_divide(sum(total), sum(n)) AS avg_tip_pct")
    return core.rank_days(
        summaries.groupBy("dropoff_month", "dropoff_day").agg(mean)
    ).drop("place")


_REPORT_SPECS = {
    "max_tip_trips_in_zone": _IncrementalReportSpec(
        _summarize_max_tips,
        lambda df: max_rows_per_group(df, "tip_amount").select(*TRIP_COLUMNS),
        "'all'",
    ),
    "max_toll_trips_per_month": _IncrementalReportSpec(
        _summarize_max_tolls,
        lambda df: core.highest_tolls(df).select(*TRIP_COLUMNS),
        f"month({DROPOFF})",
    ),
    "cross_zone_window_averages": _IncrementalReportSpec(
        _make_window_summarizer(core.STANDARD_GRID, DEFAULT_PERIOD, null_safe=False),
        _merge_window_means,
        "date(window_start)",
    ),
    "cross_zone_window_averages_local": _IncrementalReportSpec(
        _make_window_summarizer(
            WindowGrid.covering(_LOCAL_PERIOD), _LOCAL_PERIOD, null_safe=True
        ),
        _merge_window_means,
        "date(window_start)",
    ),
    "peak_passenger_hours": _IncrementalReportSpec(
        _summarize_max_passengers,
        _merge_peak_hours,
        "dropoff_day || ',' || dropoff_hour",
    ),
    "top_tip_weekdays": _IncrementalReportSpec(
        _summarize_tip_percentages,
        _merge_top_tip_days,
        "dropoff_month || ',' || dropoff_day",
    ),
}


class VersionedReports:
    """Versions of the standard reports, stored in ``output_dir/report_versions`` from version 0.

    Each version is written to its own folder and then published atomically. Earlier versions are
    immutable, so they remain readable even if an update fails.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._path = get_result_path(output_dir, "report_versions")
        self._published = Folder(spark, f"{self._path}/_published")

    def folders(self) -> list[str]:
        """List the published version folders. Each has a subfolder named after each report."""
        versions = takewhile(self._published.has, map(str, count()))
        return [
            f"{self._path}/{self._published.read_text(version)}" for version in versions
        ]

    def report(self, name: str, version: int = -1) -> DataFrame:
        return self._spark.read.parquet(f"{self._published_folders()[version]}/{name}")

    def start_from(self, trips: DataFrame, zones: DataFrame) -> None:
        """Publish version 0 from the originally delivered trips, unless it already exists.

        A snapshot of the zone lookup is stored with it so all versions resolve zones consistently.
        """
        if not self.folders():
            folder = self._new_folder(0)
            zones.write.parquet(f"{folder}/inputs/zones")
            initial_trips = trips.withColumn("issue_no", lit(None).cast("int"))
            self._publish(
                [],
                folder,
                initial_trips,
                zones,
                get_latest_issue_numbers(initial_trips),
            )

    def apply_reissues(self, reissues: DataFrame) -> None:
        """Publish a new version if any delivery has a higher issue number than the last applied."""
        prior_folders = self._published_folders()
        applied_issues = self._spark.read.parquet(f"{prior_folders[-1]}/inputs/issues")
        latest_issues = materialize(
            get_latest_issue_numbers(
                reissues.select(*_ISSUE_KEY).unionByName(applied_issues)
            )
        )
        pending_issues = materialize(latest_issues.subtract(applied_issues))
        if not pending_issues.isEmpty():
            trips = join_null_safe(
                reissues, broadcast_if_small(pending_issues), _ISSUE_KEY, "left_semi"
            )
            zones = self._spark.read.parquet(f"{prior_folders[0]}/inputs/zones")
            self._publish(
                prior_folders,
                self._new_folder(len(prior_folders)),
                trips,
                zones,
                latest_issues,
            )

    def changes(self, old_version: int = 0, new_version: int = -1) -> DataFrame:
        """Compare the row count and primary metric of every report item between two versions."""
        metric_dfs = [
            self.report(name, version).selectExpr(
                f"'{name}' AS report",
                f"string({spec.item}) AS item",
                f"'{side}' AS side",
                f"{STANDARD_REPORTS[name].main_column} AS value",
            )
            for name, spec in _REPORT_SPECS.items()
            for side, version in (("old", old_version), ("new", new_version))
        ]
        sides = ("old", "new")
        return (
            reduce(DataFrame.union, metric_dfs)
            .groupBy("report", "item")
            .agg(
                *(expr(f"count_if(side = '{side}') AS {side}_rows") for side in sides),
                *(
                    expr(f"max(if(side = '{side}', value, NULL)) AS {side}_value")
                    for side in sides
                ),
            )
        )

    def _published_folders(self) -> list[str]:
        if folders := self.folders():
            return folders
        raise ValueError(
            f"No version of the reports has been published in {self._path}"
        )

    def _new_folder(self, version: int) -> str:
        return f"{self._path}/{version}-{uuid.uuid4().hex}"

    def _publish(
        self,
        prior_folders: list[str],
        folder: str,
        trips: DataFrame,
        zones: DataFrame,
        issues: DataFrame,
    ) -> None:
        """Aggregate the new ``trips``, merge the summaries of ``issues`` and publish a version."""
        issues.write.parquet(f"{folder}/inputs/issues")
        active_issues = broadcast_if_small(
            self._spark.read.parquet(f"{folder}/inputs/issues")
        )
        trips = trips.select(*TRIP_COLUMNS, "file_month", "issue_no")
        for name, spec in _REPORT_SPECS.items():
            summary = spec.summarise(trips, zones)
            paths = [
                f"{version_folder}/summaries/{name}"
                for version_folder in (*prior_folders, folder)
            ]
            summary.write.parquet(paths[-1])
            summaries = self._spark.read.schema(summary.schema).parquet(*paths)
            report_df = spec.merge(
                join_null_safe(summaries, active_issues, _ISSUE_KEY, "left_semi")
            )
            STANDARD_REPORTS[name].in_order(report_df).write.parquet(f"{folder}/{name}")
        self._published.create_text(str(len(prior_folders)), folder.rpartition("/")[2])
