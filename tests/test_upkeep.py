"""Tests for the consolidation, compaction, zone lookup audit and report restatement jobs."""

import math
from collections import defaultdict
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cabstand.period import DEFAULT_PERIOD
from cabstand.plans.loading import queries as loading
from cabstand.plans.loading.compaction import TripTable
from cabstand.plans.loading.consolidation import consolidate, union_trip_sources
from cabstand.plans.loading.edition_audit import audit_zone_lookup_versions
from cabstand.plans.reports.jobs import STANDARD_REPORTS
from cabstand.plans.reports.restatement import VersionedReports
from cabstand.schema import DROPOFF
from cabstand.sources.tables import read_table, read_tables, get_table_path
from tests.builders import (
    INF,
    NAN,
    make_edition_lines,
    make_df,
    make_message,
    make_trip,
    values,
    write_tables,
    zone,
)
from tests.comparison import (
    assert_same_rows,
    count_read_and_shuffled_rows,
    compute_expected_rows,
    get_physical_plan,
    recorded_plans,
)
from tests.faults import FAILURE_POINTS, stopped

ZONES = [zone(1, "Quay"), zone(2, "Battery Park"), zone(3, None)]


def test_consolidation_counts_duplicates_and_quarantines_with_reasons(spark, tmp_path):
    file_trips = [
        *(make_trip(extra=zero, tip_amount=NAN) for zero in (0.0, -0.0)),
        make_trip(vendorid=2),
        make_trip(vendorid=3, total_amount=-12.75),
        make_trip(vendorid=None),
    ]
    messages = [
        make_message(1, 1, "2022-03-16", tip_amount=NAN),
        make_message(2, 2, "2022-03-16", vendorid=2, total_amount=-12.75),
        make_message(3, 3, "2022-03-16", vendorid=None, total_amount=-12.75),
        make_message(4, 4, "2022-03-16", withdrawn=True, total_amount=-12.75),
    ]
    combined_df = union_trip_sources(
        make_df(spark, file_trips),
        make_df(spark, [make_trip(vendorid=3, issue_no=1)], "trip_reissues"),
        make_df(spark, [], "trip_lines"),
        make_df(spark, messages, "trip_feed"),
    )
    assert values(
        consolidate(combined_df, str(tmp_path)), "vendorid", "source", "n_copies"
    ) == [
        (1, "file", 3),
        (3, "reissue", 1),
        (None, "file", 1),
    ]
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/consolidated_trips/outcome=quarantined"
    )
    assert values(quarantined_df, "vendorid", "source", "reasons") == [
        (2, "feed", "total_amount_negative"),
        (2, "file", "cancelled"),
        (None, "feed", "total_amount_negative"),
    ]


def test_consolidation_reads_trips_twice_and_shuffles_once(
    spark, configure, monkeypatch, sample_dir
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("cabstand.operators.grouping.ROWS_PER_TASK", 20_000)
    inputs = read_tables(
        spark, sample_dir, "trips", "trip_reissues", "trip_lines", "trip_feed"
    )
    n_rows = sum(table.count() for table in inputs)
    metrics = count_read_and_shuffled_rows(
        spark, lambda: loading.consolidated_trip_table(spark, sample_dir)
    )
    assert n_rows <= metrics["read"] < 2.3 * n_rows
    assert metrics["shuffled"] < 1.2 * n_rows


@pytest.mark.parametrize(
    ("n_trips", "n_tasks"), [(15_000, 150), (25_000, 200), (50_000, 500)]
)
def test_consolidation_uses_buffered_shuffle_only_when_full_size_tasks_require_it(
    spark, monkeypatch, tmp_path, n_trips, n_tasks
):
    monkeypatch.setattr("cabstand.operators.grouping.ROWS_PER_TASK", 200)
    monkeypatch.setattr(
        "cabstand.plans.loading.consolidation.save_result", lambda df, *_, **__: df
    )
    vendors = spark.range(n_trips).selectExpr("id AS vendorid", "'file' AS source")
    consolidated_df = consolidate(
        vendors.crossJoin(make_df(spark, [make_trip()]).drop("vendorid")), str(tmp_path)
    )
    assert f", {n_tasks}), REPARTITION_BY_NUM" in get_physical_plan(consolidated_df)


def test_rereading_unioned_trips_skips_parsing_and_ranking(spark, sample_dir):
    inputs = read_tables(
        spark, sample_dir, "trips", "trip_reissues", "trip_lines", "trip_feed"
    )
    plan = get_physical_plan(union_trip_sources(*inputs))
    assert "raw_line" not in plan
    assert "Window" not in plan


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("n_variants", [1, 300])
def test_reversals_cancel_only_trips_with_complete_keys_and_finite_totals_regardless_of_skew(
    spark, monkeypatch, tmp_path, n_variants
):
    monkeypatch.setattr("cabstand.operators.grouping.ROWS_PER_TASK", 100)
    totals = [12.75, -12.75, -12.75, 5.0, 0.0, -0.0, INF, -INF, None]
    rows = [
        *(
            make_trip(vendorid=vendor, total_amount=total)
            for vendor in (1, None)
            for total in totals
        ),
        *(make_trip(trip_distance=3.0 + i) for i in range(n_variants)),
        *(make_trip(vendorid=vendor) for vendor in range(2, 200)),
    ]
    consolidated_df = consolidate(
        make_df(spark, rows).selectExpr("*", "'file' AS source"), str(tmp_path)
    )
    assert values(consolidated_df, "vendorid", "total_amount", "n_copies") == [
        *[(1, 0.0, 2), (1, 5.0, 1), (1, INF, 1)],
        *[(vendor, 12.75, 1) for vendor in range(2, 200)],
        *[(None, 0.0, 2), (None, 5.0, 1), (None, 12.75, 1), (None, INF, 1)],
    ]
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/consolidated_trips/outcome=quarantined"
    )
    assert quarantined_df.where("reasons = 'cancelled'").count() == n_variants + 1


def test_compacted_files_are_full_and_sorted_by_dropoff(spark, awkward_dir, tmp_path):
    trips = read_table(spark, awkward_dir, "trips").union(
        make_df(spark, [make_trip()] * 900)
    )
    table = TripTable(spark, str(tmp_path))
    for _ in range(2):
        table.add("first", trips)
    for failure_point in FAILURE_POINTS:
        with stopped(failure_point):
            table.compact(rows_per_file=200)
        assert_same_rows(
            TripTable(spark, str(tmp_path)).read().select(trips.columns), trips
        )

    files = defaultdict(dict)
    for uri in table.read().inputFiles():
        path = Path(uri.removeprefix("file://"))
        month, file_no = (int(part.partition("=")[2]) for part in path.parts[-3:-1])
        assert file_no not in files[month]
        files[month][file_no] = pq.ParquetFile(path).read()[DROPOFF].to_pylist()
    for times_by_file in files.values():
        ordered_files = [
            times_by_file[file_no] for file_no in range(1, len(times_by_file) + 1)
        ]
        assert all(len(times) == 200 for times in ordered_files[:-1])
        times = [(time is None, time) for times in ordered_files for time in times]
        assert times == sorted(times)
    assert values(table.read().groupBy("dropoff_month", "file_no").count()) == sorted(
        (month, file_no, len(times))
        for month in files
        for file_no, times in files[month].items()
    )


def test_compaction_writes_one_file_per_small_month_partition(spark, tmp_path):
    rows = [
        make_trip(None),
        make_trip("2021-03-01"),
        make_trip("2022-03-01"),
        make_trip("2022-03-31"),
    ]
    compacted_df = loading.trip_files_compaction(
        spark, write_tables(tmp_path, trips=rows)
    )
    assert values(compacted_df, "dropoff_month", "file_no") == [
        (0, 1),
        (0, 1),
        (3, 1),
        (3, 1),
    ]


@pytest.mark.parametrize("rows_per_file", [200_000, 50_000])
def test_compaction_reads_trips_about_twice_and_shuffles_once(
    spark, tmp_path, rows_per_file
):
    n_trips = 120_000
    dropoff_expr = (
        "TIMESTAMP_NTZ '2022-03-01' + make_dt_interval(int(id % 30), 0, 0, id % 997)"
    )
    dropoffs = spark.range(n_trips, numPartitions=2).selectExpr(
        f"{dropoff_expr} AS {DROPOFF}"
    )
    table = TripTable(spark, str(tmp_path))
    table.add("first", dropoffs.crossJoin(make_df(spark, [make_trip()]).drop(DROPOFF)))
    metrics = count_read_and_shuffled_rows(spark, lambda: table.compact(rows_per_file))
    assert n_trips <= metrics["read"] < 2.5 * n_trips
    assert n_trips <= metrics["shuffled"] < 1.2 * n_trips
    for uri in table.read().inputFiles():
        file_dropoffs = (
            pq.ParquetFile(uri.removeprefix("file://")).read()[DROPOFF].to_pylist()
        )
        assert file_dropoffs == sorted(file_dropoffs)
    task_ids = [Path(uri).name.split("-")[1] for uri in table.read().inputFiles()]
    assert len(set(task_ids)) == len(task_ids) == math.ceil(n_trips / rows_per_file)


@pytest.mark.parametrize(
    ("rows_per_file", "large"), [(1, False), (3, False), (4, True)]
)
def test_compaction_splits_files_exactly_with_null_duplicate_and_out_of_period_timestamps(
    spark, request, tmp_path, rows_per_file, large
):
    if large:
        request.getfixturevalue("as_if_large")
    times_by_month = {
        0: ["1969-12-31 23:59:59.999999", "1970-01-01", "2022-07-01", *[None] * 4],
        3: [
            "2022-03-01",
            *["2022-03-15 23:00"] * 5,
            "2022-03-15 23:00:00.000001",
            "2022-03-20",
        ],
    }
    trips = make_df(
        spark, [make_trip(time) for times in times_by_month.values() for time in times]
    )
    table = TripTable(spark, str(tmp_path))
    table.add("first", trips)
    table.compact()
    # Append daily files dated in a different time zone alongside the compacted files.
    TripTable(spark, str(tmp_path), replace(DEFAULT_PERIOD, tz="Asia/Tokyo")).add(
        "second", trips
    )
    table.compact(rows_per_file)
    assert values(table.read(), "dropoff_month", "file_no", DROPOFF) == [
        (
            month,
            row_index // rows_per_file + 1,
            make_trip(times[row_index // 2])[DROPOFF],
        )
        for month, times in times_by_month.items()
        for row_index in range(2 * len(times))
    ]


def test_compaction_of_empty_input_returns_empty_table(spark, empty_dir):
    assert values(loading.trip_files_compaction(spark, empty_dir)) == []


def test_zone_lookup_version_is_parsed_by_header_or_skipped_with_reason(
    spark, tmp_path
):
    # Synthetic data with two intentionally malformed headers.
    lookup_versions = {
        "2022-02-01": [
            "ZONE,a,b,c,locationid",
            "Old,,,,2",
            "Quay,,,,02",
            "Quay,,,,1",
            "New,,,,4",
        ],
        "2022-03-01": ["LocationID,Zone,zone", "1,a,b"],
        "2022-04-01": ['"LocationID,Zone', "1,a"],
    }
    lines = make_df(spark, make_edition_lines(lookup_versions), "zone_lines")
    trips = make_df(
        spark,
        [
            make_trip(),
            make_trip(),
            make_trip(pulocationid=4),
            make_trip(tip_amount=-1.0),
        ],
    )
    audit_df = audit_zone_lookup_versions(
        lines, make_df(spark, ZONES, "zones"), trips, str(tmp_path)
    )
    assert values(audit_df.drop("edition")) == [
        (1, 1, "Quay", "Quay", "same", 0, 0, 0),
        (2, 2, "Battery Park", "Quay", "renamed", 3, 2, 1),
        (3, 0, None, None, "omitted", 0, 0, 0),
        (4, 1, None, "New", "added", 0, 0, 0),
    ]
    assert values(spark.read.parquet(f"{tmp_path}/skipped_zone_editions")) == [
        (date(2022, 3, 1), "Zone is repeated"),
        (date(2022, 4, 1), "LocationID is missing, Zone is missing"),
    ]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_restated_reports_match_full_recompute(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    corrected_dir = write_tables(tmp_path / "corrected")
    pq.write_table(
        compute_expected_rows("reissued_trips_merge", data_dir),
        get_table_path(corrected_dir, "trips"),
    )
    pq.write_table(
        pq.read_table(get_table_path(data_dir, "zones")),
        get_table_path(corrected_dir, "zones"),
    )

    reports = VersionedReports(spark, str(tmp_path))
    reports.start_from(*read_tables(spark, data_dir, "trips", "zones"))
    with recorded_plans() as plans:
        reports.apply_reissues(read_table(spark, data_dir, "trip_reissues"))
    assert not any(
        file.endswith("/trips.parquet") for df in plans for file in df.inputFiles()
    )
    for name in STANDARD_REPORTS:
        assert_same_rows(reports.report(name, 0), compute_expected_rows(name, data_dir))
        assert_same_rows(
            reports.report(name, 1), compute_expected_rows(name, corrected_dir)
        )


def test_restatement_can_lower_maximum_and_keeps_previous_version_on_failure(
    spark, tmp_path
):
    reports = VersionedReports(spark, str(tmp_path))
    initial_trips = [
        make_trip(),
        make_trip(),
        make_trip(vendorid=None, tip_amount=9.0, tolls_amount=4.0),
    ]
    reports.start_from(make_df(spark, initial_trips), make_df(spark, ZONES, "zones"))
    reissue = make_df(
        spark, [make_trip(vendorid=None, tip_amount=0.5, issue_no=3)], "trip_reissues"
    )
    for failure_point, n_versions in zip(FAILURE_POINTS, (1, 2), strict=True):
        with stopped(failure_point):
            reports.apply_reissues(reissue)
        assert len(reports.folders()) == n_versions
    reports.apply_reissues(reissue)

    assert len(reports.folders()) == 2
    assert values(reports.changes()) == [
        ("cross_zone_window_averages", "2022-03-01", 1, 1, 12.75, 12.75),
        ("cross_zone_window_averages_local", "2022-03-02", 1, 1, 12.75, 12.75),
        ("max_tip_trips_in_zone", "all", 1, 2, 9.0, 2.0),
        ("max_toll_trips_per_month", "3", 1, 0, 4.0, None),
        ("peak_passenger_hours", "3,12", 1, 1, 1.0, 1.0),
        ("top_tip_weekdays", "3,3", 1, 1, pytest.approx(130 / 3), 15.0),
    ]
