"""Tests for the business rules of the standard reports, using small hand-written datasets."""

import math
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import count

from cabstand import DEFAULT_PERIOD, Period
from cabstand.operators.cleaning import clean, get_rejected_trips
from cabstand.operators.windows import WindowGrid, aggregate_by_window
from cabstand.operators.zones import filter_cross_zone_trips
from cabstand.plans.reports import core, jobs
from cabstand.schema import DROPOFF, MEASURES, ROUTE_KEY
from cabstand.sources.inputs import InputFiles
from cabstand.sources.tables import read_table, read_tables
from tests.builders import NAN, at, make_df, make_trip, values, write_tables, zone
from tests.comparison import assert_same_rows, count_jobs

ZONES = [
    zone(1, "Harbour"),
    zone(2, "Battery Park"),
    zone(3, "Battery Park"),
    zone(4, "Battery Park "),
    zone(5, None),
    zone(6, None),
]
ATHENS_PERIOD = replace(DEFAULT_PERIOD, tz="Europe/Athens")


@pytest.fixture
def zones(spark):
    return make_df(spark, ZONES, "zones")


def test_period_includes_start_and_excludes_end(spark):
    times = [
        "2021-12-31 23:59:59",
        "2022-01-01",
        "2022-06-30 23:59:59",
        "2022-07-01",
        None,
    ]
    cleaned_df = clean(make_df(spark, [make_trip(time) for time in times]))
    assert values(cleaned_df, DROPOFF) == [at(times[1]), at(times[2])]


def test_period_with_time_zone_uses_local_boundaries(spark):
    times = [
        "2021-12-31 21:59:59",
        "2021-12-31 22:00",
        "2022-06-30 20:59:59",
        "2022-06-30 21:00",
    ]
    cleaned_df = clean(
        make_df(spark, [make_trip(time) for time in times]), ATHENS_PERIOD
    )
    assert values(
        cleaned_df.select(ATHENS_PERIOD.dropoff("month"), ATHENS_PERIOD.dropoff("hour"))
    ) == [(1, 0), (6, 23)]


def test_empty_period_is_rejected():
    with pytest.raises(ValueError, match="must end after"):
        Period(date(2022, 2, 1), date(2022, 2, 1))


@pytest.mark.parametrize("measure", MEASURES)
def test_cleaning_drops_negative_and_null_but_keeps_zero_and_nan(spark, measure):
    cases = [-1.0, None, 0.0, -0.0, NAN]
    trips = make_df(
        spark,
        [make_trip(vendorid=i, **{measure: case}) for i, case in enumerate(cases)],
    )
    assert values(clean(trips), "vendorid") == [2, 3, 4]
    assert values(get_rejected_trips(trips), "reasons") == [
        f"{measure}_negative",
        f"{measure}_null",
    ]


@pytest.mark.parametrize("measure", MEASURES)
@pytest.mark.parametrize("last_row_group", [(-1.0, NAN), (-0.0, -0.0)])
def test_cleaning_does_not_depend_on_row_groups(
    spark, tmp_path, measure, last_row_group
):
    rows = [make_trip()] * 500 + [
        make_trip(**{measure: amount}) for amount in last_row_group
    ]
    trips = read_table(spark, write_tables(tmp_path, trips=rows), "trips")
    n_negative = last_row_group.count(-1.0)
    assert (clean(trips).count(), get_rejected_trips(trips).count()) == (
        502 - n_negative,
        n_negative,
    )


def test_nan_is_max_tip_and_toll_even_in_separate_row_group(spark, zones, tmp_path):
    rows = [make_trip(tolls_amount=1.0)] * 500
    rows += [make_trip(tip_amount=x, tolls_amount=x) for x in (-1.0, NAN)]
    trips = read_table(spark, write_tables(tmp_path, trips=rows), "trips")
    for result in (core.find_max_tip_trips(trips, zones), core.max_toll_trips(trips)):
        assert values(result.selectExpr("isnan(tip_amount)")) == [(True,)]


def test_clean_and_rejected_trips_reconcile_with_input(spark, awkward_dir):
    trips = read_table(spark, awkward_dir, "trips")
    assert_same_rows(
        clean(trips).union(get_rejected_trips(trips).drop("reasons")), trips
    )
    assert_same_rows(clean(clean(trips)), clean(trips))


def test_max_tip_keeps_ties_across_all_location_ids_of_zone(spark, zones):
    rows = [
        make_trip(vendorid=1, dolocationid=2, tip_amount=9.0),
        make_trip(vendorid=2, dolocationid=3, tip_amount=9.0),
        make_trip(dolocationid=3, tip_amount=8.0),
        make_trip(dolocationid=4, tip_amount=50.0),
        make_trip("2022-04-01", dolocationid=2, tip_amount=50.0),
    ]
    trips = make_df(spark, rows)
    assert values(core.find_max_tip_trips(trips, zones), "vendorid") == [1, 2]
    assert values(core.find_max_tip_trips(trips, zones, month=4), "tip_amount") == [
        50.0
    ]
    assert core.find_max_tip_trips(trips, zones, zone="Nowhere").isEmpty()


def test_max_toll_omits_months_without_tolls(spark):
    rows = [
        make_trip("2022-01-05"),
        make_trip(tolls_amount=3.0),
        *[make_trip(tolls_amount=7.0)] * 2,
    ]
    assert values(core.max_toll_trips(make_df(spark, rows)), "tolls_amount") == [
        7.0,
        7.0,
    ]


def test_cross_zone_filter_compares_names_with_optional_null_safety(spark, zones):
    routes = [(1, 2), (2, 3), (3, 4), (1, 5), (5, 6), (1, 99), (None, 1)]
    trips = make_df(
        spark,
        [
            make_trip(pulocationid=pickup_id, dolocationid=dropoff_id)
            for pickup_id, dropoff_id in routes
        ],
    )
    assert values(filter_cross_zone_trips(trips, zones), *ROUTE_KEY) == [(1, 2), (3, 4)]
    assert values(
        filter_cross_zone_trips(trips, zones, null_safe=True), *ROUTE_KEY
    ) == [(1, 2), (1, 5), (3, 4)]


def collect_window_starts(spark, grid, *times):
    trips = make_df(spark, [make_trip(time) for time in times])
    return values(aggregate_by_window(trips, grid, count("*")), "window_start")


def test_window_start_is_inclusive_and_grid_extends_before_origin(spark):
    times = ["2021-12-31 23:59:59", "2022-01-15 23:59:59", "2022-01-16"]
    starts = collect_window_starts(spark, WindowGrid(at("2022-01-01")), *times)
    assert starts == [at("2021-12-17"), at("2022-01-01"), at("2022-01-16")]


def test_local_windows_shift_one_hour_after_dst_transition(spark):
    starts = collect_window_starts(
        spark,
        WindowGrid.covering(ATHENS_PERIOD),
        "2022-03-31 21:59",
        "2022-03-31 22:00",
    )
    assert starts == [at("2022-03-17 00:00"), at("2022-04-01 01:00")]


def test_bounded_grid_limits_window_starts_not_rows(spark):
    times = ["2021-12-31 12:00", "2022-07-10 12:00", "2022-07-20 12:00"]
    assert collect_window_starts(spark, WindowGrid.covering(ATHENS_PERIOD), *times) == [
        at("2022-06-30 01:00")
    ]


def test_cross_zone_variants_match_without_null_zone_names(spark, awkward_dir):
    trips, zones = read_tables(spark, awkward_dir, "trips", "zones")
    zones = zones.where("zone IS NOT NULL")
    grid = WindowGrid.covering(ATHENS_PERIOD)
    assert_same_rows(
        core.cross_zone_averages(
            trips, zones, replace(grid, until=None), period=ATHENS_PERIOD
        ),
        core.cross_zone_averages(
            trips, zones, grid, null_safe=True, period=ATHENS_PERIOD
        ),
    )


def test_peak_hours_rank_by_max_passenger_count_then_earliest_hour(spark):
    counts = [(1, 5.0), (2, 5.0), (3, 5.0), (20, 6.0), *[(9, 1.0)] * 10]
    trips = make_df(
        spark,
        [make_trip(f"2022-03-13 {h:02}:30", passenger_count=n) for h, n in counts],
    )
    assert values(core.peak_hours(trips)) == [(1, 1, 5.0), (1, 2, 5.0), (1, 20, 6.0)]


def test_top_tip_days_group_by_day_of_week_by_default(spark):
    monday_trips = make_df(spark, [make_trip("2022-01-03"), make_trip("2022-01-10")])
    assert values(core.find_top_tip_days(monday_trips), "dropoff_day") == [2]
    assert values(
        core.find_top_tip_days(monday_trips, day="monthday"), "dropoff_day"
    ) == [3, 10]


def test_tip_average_is_mean_of_ratios_excluding_zero_fares(spark):
    amounts = [(1.0, 10.0), (10.0, 20.0), (5.0, 0.0)]
    trips = make_df(
        spark, [make_trip(tip_amount=tip, fare_amount=fare) for tip, fare in amounts]
    )
    assert values(core.find_top_tip_days(trips), "avg_tip_pct") == [30.0]


def test_nan_tip_average_ranks_first_and_null_last(spark):
    rows = [
        make_trip("2022-01-02", fare_amount=0.0),
        make_trip("2022-01-03"),
        make_trip("2022-01-04", tip_amount=NAN),
    ]
    ranked = values(core.find_top_tip_days(make_df(spark, rows), k=2))
    assert [day for _, day, _ in ranked] == [2, 3]
    assert math.isnan(ranked[1][2])


def test_multi_year_period_groups_same_month_across_years(spark):
    january_rows = [
        make_trip("2021-01-10", tolls_amount=1.0),
        make_trip("2022-01-10", tolls_amount=2.0),
    ]
    trips = make_df(spark, january_rows)
    two_year_period = Period(date(2021, 1, 1), date(2023, 1, 1))
    assert values(core.max_toll_trips(trips, two_year_period), "tolls_amount") == [2.0]


@pytest.mark.parametrize(
    "name", ["cross_zone_window_averages_local", "peak_passenger_hours"]
)
def test_reports_do_not_depend_on_session_config(
    spark, configure, awkward_dir, tmp_path, name
):
    inputs = InputFiles.from_tables(spark, awkward_dir)
    expected = jobs.run_report(name, inputs, str(tmp_path)).toArrow()
    configure(
        {
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert_same_rows(jobs.run_report(name, inputs, str(tmp_path)), expected)


@pytest.mark.usefixtures("as_if_large")
def test_report_is_saved_and_returned_in_sorted_order(spark, awkward_dir, tmp_path):
    name = "cross_zone_window_averages"
    inputs = InputFiles.from_tables(spark, awkward_dir)
    returned_rows = jobs.run_report(
        name, inputs, str(tmp_path), file_format="csv"
    ).collect()
    files = sorted((tmp_path / name).glob("*.csv"))
    saved_starts = [
        at(line[:26]) for file in files for line in file.read_text().splitlines()[1:]
    ]
    assert len(files) > 1
    assert (
        saved_starts
        == sorted(saved_starts)
        == [row.window_start for row in returned_rows]
    )


def test_saved_report_is_sorted_without_shuffle(spark, awkward_dir, tmp_path):
    inputs = InputFiles.from_tables(spark, awkward_dir, zones=False)
    report = jobs.run_report("peak_passenger_hours", inputs, str(tmp_path))
    assert count_jobs(spark, report.collect) == 1


def test_republishing_overwrites_existing_reports(spark, awkward_dir, tmp_path):
    names = ["max_toll_trips_per_month", "top_tip_weekdays"]
    output_dir = str(tmp_path / "out")
    jobs.publish_reports(
        InputFiles.from_tables(spark, awkward_dir), output_dir, names=names
    )
    single_trip_inputs = InputFiles.from_tables(
        spark, write_tables(tmp_path / "in", trips=[make_trip()])
    )
    publish_summary = jobs.publish_reports(single_trip_inputs, output_dir, names=names)
    assert values(publish_summary) == [(names[0], 0, None), (names[1], 1, 20.0)]


def test_publishing_stops_on_failure_and_keeps_completed_reports(
    spark, awkward_dir, tmp_path
):
    names = ["peak_passenger_hours", "max_tip_trips_in_zone", "top_tip_weekdays"]
    inputs_without_zones = InputFiles.from_tables(spark, awkward_dir, zones=False)
    with pytest.raises(jobs.ReportError, match="max_tip_trips_in_zone"):
        jobs.publish_reports(inputs_without_zones, str(tmp_path), names=names)
    assert [report_dir.name for report_dir in tmp_path.glob("[!_]*")] == names[:1]
