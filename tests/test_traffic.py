"""Tests for boundary conditions in the traffic analyses, using small hand-written datasets."""

from datetime import date

import pytest

from cabstand import Period
from cabstand.plans.extracts.listings import build_revenue_ledger
from cabstand.plans.loading.zone_editions import parse_entries
from cabstand.plans.traffic import demand, timing
from tests.builders import at, make_edition_lines, make_df, make_trip, values, zone


def test_back_to_back_trips_do_not_overlap(spark):
    trips = make_df(
        spark, [make_trip("2022-03-15 12:10"), make_trip("2022-03-15 12:20")]
    )
    result = timing.peak_concurrency(trips)
    assert values(result, "peak_trips", "peak_at") == [(1, at("2022-03-15 12:00"))]


def test_overnight_trip_counts_on_both_days_unless_it_ends_at_midnight(spark):
    trips = make_df(
        spark, [make_trip("2022-01-01 00:05"), make_trip("2022-02-01 00:00")]
    )
    assert values(timing.peak_concurrency(trips), "peak_at") == [
        at("2021-12-31 23:55"),
        at("2022-01-01 00:00"),
        at("2022-01-31 23:50"),
    ]


def test_concurrency_uses_elapsed_time_when_dst_ends(spark):
    # The last two trips are both in progress at 03:25 Athens time, but an hour apart in UTC.
    utc_times = ["2022-10-29 21:05", "2022-10-30 00:30", "2022-10-30 01:30"]
    october_period = Period(date(2022, 10, 1), date(2022, 11, 1), "Europe/Athens")
    assert values(
        timing.peak_concurrency(
            make_df(spark, [make_trip(time) for time in utc_times]), october_period
        )
    ) == [
        (date(2022, 10, 29), 1, at("2022-10-29 23:55")),
        (date(2022, 10, 30), 1, at("2022-10-30 00:00")),
    ]


def test_next_fare_wait_includes_one_hour_and_excludes_zero(spark):
    arrivals = [
        make_trip(f"2022-03-15 {time}")
        for time in ("10:59:59", "11:00", "11:59", "12:00")
    ]
    departure = make_trip("2022-03-15 12:10", pulocationid=2, dolocationid=None)
    assert values(
        timing.waits_for_next_fare(make_df(spark, [*arrivals, departure]))
    ) == [
        (2, 10, 1, 0, None),
        (2, 11, 2, 2, 1830.0),
        (2, 12, 1, 0, None),
    ]


def test_pooling_matches_trips_within_five_minutes_across_month_boundary(spark):
    times = [
        "2022-03-31 23:58",
        "2022-03-31 23:58",
        "2022-04-01 00:03",
        "2022-04-01 00:08:01",
    ]
    result = timing.pooling_potential(
        make_df(spark, [make_trip(time) for time in times])
    )
    assert values(result) == [(1, 3, 2, 2, 4), (1, 4, 2, 1, 2)]


def test_new_zone_name_applies_from_start_of_effective_date(spark):
    editions = {
        "2022-02-01": ["h", "2,B,Second"],
        "2022-03-01": ["h"],
        "2022-04-01": ["h", "2,B,"],
    }
    times = ["2022-01-31 23:59:59", "2022-02-01", "2022-03-01", "2022-04-01"]
    result = demand.count_dropoffs_by_effective_name(
        make_df(spark, [make_trip(time) for time in times]),
        make_df(spark, [zone(2, "First")], "zones"),
        parse_entries(make_df(spark, make_edition_lines(editions), "zone_lines")),
    )
    assert values(result) == [
        (1, "First", 1),
        (2, "Second", 1),
        (3, "Second", 1),
        (4, None, 1),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_ledger_avoids_partition_skew_on_duplicate_trips(spark):
    result = build_revenue_ledger(make_df(spark, [make_trip()] * 4000)).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    rows = result.toPandas().sort_values("trip_no")
    assert list(rows.trip_no) == list(range(1, 4001))
    assert list(rows.running_total) == list(12.75 * rows.trip_no)
    assert rows.task.value_counts().max() < 1000
