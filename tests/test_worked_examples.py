"""Test summary queries against manually calculated results for a small set of trips."""

from datetime import date

import pytest

from cabstand.catalog import all_queries
from cabstand.schema import MEASURES, OPTIONAL_COLUMNS
from tests.builders import at, make_trip, values, write_tables, zone

MARCH, APRIL = date(2022, 3, 1), date(2022, 4, 1)
ZONES = [
    zone(1, "Quay"),
    zone(2, "Park"),
    zone(3, "Park"),
    zone(4, "Field", "South", "Airfield"),
]

# The default trip goes from zone 1 to 2 (2 miles, 10 minutes), ending at noon on Tuesday 15 March.
# It has a fare of 10, a tip of 2 and surcharges of 0.75, for a total of 12.75.
CLEAN_TRIPS = [
    *[make_trip()] * 4,
    make_trip(
        dolocationid=3,
        fare_amount=40.0,
        tip_amount=0.0,
        total_amount=49.0,
        trip_distance=7.0,
    ),
    make_trip(
        "2022-04-05 00:05",
        pulocationid=4,
        dolocationid=1,
        tolls_amount=6.0,
        file_month=APRIL,
    ),
    make_trip(
        "2022-04-05 12:00", pulocationid=3, passenger_count=5.0, file_month=APRIL
    ),
    make_trip("2022-04-05 12:00", pulocationid=9, payment_type=2, file_month=APRIL),
]
REJECTED_TRIPS = [
    make_trip(total_amount=-12.75, fare_amount=-15.5, file_month=APRIL),
    make_trip(**dict.fromkeys(OPTIONAL_COLUMNS)),
    make_trip("2021-12-20 08:00", dolocationid=None),
]
NOON = at("2022-03-15 12:00")
FIFTH = at("2022-04-05 00:05")

# Query name -> (filter condition, columns to select (empty for all), expected rows).
EXPECTED = {
    "zone_flow_matrix": (
        "true",
        "",
        [
            ("Field", "Quay", 1, 1.0, 2.0, 12.75),
            ("Park", "Park", 1, 1.0, 2.0, 12.75),
            ("Quay", "Park", 5, 1.0, 3.0, 20.0),
        ],
    ),
    "top_routes_per_window": (
        "true",
        "",
        [
            (at("2022-03-01 22:00"), 1, "Quay", "Park", 5, 20.0),
            (at("2022-03-31 22:00"), 1, "Field", "Quay", 1, 12.75),
        ],
    ),
    "zone_change_cases": (
        "true",
        "",
        [
            (3, "different_name", 5, 20.0),
            (4, "different_name", 1, 12.75),
            (4, "same_name", 1, 12.75),
            (4, "unknown_id", 1, 12.75),
        ],
    ),
    "zone_net_flow_by_hour": (
        "true",
        "",
        [
            ("Field", 23, 1, 0, -1),
            ("Park", 11, 1, 0, -1),
            ("Park", 12, 0, 7, 7),
            ("Quay", 0, 0, 1, 1),
            ("Quay", 11, 5, 0, -5),
        ],
    ),
    "borough_revenue_rollup": (
        "borough IS NULL",
        "",
        [
            ("borough", 4, None, None, 1, 12.75, 2.0),
            ("month", 3, None, None, 5, 100.0, 8.0),
            ("month", 4, None, None, 3, 38.25, 6.0),
            ("total", None, None, None, 8, 138.25, 14.0),
            ("zone", 4, None, None, 1, 12.75, 2.0),
        ],
    ),
    "airport_trip_summary": ("true", "", [(4, "from", 4, "Field", 1, 12.75, 1.0)]),
    "tip_rates_by_payment_type": (
        "true",
        "",
        [
            ("North", 1, 6, 5 / 6, 100 / 6, 1000 / 90),
            ("South", 1, 1, 1.0, 20.0, 20.0),
            (None, 2, 1, 1.0, 20.0, 20.0),
        ],
    ),
    "overall_cleaning_yield": ("true", "", [(11, 8)]),
    "cleaning_yield_by_vendor": (
        "true",
        "",
        [
            (MARCH, 1, 7, 1, 1, 0, 5, 5 / 7),
            (APRIL, 1, 4, 0, 0, 1, 3, 3 / 4),
        ],
    ),
    "file_month_calendar": (
        "true",
        "",
        [
            (MARCH, 2021, 12, 3, 1),
            (MARCH, 2022, 3, 0, 6),
            (APRIL, 2022, 3, 1, 1),
            (APRIL, 2022, 4, 0, 3),
        ],
    ),
    "unknown_location_ids": (
        "true",
        "",
        [
            ("dropoff", None, 1, MARCH, MARCH),
            ("pickup", 9, 1, APRIL, APRIL),
        ],
    ),
    "tumbling_window_counts": (
        "true",
        "window_start n_rows first_dropoff",
        [
            (at("2021-12-17"), 1, at("2021-12-20 08:00")),
            (at("2022-03-02"), 7, NOON),
            (at("2022-04-01"), 3, FIFTH),
        ],
    ),
    "incomplete_trip_count": ("true", "", [(1,)]),
    "dropoff_year_counts": ("true", "", [(2021, 1), (2022, 10)]),
    "dropoff_month_counts": ("true", "", [(3, 7), (4, 3), (12, 1)]),
    "negative_value_profile": (
        "true",
        "",
        [
            (name, int(name in ("fare_amount", "total_amount")))
            for name in sorted(MEASURES)
        ],
    ),
    "zone_daily_trend": (
        "pulocationid = 1 AND week_change != 0",
        "",
        [
            (1, date(2022, 3, 15), 5, 5 / 7, 5),
            (1, date(2022, 3, 22), 0, 0.0, -5),
        ],
    ),
    "zone_demand_spikes": ("true", "", [(1, date(2022, 3, 15), 5, 0, 12)]),
    "zone_monthly_rank_change": (
        "true",
        "",
        [
            (3, "Park", 5, 1, None, None),
            (4, "Park", 2, 1, 1, -60.0),
            (4, "Quay", 1, 2, None, None),
        ],
    ),
    "weekday_hour_traffic": (
        "true",
        "",
        [
            (3, 0, 1, 1.0, 1.0, 12.0),
            (3, 12, 7, 11.0, 5.0, 114 / 7),
        ],
    ),
    "monthly_measure_drift": (
        "true",
        "",
        [
            (name, 4, 3, 5, 0.2)
            for name in ("fare_amount", "tip_amount", "total_amount", "trip_distance")
        ],
    ),
    "total_amount_reconciliation": (
        "true",
        "",
        [
            (MARCH, 1, 7, 1, 0, 8.25),
            (APRIL, 1, 4, 0, 1, 6.0),
        ],
    ),
    "voided_trip_netting": (
        "true",
        "",
        [(1, at("2022-03-15 11:50"), NOON, 1, 2, 12.75, 5, 1, 1)],
    ),
    "record_trips_per_measure": (
        "measure != 'tip_amount'",
        "measure pulocationid dolocationid",
        [
            ("fare_amount", 1, 3),
            ("passenger_count", 3, 2),
            ("tolls_amount", 4, 1),
            ("total_amount", 1, 3),
            ("trip_distance", 1, 3),
        ],
    ),
    "null_pattern_counts": (
        "true",
        "",
        [
            ("", 0, 9, 9 / 11),
            ("dolocationid", 1, 1, 1 / 11),
            (",".join(OPTIONAL_COLUMNS), 5, 1, 1 / 11),
        ],
    ),
    "measure_statistics": (
        "column_name = 'passenger_count'",
        "",
        [
            (MARCH, "passenger_count", 6, 0, 0, 1.0, 1.0, 1.0, 0.0),
            (APRIL, "passenger_count", 4, 0, 0, 1.0, 5.0, 2.0, 2.0),
        ],
    ),
    "approx_heavy_routes": (
        "true",
        "",
        [(1, 2, 4), (1, 3, 1), (3, 2, 1), (4, 1, 1), (9, 2, 1)],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("handful"),
        trips=CLEAN_TRIPS + REJECTED_TRIPS,
        zones=ZONES,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, data_dir, name):
    condition, columns, expected_rows = EXPECTED[name]
    actual_rows = values(
        all_queries()[name](spark, data_dir).where(condition), *columns.split()
    )
    assert actual_rows == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected_rows
    ]
