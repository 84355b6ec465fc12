"""Tests for the data quality audits, using small hand-written datasets."""

from datetime import date

from cabstand.plans.quality import amounts, duplicates, vendors
from tests.builders import NAN, make_df, make_message, make_trip, values


def test_deduplicate_matches_nans_nulls_and_signed_zeros(spark):
    overrides = {"trip_distance": NAN, "vendorid": None}
    rows = [
        make_trip(extra=0.0, **overrides),
        make_trip(extra=-0.0, file_month=date(2022, 1, 1), **overrides),
        make_trip(),
    ]
    result = duplicates.deduplicate(make_df(spark, rows))
    assert values(result, "n_copies", "first_file_month") == [
        (1, date(2022, 3, 1)),
        (2, date(2022, 1, 1)),
    ]


def test_reversal_cancels_one_charge_after_deduplication(spark):
    rows = [
        *[make_trip(total_amount=10.0)] * 3,
        make_trip(total_amount=10.0, payment_type=2),
        *[make_trip(total_amount=-10.0)] * 2,
        make_trip(total_amount=-7.0),
        make_trip(total_amount=5.0, vendorid=None),
        make_trip(total_amount=-5.0, vendorid=None),
    ]
    assert values(duplicates.settled_revenue(make_df(spark, rows))) == [
        (3, 5, 2, 1, 45.0, 15.0)
    ]


def test_any_fare_deviation_is_an_outlier_on_flat_rate_route(spark):
    flat_rate_rows = [make_trip(fare_amount=fare) for fare in [*[52.0] * 9, 52.5]]
    small_sample_rows = [
        make_trip(dolocationid=3, fare_amount=fare) for fare in [*[52.0] * 8, 900.0]
    ]
    assert values(
        amounts.find_fare_outliers(make_df(spark, flat_rate_rows + small_sample_rows)),
        "fare_amount",
    ) == [52.5]


def test_reissue_diff_counts_duplicates_individually(spark):
    original = [
        make_trip(),
        make_trip(),
        make_trip(total_amount=30.0),
        make_trip(vendorid=2),
    ]
    reissued = [
        make_trip(issue_no=2),
        make_trip(issue_no=2, total_amount=3.0),
        make_trip(issue_no=1),
    ]
    result = vendors.diff_reissues(
        make_df(spark, original), make_df(spark, reissued, "trip_reissues")
    )
    assert values(result) == [(date(2022, 3, 1), 1, 2, 1, 2, 1, 3 - 30 - 12.75)]


def test_reporting_delay_uses_first_message_per_ride(spark):
    first_message = make_message(1, 1, "2022-03-15 12:01")
    feed = [
        first_message,
        first_message,
        make_message(2, 1, "2022-03-19"),
        make_message(3, 2, "2022-03-15 13:00"),
    ]
    result = vendors.compute_reporting_delays(make_df(spark, feed, "trip_feed"))
    assert values(result) == [(1, 2, 60, 3600, 3600)]
