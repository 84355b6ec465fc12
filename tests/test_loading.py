"""Test the output files, idempotency and failure recovery of the loading jobs."""

from datetime import date

import pytest

from cabstand.plans.loading import trip_batches
from cabstand.plans.loading.daily_summary import DailySummary
from cabstand.plans.loading.reissues import TripArchive
from cabstand.plans.loading.zone_editions import (
    ZoneLookup,
    parse_entries,
    infer_column_types,
)
from cabstand.schema import ZONE_COLUMNS
from cabstand.sources.trip_files import read_trips
from tests.builders import make_edition_lines, make_df, make_trip, values, zone
from tests.faults import FAILURE_POINTS, stopped

VALID_LINE = "1,2022-03-08 17:05:00,2022-03-08 17:15:00,1,2.5,1,N,1,2,1,10,0,0.5,2,0,0.3,12.8,,NaN"


def make_zone_lines_df(spark, editions):
    return make_df(spark, make_edition_lines(editions), "zone_lines")


def test_ingest_writes_valid_lines_and_quarantines_malformed_lines(spark, tmp_path):
    # Synthetic data; the second and third lines are intentionally malformed.
    raw_lines = [
        VALID_LINE,
        VALID_LINE[:30],
        VALID_LINE.replace("03-08", "02-30"),
        "VendorID,x",
        "",
    ]
    rows = [
        {"line_id": i, "file_name": "a.csv", "raw_line": line}
        for i, line in enumerate(raw_lines)
    ]
    trip_batches.ingest_trip_lines(make_df(spark, rows, "trip_lines"), str(tmp_path))

    accepted = read_trips(spark, f"{tmp_path}/ingested_trips/outcome=accepted")
    assert values(accepted, "total_amount", "congestion_surcharge") == [(12.8, None)]
    quarantined = spark.read.parquet(f"{tmp_path}/ingested_trips/outcome=quarantined")
    assert values(quarantined, "status", "file_name", "raw_line") == [
        ("bad_value", "a.csv", raw_lines[2]),
        ("field_count", "a.csv", raw_lines[1]),
    ]


def test_overwriting_clean_trips_removes_stale_partitions(spark, configure, tmp_path):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for months in ([1, 2], [2, 3]):
        trips = make_df(spark, [make_trip(f"2022-0{month}-10") for month in months])
        stored = trip_batches.store_clean_trips(trips, str(tmp_path))
        partition_dirs = sorted(
            path.name for path in (tmp_path / "clean_trips").glob("dropoff_month=*")
        )
        assert partition_dirs == [f"dropoff_month={month}" for month in months]
        assert values(stored, "dropoff_month") == months


def test_zone_entries_are_neither_trimmed_nor_repaired(spark):
    # Synthetic data with an intentionally invalid ID and an unclosed quote.
    raw_lines = [" ", "header", '007, a ,"b,""c"""', "x,a,b,c,d", '1,"open,b,c']
    assert values(
        parse_entries(make_zone_lines_df(spark, {"2022-02-01": raw_lines})),
        *ZONE_COLUMNS,
    ) == [
        (7, " a ", 'b,"c"', None),
        (None, "a", "b", "c"),
        (None, None, None, None),
    ]


def test_single_value_widens_inferred_type(spark):
    lines = make_zone_lines_df(
        spark, {"2022-02-01": ["header", '"01",1,1,1', "-2,3000000000,1e3,1 "]}
    )
    assert dict(values(infer_column_types(lines), "column_name", "data_type")) == {
        "locationid": "int",
        "borough": "bigint",
        "zone": "double",
        "service_zone": "string",
    }


def test_zone_upsert_keeps_latest_entry_regardless_of_load_order(spark, tmp_path):
    older = make_zone_lines_df(
        spark, {"2022-02-01": ["h", "1,B,Old", "3,B,Added", "x,B,Lost"]}
    )
    newer = make_zone_lines_df(spark, {"2022-04-01": ["h", "1,B,Draft", "1,B", '2,"B']})
    lookup = ZoneLookup(spark, str(tmp_path))
    lookup.apply_editions(newer)
    lookup.start_from(make_df(spark, [zone(1, "First"), zone(2, "Kept")], "zones"))
    for editions in (older, newer):
        lookup.apply_editions(editions)

    assert values(lookup.read(), "locationid", "zone", "edition") == [
        (1, None, date(2022, 4, 1)),
        (2, "Kept", None),
        (3, "Added", date(2022, 2, 1)),
    ]
    assert values(lookup.rejected_lines(), "raw_line", "reason") == [
        ('2,"B', "bad_quotes"),
        ("x,B,Lost", "bad_id"),
    ]


@pytest.mark.parametrize("point", FAILURE_POINTS)
def test_summary_load_is_idempotent_after_interruption(spark, tmp_path, point):
    march = make_df(spark, [make_trip("2022-03-15")])
    april = make_df(
        spark, [make_trip("2022-03-15", tip_amount=5.0), make_trip("2022-04-02")]
    )
    DailySummary(spark, str(tmp_path)).load("march", march)
    with stopped(point):
        DailySummary(spark, str(tmp_path)).load("april", april)

    summary = DailySummary(spark, str(tmp_path))
    assert summary.is_loaded("april") == (point == "after publishing")
    summary.load("april", april)
    summary.load("march", march)
    assert values(summary.read(), "dropoff_date", "n_trips", "max_tip_amount") == [
        (date(2022, 3, 15), 2, 5.0),
        (date(2022, 4, 2), 1, 2.0),
    ]


def make_reissue_df(spark, issue_no, *vendors):
    return make_df(
        spark,
        [make_trip(vendorid=v, issue_no=issue_no) for v in vendors],
        "trip_reissues",
    )


def test_only_higher_issue_number_overwrites_partition(spark, tmp_path):
    archive = TripArchive(spark, str(tmp_path))
    archive.apply_reissues(make_reissue_df(spark, 1, 3))
    archive.start_from(
        make_df(spark, [make_trip(vendorid=vendor) for vendor in (1, 1, 2, 3, None)])
    )
    for issue_no in (5, 2, 5):
        archive.apply_reissues(make_reissue_df(spark, issue_no, 1, None))
    assert values(archive.read(), "vendorid", "issue_no") == [
        (1, 5),
        (2, None),
        (3, 1),
        (None, 5),
    ]


@pytest.mark.parametrize("point", FAILURE_POINTS)
def test_interrupted_reissue_is_atomic(spark, tmp_path, point):
    archive = TripArchive(spark, str(tmp_path))
    archive.start_from(make_df(spark, [make_trip(vendorid=1), make_trip(vendorid=2)]))
    with stopped(point):
        archive.apply_reissues(make_reissue_df(spark, 1, 1, 1, 2))

    archive = TripArchive(spark, str(tmp_path))
    assert values(archive.read(), "issue_no") in ([None, None], [1, 1, 1])
    archive.apply_reissues(make_reissue_df(spark, 1, 1, 1, 2))
    assert values(archive.read(), "vendorid", "issue_no") == [(1, 1), (1, 1), (2, 1)]
