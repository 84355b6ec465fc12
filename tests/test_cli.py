"""Tests for the CLI, using input files with the same layout as the source data."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from cabstand.cli import main, options
from cabstand.cli.commands import build_parser
from cabstand.plans.reports.jobs import STANDARD_REPORTS, STANDARD_SETTINGS
from cabstand.schema import TRIP_COLUMNS
from tests.builders import make_arrow_table, at, make_trip, values

HEADER = '"LocationID","Borough","Zone","service_zone"\r\n'


@pytest.fixture
def folder(tmp_path):
    for name in ("trips", "editions", "csv"):
        (tmp_path / name).mkdir()
    trips_by_month = {
        "2022-03": [
            make_trip(tolls_amount=4.0),
            make_trip(tip_amount=7.0),
            make_trip(fare_amount=-1.0),
        ],
        "2022-04": [
            make_trip(
                "2022-04-02 23:30", pulocationid=2, dolocationid=1, tip_amount=3.0
            )
        ],
    }
    for month, rows in trips_by_month.items():
        table = make_arrow_table("trips", rows).select(TRIP_COLUMNS)
        pq.write_table(table, tmp_path / "trips" / f"trips_{month}.parquet")
    pq.write_table(
        make_arrow_table("trip_reissues", [make_trip(issue_no=4)]),
        tmp_path / "reissue.parquet",
    )
    (tmp_path / "zones.csv").write_text(
        HEADER + "1,N,Harbour,Core\r\n2,N,Battery Park,Core\r\n"
    )
    (tmp_path / "editions" / "zones_2022-04-01.csv").write_text(
        HEADER + "1,N,Quay,Core\r\n"
    )
    line = ",".join(str(make_trip()[name]) for name in TRIP_COLUMNS)
    (tmp_path / "csv" / "a.csv").write_text(
        f"{','.join(TRIP_COLUMNS)}\n{line}\n{line[:20]}\n"
    )
    return tmp_path


@pytest.fixture
def run(spark, folder, capsys):
    """Provide a CLI runner that expands @ to the test directory and returns the printed rows."""

    def run_command(line: str) -> list[list[str]]:
        assert main(line.replace("@", f"{folder}/").split()) == 0
        rows = [
            row for row in capsys.readouterr().out.splitlines() if row.startswith("|")
        ]
        return [
            [cell.strip() for cell in row.strip("|").split("|")] for row in rows[1:]
        ]

    return run_command


def test_default_options_match_standard_settings():
    args = build_parser().parse_args("publish --trips a --zones b --output c".split())
    assert options.build_report_settings(args) == STANDARD_SETTINGS


def test_publish_saves_every_standard_report(run, folder):
    summary_rows = run(
        "publish --trips @trips --zones @zones.csv --output @out --format csv"
    )
    assert summary_rows[0] == ["max_tip_trips_in_zone", "1", "7.0"]
    assert {file.parent.name for file in (folder / "out").glob("*/*.csv")} == set(
        STANDARD_REPORTS
    )


def test_report_applies_cli_options(spark, run, folder):
    common_args = "--trips @trips --zones @zones.csv --output @out --show 0"
    run(f"report max_tip_trips_in_zone {common_args} --zone Harbour --month 4")
    assert values(
        spark.read.parquet(f"{folder}/out/max_tip_trips_in_zone"), "tip_amount"
    ) == [3.0]

    window_args = "--start 2022-04-01 --tz Europe/Athens --window-days 1"
    run(f"report cross_zone_window_averages {common_args} {window_args}")
    saved = spark.read.parquet(f"{folder}/out/cross_zone_window_averages")
    assert values(saved, "window_start") == [at("2022-04-03")]


def test_profile_saves_column_types(spark, run, folder):
    assert ["clean", "trips", "3"] in run(
        "profile --trips @trips --zones @zones.csv --output @out"
    )
    column_types = values(spark.read.parquet(f"{folder}/out/input_columns"))
    assert (len(column_types), column_types[19]) == (
        23,
        ("zones", 1, "LocationID", "int"),
    )


def test_scan_and_clean(spark, run, folder):
    months = run("scan --trips @trips")
    assert [row[:2] for row in months] == [["2022-03-01", "3"], ["2022-04-01", "1"]]
    assert ["2022-04-01", "locationid", "int", "1"] in run(
        "scan-zones --editions @editions"
    )
    assert len(run("clean --trips @trips --output @out")) == 3
    rejected = spark.read.parquet(f"{folder}/out/rejected_trips")
    assert values(rejected, "file_month", "reasons") == [
        (date(2022, 3, 1), "fare_amount_negative")
    ]


def test_csv_import_and_export(run):
    statuses = run("import-csv --input @csv --output @out")
    assert sorted(statuses) == [["field_count", "1"], ["ok", "1"]]
    assert len(run("export-csv --trips @trips --zones @zones.csv --output @out")) == 3


def test_updates_stored_tables(run):
    march_args = "--trips @trips/trips_2022-03.parquet --file-id march"
    for _ in range(2):
        summary = run(f"update-summary {march_args} --output @out")
        assert [row[:3] for row in summary] == [["2022-03-15", "2", "2"]]
    assert run(
        "update-archive --trips @trips --reissues @reissue.parquet --output @out"
    ) == [
        ["2022-03-01", "1", "4", "1"],
        ["2022-04-01", "1", "NULL", "1"],
    ]
    lookup = run("update-zones --zones @zones.csv --editions @editions --output @out")
    assert lookup[0] == ["1", "N", "Quay", "Core", "2022-04-01"]
    assert sorted(run("show-table --table @out/zone_lookup")) == lookup


def test_stream_and_query(run, awkward_dir):
    assert (
        len(run("stream clean_ingest --input @trips --zones @zones.csv --output @out"))
        == 3
    )
    assert ["trips", "3000"] in run(
        f"query table_row_counts --data {awkward_dir} --output @out"
    )


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("report max_tip_trips_in_zone --trips @trips --output @out", "zone lookup"),
        ("scan --trips @nowhere", "does not exist"),
        ("show-table --table @trips", "no stored table"),
    ],
)
def test_failure_prints_error_and_returns_nonzero_exit_code(
    spark, folder, capsys, line, complaint
):
    assert main(line.replace("@", f"{folder}/").split()) == 1
    assert complaint in capsys.readouterr().err
