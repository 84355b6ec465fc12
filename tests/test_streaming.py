"""Tests for streaming jobs across multiple micro-batches and restarts.

Results should match the equivalent batch SQL over the full input.
"""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cabstand.schema import FEED_SCHEMA, MEASURES, TRIP_SCHEMA
from cabstand.sources import stored_table
from cabstand.sources.stored_table import StoredTable
from cabstand.sources.tables import read_table, get_table_path
from cabstand.streaming import feed, trips
from cabstand.streaming.runner import read_file_stream
from tests.builders import (
    NAN,
    make_arrow_table,
    at,
    make_df,
    make_message,
    make_trip,
    values,
)
from tests.faults import FAILURE_POINTS, stopped

# Query name -> (job builder, source table, whether the job needs the zone lookup).
JOBS = {
    "stream_clean_ingest": (trips.clean_ingest, "trips", True),
    "stream_cross_zone_window_averages": (trips.cross_zone_averages, "trips", True),
    "stream_sliding_borough_demand": (trips.sliding_borough_demand, "trips", True),
    "stream_max_toll_trips": (trips.max_toll_trips, "trips", False),
    "stream_peak_passenger_hours": (trips.peak_hours, "trips", False),
    "stream_top_tip_weekdays": (trips.top_tip_weekdays, "trips", False),
    "stream_zone_busy_spells": (trips.busy_spells, "trips", False),
    "stream_ride_upsert": (feed.current_rides, "trip_feed", False),
    "stream_hourly_late_counts": (feed.hourly_delays, "trip_feed", False),
    "stream_void_matching": (feed.matched_voids, "trip_feed", False),
}


class StreamHarness:
    """Manage a landing directory and rebuild the streaming job that reads it for each run."""

    def __init__(self, spark, base_dir: Path, build_job, table: str, *static_inputs):
        self.output = base_dir / "out"
        self._input = base_dir / "in"
        self._input.mkdir()
        self._table = table
        schema = TRIP_SCHEMA if table == "trips" else FEED_SCHEMA
        stream = read_file_stream(spark, str(self._input), schema, files_per_batch=1)
        self.job = lambda: build_job(stream, *static_inputs, str(self.output))

    def deliver(self, *batches, modified: float | None = None) -> None:
        for rows in batches:
            table = (
                make_arrow_table(self._table, rows) if isinstance(rows, list) else rows
            )
            # Write to a hidden file and rename it so a running stream never reads a partial file.
            staging_path = self._input / ".draft"
            pq.write_table(table, staging_path)
            if modified is not None:
                os.utime(staging_path, (modified, modified))
            staging_path.rename(
                self._input / f"{len(list(self._input.iterdir()))}.parquet"
            )

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
        commits_dir = self.output / "checkpoint" / "commits"
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def split_into_thirds(data_dir: str, table_name: str):
    table = pq.read_table(get_table_path(data_dir, table_name))
    return [table.take(list(range(offset, table.num_rows, 3))) for offset in range(3)]


@pytest.mark.parametrize("point", FAILURE_POINTS)
def test_late_messages_are_logged_exactly_once_after_failure(spark, tmp_path, point):
    harness = StreamHarness(spark, tmp_path, feed.hourly_delays, "trip_feed")
    late_message = make_message(1, 1, "2022-03-15 14:00:01")
    harness.deliver(
        [late_message, late_message, make_message(2, 1, "2022-03-15 14:00")]
    )
    with stopped(point):
        harness.job().catch_up()
    harness.deliver(
        [
            late_message,
            make_message(3, 2, "2022-03-15 11:59"),
            make_message(4, 3, "2022-03-20"),
        ]
    )

    assert values(harness.job().catch_up()) == [(at("2022-03-15 12:00"), 1, 1, 2)]
    late_messages_df = StoredTable.read_from(
        spark, str(harness.output / "late_messages")
    )
    assert values(late_messages_df, "message_id") == [1, 4]


@pytest.mark.parametrize("point", FAILURE_POINTS)
def test_reversal_matches_late_arriving_charge_exactly_once_after_failure(
    spark, tmp_path, point
):
    harness = StreamHarness(spark, tmp_path, feed.matched_voids, "trip_feed")
    reversal = make_message(1, 1, "2022-03-16 12:00", total_amount=-12.75)
    harness.deliver([reversal])
    harness.job().catch_up()
    in_window_charge = make_message(2, 2, "2022-03-15 12:00")
    out_of_window_charge = make_message(3, 3, "2022-03-17 12:01")
    harness.deliver([reversal, in_window_charge, out_of_window_charge])
    with stopped(point):
        harness.job().catch_up()
    assert values(harness.job().catch_up()) == [(2, 1, at("2022-03-15 12:00"), 12.75)]


def test_only_newer_message_restores_withdrawn_ride(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, feed.current_rides, "trip_feed")
    harness.deliver([make_message(5, 1, "2022-06-20 10:00", withdrawn=True)])
    harness.job().catch_up()
    harness.deliver(
        [make_message(9, 1, "2022-06-20 09:00"), make_message(4, 1, "2022-06-20 10:00")]
    )
    assert harness.job().catch_up().isEmpty()
    harness.deliver([make_message(6, 1, "2022-06-20 10:00", tip_amount=None)])
    assert values(harness.job().catch_up(), "message_id", "tip_amount") == [(6, None)]


def test_ride_upsert_writes_only_rows_in_current_batch(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, feed.current_rides, "trip_feed")
    harness.deliver([make_message(n, n, "2022-06-20") for n in range(2000)])
    harness.deliver(
        [make_message(2000 + n, n, "2022-06-21") for n in range(0, 2000, 50)]
    )
    assert harness.job().catch_up().count() == 2000
    output_files = (harness.output / "result").rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in output_files) == 2040


def test_feed_logs_are_compacted(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(stored_table, "WRITES_PER_LEVEL", 2)
    harness = StreamHarness(spark, tmp_path, feed.hourly_delays, "trip_feed")
    harness.deliver(*([make_message(n, n, "2022-03-20")] for n in range(2)))
    assert values(harness.job().catch_up(), "n_late") == [2]
    for name in ("seen_messages", "late_messages"):
        log_df = StoredTable.read_from(spark, str(harness.output / name))
        assert (log_df.count(), len(log_df.inputFiles())) == (2, 1)


def test_missing_column_fails_stream_before_batch_commit(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, trips.clean_ingest, "trips", make_df(spark, [], "zones")
    )
    harness.deliver(make_arrow_table("trips", [make_trip()]).drop_columns("tip_amount"))
    with pytest.raises(Exception, match="1.parquet.*tip_amount is missing"):
        harness.job().catch_up()
    assert not (harness.output / "checkpoint" / "commits" / "0").exists()


def test_stream_keeps_nan_and_negative_zero_in_separate_files_and_subdirectories(
    spark, tmp_path
):
    for measure in MEASURES:
        (tmp_path / "in" / measure).mkdir(parents=True)
        for i, amounts in enumerate([(-1.0, NAN), (-0.0,)]):
            table = make_arrow_table(
                "trips", [make_trip(**{measure: amount}) for amount in amounts]
            )
            pq.write_table(table, tmp_path / "in" / measure / f"{i}.parquet")
    stream = read_file_stream(spark, f"{tmp_path}/in", TRIP_SCHEMA)
    job = trips.clean_ingest(stream, make_df(spark, [], "zones"), f"{tmp_path}/out")
    assert job.catch_up().count() == 2 * len(MEASURES)


def test_late_trip_merges_two_session_windows(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, trips.busy_spells, "trips")
    harness.deliver([make_trip("2022-03-31 23:50"), make_trip("2022-04-01 00:10")])
    assert harness.job().catch_up().isEmpty()
    harness.deliver([make_trip("2022-04-01 00:00")])
    assert values(harness.job().catch_up()) == [
        (2, at("2022-03-31 23:50"), at("2022-04-01 00:10"), 3)
    ]


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, trips.peak_hours, "trips")
    harness.deliver([make_trip(passenger_count=1.0)])
    harness.job().catch_up()
    harness.deliver(
        [make_trip(passenger_count=6.0)], modified=at("2022-04-01").timestamp()
    )
    assert values(harness.job().catch_up(), "max_passenger_count") == [6.0]


def test_running_job_updates_result_after_each_batch(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, trips.max_toll_trips, "trips")
    job = harness.job()
    query = job.start("100 milliseconds")
    try:
        for toll, expected_tolls in [(5.0, [5.0]), (5.0, [5.0, 5.0]), (8.0, [8.0])]:
            harness.deliver([make_trip(tolls_amount=toll), make_trip(tolls_amount=1.0)])
            query.processAllAvailable()
            assert values(job.result(), "tolls_amount") == expected_tolls
    finally:
        query.stop()


@pytest.mark.parametrize("build", [trips.peak_hours, feed.matched_voids])
def test_job_without_input_returns_no_rows_and_preserves_session_config(
    spark, tmp_path, build
):
    original_conf = spark.conf.getAll
    assert StreamHarness(spark, tmp_path, build, "trip_feed").job().catch_up().isEmpty()
    assert spark.conf.getAll == original_conf
