"""Tests for readers, writers and stored tables."""

import csv
import io
from datetime import date
from types import SimpleNamespace
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col

from cabstand.functions.csv_text import split_fields
from cabstand.schema import DROPOFF, TRIP_COLUMNS
from cabstand.sources import stored_table, workspace
from cabstand.sources.parquet_files import LayoutError
from cabstand.sources.results import save_result
from cabstand.sources.stored_table import ChangeId, StoredTable
from cabstand.sources.tables import read_table
from cabstand.sources.text_files import read_editions, read_lines
from cabstand.sources.trip_files import read_trips, with_file_month
from cabstand.sources.zone_files import read_zones, read_zones_inferred
from tests.builders import make_arrow_table, at, make_trip, values
from tests.comparison import assert_same_rows, count_jobs

ONE_TRIP = make_arrow_table("trips", [make_trip("2022-03-13 02:30")]).select(
    TRIP_COLUMNS
)
FEW_EXAMPLES = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def cast_columns(table: pa.Table, **types: pa.DataType) -> pa.Table:
    return table.cast(
        pa.schema([(f.name, types.get(f.name, f.type)) for f in table.schema])
    )


def test_trip_files_may_differ_in_column_case_int_width_and_time_zone(spark, tmp_path):
    variant = cast_columns(
        ONE_TRIP, vendorid=pa.int32(), **{DROPOFF: pa.timestamp("us", "UTC")}
    )
    pq.write_table(ONE_TRIP, tmp_path / "trips_2022-03.parquet")
    pq.write_table(
        variant.rename_columns([name.upper() for name in TRIP_COLUMNS]),
        tmp_path / "odd [name] 100%_2022-04.parquet",
    )
    trips = with_file_month(read_trips(spark, str(tmp_path)))
    assert values(trips, "file_month", "vendorid", DROPOFF) == [
        (date(2022, month, 1), 1, at("2022-03-13 02:30")) for month in (3, 4)
    ]


@pytest.mark.parametrize("n_good_files", [1, 12])
@pytest.mark.parametrize(
    ("faulty", "complaint"),
    [
        (ONE_TRIP.drop_columns("tip_amount"), "tip_amount is missing"),
        (
            cast_columns(ONE_TRIP, fare_amount=pa.string()),
            "fare_amount is string, expected double",
        ),
    ],
)
def test_schema_error_identifies_invalid_trip_file(
    spark, tmp_path, faulty, complaint, n_good_files
):
    for i in range(n_good_files):
        pq.write_table(ONE_TRIP, tmp_path / f"good-{i}.parquet")
    pq.write_table(faulty, tmp_path / "the faulty.parquet")
    with pytest.raises(LayoutError, match=f"faulty.parquet.*{complaint}"):
        read_trips(spark, str(tmp_path))


def test_many_files_are_validated_once_per_additional_schema(spark, tmp_path):
    for i in range(12):
        table = cast_columns(ONE_TRIP, vendorid=pa.int32()) if i % 2 else ONE_TRIP
        pq.write_table(table, tmp_path / f"part {i}.parquet")
    with mock.patch("cabstand.sources.parquet_files._check_layout") as mock_check:
        assert read_trips(spark, str(tmp_path)).count() == 12
    assert mock_check.call_count == 1


def test_schema_validation_on_hadoop_filesystem_has_constant_job_count(spark, tmp_path):
    mount_key = f"fs.viewfs.mounttable.trips.link./{tmp_path.name}"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())

    def write_dataset(name: str, tables: list[pa.Table]) -> str:
        (tmp_path / name).mkdir()
        for i, table in enumerate(tables):
            pq.write_table(table, tmp_path / name / f"{i}.parquet")
        return f"viewfs://trips/{tmp_path.name}/{name}"

    small_uri = write_dataset("some", [ONE_TRIP] * 10)
    large_uri = write_dataset("many", [ONE_TRIP] * 100)
    assert count_jobs(spark, lambda: read_trips(spark, small_uri)) == count_jobs(
        spark, lambda: read_trips(spark, large_uri)
    )
    error_cases = {
        "tip_amount is missing": ONE_TRIP.drop_columns("tip_amount"),
        f"{DROPOFF} is missing": ONE_TRIP.drop_columns(DROPOFF),
        "fare_amount is string": cast_columns(ONE_TRIP, fare_amount=pa.string()),
    }
    for i, (expected_error, invalid_table) in enumerate(error_cases.items()):
        with pytest.raises(LayoutError, match=f"/10.parquet.*{expected_error}"):
            read_trips(
                spark, write_dataset(f"faulty{i}", [ONE_TRIP] * 10 + [invalid_table])
            )


def test_read_table_rejects_file_with_missing_column(spark, tmp_path):
    table_dir = tmp_path / "trips.parquet"
    valid_table = make_arrow_table("trips", [make_trip()])
    table_dir.mkdir()
    pq.write_table(valid_table, table_dir / "a.parquet")
    pq.write_table(valid_table.drop_columns("tip_amount"), table_dir / "b.parquet")
    with pytest.raises(LayoutError, match="b.parquet.*tip_amount is missing"):
        read_table(spark, str(tmp_path), "trips")


def test_plain_subdirectories_are_read_but_rejected_alongside_partition_directories(
    spark, tmp_path
):
    def write_trip_file(subdir: str) -> None:
        (tmp_path / "city=x" / subdir).mkdir(parents=True)
        pq.write_table(ONE_TRIP, tmp_path / "city=x" / subdir / "a.parquet")

    write_trip_file("2022-03")
    write_trip_file("2022-04/late")
    trips = with_file_month(read_trips(spark, f"{tmp_path}/city=x"))
    assert values(trips, "file_month") == [date(2022, 3, 1), date(2022, 4, 1)]
    write_trip_file("file_month=2022-05-01")
    with pytest.raises(LayoutError, match="2022-03/a.parquet lies outside"):
        read_trips(spark, f"{tmp_path}/city=x")


def test_read_zones_resolves_columns_by_name_and_keeps_last_row_per_id(spark, tmp_path):
    header = "Zone,extra,LOCATIONID,service_zone,Borough\n"
    (tmp_path / "a.csv").write_text(
        header + "Old,,1,Core,N\nDraft,,2,Core,N\nQuay,,02,Core,N\n"
    )
    (tmp_path / "b.csv").write_text(
        header + "Park,,1,Core,S\nLost,,x,Core,S\nLost,,,Core,S\n"
    )
    assert values(read_zones(spark, str(tmp_path))) == [
        (1, "S", "Park", "Core"),
        (2, "N", "Quay", "Core"),
        *[(None, "S", "Lost", "Core")] * 2,
    ]
    (tmp_path / "c.csv").write_text(
        "Borough,extra,LocationID,service_zone,Zone\nN,,3,Core,Dock\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_zones(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("zone_columns", ["Name", "Zone,zone"])
def test_read_zones_rejects_missing_or_duplicate_zone_column(
    spark, tmp_path, zone_columns
):
    (tmp_path / "a.csv").write_text(f"LocationID,Borough,service_zone,{zone_columns}\n")
    with pytest.raises(ValueError, match="exactly one zone"):
        read_zones(spark, str(tmp_path))


def test_malformed_zone_id_becomes_null(spark, tmp_path):
    path = tmp_path / "zones.csv"
    header = '"LocationID","Borough","Zone","service_zone"\r\n'
    path.write_text(
        header + '12,North,"Quay, ""Old""",Core\r\nx,North,"",Core\r\n', newline=""
    )
    assert values(read_zones(spark, str(path)), "locationid", "zone") == [
        (12, 'Quay, "Old"'),
        (None, None),
    ]
    assert read_zones_inferred(spark, str(path)).dtypes[0] == ("LocationID", "string")
    path.write_text(header + "12,North,Quay,Core\n")
    assert read_zones_inferred(spark, str(path)).dtypes[0] == ("LocationID", "int")


ROW_STRATEGY = st.tuples(
    st.none() | st.text(' ,"\\\r\n#aé\0\t'),
    st.none() | st.floats(),
    st.none() | st.datetimes(),
    st.none() | st.text(),
)


@FEW_EXAMPLES
@given(rows=st.lists(ROW_STRATEGY, min_size=60, max_size=60))
@example(rows=[])
def test_csv_result_round_trips_exactly(spark, tmp_path_factory, rows):
    schema = pa.schema(
        {"a": "string", "b": "double", "c": "timestamp[us]", "d": "string"}
    )
    table = pa.Table.from_pylist(
        [dict(zip("abcd", row, strict=True)) for row in rows], schema
    )
    input_df = spark.createDataFrame(
        table, "a string, b double, c timestamp_ntz, d string"
    )
    reloaded_df = save_result(
        input_df, str(tmp_path_factory.mktemp("csv")), "cells", "csv"
    )
    assert_same_rows(reloaded_df, table, tolerance=0)


@FEW_EXAMPLES
@given(rows=st.lists(st.lists(st.text(' ,"\\aé'), min_size=1, max_size=6), min_size=40))
def test_split_fields_parses_standard_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    lines = spark.createDataFrame(pa.table({"line": buffer.getvalue().splitlines()}))
    parsed_rows = [row[0] for row in lines.select(split_fields(col("line"))).collect()]
    assert parsed_rows == [[field or None for field in row] for row in rows]


def test_split_fields_handles_very_long_lines(spark):
    lines = ['"' + 'a""' * 50_000 + '"', "a," * 50_000, '"' + "a," * 50_000]
    field_counts = spark.createDataFrame(pa.table({"line": lines})).select(
        array_size(split_fields(col("line")))
    )
    assert [row[0] for row in field_counts.collect()] == [1, 50_001, None]


def test_read_lines_preserves_order_across_input_splits(spark, configure, tmp_path):
    expected_lines = [f"line {i}" for i in range(2000)]
    (tmp_path / "long.csv").write_text("\n".join(expected_lines))
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    lines = read_lines(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [line.raw_line for line in lines] == expected_lines


def test_read_editions_rejects_undated_file(spark, tmp_path):
    (tmp_path / "zones.csv").write_text("header\n")
    with pytest.raises(SparkRuntimeException, match="No edition date"):
        read_editions(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_save_result_rejects_unsafe_directory_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="plain word"):
        save_result(spark.range(1), str(tmp_path), name)


def test_save_result_does_not_overwrite_unrelated_directory(spark, tmp_path):
    existing_file = tmp_path / "zones" / "original.csv"
    existing_file.parent.mkdir()
    existing_file.write_text("keep me")
    with pytest.raises(FileExistsError, match="not an earlier result"):
        save_result(spark.range(1), str(tmp_path), "zones")
    assert existing_file.read_text() == "keep me"


def test_failed_write_preserves_previous_result_and_can_be_retried(spark, tmp_path):
    failing_df = spark.range(1).selectExpr(
        "if(id = 0, raise_error('stopped by the test'), 1) AS n"
    )
    previous_df = save_result(spark.range(2), str(tmp_path), "counts")
    with pytest.raises(Exception, match="stopped by the test"):
        save_result(failing_df, str(tmp_path), "counts")
    assert values(previous_df, "id") == [0, 1]
    assert save_result(spark.range(3), str(tmp_path), "counts").count() == 3


def test_materialize_writes_to_shared_directory(spark):
    (file,) = workspace.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert workspace.get_shared_dir(spark).removeprefix("file:") in file


def test_cluster_requires_shared_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


class TestStoredTable:
    SCHEMA = "key bigint, n bigint"

    @pytest.fixture
    def open_table(self, spark, tmp_path):
        path = str(tmp_path / "a table")
        return lambda **options: StoredTable(
            spark, path, self.SCHEMA, ["key"], **options
        )

    @pytest.fixture
    def rows(self, spark):
        def build_df(*pairs):
            keys, counts = (
                pa.array(column, pa.int64()) for column in zip(*pairs, strict=True)
            )
            return spark.createDataFrame(pa.table({"key": keys, "n": counts}))

        return build_df

    @staticmethod
    def add_up(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    def test_merge_upserts_and_is_idempotent_per_change_id(self, open_table, rows):
        assert open_table().read().isEmpty()
        open_table().merge(rows((1, 1), (None, 1)), self.add_up, ChangeId("feed", 0))
        for _ in range(2):
            open_table().merge(
                rows((None, 2), (3, 5)), self.add_up, ChangeId("feed", 1)
            )
        assert values(open_table().read()) == [(1, 1), (3, 5), (None, 3)]

    def test_only_affected_partitions_are_rewritten(self, open_table, rows):
        table = open_table(partitioned=True)
        table.replace(rows((1, 1), (2, 1), (None, 1)))
        original_paths = set(table.paths())
        table.replace_partitions(rows((None, 7)))
        assert len(original_paths) == 3
        assert len(original_paths & set(table.paths())) == 2
        assert values(table.read()) == [(1, 1), (2, 1), (None, 7)]

    def test_appends_are_compacted_by_level(self, monkeypatch, open_table, rows):
        monkeypatch.setattr(stored_table, "WRITES_PER_LEVEL", 2)
        for batch_id in range(1, 6):
            table = open_table()
            table.append(
                rows((1, batch_id)), ChangeId("feed", batch_id), condense=self.add_up
            )
            assert (
                len({path.rpartition("/")[0] for path in table.paths()})
                == batch_id.bit_count()
            )
        assert values(table.read()) == [(1, 5), (1, 10)]

    def test_reads_have_snapshot_isolation(self, open_table, rows):
        table = open_table()
        table.replace(rows((1, 0)))
        snapshot_df = table.read()
        for n in range(1, 6):
            table.replace(rows((1, n)))
        assert values(snapshot_df) == [(1, 0)]
        assert values(open_table().read()) == [(1, 5)]

    def test_merge_fails_on_concurrent_write(self, open_table, rows):
        def inject_concurrent_write(merged_df):
            open_table().replace(rows((9, 9)))
            return merged_df

        with pytest.raises(FileExistsError):
            open_table().merge(rows((1, 1)), inject_concurrent_write)
        assert values(open_table().read()) == [(9, 9)]
