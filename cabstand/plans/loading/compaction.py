"""A stored trip table that appends small daily files and compacts them into a few large ones."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    lit,
    regexp_extract,
    when,
    xxhash64,
)

from cabstand.functions.numbers import floor_div
from cabstand.functions.times import MINUTE, epoch_micros
from cabstand.operators.cumulative import with_part_numbers, with_running_totals
from cabstand.operators.joins import broadcast_if_small, join_null_safe
from cabstand.period import DEFAULT_PERIOD, Period
from cabstand.schema import DROPOFF, TABLE_SCHEMAS
from cabstand.sources.results import get_result_path
from cabstand.sources.stored_table import ChangeId, StoredTable
from cabstand.sources.trip_files import row_position
from cabstand.sources.workspace import checkpoint, materialize

_SCHEMA = TABLE_SCHEMAS["trips"]
_FILE_KEYS = ("dropoff_month", "file_no")
_SORT_KEYS = ("is_undated", DROPOFF, "place")
# The 12 calendar months, plus month 0 for trips outside the period.
_N_MONTHS = 13

# A slot is a drop-off time bucket: wide enough to limit the group count, but far below a full file.
_SLOT_KEYS = ("dropoff_month", "is_undated", "slot")
_SLOT_LENGTH = 5 * MINUTE


class TripTable:
    """Trip table in ``output_dir/trip_files``. Readers always see a complete snapshot."""

    def __init__(
        self, spark: SparkSession, output_dir: str, period: Period = DEFAULT_PERIOD
    ) -> None:
        self._table = StoredTable(
            spark, get_result_path(output_dir, "trip_files"), _SCHEMA
        )
        self._period = period

    def read(self) -> DataFrame:
        """Return the trips with ``dropoff_month`` and, once compacted, a per-month ``file_no``."""
        path = col("_metadata.file_path") if self._table.paths() else lit("")
        file_no = regexp_extract(path, r"/file_no=([0-9]+)/[^/]+$", 1)
        return self._table.read().withColumns(
            {"dropoff_month": self._month(), "file_no": file_no.try_cast("int")}
        )

    def add(self, delivery_id: str, trips: DataFrame) -> None:
        """Append trips partitioned by drop-off date, unless this delivery is already loaded."""
        dated_trips = trips.select(*_SCHEMA.names, self._period.dropoff("date"))
        self._table.append_files(
            dated_trips.write.partitionBy("dropoff_date"), ChangeId(delivery_id)
        )

    def compact(self, rows_per_file: int = 1_000_000) -> None:
        """Rewrite the table as full-size files, partitioned by month and sorted by drop-off time.

        Trips outside the period go to month 0, with null drop-off times sorted last.
        """
        if not self._table.paths():
            return
        # Break ties on row position so that rows with equal timestamps can span tasks and files.
        sort_columns = {
            "is_undated": isnull(DROPOFF),
            "place": xxhash64(row_position()),
        }
        repartitioned = _repartition_by_output_file(
            self.read().withColumns(sort_columns), rows_per_file
        )
        sorted_trips = repartitioned.sortWithinPartitions(
            *_FILE_KEYS, asc_nulls_last(DROPOFF)
        )
        self._table.replace_files(
            sorted_trips.write.partitionBy(*_FILE_KEYS).option("maxRecordsPerFile", 0)
        )

    def _month(self) -> Column:
        return when(self._period.covers(), self._period.dropoff("month")).otherwise(0)


def _repartition_by_output_file(trips: DataFrame, rows_per_file: int) -> DataFrame:
    """Assign a ``file_no`` and a separate partition to every ``rows_per_file`` trips in a month.

    Trips are counted per slot. Only slots containing a file boundary are rescanned, to find each
    file's first trip, so every trip is assigned to its file before the shuffle.
    """
    keys = trips.select(
        "dropoff_month",
        *_SORT_KEYS,
        floor_div(epoch_micros(DROPOFF), _SLOT_LENGTH).alias("slot"),
        expr(
            "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1) AS folder"
        ),
    )
    boundary_slots = checkpoint(_find_boundary_slots(keys, rows_per_file))
    folders, max_monthly_trips = (
        boundary_slots.withColumn("folder", explode("folders"))
        .agg(collect_set("folder"), F.max("total_n"))
        .first()
    )
    numbered_trips = trips.withColumn("file_no", lit(1))
    max_monthly_files = 1
    if folders:
        # Filter on the path so that Spark prunes the files for all other days.
        start_keys = _find_file_start_keys(
            keys.where(col("folder").isin(folders)), boundary_slots, rows_per_file
        )
        numbered_trips = with_part_numbers(
            trips, start_keys, _SORT_KEYS, ["dropoff_month"], "file_no"
        )
        max_monthly_files = math.ceil(max_monthly_trips / rows_per_file)
    # Hash partitioning would leave some tasks with several files to sort.
    partition_id = (col("file_no") - 1) * _N_MONTHS + col("dropoff_month")
    return numbered_trips.select(*_SCHEMA.names, *_FILE_KEYS).repartitionById(
        max_monthly_files * _N_MONTHS, partition_id
    )


def _find_boundary_slots(keys: DataFrame, rows_per_file: int) -> DataFrame:
    """Return the slots where a month's second or later file starts, with their source ``folders``.

    ``n_before`` is how many of the month's ``total_n`` trips precede the slot.
    """
    slot_counts = (
        keys.groupBy(*_SLOT_KEYS, "folder")
        .agg(count("*").alias("n"))
        .groupBy(*_SLOT_KEYS)
        .agg(F.sum("n").alias("n"), collect_list("folder").alias("folders"))
    )
    return (
        with_running_totals(
            checkpoint(slot_counts), ["n"], ["is_undated", "slot"], ["dropoff_month"]
        )
        .where(f"running_n > {rows_per_file} AND (running_n - 1) % {rows_per_file} < n")
        .selectExpr(*_SLOT_KEYS, "folders", "running_n - n AS n_before", "total_n")
    )


def _find_file_start_keys(
    keys: DataFrame, boundary_slots: DataFrame, rows_per_file: int
) -> DataFrame:
    """Return the keys of the trips in ``boundary_slots`` that start a new file after a full one."""
    offsets = broadcast_if_small(boundary_slots.select(*_SLOT_KEYS, "n_before"))
    candidate_keys = materialize(
        join_null_safe(keys.drop("folder"), offsets, _SLOT_KEYS)
    )
    return (
        with_running_totals(
            candidate_keys.withColumn("n", lit(1)),
            ["n"],
            [DROPOFF, "place"],
            _SLOT_KEYS,
        )
        .withColumn("n_before", expr("n_before + running_n - 1"))
        .where(f"n_before > 0 AND n_before % {rows_per_file} = 0")
    )
