"""A stored summary per day and drop-off location, updated incrementally from each trip file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cabstand.operators.cleaning import clean
from cabstand.period import DEFAULT_PERIOD, Period
from cabstand.sources.results import get_result_path
from cabstand.sources.stored_table import ChangeId, StoredTable
from cabstand.sources.workspace import materialize

_KEYS = ("dropoff_date", "dolocationid")
_SCHEMA = (
    "dropoff_date date, dolocationid bigint, n_trips bigint, "
    "sum_trip_distance double, sum_total_amount double, max_tip_amount double"
)


class DailySummary:
    """Summary table in ``output_dir/daily_summary``."""

    def __init__(
        self, spark: SparkSession, output_dir: str, period: Period = DEFAULT_PERIOD
    ) -> None:
        self._table = StoredTable(
            spark, get_result_path(output_dir, "daily_summary"), _SCHEMA, _KEYS
        )
        self._period = period

    def read(self) -> DataFrame:
        return self._table.read()

    def is_loaded(self, file_id: str) -> bool:
        return self._table.has_applied(ChangeId(file_id))

    def load(self, file_id: str, trips: DataFrame) -> None:
        """Merge a file's clean trips into the summary, unless ``file_id`` is already loaded.

        The aggregates and id are committed atomically, so an interrupted load never double-counts.
        """
        self._table.merge(self._summarise(trips), _merge_aggregates, ChangeId(file_id))

    def load_by_file_month(self, trips: DataFrame) -> None:
        """Load each ``file_month`` of a table as one file, with an id such as ``2022-03-01``.

        The aggregates for all months are computed in a single scan.
        """
        aggregates = materialize(self._summarise(trips, "file_month"))
        for (month,) in sorted(aggregates.select("file_month").distinct().collect()):
            month_aggregates = aggregates.where(col("file_month") == month)
            self._table.merge(
                month_aggregates, _merge_aggregates, ChangeId(month.isoformat())
            )

    def _summarise(self, trips: DataFrame, *by: str) -> DataFrame:
        trip_metrics = clean(trips, self._period).select(
            *by,
            self._period.dropoff("date"),
            "dolocationid",
            lit(1).alias("n_trips"),
            col("trip_distance").alias("sum_trip_distance"),
            col("total_amount").alias("sum_total_amount"),
            col("tip_amount").alias("max_tip_amount"),
        )
        return _merge_aggregates(trip_metrics, *by)


def _merge_aggregates(rows: DataFrame, *by: str) -> DataFrame:
    return rows.groupBy(*by, *_KEYS).agg(
        F.sum("n_trips").alias("n_trips"),
        F.sum("sum_trip_distance").alias("sum_trip_distance"),
        F.sum("sum_total_amount").alias("sum_total_amount"),
        F.max("max_tip_amount").alias("max_tip_amount"),
    )
