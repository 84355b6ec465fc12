"""A stored trip table in which vendors can correct a month by reissuing it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cabstand.operators.joins import broadcast_if_small, join_null_safe
from cabstand.schema import DELIVERY_KEY, ISSUE_SCHEMA
from cabstand.sources.results import get_result_path
from cabstand.sources.stored_table import ChangeId, StoredTable
from cabstand.sources.workspace import checkpoint


def get_latest_issue_numbers(deliveries: DataFrame) -> DataFrame:
    """Return the highest ``issue_no`` for each delivery, treating null as the lowest."""
    return deliveries.groupBy(*DELIVERY_KEY).agg(F.max("issue_no").alias("issue_no"))


def get_latest_deliveries(trips: DataFrame, reissues: DataFrame) -> DataFrame:
    """Return each delivery's latest reissue, or else its original rows with a null ``issue_no``."""
    latest_issues = broadcast_if_small(checkpoint(get_latest_issue_numbers(reissues)))
    reissued_trips = join_null_safe(
        reissues, latest_issues, [*DELIVERY_KEY, "issue_no"], "left_semi"
    )
    unchanged_trips = join_null_safe(trips, latest_issues, DELIVERY_KEY, "left_anti")
    return reissued_trips.unionByName(unchanged_trips, allowMissingColumns=True)


class TripArchive:
    """Trip table in ``output_dir/trip_archive``. ``issue_no`` is null for rows never reissued."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        path = get_result_path(output_dir, "trip_archive")
        self._table = StoredTable(
            spark, path, ISSUE_SCHEMA, DELIVERY_KEY, partitioned=True
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def start_from(self, trips: DataFrame) -> None:
        """Load the original trips, unless already loaded. Existing reissues are preserved."""
        if self._table.paths():
            stored_issues = broadcast_if_small(checkpoint(self._stored_issues()))
            trips = join_null_safe(trips, stored_issues, DELIVERY_KEY, "left_anti")
        self._table.replace_partitions(
            trips.withColumn("issue_no", lit(None).cast("int")),
            ChangeId("first delivery"),
        )

    def apply_reissues(self, reissues: DataFrame) -> None:
        """Upsert the deliveries whose issue number is higher than the stored one.

        The update is atomic, and the partitions of other deliveries are not rewritten.
        """
        issue_comparison = join_null_safe(
            get_latest_issue_numbers(reissues),
            self._stored_issues(),
            DELIVERY_KEY,
            "left",
        )
        newer_issues = checkpoint(
            issue_comparison.where("stored_issue IS NULL OR issue_no > stored_issue")
        )
        self._table.replace_partitions(
            join_null_safe(
                reissues,
                broadcast_if_small(newer_issues),
                [*DELIVERY_KEY, "issue_no"],
                "left_semi",
            )
        )

    def _stored_issues(self) -> DataFrame:
        reissued_trips = self.read().where("issue_no IS NOT NULL")
        return reissued_trips.groupBy(*DELIVERY_KEY).agg(
            F.max("issue_no").alias("stored_issue")
        )
