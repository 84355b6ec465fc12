"""Test that partitioned writes do not buffer a task's rows in memory."""

from collections.abc import Callable
from datetime import date

import pytest

from cabstand.plans.loading.reissues import TripArchive
from cabstand.plans.loading.trip_batches import store_clean_trips
from cabstand.sources.trip_files import write_monthly_files
from tests.builders import make_df, make_trip, values

MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def capture_write_plans(spark, action: Callable[[], object]) -> list[str]:
    """Run ``action`` and return the physical plans of the writes it executes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def get_next_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId() + 1
            if status_store.executionsCount()
            else 0
        )

    first_id = get_next_execution_id()
    action()
    plans = [
        status_store.execution(n).get().physicalPlanDescription()
        for n in range(first_id, get_next_execution_id())
    ]
    return [plan for plan in plans if "WriteFiles" in plan]


def archive(trips, folder):
    TripArchive(trips.sparkSession, folder).start_from(trips)


@pytest.mark.parametrize("store", [archive, store_clean_trips, write_monthly_files])
def test_trips_are_written_without_sorting_or_shuffling(spark, tmp_path, store):
    trips = make_df(
        spark,
        [make_trip(), make_trip(vendorid=None), make_trip(file_month=date(2022, 4, 1))],
    )
    original_max_writers = spark.conf.get(MAX_WRITERS_CONF_KEY)
    (plan,) = capture_write_plans(spark, lambda: store(trips, str(tmp_path / "stored")))
    assert "Sort" not in plan
    assert "Exchange" not in plan
    assert spark.conf.get(MAX_WRITERS_CONF_KEY) == original_max_writers


def test_many_partitions_written_by_one_task_can_be_overwritten_individually(
    spark, tmp_path
):
    table = TripArchive(spark, str(tmp_path))
    table.start_from(
        make_df(spark, [make_trip(vendorid=n % 70) for n in range(140)]).coalesce(1)
    )
    table.apply_reissues(
        make_df(spark, [make_trip(vendorid=0, issue_no=1)], "trip_reissues")
    )
    unchanged_rows = [(n // 2, None) for n in range(2, 140)]
    assert values(table.read(), "vendorid", "issue_no") == [(0, 1), *unchanged_rows]
