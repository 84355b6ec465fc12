"""Test grouping by whole records with a bounded number of rows per task."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from cabstand.catalog import all_queries
from cabstand.plans.quality.duplicates import deduplicate
from tests.builders import NAN, make_df, make_trip, values
from tests.comparison import assert_same_rows, compute_expected_rows, get_physical_plan


@pytest.fixture
def small_shares(monkeypatch):
    monkeypatch.setattr("cabstand.operators.grouping.ROWS_PER_TASK", 100)


def test_deduplicate_bounds_partition_size_for_distinct_records(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    vendors = spark.range(1_200_000, numPartitions=1).toDF("vendorid")
    result = deduplicate(
        vendors.crossJoin(make_df(spark, [make_trip()]).drop("vendorid"))
    )
    partition_counts = result.groupBy(spark_partition_id()).agg(
        F.sum("n_copies").alias("n_rows")
    )
    sizes = values(partition_counts, "n_rows")
    assert sum(sizes) == 1_200_000
    assert max(sizes) <= 600_000
    assert "Aggregate" not in get_physical_plan(result).partition("Exchange")[2]


@pytest.mark.usefixtures("small_shares")
def test_frequent_duplicates_are_aggregated_before_shuffle(spark):
    rows = [make_trip(vendorid=vendor_id) for vendor_id in range(300)] + [
        make_trip(vendorid=None)
    ] * 400
    result = deduplicate(make_df(spark, rows))
    assert "partial_count" in get_physical_plan(result).rpartition("Exchange")[2]
    assert values(result, "n_copies") == [1] * 300 + [400]


@pytest.mark.usefixtures("small_shares")
@pytest.mark.parametrize(("n_records", "n_pairs"), [(150, 1), (2, 75)])
def test_deduplicate_ignores_sign_of_zero_and_nan(spark, n_records, n_pairs):
    pair = [
        {"extra": 0.0, "trip_distance": NAN},
        {"extra": -0.0, "trip_distance": -NAN},
    ]
    rows = [
        make_trip(vendorid=vendor_id, **overrides)
        for vendor_id in range(n_records)
        for overrides in pair * n_pairs
    ]
    assert (
        values(deduplicate(make_df(spark, rows)), "n_copies")
        == [2 * n_pairs] * n_records
    )


@pytest.mark.usefixtures("small_shares")
@pytest.mark.parametrize(
    "name",
    [
        "deduplicated_trips",
        "voided_trip_netting",
        "settled_revenue_by_month",
        "reissue_change_summary",
        "consolidated_trip_table",
        "wait_to_next_pickup",
    ],
)
def test_results_are_unchanged_with_many_partitions(spark, awkward_dir, name):
    assert_same_rows(
        all_queries()[name](spark, awkward_dir),
        compute_expected_rows(name, awkward_dir),
    )
