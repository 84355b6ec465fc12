"""Tests for the physical plan properties that determine performance at scale."""

import re
from pathlib import Path

import pytest

from cabstand.catalog import all_queries
from cabstand.operators import joins
from cabstand.plans.extracts import records
from cabstand.plans.extracts.listings import build_revenue_ledger
from cabstand.plans.loading.daily_summary import DailySummary
from cabstand.plans.loading.trip_batches import store_clean_trips
from cabstand.plans.network.routes import compute_location_pagerank
from cabstand.plans.profiling.overview import input_profile
from cabstand.plans.quality.anomalies import compute_anomaly_scores
from cabstand.plans.reports import core
from cabstand.plans.traffic import timing
from cabstand.schema import DROPOFF, MEASURES
from cabstand.sources.tables import read_table
from tests.comparison import (
    assert_same_rows,
    count_jobs,
    compute_expected_rows,
    get_physical_plan,
    recorded_plans,
)


@pytest.fixture
def trips(spark, configure, sample_dir):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return read_table(spark, sample_dir, "trips")


@pytest.fixture
def zones(spark, sample_dir):
    return read_table(spark, sample_dir, "zones")


def find_trip_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "trips.parquet" in line
    ]


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"\bExchange (.*)", plan)


def test_cross_zone_report_scans_once_and_shuffles_only_partial_aggregates(
    trips, zones
):
    plan = get_physical_plan(core.cross_zone_averages(trips, zones))
    assert len(find_trip_scans(plan)) == len(find_shuffles(plan)) == 1
    assert plan.count("BroadcastHashJoin") == 2
    assert "partial_avg" in plan


def test_lookup_is_broadcast_only_within_size_limit(
    configure, monkeypatch, trips, zones
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        get_physical_plan(core.cross_zone_averages(trips, zones)).count(
            "BroadcastHashJoin"
        )
        == 2
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    assert "Broadcast" not in get_physical_plan(core.cross_zone_averages(trips, zones))


def test_scan_prunes_columns_and_pushes_down_cleaning_filters(trips):
    (scan,) = find_trip_scans(get_physical_plan(core.peak_hours(trips)))
    assert set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])) == {
        DROPOFF,
        *MEASURES,
    }
    assert f"GreaterThanOrEqual({DROPOFF}," in scan
    assert all(f"IsNotNull({name})" in scan for name in MEASURES)


def test_max_tip_pushes_down_month_filter_and_prunes_partitions(
    spark, trips, zones, tmp_path
):
    (scan,) = find_trip_scans(get_physical_plan(core.find_max_tip_trips(trips, zones)))
    assert f"LessThan({DROPOFF},2022-04-01" in scan
    max_tip_df = core.find_max_tip_trips(store_clean_trips(trips, str(tmp_path)), zones)
    assert re.search(
        r"PartitionFilters: \[[^]]*dropoff_month#\d+ = 3", get_physical_plan(max_tip_df)
    )
    assert_same_rows(max_tip_df, core.find_max_tip_trips(trips, zones))


def test_ledger_shuffles_trips_once_without_materializing(trips):
    with recorded_plans() as materialized_dfs:
        plan = get_physical_plan(build_revenue_ledger(trips))
    assert not materialized_dfs
    assert len(find_shuffles(plan.partition("BroadcastExchange")[0])) == 1


def test_single_partition_ledger_skips_join(trips, configure):
    expected = build_revenue_ledger(trips).toArrow()
    configure({"spark.sql.shuffle.partitions": "1"})
    single_partition_df = build_revenue_ledger(trips)
    assert "Join" not in get_physical_plan(single_partition_df)
    assert_same_rows(single_partition_df, expected)


def test_daily_summary_loads_all_months_in_one_scan(spark, trips, tmp_path):
    with recorded_plans() as materialized_dfs:
        DailySummary(spark, str(tmp_path)).load_by_file_month(trips)
    assert (
        sum(len(find_trip_scans(get_physical_plan(df))) for df in materialized_dfs) == 1
    )


def test_pagerank_job_count_is_bounded_for_500k_trips(spark, sample_dir):
    trips = read_table(spark, str(Path(sample_dir).with_name("sf0.1")), "trips")
    assert count_jobs(spark, lambda: compute_location_pagerank(trips).collect()) <= 40


def test_max_toll_trips_are_fetched_without_sort_or_shuffle(trips):
    plan = get_physical_plan(core.max_toll_trips(trips))
    assert not find_shuffles(plan)
    assert "Sort" not in plan
    assert re.search(r"GreaterThanOrEqual\(tolls_amount,[1-9]", plan)


def test_top_trips_applies_window_group_limit_before_shuffle(trips):
    pre_shuffle_plan = get_physical_plan(records.top_trips_by_total(trips)).partition(
        "Exchange"
    )[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_profile_scans_trips_once(trips, zones):
    assert len(find_trip_scans(get_physical_plan(input_profile(trips, zones)))) == 1


@pytest.mark.parametrize(
    "analysis",
    [timing.peak_concurrency, timing.waits_for_next_fare, timing.pooling_potential],
)
def test_sweep_line_analyses_avoid_joins_and_partition_by_bucket(trips, analysis):
    plan = get_physical_plan(analysis(trips))
    assert "Join" not in plan
    assert len(find_trip_scans(plan)) == 1
    assert "bucket" in find_shuffles(plan)[-2]


def test_anomaly_score_codegen_stays_within_jit_method_size_limit(
    spark, configure, awkward_dir
):
    max_jit_method_bytes = 8000
    configure({"spark.sql.adaptive.enabled": "false"})
    scored_df = compute_anomaly_scores(read_table(spark, awkward_dir, "trips"))
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_physical_plan(scored_df, "codegen")
    )
    assert max(map(int, method_sizes)) <= max_jit_method_bytes


def test_anomaly_baselines_too_large_to_broadcast_are_each_joined_once(
    spark, request, awkward_dir
):
    trips = read_table(spark, awkward_dir, "trips")
    broadcast_result = compute_anomaly_scores(trips).toArrow()
    request.getfixturevalue("as_if_large")
    sort_merge_result = compute_anomaly_scores(trips)
    assert get_physical_plan(sort_merge_result).count("SortMergeJoin") == 6
    assert_same_rows(sort_merge_result, broadcast_result, tolerance=0)


def test_summary_broadcast_depends_on_measured_size(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    for width, expected in [(10, True), (1000, False)]:
        summary = spark.range(10).selectExpr("id", f"repeat('x', {width}) AS text")
        plan = get_physical_plan(
            spark.range(99).join(joins.broadcast_if_small(summary), "id")
        )
        assert ("Broadcast" in plan) == expected


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "max_tip_trips_per_zone_month",
        "trips_in_time_order",
        "route_fare_outliers",
        "monthly_measure_drift",
        "monthly_summary_upsert",
        "near_duplicate_trip_groups",
        "zone_csv_read",
    ],
)
def test_large_data_plans_return_expected_rows(spark, awkward_dir, name):
    assert_same_rows(
        all_queries()[name](spark, awkward_dir),
        compute_expected_rows(name, awkward_dir),
    )
