"""Test that each estimate is within its stated error bound of the exact result."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofweek, desc, expr, lit, when

from cabstand.operators.sampling import stratified_sample
from cabstand.operators.sketches import approximate_percentiles, column_cardinalities
from cabstand.plans.estimates import measures, queries
from cabstand.schema import DROPOFF, TRIP_COLUMNS
from cabstand.sources.tables import read_table
from tests import brute_force
from tests.builders import make_df, make_trip, values, write_tables
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_rank_error(numbers: np.ndarray, row) -> None:
    target_rank = len(numbers) * row.percent_point / 100
    tolerance = 0.001 * len(numbers) + 1
    assert row.n_values == len(numbers)
    assert row.estimate in numbers
    assert np.sum(numbers < row.estimate) <= target_rank + tolerance
    assert np.sum(numbers <= row.estimate) >= target_rank - tolerance


def test_monthly_percentiles_are_within_rank_error(spark, data_dir):
    trips = brute_force.clean_trips(data_dir)
    rows = queries.approx_measure_quantiles(spark, data_dir).collect()
    assert len(rows) == 6 * 4 * 3
    for row in rows:
        numbers = trips[trips.dropoff_month == row.dropoff_month][
            row.column_name
        ].to_numpy()
        assert_rank_error(numbers[np.isfinite(numbers)], row)


def test_percentiles_are_within_rank_error_on_skewed_partitions(spark):
    skewed_df = spark.range(300_000, numPartitions=70).where("id < 20000 OR id % 9 = 0")
    numbers = skewed_df.toPandas().id.to_numpy()
    rows = approximate_percentiles(skewed_df, ["id"], range(0, 101, 5)).collect()
    assert len(rows) == 21
    for row in rows:
        assert_rank_error(numbers, row)


def test_distinct_routes_are_within_five_percent(spark, data_dir):
    route_cols = ["pulocationid", "dolocationid"]
    trips = brute_force.clean_trips(data_dir).dropna(subset=route_cols)
    periods = {("total", date(2022, 1, 1)): trips}
    periods |= {("day", day): group for day, group in trips.groupby("dropoff_date")}
    periods |= {
        ("month", date(2022, m, 1)): group
        for m, group in trips.groupby("dropoff_month")
    }

    rows = values(queries.approx_distinct_routes(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (*key, len(group)) for key, group in periods.items()
    )
    for grain, start, _, estimate in rows:
        exact = len(periods[grain, start].drop_duplicates(route_cols))
        assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_column_cardinalities_are_within_five_percent(spark, data_dir):
    (counts,) = run_sql("SELECT count(COLUMNS(*)) FROM trips", data_dir).to_pylist()
    (distinct_counts,) = run_sql(
        "SELECT count(DISTINCT COLUMNS(*)) FROM trips", data_dir
    ).to_pylist()
    assert values(queries.approx_column_cardinality(spark, data_dir)) == [
        (name, counts[name], pytest.approx(distinct_counts[name], rel=0.05, abs=2))
        for name in sorted(TRIP_COLUMNS)
    ]


def test_cardinalities_ignore_duplicates_and_row_order(spark):
    unique_df = spark.range(60_000, numPartitions=1)
    duplicated_df = (
        unique_df.union(unique_df).repartition(5).sortWithinPartitions(desc("id"))
    )
    estimates = [
        values(column_cardinalities(df, ["id"]), "est_distinct")
        for df in (unique_df, duplicated_df)
    ]
    assert estimates[0] == estimates[1]


def test_sample_has_exact_stratum_sizes_and_is_deterministic(spark, data_dir):
    trips = brute_force.clean_trips(data_dir)
    stratum_sizes = Counter(zip(trips.dropoff_month, trips.pulocationid, strict=True))
    sample = queries.stratified_trip_sample(spark, data_dir)
    sample_counts = Counter(
        values(sample.select(F.month(DROPOFF), "pulocationid", "sample_weight"))
    )

    quotas = {stratum: -(-n // 100) for stratum, n in stratum_sizes.items()}
    assert sample_counts == {
        (*stratum, stratum_sizes[stratum] / k): k for stratum, k in quotas.items()
    }
    population = read_table(spark, data_dir, "trips").select(*TRIP_COLUMNS)
    assert sample.select(*TRIP_COLUMNS).exceptAll(population).isEmpty()
    assert_same_rows(queries.stratified_trip_sample(spark, data_dir), sample)


def test_duplicates_are_sampled_as_separate_trips(spark, tmp_path):
    rows = [make_trip()] * 3000 + [
        make_trip(total_amount=20.0 + cents / 100) for cents in range(6000)
    ]
    trips = read_table(spark, write_tables(tmp_path, trips=rows), "trips")
    totals = np.array(
        values(measures.weighted_sample(trips, one_in=10), "total_amount")
    )
    assert np.mean(totals < 20) == pytest.approx(1 / 3, abs=0.06)
    assert totals[totals >= 20].mean() == pytest.approx(50, abs=3)


@pytest.mark.usefixtures("as_if_large")
def test_underestimated_threshold_does_not_change_sample(spark):
    df = spark.range(4000).withColumn("stratum", expr("if(id % 2 = 0, NULL, id % 20)"))
    samples = [
        stratified_sample(df, ["stratum"], 50, "id", margin) for margin in (0, 6)
    ]
    assert_same_rows(*samples)


def naive_bootstrap(groups: list[np.ndarray], k: int) -> np.ndarray:
    rng = np.random.default_rng(3)
    means = np.column_stack(
        [rng.choice(g, (3000, len(g))).mean(axis=1) for g in groups]
    )
    ranks = np.argsort(np.argsort(-means.round(9), axis=1, kind="stable"), axis=1)
    return (ranks < k).mean(axis=0)


def test_ranking_probabilities_match_naive_bootstrap(spark):
    rng = np.random.default_rng(5)
    scenarios = {
        "ordinary": [rng.normal(20 + day / 20, 4, 900).clip(0) for day in range(7)],
        "one huge tip": [
            np.append(np.full(999, 10.0), 20_000),
            *np.full((6, 500), 12.0),
        ],
        "tiny groups": [rng.choice([0.0, 15.0, 60.0], day + 1) for day in range(7)],
        "all tied": [np.full(100 * day + 3, 17.3) for day in range(7)],
        "few weekdays": [np.array([1.0]), np.array([2.0])],
    }
    first_sundays = [(1, 2), (2, 6), (3, 6), (4, 3), (5, 1)]
    rows = [
        make_trip(
            f"2022-{month:02}-{sunday + day:02}", fare_amount=100.0, tip_amount=tip
        )
        for (month, sunday), groups in zip(
            first_sundays, scenarios.values(), strict=True
        )
        for day, tips in enumerate(groups)
        for tip in tips
    ]
    result = (
        measures.tip_ranking_probabilities(make_df(spark, rows))
        .toPandas()
        .sort_values("dropoff_day")
    )
    for (_, month), groups in zip(
        result.groupby("dropoff_month"), scenarios.values(), strict=True
    ):
        assert list(month.n_trips) == [len(tips) for tips in groups]
        np.testing.assert_allclose(month.avg_tip_pct, [tips.mean() for tips in groups])
        np.testing.assert_allclose(month.chance, naive_bootstrap(groups, 5), atol=0.1)
        assert month.chance.sum() == pytest.approx(min(5, len(groups)))


def test_ranking_probabilities_reflect_uncertainty_with_sparse_tips(spark):
    # Four weekdays always rank highest. On the other two, 385 and 372 of 20,000 trips tip 20%.
    n_tipped = lit([20_000] * 4 + [385, 372])[col("day")]
    trips = (
        make_df(spark, [make_trip(f"2022-03-{6 + day:02}") for day in range(6)])
        .withColumns(
            {"day": dayofweek(DROPOFF) - 1, "n": expr("explode(sequence(1, 20000))")}
        )
        .withColumn("tip_amount", when(col("n") <= n_tipped, 2.0).otherwise(0.0))
    )
    probabilities = dict(
        values(measures.tip_ranking_probabilities(trips), "dropoff_day", "chance")
    )
    assert probabilities == pytest.approx(
        {1: 1, 2: 1, 3: 1, 4: 1, 5: 0.69, 6: 0.31}, abs=0.06
    )
