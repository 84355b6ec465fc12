"""Test model accuracy on held-out trips."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cabstand.operators.clustering import k_means
from cabstand.operators.effects import EffectsModel
from cabstand.plans.models import locations, predictions, queries, tariff
from cabstand.plans.quality.anomalies import MAX_SCORE, compute_anomaly_scores
from cabstand.schema import DROPOFF, PICKUP
from cabstand.sources.tables import read_table, get_table_path
from tests import brute_force
from tests.builders import columns, make_df, make_trip, values
from tests.comparison import assert_same_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    n = is_positive.sum()
    return (scores.rank()[is_positive].sum() - n * (n + 1) / 2) / (
        n * (~is_positive).sum()
    )


def filter_plausible_trips(trips: pd.DataFrame) -> pd.DataFrame:
    return trips.query("0 < trip_distance <= 100 and 60 <= duration <= 10800")


def test_tariff_matches_ordinary_least_squares(spark, data_dir):
    trips = filter_plausible_trips(brute_force.clean_trips(data_dir))
    metered = trips.query("ratecodeid == 1 and 0 < fare_amount <= 200")
    expected = []
    for month, group in metered.groupby("dropoff_month"):
        design_matrix = np.column_stack(
            [np.ones(len(group)), group.trip_distance, group.duration / 60]
        )
        coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, group.fare_amount)
        expected.append(
            pytest.approx((month, len(group), *coefficients, (rss / len(group)) ** 0.5))
        )
    assert values(queries.fare_tariff_regression(spark, data_dir)) == expected


def test_tariff_is_null_without_a_unique_solution(spark):
    too_few = [
        make_trip("2022-01-10", 60 * n * n, trip_distance=1.0 * n) for n in range(1, 10)
    ]
    collinear = [
        make_trip("2022-02-10", 70 * n, trip_distance=0.3 * n) for n in range(1, 30)
    ]
    constant_distance = [
        make_trip("2022-03-10", 60 * n, trip_distance=0.1) for n in range(1, 30)
    ]
    result = tariff.fit_monthly_tariff(
        make_df(spark, too_few + collinear + constant_distance)
    )
    assert values(result) == [
        (month, n, *[None] * 4) for month, n in [(1, 9), (2, 29), (3, 29)]
    ]


def test_duration_mae_is_under_half_of_median_baseline(spark, sample_dir):
    trips = filter_plausible_trips(brute_force.clean_trips(sample_dir))
    result = queries.trip_duration_prediction(spark, sample_dir).toPandas()
    baseline_mae = abs(
        result.actual_seconds - trips[trips.dropoff_month < 6].duration.median()
    ).mean()
    assert sorted(result.actual_seconds) == sorted(
        trips[trips.dropoff_month == 6].duration
    )
    assert (
        abs(result.actual_seconds - result.predicted_seconds).mean() < baseline_mae / 2
    )


def test_generous_tip_predictions_have_high_auc_and_are_calibrated(spark, sample_dir):
    trips = brute_force.clean_trips(sample_dir)
    result = queries.generous_tip_prediction(spark, sample_dir).toPandas()
    card_trips = trips.query(
        "dropoff_month == 6 and payment_type == 1 and fare_amount > 0"
    )
    assert len(result) == len(card_trips)
    assert area_under_roc(result.generous_chance, result.generous) > 0.8
    assert result.generous_chance.mean() == pytest.approx(
        result.generous.mean(), abs=0.03
    )


def test_passenger_imputation_outperforms_mean_baseline(spark, sample_dir):
    trips = pd.read_parquet(get_table_path(sample_dir, "trips"))
    trips = trips[trips[DROPOFF].between("2022-01-01", "2022-07-01", inclusive="left")]
    labelled_trips = trips[trips.passenger_count.between(1, 9)]
    train_mean = labelled_trips[
        labelled_trips[DROPOFF] < "2022-06-01"
    ].passenger_count.mean()

    result = queries.passenger_count_imputation(spark, sample_dir).toPandas()
    observed = result.passenger_count
    assert observed.isna().sum() == trips.passenger_count.isna().sum()
    assert observed.notna().sum() == (labelled_trips[DROPOFF] >= "2022-06-01").sum()
    assert ((observed - result.est_passengers) ** 2).mean() < 0.95 * (
        (observed - train_mean) ** 2
    ).mean()


def test_demand_forecast_outperforms_daily_mean_baseline(spark, sample_dir):
    trips = brute_force.clean_trips(sample_dir)
    daily_mean = trips[trips.dropoff_month < 6].groupby("pulocationid").size() / 151
    june_trips = trips[
        (trips.dropoff_month == 6) & trips.pulocationid.isin(daily_mean.index)
    ]

    result = queries.zone_demand_forecast(spark, sample_dir).toPandas()
    baseline_error = abs(
        result.actual_trips - result.pulocationid.map(daily_mean)
    ).sum()
    assert (len(result), result.actual_trips.sum()) == (
        30 * len(daily_mean),
        len(june_trips),
    )
    assert (
        abs(result.actual_trips - result.forecast_trips).sum() < 0.95 * baseline_error
    )


@pytest.mark.parametrize("column", [DROPOFF, "file_month"])
@pytest.mark.parametrize("month", range(1, 6))
def test_demand_forecast_handles_missing_month(spark, sample_dir, column, month):
    trips = brute_force.clean_trips(sample_dir)
    trips = trips[
        (trips.dropoff_month < 6) & (pd.to_datetime(trips[column]).dt.month != month)
    ]
    daily_mean = trips.groupby("pulocationid").size() / 151

    incomplete_df = read_table(spark, sample_dir, "trips").where(
        F.month(column) != month
    )
    result = locations.forecast_demand(incomplete_df).toPandas()
    baseline_error = abs(
        result.actual_trips - result.pulocationid.map(daily_mean)
    ).sum()
    assert (
        abs(result.actual_trips - result.forecast_trips).sum() < 0.95 * baseline_error
    )


@pytest.mark.parametrize(
    ("predict", "output", "bounds", "target", "tampered"),
    [
        (
            predictions.predict_generous_tips,
            "generous_chance",
            (0, 1),
            "tip_amount",
            "3 * {}",
        ),
        (
            predictions.impute_passengers,
            "est_passengers",
            (1, 9),
            "passenger_count",
            "sign({})",
        ),
        (
            locations.forecast_demand,
            "forecast_trips",
            (0, 1e9),
            "pulocationid",
            "0 * {} + 1",
        ),
    ],
)
def test_predictions_are_bounded_and_have_no_target_leakage(
    spark, awkward_dir, predict, output, bounds, target, tampered
):
    trips = read_table(spark, awkward_dir, "trips")
    perturbed_target = expr(
        f"if(month({DROPOFF}) = 6, {tampered.format(target)}, {target})"
    )
    result = predict(trips).select(output).toArrow()
    assert result[output].to_pandas().between(*bounds).all()
    assert_same_rows(
        predict(trips.withColumn(target, perturbed_target)).select(output), result
    )


def test_duration_prediction_ignores_actual_duration_and_handles_unseen_ids(spark):
    train_rows = [
        make_trip("2022-05-10", 300 * n, trip_distance=1.0 * n) for n in range(1, 9)
    ]
    overrides = {"pulocationid": None, "dolocationid": 404, "trip_distance": 20.0}
    holdout_rows = [
        make_trip("2022-06-10 12:10", 600, **overrides),
        make_trip("2022-06-10 14:00", 7200, **overrides),
    ]
    result = values(
        predictions.predict_durations(make_df(spark, train_rows + holdout_rows)),
        "predicted_seconds",
    )
    assert result == pytest.approx([6000, 6000])
    untrained_result = predictions.predict_durations(make_df(spark, holdout_rows))
    assert values(untrained_result, "predicted_seconds") == [None, None]


@pytest.mark.usefixtures("as_if_large")
def test_effects_model_is_additive_with_shrinkage_for_small_samples(spark):
    df = columns(
        spark, a=[1, 1, None, None], b=["x", "y", "x", "y"], y=[1.0, 3.0, 5.0, 7.0]
    )
    model = EffectsModel.fit(df, "y", {"a": 0, "b": 2})
    assert values(model.predict(df, "guess"), "guess") == [1.5, 2.5, 5.5, 6.5]


def test_hourly_profiles_are_assigned_to_nearest_centroid(spark, data_dir):
    trips = brute_force.clean_trips(data_dir)
    counts = pd.crosstab(trips.pulocationid, trips.dropoff_hour)
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    result = (
        queries.zone_rhythm_clusters(spark, data_dir)
        .toPandas()
        .sort_values("pulocationid")
    )
    centroids = profiles.groupby(result.cluster_id.to_numpy()).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = np.linalg.norm(
        profiles.to_numpy() - centroids.loc[result.cluster_id].to_numpy(), axis=1
    )
    assert list(result.n_trips) == list(counts.sum(axis=1))
    assert list(result.groupby("cluster_id").pulocationid.min()) == list(
        centroids.index
    )
    assert len(centroids) == 4
    np.testing.assert_allclose(result.centre_distance, assigned_distances, atol=1e-12)
    assert (assigned_distances <= distances.min(axis=1) + 0.001).all()


def test_k_means_ignores_partitioning(spark):
    points = columns(
        spark, id=range(40), vector=np.random.default_rng(1).random((40, 2)).tolist()
    )
    assert_same_rows(k_means(points.repartition(7), 3), k_means(points.coalesce(1), 3))


def test_k_means_has_no_more_clusters_than_distinct_points(spark):
    points = columns(spark, id=[5, 6, 7, 8], vector=[[0.1], [0.1], [0.1], [0.7]])
    assert values(k_means(points, 4), "cluster") == [5, 5, 5, 8]


def test_injected_anomalies_are_detected_and_attributed_correctly(spark, sample_dir):
    def make_charge_overrides(row, name, amount):
        return {name: amount, "total_amount": row["total_amount"] + amount - row[name]}

    # Inject each synthetic anomaly into a few trips and label them with the anomaly's name.
    anomalies = {
        "distance": lambda row: {"trip_distance": 100_000 * row["trip_distance"]},
        "duration": lambda row: {PICKUP: row[PICKUP] - timedelta(hours=23)},
        "fare": lambda row: make_charge_overrides(
            row, "fare_amount", 20 * row["fare_amount"]
        ),
        "tip": lambda row: make_charge_overrides(
            row, "tip_amount", 9 * row["fare_amount"]
        ),
        "tolls": lambda row: make_charge_overrides(row, "tolls_amount", 400.0),
        "total": lambda row: {"total_amount": row["total_amount"] + 300},
    }
    rows = pq.read_table(get_table_path(sample_dir, "trips")).drop_null().to_pylist()
    sampled_rows = [
        row for row in rows if row["trip_distance"] > 0 and row["fare_amount"] > 0
    ][::200]
    for i, row in enumerate(sampled_rows):
        name = list(anomalies)[i % len(anomalies)]
        row.update(anomalies[name](row), store_and_fwd_flag=name)

    result = compute_anomaly_scores(make_df(spark, rows)).toPandas()
    is_injected = result.store_and_fwd_flag.isin(anomalies)
    assert area_under_roc(result.anomaly_score, is_injected) > 0.97
    assert (
        result[is_injected].worst_aspect == result[is_injected].store_and_fwd_flag
    ).mean() > 0.9
    assert (result[~is_injected].anomaly_score > 5).mean() < 0.05


def test_extreme_or_negative_surcharge_is_detected_despite_consistent_total(
    spark, sample_dir
):
    def make_surcharge_trip(name, amount):
        total = 12.75 + amount - make_trip()[name]
        return make_trip(**{name: amount}, total_amount=total, store_and_fwd_flag=name)

    # Each synthetic anomaly is labelled with the name of its surcharge column.
    surcharge_cols = [
        "extra",
        "mta_tax",
        "improvement_surcharge",
        "congestion_surcharge",
        "airport_fee",
    ]
    rows = [
        make_surcharge_trip(name, amount)
        for name in surcharge_cols
        for amount in (900.0, -0.3)
    ]
    rows += [make_trip(store_and_fwd_flag="sound")] * 30
    scored = compute_anomaly_scores(
        read_table(spark, sample_dir, "trips").union(make_df(spark, rows))
    )
    result = scored.where("length(store_and_fwd_flag) > 1").toPandas()
    injected = result[result.store_and_fwd_flag != "sound"]
    assert list(injected.worst_aspect) == list(injected.store_and_fwd_flag)
    assert list(result.anomaly_score > 5) == list(result.store_and_fwd_flag != "sound")


def test_every_clean_trip_has_an_anomaly_score(spark, awkward_dir):
    result = compute_anomaly_scores(read_table(spark, awkward_dir, "trips")).toPandas()
    assert len(result) == len(brute_force.clean_trips(awkward_dir))
    assert result.anomaly_score.between(0, MAX_SCORE).all()
    assert (result[~np.isfinite(result.fare_amount)].anomaly_score == MAX_SCORE).all()
