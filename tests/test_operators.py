"""Test generic operators against brute-force references, with hot keys spanning many partitions."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabstand.functions.numbers import floor_div
from cabstand.functions.times import epoch_micros, from_epoch_micros, hour_start
from cabstand.operators import profiling, temporal
from cabstand.operators.clipping import sigma_clip
from cabstand.operators.cumulative import exact_quantiles, with_running_totals
from cabstand.operators.proximity import single_linkage_clusters
from cabstand.operators.ranking import max_rows_per_group
from tests.brute_force import transitive_closure
from tests.builders import INF, NAN, at, columns, values
from tests.comparison import count_read_and_shuffled_rows


@pytest.fixture
def rng():
    return np.random.default_rng(7)


def generate_skewed_keys(rng, n):
    return np.where(rng.random(n) < 0.6, 0, rng.integers(1, 6, n))


def test_time_arithmetic_is_exact_and_ignores_session_time_zone(spark):
    times = [
        at("0001-01-01"),
        at("1969-12-31 23:59:59.999999"),
        at("2022-03-13 02:30:00.000001"),
    ]
    micros = epoch_micros("t")
    result = (
        spark.createDataFrame(pa.table({"t": times}), "t timestamp_ntz")
        .select(from_epoch_micros(micros), floor_div(micros, 10**6), hour_start("t"))
        .toDF("same", "seconds", "hour")
        .toArrow()
        .to_pydict()
    )
    assert result == {
        "same": times,
        "seconds": [-62_135_596_800, -1, 1_647_138_600],
        "hour": [at("0001-01-01"), at("1969-12-31 23:00"), at("2022-03-13 02:00")],
    }


@pytest.mark.parametrize("by", [[], ["key"]])
@pytest.mark.parametrize(
    ("amounts", "winners"),
    [
        ([1.0, NAN, 9.0, 9.0, 2.0, NAN], [1, 5]),
        ([-0.0, -1.0, 0.0, -2.0, None, None], [0, 2]),
        ([None] * 6, []),
    ],
)
def test_max_rows_per_group_with_row_group_skipping(
    spark, tmp_path, amounts, winners, by
):
    table = pa.table(
        {
            "id": range(6),
            "key": pa.nulls(6, pa.int64()),
            "x": pa.array(amounts, pa.float64()),
        }
    )
    pq.write_table(table, tmp_path / "rows.parquet", row_group_size=2)
    assert (
        values(max_rows_per_group(spark.read.parquet(str(tmp_path)), "x", by), "id")
        == winners
    )


@pytest.mark.usefixtures("as_if_large")
def test_max_rows_per_group_without_broadcast(spark, rng):
    pdf = pd.DataFrame(
        {"key": generate_skewed_keys(rng, 500), "x": rng.integers(0, 40, 500)}
    )
    expected = pdf[pdf.x == pdf.groupby("key").x.transform("max")]
    result = max_rows_per_group(columns(spark, **pdf), "x", ["key"])
    assert values(result) == sorted(expected.itertuples(index=False, name=None))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_accumulate_across_partitions(spark, rng, by):
    keys = generate_skewed_keys(rng, 900)
    amounts = rng.integers(-9, 9, 900)
    pdf = pd.DataFrame({"key": keys, "at": range(900), "x": amounts})
    groups = pdf.groupby(by or np.zeros(len(pdf))).x
    null_key_df = columns(spark, **pdf.sample(frac=1, random_state=1)).replace(
        0, None, ["key"]
    )
    result = with_running_totals(null_key_df, ["x"], ["at"], by)
    assert values(result, "at", "running_x", "total_x") == list(
        zip(pdf["at"], groups.cumsum(), groups.transform("sum"), strict=True)
    )


@pytest.mark.usefixtures("as_if_large")
def test_exact_quantiles_use_nearest_rank(spark, rng):
    keys = generate_skewed_keys(rng, 2000)
    numbers = rng.integers(0, 500, 2000)
    quantiles = {"low": Fraction(1, 4), "high": Fraction(9, 10)}
    result = exact_quantiles(
        columns(spark, key=keys, x=numbers), ["key"], "x", quantiles
    )
    groups = {key: np.sort(numbers[keys == key]) for key in range(6)}
    assert values(result) == [
        (
            key,
            len(xs),
            xs[math.ceil(len(xs) / 4) - 1],
            xs[math.ceil(len(xs) * 9 / 10) - 1],
        )
        for key, xs in groups.items()
    ]


def test_peak_running_total_across_buckets(spark, rng):
    keys = generate_skewed_keys(rng, 800)
    times = rng.integers(-90, 90, 800)
    events = pd.DataFrame(
        {"key": keys, "at": times, "change": rng.integers(-1, 2, 800)}
    )
    running_totals = {
        k: g.groupby("at").change.sum().cumsum() for k, g in events.groupby("key")
    }
    result = temporal.peak_running_total(
        columns(spark, **events), ["key"], bucket_length=7
    )
    assert values(result) == [
        (key, totals.max(), totals.idxmax()) for key, totals in running_totals.items()
    ]


def test_asof_join_matches_next_strictly_later_event(spark, rng):
    keys = generate_skewed_keys(rng, 700)
    times = rng.integers(-99, 99, 700)
    is_left = rng.random(700) < 0.8
    expected = []
    for (key, time), n in Counter(
        zip(keys[is_left], times[is_left], strict=True)
    ).items():
        gaps = times[(keys == key) & ~is_left] - time
        expected.append(
            (key, time, n, min(gaps[(gaps > 0) & (gaps <= 5)], default=None))
        )
    result = temporal.forward_asof_join(
        columns(spark, key=keys, at=times, waits=is_left), ["key"], 5
    )
    assert values(result) == sorted(expected)


@pytest.mark.parametrize("n_copies", [0, 500])
def test_asof_join_matches_across_buckets_with_null_keys_and_duplicates(
    spark, monkeypatch, rng, n_copies
):
    monkeypatch.setattr("cabstand.operators.grouping.ROWS_PER_TASK", 400)
    random_rows = rng.integers([0, -130, 0], [4, 130, 2], (500, 3)).tolist()
    events = [(key or None, time, bool(is_left)) for key, time, is_left in random_rows]
    events += [(1, 59, True)] * n_copies + [
        (9, 59, True),
        (9, 64, False),
        (9, 58, True),
    ]
    right_events = {(key, time) for key, time, is_left in events if not is_left}
    expected = [
        (
            key,
            time,
            n,
            next(
                (gap for gap in range(1, 6) if (key, time + gap) in right_events), None
            ),
        )
        for (key, time, is_left), n in Counter(events).items()
        if is_left
    ]
    keys, times, is_left = zip(*events, strict=True)
    result = temporal.forward_asof_join(
        columns(spark, key=keys, at=times, waits=is_left), ["key"], 5
    )
    assert Counter(values(result)) == Counter(expected)


@pytest.mark.parametrize("n_copies", [0, 90_000])
def test_asof_join_shuffles_once_and_preaggregates_hot_timestamps(
    spark, monkeypatch, n_copies
):
    monkeypatch.setattr("cabstand.operators.grouping.ROWS_PER_TASK", 20_000)
    n_events = 30_000
    events = spark.range(n_events + n_copies).selectExpr(
        "id % 3 AS key", f"least(id, {n_events}) AS at", "id % 2 = 0 AS waits"
    )
    row_counts = count_read_and_shuffled_rows(
        spark, lambda: temporal.forward_asof_join(events, ["key"], 50).toArrow()
    )
    assert n_events <= row_counts["shuffled"] < 1.2 * n_events


def test_neighbours_are_counted_across_buckets(spark, rng):
    keys = generate_skewed_keys(rng, 700)
    times = rng.integers(-150, 150, 700)
    expected = [
        (key, time, n, np.sum((keys == key) & (abs(times - time) <= 3)) - 1)
        for (key, time), n in Counter(zip(keys, times, strict=True)).items()
    ]
    result = temporal.count_neighbours(columns(spark, key=keys, at=times), ["key"], 3)
    assert values(result) == sorted(expected)


def test_single_linkage_clusters_match_transitive_closure(spark, rng):
    keys, (x, y) = generate_skewed_keys(rng, 1200), rng.integers(-48, 48, (2, 1200))
    adjacency = (
        (keys == keys[:, None])
        & (abs(x - x[:, None]) <= 3)
        & (abs(y - y[:, None]) <= 3)
    )
    points = np.column_stack([keys, x, y])
    expected = {
        frozenset(map(tuple, points[row]))
        for row in transitive_closure(adjacency)
        if row.sum() > 1
    }

    result = single_linkage_clusters(
        columns(spark, key=keys, x=x, y=y), ["key"], 3
    ).toPandas()
    clusters = [rows for _, rows in result.groupby("cluster") if rows.n_rows.sum() > 1]
    assert {
        frozenset(map(tuple, rows[["key", "x", "y"]].values)) for rows in clusters
    } == expected
    assert max(map(len, expected)) > 30


def reference_sigma_clip(numbers: np.ndarray) -> tuple:
    inliers, n_passes = numbers, 0
    while (
        np.ptp(inliers) > 0
        and (is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std()).any()
    ):
        inliers = inliers[~is_outlier]
        n_passes = n_passes + 1
    return len(numbers), len(inliers), n_passes, inliers.mean(), inliers.std()


def test_sigma_clip_matches_reference(spark, rng):
    groups = [
        rng.lognormal(0, 0.6, 600).round(2),
        np.array([*rng.normal(5, 0.001, 50), 1e15, 1e7]),
        np.array([0.1] * 30 + [7.0]),
        np.array([1.0] * 9 + [11.0]),
        np.array([4.2]),
    ]
    keys = np.repeat(range(len(groups)), [len(group) for group in groups])
    result = values(
        sigma_clip(columns(spark, key=keys, v=np.concatenate(groups)), ["key"], "v")
    )
    assert result == [
        pytest.approx((key, *reference_sigma_clip(group)), rel=1e-9)
        for key, group in enumerate(groups)
    ]


def test_sigma_clip_keeps_value_at_exactly_three_sigma_despite_rounding(spark):
    pairs = [(6.3, 8.1), (0.7, 0.1), (1000.1, 1000.2)]
    df = columns(
        spark, key=np.repeat(range(3), 10), v=np.repeat(pairs, [9, 1], axis=1).ravel()
    )
    assert values(sigma_clip(df, ["key"], "v"), "n_kept", "n_passes") == [(10, 0)] * 3


def test_only_nulls_and_float_nan_count_as_missing(spark):
    df = columns(
        spark, **{"the flag": ["N", "NaN", "", None], "x.y": [NAN, None, INF, 0.0]}
    )
    assert values(profiling.missing_profile(df)) == [
        ("the flag", "string", 4, 1),
        ("x.y", "double", 4, 2),
    ]


def test_frequent_values_break_ties_by_native_sort_order(spark):
    df = columns(spark, number=[10, 9, None, 7, 7], text=["10", "9", None, None, "a"])
    assert values(profiling.frequent_values(df, ["number", "text"], k=3)) == [
        ("number", 1, "7", 2),
        ("number", 2, "9", 1),
        ("number", 3, "10", 1),
        ("text", 1, None, 2),
        ("text", 2, "10", 1),
        ("text", 3, "9", 1),
    ]
