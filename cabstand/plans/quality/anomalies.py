"""Anomaly scoring that compares each trip with peer groups of similar trips."""

import uuid
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    nanvl,
    rint,
    when,
    xxhash64,
)

from cabstand.functions.numbers import is_finite, log_bucket
from cabstand.functions.trips import billing_discrepancy, duration_seconds
from cabstand.operators.cleaning import clean
from cabstand.operators.cumulative import exact_quantiles
from cabstand.operators.joins import broadcast_within_limit, total_bytes
from cabstand.period import DEFAULT_PERIOD, Period
from cabstand.schema import ROUTE_KEY, TRIP_COLUMNS
from cabstand.sources.workspace import checkpoint

# Score assigned to NaN and infinite values. Scores of finite values approach it from below.
MAX_SCORE = 100.0

_SURCHARGE_COLUMNS = (
    "extra",
    "mta_tax",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
# Negative surcharges are never valid, so they are shifted by this offset on the log scale.
_NEGATIVE_CHARGE_OFFSET = 10

# Peer group size at which the peer and global baselines are weighted equally.
_SHRINKAGE_PRIOR_WEIGHT = 4
_BINS_PER_UNIT = 25
_IQR_IN_SIGMAS = 1.349


@dataclass(frozen=True)
class _AnomalyFeature:
    """A log-scaled feature and the peer grouping it is scored against.

    ``min_spread`` stops small deviations from scoring highly in groups with near-zero variance.
    """

    name: str
    value: Column
    peers: str
    min_spread: float


def _get_peer_group_keys() -> dict[str, tuple[Column | str, ...]]:
    """Return the key columns of each peer grouping."""
    distance_bucket = log_bucket("trip_distance", 4)
    return {
        "route": ROUTE_KEY,
        "length": (distance_bucket,),
        "tariff_length": ("ratecodeid", distance_bucket),
        "payment": ("payment_type",),
        "vendor": ("vendorid",),
        "tariff": ("ratecodeid",),
    }


def _build_anomaly_features() -> list[_AnomalyFeature]:
    seconds = duration_seconds()
    return [
        _AnomalyFeature("distance", expr("ln(trip_distance + 0.1)"), "route", 0.2),
        _AnomalyFeature(
            "duration",
            log(when(seconds < 0, 0).otherwise(seconds) + 10),
            "length",
            0.25,
        ),
        _AnomalyFeature("fare", log1p("fare_amount"), "tariff_length", 0.15),
        _AnomalyFeature(
            "tip", expr("log1p(tip_amount / (fare_amount + 1))"), "payment", 0.15
        ),
        _AnomalyFeature("tolls", expr("log1p(tolls_amount / 10)"), "length", 0.3),
        _AnomalyFeature("total", log1p(F.abs(billing_discrepancy())), "vendor", 0.4),
        *(
            _AnomalyFeature(name, _signed_log(col(name)), "tariff", 0.5)
            for name in _SURCHARGE_COLUMNS
        ),
    ]


def _signed_log(charge: Column) -> Column:
    return when(charge < 0, -_NEGATIVE_CHARGE_OFFSET - log1p(-charge)).otherwise(
        log1p(charge)
    )


def compute_anomaly_scores(
    trips: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return clean trips with an ``anomaly_score`` (0 to 100) and top feature (``worst_aspect``).

    Each feature is compared within a peer group: distance by route, duration and tolls by distance
    bucket, fare by distance bucket and rate code, tip by payment type, surcharges by rate code, and
    billing discrepancy by vendor. The score approximates the largest absolute robust z-score, based
    on the peer median and IQR, and saturates smoothly towards 100. Scores above 5 are worth
    reviewing. The smaller a peer group, the more its baseline is shrunk towards the global one.
    """
    features = _build_anomaly_features()
    peer_group_keys = _get_peer_group_keys()
    features_df = clean(trips, period).select(
        *TRIP_COLUMNS,
        *(feature.value.alias(f"{feature.name}_value") for feature in features),
        *(
            xxhash64(*columns).alias(f"{grouping}_peers")
            for grouping, columns in peer_group_keys.items()
        ),
    )
    baselines = checkpoint(_compute_peer_baselines(features_df, features))
    global_baselines = dict.fromkeys(range(len(features)), Row(centre=0.0, spread=0.0))
    global_baselines |= {
        row.aspect: row for row in baselines.where("peers IS NULL").collect()
    }
    bytes_by_feature = dict(
        baselines.groupBy("aspect").agg(total_bytes(baselines)).collect()
    )
    for grouping in peer_group_keys:
        group_features = {
            index: feature
            for index, feature in enumerate(features)
            if feature.peers == grouping
        }
        lookup = _shrink_peer_baselines(
            baselines, group_features, global_baselines
        ).withColumnRenamed("peers", f"{grouping}_peers")
        n_bytes = sum(bytes_by_feature.get(index, 0) for index in group_features)
        features_df = features_df.join(
            broadcast_within_limit(lookup, n_bytes), f"{grouping}_peers", "left"
        )

    # Whole-stage codegen would fuse the scan, joins and scoring into one method too large to
    # JIT-compile, running several times slower. Observing a row count splits it without a shuffle.
    observed_df = features_df.observe(
        f"scored_trips_{uuid.uuid4().hex}", count("*").alias("n_trips")
    )
    scores = [
        _score(feature, global_baselines[index])
        for index, feature in enumerate(features)
    ]
    scored_df = observed_df.withColumn("scores", array(*scores))
    top_score = array_max("scores")
    top_feature = lit([feature.name for feature in features])[
        array_position("scores", top_score) - 1
    ]
    return scored_df.select(
        *TRIP_COLUMNS,
        top_score.alias("anomaly_score"),
        top_feature.alias("worst_aspect"),
    )


def _score(feature: _AnomalyFeature, global_baseline: Row) -> Column:
    """Score a feature against its joined peer baseline, falling back to ``global_baseline``."""
    value = col(f"{feature.name}_value")
    centre = coalesce(f"{feature.name}_centre", lit(global_baseline.centre))
    spread = coalesce(
        f"{feature.name}_spread", lit(max(global_baseline.spread, feature.min_spread))
    )
    z_score = F.abs(value - centre) / spread
    score = nanvl(MAX_SCORE - MAX_SCORE**2 / (MAX_SCORE + z_score), lit(MAX_SCORE))
    return coalesce(score, lit(0.0))


def _shrink_peer_baselines(
    baselines: DataFrame,
    features: dict[int, _AnomalyFeature],
    global_baselines: dict[int, Row],
) -> DataFrame:
    """Return one row per peer group, with each feature's baseline shrunk towards the global one."""
    columns = []
    for index, feature in features.items():
        centre, spread = (
            global_baselines[index][name]
            + col("trust") * (col(name) - global_baselines[index][name])
            for name in ("centre", "spread")
        )
        baseline = {
            "centre": centre,
            "spread": greatest(spread, lit(feature.min_spread)),
        }
        columns += [
            F.max(when(col("aspect") == index, statistic)).alias(
                f"{feature.name}_{name}"
            )
            for name, statistic in baseline.items()
        ]
    peer_baselines = baselines.where(col("aspect").isin(*features) & isnotnull("peers"))
    return peer_baselines.groupBy("peers").agg(*columns)


def _compute_peer_baselines(
    features_df: DataFrame, features: list[_AnomalyFeature]
) -> DataFrame:
    """Compute ``centre`` and ``spread`` per feature and peer group; null ``peers`` means global."""
    stack_args = ", ".join(
        f"{i}, {feature.peers}_peers, {feature.name}_value"
        for i, feature in enumerate(features)
    )
    counts = (
        features_df.selectExpr(
            f"stack({len(features)}, {stack_args}) AS (aspect, peers, value)"
        )
        .where(is_finite("value"))
        .groupBy("aspect", "peers", rint(col("value") * _BINS_PER_UNIT).alias("step"))
        .agg(count("*").alias("n_trips"))
        .withColumn("peers", expr("explode(array(peers, NULL))"))
    )
    quartiles = {"q1": Fraction(1, 4), "q2": Fraction(1, 2), "q3": Fraction(3, 4)}
    return exact_quantiles(
        counts, ["aspect", "peers"], "step", quartiles, "n_trips"
    ).selectExpr(
        "aspect",
        "peers",
        f"1 / (1 + pow({_SHRINKAGE_PRIOR_WEIGHT} / n_values, 2)) AS trust",
        f"q2 / {_BINS_PER_UNIT} AS centre",
        f"(q3 - q1) / {_BINS_PER_UNIT} / {_IQR_IN_SIGMAS} AS spread",
    )
