"""An additive model over categorical features, fitted with aggregations and scored with joins."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from cabstand.operators.joins import broadcast_if_small, join_null_safe
from cabstand.sources.workspace import checkpoint, materialize

# The change in log-odds when the probability _before changes by _step.
_LOG_ODDS_STEP_SQL = (
    "ln(1 + try_divide(_step, _before)) - ln(1 - try_divide(_step, 1 - _before))"
)


@dataclass(frozen=True)
class EffectsModel:
    """An intercept plus one effect per feature, on the log-odds scale if ``logistic``.

    Null is treated as its own category. Categories not seen in training have zero effect.
    """

    intercept: float | None
    effects: Mapping[str, DataFrame]
    logistic: bool

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target_col: str,
        features: Mapping[str, float],
        logistic: bool = False,
    ) -> "EffectsModel":
        """Fit each feature in turn to the residuals of the preceding features.

        ``features`` maps each column to its shrinkage: the row count at which a category gets half
        of its observed effect. The input is scanned once and aggregated by feature combination.
        """
        aggregates = materialize(
            df.groupBy(*features).agg(
                count(target_col).alias("_n"), F.sum(target_col).alias("_sum")
            )
        )
        n, total = aggregates.agg(F.sum("_n"), F.sum("_sum")).first()
        if not n:
            return cls(None, {}, logistic)
        intercept = (
            math.log((total + 0.5) / (n - total + 0.5)) if logistic else total / n
        )

        model = cls(intercept, {}, logistic)
        for feature, shrinkage in features.items():
            effect = (
                model.predict(aggregates, "_expected")
                .groupBy(feature)
                .agg(
                    expr("try_divide(sum(_n * _expected), sum(_n)) AS _before"),
                    expr(
                        f"sum(_sum - _n * _expected) / (sum(_n) + {shrinkage}) AS _step"
                    ),
                )
                .select(
                    feature,
                    expr(_LOG_ODDS_STEP_SQL if logistic else "_step").alias("_effect"),
                )
            )
            effects = {**model.effects, feature: broadcast_if_small(checkpoint(effect))}
            model = cls(intercept, effects, logistic)
        return model

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``; it is null if the model had no training data."""
        scored = df.withColumn("_score", lit(self.intercept).cast("double"))
        for feature, effect in self.effects.items():
            scored = (
                join_null_safe(scored, effect, [feature], "left")
                .withColumn("_score", expr("_score + coalesce(_effect, 0)"))
                .drop("_effect")
            )
        prediction = expr("1 / (1 + exp(-_score))" if self.logistic else "_score")
        return scored.withColumn(output_col, prediction).drop("_score")
