"""Trip validation rules shared by all reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat_ws, expr, isnull, when

from cabstand.period import DEFAULT_PERIOD, Period
from cabstand.schema import DROPOFF, MEASURES


def is_clean(period: Period = DEFAULT_PERIOD) -> Column:
    """Return a predicate for trips that end in the period and have only non-negative measures.

    A null in any measure fails validation, even if the current report doesn't use that measure.
    NaN passes because Spark orders it above every number.
    """
    # isnan prevents predicate pushdown. Parquet statistics may omit NaN and order -0.0 below 0.0,
    # so a pushed-down comparison could skip row groups that contain valid trips.
    conditions = [
        f"{name} IS NOT NULL AND ({name} >= 0 OR isnan({name}))" for name in MEASURES
    ]
    return period.covers() & expr(" AND ".join(conditions))


def clean(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Return the trips that pass validation. Also supports streaming DataFrames."""
    return trips.where(is_clean(period))


def get_rejected_trips(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Return the trips that ``clean`` drops, with a comma-separated ``reasons`` column."""
    reasons = concat_ws(",", rejection_reasons(period))
    return trips.where(~is_clean(period).eqNullSafe(True)).withColumn(
        "reasons", reasons
    )


def rejection_reasons(period: Period = DEFAULT_PERIOD) -> Column:
    """Return an array with one entry per check: the rejection reason, or null if it passes."""
    time_reason = when(isnull(DROPOFF), "dropoff_null").when(
        ~period.covers(), "dropoff_outside"
    )
    measure_reasons = [
        expr(
            f"CASE WHEN {name} IS NULL THEN '{name}_null' "
            f"WHEN {name} < 0 THEN '{name}_negative' END"
        )
        for name in MEASURES
    ]
    return array(time_reason, *measure_reasons)
