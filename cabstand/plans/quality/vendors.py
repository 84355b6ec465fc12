"""Audits of vendor corrections and reporting delays."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from cabstand.functions.numbers import floor_div, is_finite
from cabstand.functions.times import SECOND, micros_between
from cabstand.operators.cumulative import exact_quantiles
from cabstand.operators.grouping import aggregate_in_balanced_partitions
from cabstand.operators.joins import broadcast_if_small, join_null_safe
from cabstand.operators.ranking import top_k_per_group
from cabstand.schema import DELIVERY_KEY, DROPOFF, TRIP_COLUMNS
from cabstand.sources.workspace import checkpoint


def diff_reissues(trips: DataFrame, reissues: DataFrame) -> DataFrame:
    """Diff each delivery against its latest reissue, for review before the reissue is applied.

    Records have no primary key, so a correction counts as one removal and one addition. Duplicates
    are counted individually. ``revenue_change`` is the change in the sum of the finite totals.
    """
    issue_key = [*DELIVERY_KEY, "issue_no"]
    latest_issues = reissues.groupBy(*DELIVERY_KEY).agg(
        F.max("issue_no").alias("issue_no")
    )
    issue_lookup = broadcast_if_small(checkpoint(latest_issues))
    old_df = join_null_safe(trips, issue_lookup, DELIVERY_KEY).withColumn(
        "is_new", lit(False)
    )
    new_df = join_null_safe(reissues, issue_lookup, issue_key, "left_semi").withColumn(
        "is_new", lit(True)
    )
    finite_total = when(is_finite("total_amount"), col("total_amount")).otherwise(0.0)
    combined_df = old_df.unionByName(new_df)
    record_columns = ["file_month", "issue_no", *TRIP_COLUMNS]
    count_exprs = [
        expr("count_if(NOT is_new) AS n_old"),
        expr("count_if(is_new) AS n_new"),
    ]
    return (
        aggregate_in_balanced_partitions(
            combined_df,
            record_columns,
            lambda df: df.groupBy(*record_columns).agg(*count_exprs),
        )
        .groupBy(*issue_key)
        .agg(
            expr("sum(least(n_old, n_new)) AS n_unchanged"),
            expr("sum(greatest(n_old - n_new, 0)) AS n_removed"),
            expr("sum(greatest(n_new - n_old, 0)) AS n_added"),
            F.sum(expr("n_new - n_old") * finite_total).alias("revenue_change"),
        )
    )


def compute_reporting_delays(messages: DataFrame) -> DataFrame:
    """Compute exact per-vendor percentiles of the delay from drop-off to first message.

    Delays are in whole seconds and show how long live feed metrics take to become nearly complete.
    """
    dropoff_messages = messages.where(f"NOT withdrawn AND {DROPOFF} IS NOT NULL")
    delays = top_k_per_group(
        dropoff_messages, ["ride_id"], ["sent_at", "message_id"], 1
    ).withColumn("seconds", floor_div(micros_between(DROPOFF, "sent_at"), SECOND))
    quantiles = {
        f"p{percentile}_seconds": Fraction(percentile, 100)
        for percentile in (50, 90, 99)
    }
    return exact_quantiles(
        delays, ["vendorid"], "seconds", quantiles
    ).withColumnRenamed("n_values", "n_rides")
