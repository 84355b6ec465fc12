"""Model queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.plans.models import locations, predictions, tariff
from cabstand.sources.tables import read_table


def fare_tariff_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's base fare, price per mile and price per minute from the trips."""
    return tariff.fit_monthly_tariff(read_table(spark, data_dir, "trips"))


def trip_duration_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict June's trip durations with a model trained on January to May."""
    return predictions.predict_durations(read_table(spark, data_dir, "trips"))


def generous_tip_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a tip of at least 25% of the fare for each June card trip."""
    return predictions.predict_generous_tips(read_table(spark, data_dir, "trips"))


def passenger_count_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing passenger counts, with June's known counts as a validation set."""
    return predictions.impute_passengers(read_table(spark, data_dir, "trips"))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast June's daily trips per pick-up location from the previous five months."""
    return locations.forecast_demand(read_table(spark, data_dir, "trips"))


def zone_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pick-up locations into four clusters by their hourly trip distribution."""
    return locations.cluster_by_hourly_profile(read_table(spark, data_dir, "trips"))
