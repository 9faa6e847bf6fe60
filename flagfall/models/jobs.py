"""Jobs that run the models on a data directory. Fitted models are saved to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flagfall.defaults import FIRST_DAY, TRAINING_END
from flagfall.models import forecast, trips, unusual_trips, zone_kinds
from flagfall.sinks.parquet import ParquetStore
from flagfall.sources.dataset import Dataset
from flagfall.workspace import new_output_path


def predict_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a yellow taxi fare model on distance, rate code, zones and time; score later trips."""
    yellow_trips = Dataset(spark, data_dir).trips("yellow")
    return trips.predict_fare(
        yellow_trips, TRAINING_END, new_output_path(spark, "fare_model")
    )


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a green taxi duration model on features known at pickup; score later trips."""
    green_trips = Dataset(spark, data_dir).trips("green")
    return trips.predict_duration(
        green_trips, TRAINING_END, new_output_path(spark, "duration_model")
    )


def predict_generous_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier for tips of at least 20% on card-paid yellow trips; score later trips."""
    yellow_trips = Dataset(spark, data_dir).trips("yellow")
    return trips.predict_generous_tip(
        yellow_trips, TRAINING_END, new_output_path(spark, "tip_model")
    )


def forecast_zone_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a two-week forecast of each zone's daily pickups alongside the actuals."""
    dataset = Dataset(spark, data_dir)
    return forecast.forecast_zone_pickups(
        dataset.all_trips(), dataset.zones(), FIRST_DAY, TRAINING_END
    )


def cluster_zones_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their hourly pickup distribution."""
    profiles = zone_kinds.build_hourly_profiles(Dataset(spark, data_dir).all_trips())
    return zone_kinds.cluster_profiles(profiles)


def score_unusual_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit peer group baselines and compute an anomaly score for every trip."""
    all_trips = Dataset(spark, data_dir).all_trips()
    store = ParquetStore.at(spark, output_dir)
    baselines = store.save("trip_baselines", unusual_trips.fit_baselines(all_trips))
    return unusual_trips.score_trips(all_trips, baselines)
