"""Jobs that run data quality checks on the tables in a data directory.

Jobs that persist tables write them under ``output_dir``, which defaults to a new shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flagfall import defaults
from flagfall.operators.columns import normalize_column_names
from flagfall.quality import (
    arrivals,
    billing,
    completeness,
    deliveries,
    drift,
    keys,
    plausibility,
    zones,
)
from flagfall.sinks.parquet import ParquetStore
from flagfall.sources.dataset import Dataset
from flagfall.sources.naming import ZONE_LOOKUP_PATH


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which delivered CSV files a load would reject, and the first invalid line of each."""
    return deliveries.validate_files(Dataset(spark, data_dir).csv_archive())


def preview_leading_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five records of each trip CSV file as typed columns, before loading."""
    return deliveries.preview_trip_files(Dataset(spark, data_dir).csv_archive())


def missing_value_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens that a load converts to null, so that no conversion goes unnoticed."""
    return deliveries.count_missing_value_tokens(Dataset(spark, data_dir).csv_archive())


def diff_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's first and last delivery by parsed value rather than raw text."""
    return deliveries.diff_resent_files(Dataset(spark, data_dir).csv_archive())


def profile_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the declared numeric columns of each monthly file."""
    return completeness.profile_trip_columns(Dataset(spark, data_dir).all_trips())


def monthly_file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between consecutive monthly files to detect changed units, tariffs or codes."""
    return drift.monthly_file_drift(Dataset(spark, data_dir).all_trips())


def out_of_month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly files with the actual pickup months of their trips."""
    return completeness.out_of_month_trips(Dataset(spark, data_dir).all_trips())


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than six hours in which a meter vendor reported no trips."""
    trips = Dataset(spark, data_dir).all_trips()
    return completeness.vendor_feed_gaps(trips, defaults.FIRST_DAY, defaults.LAST_DAY)


def trip_rule_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split trips into clean and quarantine tables, and count rule violations per monthly file."""
    dataset = Dataset(spark, data_dir)
    store = ParquetStore.at(spark, output_dir)
    clean = store.table("clean_trips")
    quarantine = store.table("quarantined_trips")
    plausibility.quarantine_invalid_trips(
        dataset.all_trips(), dataset.zones(), clean, quarantine
    )
    return plausibility.count_violations(clean.read(), quarantine.read())


def route_distance_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find yellow trips whose distance is an outlier for their route."""
    trips = Dataset(spark, data_dir).trips("yellow")
    store = ParquetStore.at(spark, output_dir)
    quartiles = store.save(
        "route_quartiles", plausibility.route_distance_quartiles(trips)
    )
    return plausibility.route_distance_outliers(trips, quartiles)


def total_amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips whose total is not the sum of its charges, by service, vendor and difference."""
    return billing.total_amount_mismatches(Dataset(spark, data_dir).all_trips())


def match_reversed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match yellow trip reversals to the charges they cancel, and report unmatched reversals."""
    return billing.match_reversed_trips(Dataset(spark, data_dir).trips("yellow"))


def feed_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report live feed latency per vendor, to help decide when hourly windows can close."""
    return arrivals.arrival_delays(Dataset(spark, data_dir).feed())


def trip_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate trip keys, and how many of them have conflicting rows."""
    return keys.trip_key_conflicts(Dataset(spark, data_dir).all_trips())


def preview_resend_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserts and updates from upserting the green resends, without writing anything."""
    dataset = Dataset(spark, data_dir)
    return keys.resend_effects(
        dataset.trips("green"), normalize_column_names(dataset.table("green_resends"))
    )


def unmatched_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trips and revenue that zone reports drop because an id is not in the lookup."""
    dataset = Dataset(spark, data_dir)
    return zones.unmatched_zone_ids(dataset.all_trips(), dataset.zones())


def zone_lookup_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels that the delivered zone lookup would change, with affected trip counts."""
    dataset = Dataset(spark, data_dir)
    new_zones = zones.parse_zone_lookup(dataset.csv_archive(), ZONE_LOOKUP_PATH)
    return zones.lookup_change_impact(dataset.all_trips(), dataset.zones(), new_zones)
