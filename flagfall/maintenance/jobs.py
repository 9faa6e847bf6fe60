"""Table maintenance jobs that run against a data directory.

Each job writes under ``output_dir`` (by default a new shared directory) and returns the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flagfall.maintenance import derived, resends
from flagfall.maintenance.route_revenue import RouteRevenueReport
from flagfall.operators.columns import normalize_column_names
from flagfall.operators.partitioning import BY_PICKUP_MONTH
from flagfall.sinks.parquet import ParquetStore
from flagfall.sources.dataset import FILE_COLUMNS, Dataset


def trips_with_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the yellow trips enriched with their pickup and dropoff zones, for reporting."""
    dataset = Dataset(spark, data_dir)
    enriched = derived.label_trips_with_zones(dataset.trips("yellow"), dataset.zones())
    return ParquetStore.at(spark, output_dir).save("trips_with_routes", enriched)


def dedupe_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the yellow trips, removing duplicates from repeated deliveries or appends."""
    trips = Dataset(spark, data_dir).table("yellow_trips")
    return ParquetStore.at(spark, output_dir).save(
        "distinct_trips", derived.deduplicate_trips(trips)
    )


def unify_trip_services(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write yellow and green trips to one table, partitioned by service and pickup month."""
    unified = derived.unify_trips(Dataset(spark, data_dir).all_trips())
    store = ParquetStore.at(spark, output_dir)
    return store.save("unified_trips", unified, derived.SERVICE_MONTH_PARTITION_COLS)


def upsert_resent_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the green trips, then upsert their corrections by natural key."""
    dataset = Dataset(spark, data_dir)
    table = ParquetStore.at(spark, output_dir).table(
        "corrected_green_trips", BY_PICKUP_MONTH
    )
    resends.store_base_trips(table, dataset.table("green_trips").drop(*FILE_COLUMNS))
    resends.merge_resends(table, dataset.table("green_resends"))
    return table.read().drop("issued_at", *table.partition_by)


def refresh_route_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the green route revenue report with each month, then the resent trips."""
    dataset = Dataset(spark, data_dir)
    report = RouteRevenueReport(ParquetStore.at(spark, output_dir), dataset.zones())
    for month, trips in dataset.monthly_files("green").items():
        report.add_trips(month, normalize_column_names(trips))
    report.add_resends(
        "resends", normalize_column_names(dataset.table("green_resends"))
    )
    return report.read()
