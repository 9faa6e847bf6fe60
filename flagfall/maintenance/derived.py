"""Derived trip tables, fully rebuilt from the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.quoting import array_literal
from flagfall.functions.wallclock import date_of
from flagfall.operators.columns import replace_nans_with_null
from flagfall.operators.grouping import ROWS_PER_TASK, aggregate_small_groups
from flagfall.operators.partitioning import (
    repartition_for_write,
    with_pickup_partitions,
)
from flagfall.operators.zones import with_route
from flagfall.schemas import ROUTE
from flagfall.sources.dataset import FILE_COLUMNS

SERVICE_MONTH_PARTITION_COLS = ("service", "pickup_month")


def label_trips_with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return reporting columns and pickup and dropoff zone labels for trips between known zones."""
    return with_route(replace_nans_with_null(trips), zones).select(
        "pickup_at",
        date_of("pickup_at").alias("pickup_date"),
        *ROUTE,
        "pickup_loc",
        "dropoff_loc",
        "pickup_service_zone",
        "dropoff_service_zone",
        "trip_distance",
        "tip_amount",
        "total_amount",
    )


def deduplicate_trips(
    trips: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return one row per distinct trip, with its number of ``copies`` and earliest file month."""
    trip_columns = [name for name in trips.columns if name not in FILE_COLUMNS]
    # min() on strings forces a sort-based aggregate, so use each month's index in a sorted array.
    months = trips.select("file_month").dropna().distinct().collect()
    months = array_literal(sorted(month for (month,) in months), "string")
    min_month_index = F.min(F.array_position(months, F.col("file_month")))
    first_month = F.element_at(months, min_month_index.cast("int"))
    return aggregate_small_groups(
        replace_nans_with_null(trips),
        trip_columns,
        F.count("*").alias("copies"),
        first_month.alias("first_file_month"),
        rows_per_task=rows_per_task,
    )


def unify_trips(trips: DataFrame) -> DataFrame:
    """Return trips from any service, with the service and pickup month partition columns first.

    Nearly all trips fall in their file's month and can be written without a shuffle. Only
    out-of-month trips are repartitioned, so tasks don't each write a small file per extra month.
    """
    df = with_pickup_partitions(
        replace_nans_with_null(trips), SERVICE_MONTH_PARTITION_COLS
    ).drop("file_id")
    is_out_of_month = ~F.col("pickup_month").eqNullSafe(F.col("file_month"))
    out_of_month_trips = repartition_for_write(
        df.filter(is_out_of_month), SERVICE_MONTH_PARTITION_COLS
    )
    data_cols = [
        name for name in df.columns if name not in SERVICE_MONTH_PARTITION_COLS
    ]
    return (
        df.filter(~is_out_of_month)
        .union(out_of_month_trips)
        .select(*SERVICE_MONTH_PARTITION_COLS, *data_cols)
    )
