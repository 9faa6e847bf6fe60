"""Completeness checks and column profiling for monthly trip files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.amounts import nan_to_null, sum_amount
from flagfall.functions.wallclock import (
    HOUR_SECONDS,
    epoch_seconds,
    month_label,
    month_start,
    in_date_range,
    seconds_between,
)
from flagfall.schemas import YELLOW, normalize_column_name

_FILE_KEYS = ["service", "file_month"]


def monthly_file_totals(trips: DataFrame) -> DataFrame:
    """Compute control totals per ``file_month``: row count, first and last pickup, and revenue."""
    return trips.groupBy("file_month").agg(
        F.count("*").alias("row_count"),
        F.min("pickup_at").alias("first_pickup"),
        F.max("pickup_at").alias("last_pickup"),
        sum_amount("total_amount"),
    )


def profile_trip_columns(trips: DataFrame) -> DataFrame:
    """Profile each declared numeric column per monthly file.

    Null, NaN and exact distinct counts, min and max all come from one table of value counts.
    Integers are profiled separately because large ones would lose precision as doubles and no
    longer be distinct.
    """

    def profile_columns(data_type: str) -> DataFrame:
        columns = [
            normalize_column_name(name)
            for name, dtype in YELLOW.types.items()
            if dtype == data_type
        ]
        row_count = F.col("rows")
        numeric_value = nan_to_null("value")
        return (
            trips.unpivot(_FILE_KEYS, columns, "column_name", "value")
            .groupBy(*_FILE_KEYS, "column_name", "value")
            .agg(F.count("*").alias("rows"))
            .groupBy(*_FILE_KEYS, "column_name")
            .agg(
                F.sum(row_count).alias("row_count"),
                F.sum(F.when(F.isnull("value"), row_count).otherwise(0)).alias(
                    "null_count"
                ),
                F.sum(F.when(F.isnan("value"), row_count).otherwise(0)).alias(
                    "nan_count"
                ),
                F.count(numeric_value).alias("distinct_count"),
                F.min(numeric_value).alias("min_value"),
                F.max(numeric_value).alias("max_value"),
            )
        )

    return profile_columns("bigint").union(profile_columns("double"))


def out_of_month_trips(trips: DataFrame) -> DataFrame:
    """Aggregate each monthly file's trip count and revenue by actual pickup month."""
    pickup_month = F.col("pickup_month")
    file_month = F.col("file_month")
    placement = (
        F.when(pickup_month < file_month, "before")
        .when(pickup_month == file_month, "inside")
        .when(pickup_month > file_month, "after")
        .otherwise("unknown")
    )
    return (
        trips.groupBy(*_FILE_KEYS, month_start("pickup_at").alias("month"))
        .agg(F.count("*").alias("trips"), sum_amount("total_amount"))
        .withColumn("pickup_month", month_label("month"))
        .select(
            *_FILE_KEYS,
            pickup_month,
            placement.alias("placement"),
            "trips",
            "total_amount",
        )
    )


def vendor_feed_gaps(
    trips: DataFrame,
    first_day: date,
    last_day: date,
    max_gap_seconds: int = 6 * HOUR_SECONDS,
) -> DataFrame:
    """Find gaps longer than ``max_gap_seconds`` between a vendor's pickups in a date range.

    Pickups are bucketed into intervals of that length. No such gap fits inside one bucket, so only
    each bucket's first and last pickup are needed, reducing a vendor's history to a few rows per day.
    """
    vendor_keys = ["service", "vendorid"]
    time_bucket = F.floor(epoch_seconds("pickup_at") / max_gap_seconds)
    return (
        trips.filter(
            in_date_range("pickup_at", first_day, last_day)
            & F.col("vendorid").isNotNull()
        )
        .groupBy(*vendor_keys, time_bucket.alias("slot"))
        .agg(F.min("pickup_at").alias("first"), F.max("pickup_at").alias("last"))
        .select(
            *vendor_keys,
            F.lag("last")
            .over(Window.partitionBy(*vendor_keys).orderBy("slot"))
            .alias("gap_start"),
            F.col("first").alias("gap_end"),
        )
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .filter(F.col("gap_seconds") > max_gap_seconds)
    )
