"""Streaming aggregations that keep report tables current by upserting changed groups.

These queries deliberately have no watermark. The reports accept arbitrarily late trips, and a
single meter whose clock is decades ahead would push a watermark past every valid trip. State size
grows with the number of groups, not the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flagfall.functions.amounts import sum_amount
from flagfall.functions.wallclock import date_of, month_label
from flagfall.limits import IMPLAUSIBLE_MILES, SHORT_TRIP_MILES
from flagfall.operators.zones import with_route
from flagfall.sinks.merge import upsert
from flagfall.sinks.parquet import ParquetTable
from flagfall.streaming.progress import StreamConfig

BY_REPORT_MONTH = ("report_month",)


def start_route_revenue_stream(
    trips: DataFrame, zones: DataFrame, report: ParquetTable, config: StreamConfig
) -> StreamingQuery:
    """Upsert trip counts, revenue and tips by pickup date and route into ``report``."""
    keys = ["pickup_date", "pickup_loc", "dropoff_loc"]
    totals = (
        with_route(trips, zones)
        .withColumn("pickup_date", date_of("pickup_at"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("trips"),
            sum_amount("total_amount"),
            sum_amount("tip_amount").alias("total_tip_amount"),
        )
    )
    return _start_upsert_stream(totals, keys, report, config)


def start_sliding_hour_pickups_stream(
    trips: DataFrame, report: ParquetTable, config: StreamConfig
) -> StreamingQuery:
    """Upsert trip counts, short-trip counts and the maximum plausible distance into ``report``.

    Trips are grouped into one-hour windows that slide every 15 minutes.
    """
    distance = F.col("trip_distance")
    window_stats = (
        trips.groupBy(F.window("pickup_at", "1 hour", "15 minutes"))
        .agg(
            F.count("*").alias("trips"),
            F.count_if(distance <= SHORT_TRIP_MILES).alias("short_trips"),
            F.max(F.when(distance < IMPLAUSIBLE_MILES, distance)).alias(
                "max_trip_distance"
            ),
        )
        .select(F.col("window.start").alias("window_start"), "*")
        .drop("window")
    )
    return _start_upsert_stream(window_stats, ["window_start"], report, config)


def _start_upsert_stream(
    totals: DataFrame, keys: list[str], report: ParquetTable, config: StreamConfig
) -> StreamingQuery:
    """Upsert changed groups into a ``BY_REPORT_MONTH`` table, partitioned by ``keys[0]``'s month."""
    report_df = totals.withColumn("report_month", month_label(keys[0]))
    return config.start_aggregate(
        report_df, lambda batch_df, _: upsert(report, batch_df, keys)
    )
