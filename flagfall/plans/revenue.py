"""Revenue by zone, route and period. All arithmetic uses integer cents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.amounts import from_hundredths, sum_cents
from flagfall.functions.wallclock import date_of, month_label, month_start
from flagfall.operators.ranking import top_n_per_key, with_running_totals
from flagfall.operators.totals import (
    BOTH_SIDES,
    PICKUP,
    build_daily_zone_series,
    aggregate_by_zone_label,
)
from flagfall.operators.zones import with_zone

_MONTHLY_AMOUNTS = ("fare_amount", "tip_amount", "tolls_amount", "total_amount")


def daily_top_pickup_zones(
    trips: DataFrame, zones: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top pickup labels by revenue per service and day, breaking ties alphabetically."""
    dated_trips = trips.filter(F.col("pickup_at").isNotNull())
    keys = ["service", date_of("pickup_at").alias("pickup_date")]
    totals = aggregate_by_zone_label(dated_trips, zones, PICKUP, keys)
    order_by = [F.desc_nulls_last("total_amount_cents"), "pickup_loc"]
    return top_n_per_key(totals, ["service", "pickup_date"], order_by, top_n).select(
        "service",
        "pickup_date",
        "place",
        "pickup_loc",
        "trips",
        from_hundredths("total_amount_cents").alias("total_amount"),
    )


def monthly_zone_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Sum amounts per service, pickup month and label, with the month-over-month revenue change."""
    dated_trips = trips.filter(F.col("pickup_at").isNotNull())
    keys = ["service", month_start("pickup_at").alias("month")]
    month_window = Window.partitionBy("service", "pickup_loc").orderBy("month")
    is_consecutive_month = F.lag("month").over(month_window) == F.add_months(
        "month", -1
    )
    change_cents = F.col("total_amount_cents") - F.lag("total_amount_cents").over(
        month_window
    )
    return aggregate_by_zone_label(
        dated_trips, zones, PICKUP, keys, _MONTHLY_AMOUNTS
    ).select(
        "service",
        month_label("month").alias("pickup_month"),
        "pickup_loc",
        "trips",
        *(from_hundredths(f"{name}_cents").alias(name) for name in _MONTHLY_AMOUNTS),
        from_hundredths(F.when(is_consecutive_month, change_cents)).alias(
            "total_change"
        ),
    )


def revenue_subtotals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up revenue by service, pickup borough and zone (``depth`` 3) to the grand total (0)."""
    totals = trips.groupBy("service", "pulocationid").agg(
        F.count("*").alias("trips"), sum_cents("total_amount").alias("cents")
    )
    rollup_cols = ["service", "pickup_borough", "pickup_zone"]
    return (
        with_zone(totals, zones, "pickup")
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("trips").alias("trips"),
            from_hundredths(F.sum("cents")).alias("total_amount"),
        )
        .select("depth", *rollup_cols, "trips", "total_amount")
        .withColumnsRenamed({"pickup_borough": "borough", "pickup_zone": "zone"})
    )


def route_revenue_ranking(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Rank routes by descending revenue and compute their cumulative share of total revenue.

    Routes with equal revenue have the same rank and cumulative share.
    """
    cents = F.coalesce("total_amount_cents", F.lit(0))
    routes = aggregate_by_zone_label(trips, zones, BOTH_SIDES).withColumn(
        "descending", -cents
    )
    histogram = routes.groupBy("descending").agg(
        F.count("*").alias("routes"), F.sum(cents).alias("cents")
    )
    running_totals = with_running_totals(
        histogram, [], "descending", ["routes", "cents"]
    )
    return routes.join(running_totals, "descending").select(
        "pickup_loc",
        "dropoff_loc",
        from_hundredths(cents).alias("total_amount"),
        (F.col("routes_so_far") - F.col("routes") + 1).alias("revenue_rank"),
        F.try_divide("cents_so_far", "cents_overall").alias("cumulative_share"),
    )


def rolling_zone_revenue(
    trips: DataFrame, zones: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return gap-filled daily trip counts and revenue per zone, with seven-day rolling revenue."""
    measures = {"trips": F.count("*"), "cents": sum_cents("total_amount")}
    rolling_window = (
        Window.partitionBy("locationid").orderBy("pickup_date").rowsBetween(-6, 0)
    )
    return build_daily_zone_series(trips, zones, first_day, last_day, measures).select(
        "locationid",
        "pickup_date",
        "trips",
        from_hundredths("cents").alias("total_amount"),
        from_hundredths(F.sum("cents").over(rolling_window)).alias("total_amount_7d"),
    )
