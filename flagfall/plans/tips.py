"""Tip reports by zone, borough and payment type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.amounts import from_hundredths, to_hundredths
from flagfall.functions.wallclock import month_label, month_start
from flagfall.operators.ranking import top_n_per_key
from flagfall.operators.zones import with_route, with_zone
from flagfall.schemas import ROUTE


def largest_tip_dropoff_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the trip with the largest tip per pickup month and pickup zone label.

    Ties are broken by ascending dropoff label, then by earliest pickup.
    """
    earliest_pickups = (
        trips.dropna(subset=["pickup_at", "tip_amount"])
        .groupBy(*ROUTE, month_start("pickup_at").alias("month"), "tip_amount")
        .agg(F.min("pickup_at").alias("pickup_at"))
    )
    order_by = [F.desc("tip_amount"), "dropoff_loc", "pickup_at"]
    return top_n_per_key(
        with_route(earliest_pickups, zones), ["month", "pickup_loc"], order_by
    ).select(
        month_label("month").alias("pickup_month"),
        "pickup_loc",
        "dropoff_loc",
        "tip_amount",
        "pickup_at",
    )


def tip_rates_by_payment(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate tip metrics by service, pickup borough and payment type.

    Only trips with a positive fare and a non-negative tip are included. ``tip_rate`` is total tips
    divided by total fares, so that very small fares do not dominate it.
    """
    tip, fare = F.col("tip"), F.col("fare")
    zone_totals = (
        trips.withColumns(
            {"tip": to_hundredths("tip_amount"), "fare": to_hundredths("fare_amount")}
        )
        .filter((fare > 0) & (tip >= 0))
        .groupBy("service", "pulocationid", "payment_type")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(tip > 0).alias("tipped_trips"),
            F.sum(tip).alias("tips"),
            F.sum(fare).alias("fares"),
            F.max(tip).alias("max_tip"),
        )
    )
    return (
        with_zone(zone_totals, zones, "pickup")
        .groupBy("service", F.col("pickup_borough").alias("borough"), "payment_type")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("tipped_trips").alias("tipped_trips"),
            (F.sum("tips") / F.sum("fares")).alias("tip_rate"),
            from_hundredths(F.max("max_tip")).alias("max_tip"),
        )
    )
