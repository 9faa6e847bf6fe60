"""Four standard queries over a month of trips, each as a full report and as a single answer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.amounts import from_hundredths, nan_to_null
from flagfall.functions.labels import zone_label
from flagfall.functions.wallclock import date_of, in_period, in_date_range
from flagfall.limits import IMPLAUSIBLE_MILES, SHORT_TRIP_MILES
from flagfall.operators.totals import BOTH_SIDES, PICKUP, aggregate_by_zone_label
from flagfall.operators.zones import with_zone


def short_trip_count(
    trips: DataFrame, start: date, end: date, max_distance: float = SHORT_TRIP_MILES
) -> DataFrame:
    """Return a one-row ``count`` of trips of at most ``max_distance`` picked up in [start, end)."""
    is_short = F.col("trip_distance") <= max_distance
    is_in_period = in_period("pickup_at", start, end)
    return trips.filter(is_short & is_in_period).agg(F.count("*").alias("count"))


def daily_longest_trip(
    trips: DataFrame, distance_limit: float = IMPLAUSIBLE_MILES
) -> DataFrame:
    """Return the maximum distance below ``distance_limit`` per pickup day, longest first."""
    return (
        trips.filter(F.col("trip_distance") < distance_limit)
        .groupBy(date_of("pickup_at").alias("pickup_day"))
        .agg(F.max("trip_distance").alias("max_trip_distance"))
        .orderBy(F.desc("max_trip_distance"), "pickup_day")
    )


def longest_trip_day(
    trips: DataFrame, distance_limit: float = IMPLAUSIBLE_MILES
) -> DataFrame:
    """Return the day of the longest trip below ``distance_limit``, taking the earliest on a tie."""
    return daily_longest_trip(
        trips.filter(F.col("pickup_at").isNotNull()), distance_limit
    ).limit(1)


def daily_route_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Sum revenue per pickup day and pair of zone labels, sorted descending with nulls first."""
    return (
        aggregate_by_zone_label(trips, zones, BOTH_SIDES, [_pickup_date()])
        .select(
            "pickup_date",
            from_hundredths("total_amount_cents").alias("total_amount"),
            "pickup_loc",
            "dropoff_loc",
        )
        .orderBy(
            F.desc_nulls_first("total_amount"),
            "pickup_date",
            "pickup_loc",
            "dropoff_loc",
        )
    )


def top_pickup_zone(trips: DataFrame, zones: DataFrame, day: date) -> DataFrame:
    """Return the pickup label with the highest revenue on ``day``, breaking ties alphabetically."""
    return (
        aggregate_by_zone_label(
            trips.filter(in_date_range("pickup_at", day, day)), zones, PICKUP
        )
        .orderBy(F.desc_nulls_last("total_amount_cents"), "pickup_loc")
        .limit(1)
        .select(
            "pickup_loc", from_hundredths("total_amount_cents").alias("total_amount")
        )
    )


def daily_route_tips(
    trips: DataFrame, zones: DataFrame, pickup_loc: str, first_day: date, last_day: date
) -> DataFrame:
    """Sum revenue and tips from ``pickup_loc`` per day and dropoff label, highest tips first."""
    period_trips = trips.filter(in_date_range("pickup_at", first_day, last_day))
    zone_trips = with_zone(
        period_trips, zones.filter(zone_label() == pickup_loc), "pickup", "left_semi"
    )
    return (
        aggregate_by_zone_label(
            zone_trips,
            zones,
            BOTH_SIDES,
            [_pickup_date()],
            ["total_amount", "tip_amount"],
        )
        .select(
            "pickup_date",
            from_hundredths("total_amount_cents").alias("total_amount"),
            from_hundredths("tip_amount_cents").alias("total_tip_amount"),
            "pickup_loc",
            "dropoff_loc",
        )
        .orderBy(F.desc_nulls_first("total_tip_amount"), "pickup_date", "dropoff_loc")
    )


def largest_tip_dropoff(
    trips: DataFrame, zones: DataFrame, pickup_zone: str, start: date, end: date
) -> DataFrame:
    """Return the dropoff label and amount of the largest single tip.

    Considers trips picked up in [start, end) in any zone named ``pickup_zone``.
    """
    period_trips = trips.filter(in_period("pickup_at", start, end))
    zone_trips = with_zone(
        period_trips, zones.filter(F.col("zone") == pickup_zone), "pickup", "left_semi"
    )
    max_tip = F.max(nan_to_null("tip_amount")).alias("tip_amount")
    return (
        with_zone(zone_trips.groupBy("dolocationid").agg(max_tip), zones, "dropoff")
        .select("dropoff_loc", "tip_amount")
        .orderBy(F.desc_nulls_last("tip_amount"), "dropoff_loc")
        .limit(1)
    )


def answer_questions(
    trips: DataFrame,
    zones: DataFrame,
    start: date,
    end: date,
    day: date,
    pickup_zone: str,
) -> DataFrame:
    """Return all four answers in exactly one row; an answer with no candidate rows is null."""
    longest_trip = longest_trip_day(trips).select("pickup_day")
    top_pickup = top_pickup_zone(trips, zones, day).select("pickup_loc")
    largest_tip = largest_tip_dropoff(trips, zones, pickup_zone, start, end).select(
        "dropoff_loc"
    )
    return short_trip_count(trips, start, end).select(
        F.col("count").alias("short_trips"),
        longest_trip.scalar().alias("longest_trip_day"),
        top_pickup.scalar().alias("top_pickup_loc"),
        largest_tip.scalar().alias("largest_tip_dropoff_loc"),
    )


def _pickup_date() -> Column:
    return date_of("pickup_at").alias("pickup_date")
