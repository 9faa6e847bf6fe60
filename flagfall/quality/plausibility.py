"""Validation rules and outlier detection for trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.concurrency import run_concurrently
from flagfall.functions.amounts import from_hundredths, to_hundredths_double
from flagfall.functions.wallclock import DAY_SECONDS, trip_seconds
from flagfall.limits import IMPLAUSIBLE_MILES
from flagfall.operators.columns import replace_nans_with_null
from flagfall.operators.joins import join_lookup
from flagfall.operators.ranking import exact_percentiles
from flagfall.operators.zones import with_route
from flagfall.schemas import ROUTE
from flagfall.sinks.table import Table

RULES = ("missing_time", "bad_duration", "bad_distance", "bad_total", "unknown_zone")

# Minimum sample size for a route's quartiles to be meaningful.
MIN_ROUTE_TRIPS = 5


def with_rule_violations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Replace NaN with null and add a boolean violation column for each rule in ``RULES``."""
    distance = F.col("trip_distance")
    total = F.col("total_amount")
    has_timestamps = F.col("pickup_at").isNotNull() & F.col("dropoff_at").isNotNull()
    violations = {
        "missing_time": ~has_timestamps,
        "bad_duration": has_timestamps & ~trip_seconds().between(1, DAY_SECONDS),
        "bad_distance": distance.isNull()
        | (distance <= 0)
        | (distance >= IMPLAUSIBLE_MILES),
        "bad_total": total.isNull() | (total < 0),
        "unknown_zone": F.isnull("pickup_loc") | F.isnull("dropoff_loc"),
    }
    enriched_trips = with_route(replace_nans_with_null(trips), zones, "left")
    return enriched_trips.withColumns(violations).select(*trips.columns, *RULES)


def quarantine_invalid_trips(
    trips: DataFrame, zones: DataFrame, clean: Table, quarantine: Table
) -> None:
    """Overwrite ``clean`` with the trips that pass every rule, and ``quarantine`` with the rest."""
    flagged_trips = with_rule_violations(trips, zones)
    has_violation = F.expr(" OR ".join(RULES))
    run_concurrently(
        trips.sparkSession,
        lambda: clean.replace(flagged_trips.filter(~has_violation).drop(*RULES)),
        lambda: quarantine.replace(flagged_trips.filter(has_violation)),
    )


def count_violations(clean_trips: DataFrame, quarantined_trips: DataFrame) -> DataFrame:
    """Count rule violations per monthly file from the output of ``quarantine_invalid_trips``."""
    return (
        clean_trips.withColumn("clean", F.lit(True))
        .unionByName(quarantined_trips, allowMissingColumns=True)
        .groupBy("service", "file_month")
        .agg(
            F.count("*").alias("trips"),
            *(F.count_if(c).alias(c) for c in (*RULES, "clean")),
        )
    )


def route_distance_quartiles(trips: DataFrame) -> DataFrame:
    """Compute exact distance quartiles ``q1`` and ``q3`` per route, in hundredths of a mile."""
    distances = trips.select(
        *ROUTE, to_hundredths_double("trip_distance").alias("distance")
    ).dropna()
    quartiles = exact_percentiles(distances, ROUTE, "distance", {"q1": 25, "q3": 75})
    return quartiles.filter(F.col("n") >= MIN_ROUTE_TRIPS).drop("n")


def route_distance_outliers(trips: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Return trips whose distance is more than 1.5 * IQR outside their route's stored quartiles."""
    distance = to_hundredths_double("trip_distance")
    q1 = F.col("q1")
    q3 = F.col("q3")
    excess = F.greatest(q1 - distance, distance - q3)
    return (
        join_lookup(trips, quartiles, ROUTE)
        .filter(2 * excess > 3 * (q3 - q1))
        .select(
            *ROUTE,
            "pickup_at",
            "trip_distance",
            from_hundredths(q1).alias("q1"),
            from_hundredths(q3).alias("q3"),
        )
    )
